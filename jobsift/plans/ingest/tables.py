"""Create the staging and label tables, load historical data into them and register them in the catalog."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, count_if, lit

from jobsift.operators.gate import filter_valid_keys, filter_missing_keys
from jobsift.operators.parallel import run_concurrently
from jobsift.sources.dataset import read_tables
from jobsift.sources.filesystem import FileSystem
from jobsift.sources.table import Table
from jobsift.sources.warehouse import Warehouse
from jobsift.sources.workspace import new_scratch_path

# Catalog database for the warehouse most recently created from a dataset.
DATA_SET_DATABASE = "jobsift_data_set"
_REGISTERED_FOR = "registered_for"


def create_tables(
    warehouse: Warehouse,
    staged: DataFrame | None = None,
    labels: DataFrame | None = None,
) -> None:
    """Create the staging and label tables if they don't exist, and load historical data exactly once.

    Staged rows with a missing id or date are rejected and quarantined.
    """
    history = {warehouse.staging.open(): None, warehouse.labels.open(): labels}
    if staged is not None:
        history[warehouse.staging] = filter_valid_keys(staged)
        history[warehouse.rejected_records.open()] = filter_missing_keys(
            staged
        ).withColumn("landing_path", lit(None))
    append_tasks = (
        partial(table.append, df, "history")
        for table, df in history.items()
        if df is not None
    )
    run_concurrently(warehouse.spark, *append_tasks)


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def register_table(table: Table, name: str) -> None:
    """Register the table's current data in the catalog as `name`, including table and column comments.

    Creates the entry if it doesn't exist. An entry previously created by this function is updated to the
    current data location. Call this again after a write to refresh it.
    """
    spark, layout = table.spark, table.layout
    location = FileSystem(spark, table.path).qualified(table.location())
    if spark.catalog.tableExists(name):
        if (
            dict(spark.sql(f"SHOW TBLPROPERTIES {name}").collect()).get(
                _REGISTERED_FOR, location
            )
            != location
        ):
            # The table is external, so dropping it does not delete its data files.
            spark.sql(f"DROP TABLE {name}")
    partition_clause = (
        f"PARTITIONED BY ({layout.partition_by})" if layout.partition_by else ""
    )
    clustering_property = (
        f", 'clustered_by' = '{layout.cluster_by}'" if layout.cluster_by else ""
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({layout.schema.toDDL()}) USING parquet {partition_clause} "
        f"TBLPROPERTIES ('{_REGISTERED_FOR}' = {_quote_sql_string(location)}{clustering_property}) "
        f"LOCATION {_quote_sql_string(location)} COMMENT {_quote_sql_string(layout.description)}"
    )
    if layout.partition_by:
        spark.catalog.recoverPartitions(name)
    spark.catalog.refreshTable(name)


def register_tables(warehouse: Warehouse, database: str) -> None:
    """Register `<database>.staging` and `<database>.labels` in the catalog."""
    location = FileSystem(warehouse.spark, warehouse.root).qualified(
        f"{warehouse.root}/catalog"
    )
    warehouse.spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {_quote_sql_string(location)}"
    )
    register_table(warehouse.staging, f"{database}.staging")
    register_table(warehouse.labels, f"{database}.labels")


def get_table_sizes(warehouse: Warehouse) -> DataFrame:
    """Return row and id counts per ingestion date for the staging table, and in total for the label table."""
    count_exprs = (
        count("*").alias("row_count"),
        count_distinct("job_id").alias("distinct_ids"),
        count_if(col("job_id").isNull()).alias("null_ids"),
    )
    load_day = col("ingestion_date").cast("string").alias("load_day")
    staging_counts = (
        warehouse.staging.read()
        .groupBy(lit("staging").alias("table_name"), load_day)
        .agg(*count_exprs)
    )
    return staging_counts.union(
        warehouse.labels.read().agg(lit("labels"), lit("all"), *count_exprs)
    )


def create_warehouse_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the dataset's staged postings and labels into a new warehouse and return the table sizes."""
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"))
    create_tables(
        warehouse, *read_tables(spark, data_dir, "staged_postings", "posting_labels")
    )
    register_tables(warehouse, DATA_SET_DATABASE)
    return get_table_sizes(warehouse)
