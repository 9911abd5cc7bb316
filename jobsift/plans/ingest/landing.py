"""Landing zone utilities: file inventory, load dry runs and a date-partitioned store."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_distinct, count_if, when

from jobsift.functions.names import (
    base_name,
    parse_bucket_and_key,
    is_landing_file,
    parse_landing_date,
)
from jobsift.functions.numbers import total
from jobsift.functions.text import null_if_empty, trim_whitespace
from jobsift.operators.gate import filter_valid_keys
from jobsift.operators.postings import row_count, count_rows_per_posting
from jobsift.schemas import (
    DATE,
    RECORD_COLUMNS,
    RECORD_SCHEMA,
    STAGING_KEY,
    merge_structs,
    struct,
)
from jobsift.sources.dataset import read_table, read_tables
from jobsift.sources.filesystem import literal_path
from jobsift.sources.landing import LandedTable, LandingZone, read_conformed
from jobsift.sources.table import TableLayout, write_laid_out
from jobsift.sources.workspace import new_scratch_path

DATED_STORE = TableLayout(
    merge_structs(RECORD_SCHEMA, struct(scrape_date=DATE)), partition_by="scrape_date"
)


def list_landing_files(zone: LandingZone) -> DataFrame:
    """Return one row per file with its path components, record count and whether it is the next to load."""
    bucket, key = parse_bucket_and_key("landing_path")
    name_matches = is_landing_file("landing_path", zone.prefix)
    latest_path = (
        zone.paths().agg(F.max(when(name_matches, col("landing_path")))).scalar()
    )
    files = zone.records().groupBy("landing_path").agg(count("*").alias("records"))
    return files.select(
        "landing_path",
        bucket.alias("bucket"),
        key.alias("object_key"),
        base_name("landing_path").alias("base_name"),
        name_matches.alias("name_matches"),
        parse_landing_date("landing_path", zone.prefix).alias("file_date"),
        "records",
        col("landing_path").eqNullSafe(latest_path).alias("is_latest"),
    )


def landing_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the dataset's landing files and flag the one the next load would read."""
    return list_landing_files(
        LandedTable(read_table(spark, data_dir, "landed_records"))
    )


def _read_staged_keys(zone: LandingZone, staged: DataFrame) -> DataFrame:
    """Return staging keys with their staged_rows counts, reading only dates that have a landing file."""
    staged_on_landed_dates = staged.filter(col("ingestion_date").isin(zone.dates()))
    return count_rows_per_posting(
        staged_on_landed_dates, "staged_rows", "ingestion_date"
    )


def find_already_staged_keys(zone: LandingZone, staged: DataFrame) -> DataFrame:
    """Return the keys present in both the landing zone and staging, with the row count on each side."""
    landed_counts = count_rows_per_posting(
        filter_valid_keys(zone.records()), "landed_rows", "ingestion_date"
    )
    return landed_counts.join(_read_staged_keys(zone, staged), list(STAGING_KEY))


def existing_load_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the (job_id, ingestion_date) keys in the dataset's landing files that are already staged."""
    landed, staged = read_tables(spark, data_dir, "landed_records", "staged_postings")
    return find_already_staged_keys(LandedTable(landed), staged)


def dry_run_loads(zone: LandingZone, staged: DataFrame) -> DataFrame:
    """Count the rows a load would reject, skip and append, evaluating each dated file independently."""
    counts_by_key = (
        zone.records()
        .filter(col("ingestion_date").isNotNull())
        .groupBy("landing_path", *STAGING_KEY)
        .agg(count("*").alias("copies"))
        .join(_read_staged_keys(zone, staged), list(STAGING_KEY), "left")
    )
    is_missing_id = col("job_id").isNull()
    is_staged = col("staged_rows").isNotNull()
    counts_by_file = counts_by_key.groupBy("landing_path", "ingestion_date").agg(
        total("copies").alias("records"),
        total("copies", is_missing_id).alias("null_id_rows"),
        total("copies", is_staged).alias("existing_rows"),
        total("copies", ~is_missing_id & ~is_staged).alias("new_rows"),
        count_if(~is_missing_id & ~is_staged).alias("new_ids"),
    )
    return counts_by_file.withColumn("total_after", col("new_rows") + row_count(staged))


def load_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what loading each of the dataset's landing files would do, without writing."""
    landed, staged = read_tables(spark, data_dir, "landed_records", "staged_postings")
    return dry_run_loads(LandedTable(landed), staged)


def overwrite_date_partitions(records: DataFrame, store_path: str) -> DataFrame:
    """Overwrite only the scrape_date partitions present in `records` and return the full store."""
    write_laid_out(records, store_path, DATED_STORE, only_own_dates=True)
    return records.sparkSession.read.schema(DATED_STORE.schema).parquet(
        literal_path(store_path)
    )


def upload_dated_files(zone: LandingZone, store_path: str) -> DataFrame:
    """Upload the last file in path order for each date and return statistics for the written partitions.

    Files superseded by a later file with the same date are never written.
    """
    uploads = (
        zone.paths()
        .groupBy(parse_landing_date("landing_path", zone.prefix).alias("scrape_date"))
        .agg(F.max("landing_path").alias("landing_path"), count("*").alias("uploads"))
        .dropna(subset="scrape_date")
    )
    # Safe to broadcast: `uploads` has one row per day, regardless of file size.
    stored = overwrite_date_partitions(
        zone.records().join(broadcast(uploads), "landing_path"), store_path
    )
    partition_stats = stored.groupBy("scrape_date").agg(
        count("*").alias("row_count"),
        count_distinct("job_id").alias("distinct_ids"),
        count_if(col("job_id").isNull()).alias("null_ids"),
    )
    return partition_stats.join(uploads, "scrape_date").select(
        "scrape_date",
        "landing_path",
        "row_count",
        "distinct_ids",
        "null_ids",
        "uploads",
    )


def dated_landing_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upload the dataset's landing files to a new store that keeps one upload per day."""
    zone = LandedTable(read_table(spark, data_dir, "landed_records"))
    return upload_dated_files(zone, new_scratch_path(spark, "dated-store"))


def read_clean_records(
    spark: SparkSession, paths: Iterable[str], extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Read landing files of any schema as records, trimming values and converting blanks to null.

    file_path and `extra_columns` are passed through unchanged.
    """
    records = read_conformed(spark, paths, [*extra_columns, *RECORD_COLUMNS])
    return records.select(
        "file_path",
        *extra_columns,
        *(null_if_empty(trim_whitespace(name)).alias(name) for name in RECORD_COLUMNS)
    )
