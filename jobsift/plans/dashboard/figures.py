"""Dashboard KPIs.

The KPIs are defined over the many-to-many join of staged rows and labels on job_id. To avoid the join
fan-out, each row on one side is weighted by its posting's row count on the other side.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    inline,
    lit,
    struct,
    when,
)

from jobsift.functions.numbers import exact, divide_to_one_decimal, total
from jobsift.functions.postings import is_remote
from jobsift.operators.parallel import lookup
from jobsift.operators.postings import (
    filter_labels_by_postings,
    get_latest_date_rows,
    count_rows_per_posting,
    drop_null_job_ids,
)
from jobsift.operators.ranking import most_frequent_value
from jobsift.operators.skills import leaf
from jobsift.plans.dashboard.views import NOT_AVAILABLE
from jobsift.sources.dataset import read_tables

# The cards at the top of the dashboard, as (caption, KPI column, unit).
KPI_CARDS = (
    ("Total Jobs Analyzed", "total_jobs", ""),
    ("Unique Companies", "unique_companies", ""),
    ("Avg Min Experience", "avg_min_exp", " Years"),
    ("Most Common Role", "common_role", ""),
    ("Most Common Location", "common_location", ""),
    ("% Remote Friendly", "remote_percentage", "%"),
)


def _aggregate_by_company_and_location(
    staged: DataFrame, labels: DataFrame
) -> DataFrame:
    """Sum the KPI measures by date and company, and separately by date and location."""
    min_years = leaf("experience_years_min")
    label_stats = (
        drop_null_job_ids(labels)
        .groupBy("job_id")
        .agg(
            count("*").alias("pairs"),
            F.sum(exact(min_years)).alias("years"),
            count(min_years).alias("with_years"),
        )
    )
    weighted_postings = lookup(staged, label_stats, "job_id", "left").withColumn(
        "remote", is_remote("workplace_type")
    )
    id_cols = ["ingestion_date", "pairs", "years", "with_years", "remote"]
    return (
        weighted_postings.unpivot(
            id_cols, ["company_name", "location"], "topic", "value"
        )
        .groupBy("ingestion_date", "topic", "value")
        .agg(
            count("*").alias("staged_rows"),
            total("pairs").alias("pairs"),
            total("pairs", col("remote")).alias("remote_pairs"),
            F.sum("years").alias("years"),
            F.sum("with_years").alias("with_years"),
        )
    )


def _aggregate_by_role(staged: DataFrame, labels: DataFrame) -> DataFrame:
    role_counts = count_rows_per_posting(
        labels.withColumn("value", leaf("role_title")), "label_rows", "value"
    )
    return (
        role_counts.join(
            count_rows_per_posting(staged, "day_rows", "ingestion_date"), "job_id"
        )
        .groupBy("ingestion_date", lit("role").alias("topic"), "value")
        .agg(F.sum(col("label_rows") * col("day_rows")).alias("pairs"))
    )


def compute_daily_kpis(staged: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute job and company counts, mean experience, top role and location, and remote share per ingestion date."""

    def get_dimension_value(dimension: str) -> Column:
        return when((col("topic") == dimension) & (col("pairs") > 0), col("value"))

    def sum_measure(measure: str) -> Column:
        return total(measure, col("topic") == "location")

    aggregates = _aggregate_by_company_and_location(staged, labels).unionByName(
        _aggregate_by_role(staged, labels), allowMissingColumns=True
    )
    return aggregates.groupBy("ingestion_date").agg(
        sum_measure("staged_rows").alias("staged_rows"),
        sum_measure("pairs").alias("total_jobs"),
        count(get_dimension_value("company_name")).alias("unique_companies"),
        divide_to_one_decimal(sum_measure("years"), sum_measure("with_years")).alias(
            "avg_min_exp"
        ),
        most_frequent_value(get_dimension_value("role"), col("pairs")).alias(
            "common_role"
        ),
        most_frequent_value(get_dimension_value("location"), col("pairs")).alias(
            "common_location"
        ),
        divide_to_one_decimal(
            exact(sum_measure("remote_pairs")) * 100, sum_measure("pairs")
        ).alias("remote_percentage"),
    )


def daily_kpi_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the KPIs for every date in the dataset."""
    return compute_daily_kpis(
        *read_tables(spark, data_dir, "staged_postings", "posting_labels")
    )


def compute_latest_kpis(staged: DataFrame, labels: DataFrame) -> DataFrame:
    """Return exactly one row of KPIs for the latest date. For empty input, counts are 0 and other values are null."""
    count_cols = ("total_jobs", "unique_companies")
    nullable_cols = (
        "avg_min_exp",
        "common_role",
        "common_location",
        "remote_percentage",
    )
    latest_postings = get_latest_date_rows(staged)
    return compute_daily_kpis(
        latest_postings, filter_labels_by_postings(latest_postings, labels)
    ).agg(
        *(total(name).alias(name) for name in count_cols),
        *(F.max(name).alias(name) for name in nullable_cols),
        F.max("ingestion_date").cast("string").alias("latest_ingestion_date"),
    )


def dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the KPIs for the dataset's latest date."""
    return compute_latest_kpis(
        *read_tables(spark, data_dir, "staged_postings", "posting_labels")
    )


def build_kpi_cards(kpis: DataFrame) -> DataFrame:
    """Format `compute_latest_kpis` output as captioned cards with units, showing 'N/A' for null values."""
    cards = (
        struct(
            lit(card_order).alias("card_order"),
            lit(caption).alias("caption"),
            coalesce(
                concat(col(name).cast("string"), lit(unit)), lit(NOT_AVAILABLE)
            ).alias("shown_value"),
        )
        for card_order, (caption, name, unit) in enumerate(KPI_CARDS, start=1)
    )
    return kpis.select(inline(array(*cards)), "latest_ingestion_date")


def dashboard_kpi_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dashboard's KPI cards for the dataset."""
    return build_kpi_cards(dashboard_kpis(spark, data_dir))
