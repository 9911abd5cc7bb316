"""Posting lifetimes, daily churn and applicant growth.

Rows are first reduced to one per posting and date, so window partitions are bounded by the number of load dates.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    datediff,
    lag,
    max_by,
    min_by,
    row_number,
    struct,
    when,
)

from jobsift.functions.numbers import safe_divide, total
from jobsift.functions.postings import parse_applicant_count
from jobsift.operators.postings import get_load_dates, latest_ingestion_date
from jobsift.schemas import STAGING_KEY
from jobsift.sources.dataset import read_table


def compute_lifetimes(staged_df: DataFrame) -> DataFrame:
    """Compute each posting's first and last seen dates and its spells (runs of consecutive load dates)."""
    # Safe to broadcast: there is one row per load date regardless of table size.
    load_dates_df = broadcast(get_load_dates(staged_df))
    posting_dates_df = (
        staged_df.select(*STAGING_KEY).distinct().join(load_dates_df, "ingestion_date")
    )
    loads_missed = col("load_no") - row_number().over(
        Window.partitionBy("job_id").orderBy("load_no")
    )
    spells_df = (
        posting_dates_df.withColumn("spell", loads_missed)
        .groupBy("job_id", "spell")
        .agg(
            F.min("ingestion_date").alias("first"),
            F.max("ingestion_date").alias("last"),
            count("*").alias("days"),
        )
    )
    lifetimes_df = spells_df.groupBy("job_id").agg(
        F.min("first").alias("first_seen"),
        F.max("last").alias("last_seen"),
        (datediff(F.max("last"), F.min("first")) + 1).cast("bigint").alias("span_days"),
        F.sum("days").alias("days_seen"),
        count("*").alias("spells"),
        F.max("days").alias("longest_spell"),
    )
    return lifetimes_df.withColumn(
        "still_open", col("last_seen") == latest_ingestion_date(staged_df)
    )


def posting_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how long each posting in the dataset was listed and how often it reappeared after a gap."""
    return compute_lifetimes(read_table(spark, data_dir, "staged_postings"))


def compute_churn(staged_df: DataFrame) -> DataFrame:
    """Count new, continued, returned and removed postings per date, relative to the previous load date."""
    previous_seen_date = lag("ingestion_date").over(
        Window.partitionBy("job_id").orderBy("ingestion_date")
    )
    posting_dates_df = (
        staged_df.select(*STAGING_KEY)
        .distinct()
        .withColumn("seen_before", previous_seen_date)
    )
    transitions_df = posting_dates_df.groupBy("ingestion_date", "seen_before").agg(
        count("*").alias("postings")
    )
    daily_counts_df = transitions_df.groupBy("ingestion_date").agg(
        total("postings").alias("active"),
        total("postings", col("seen_before").isNull()).alias("first_time"),
        F.max(struct("seen_before", "postings")).alias("latest_step"),
    )
    # An unpartitioned window is safe here because there is only one row per date.
    date_window = Window.orderBy("ingestion_date")
    previous_date = lag("ingestion_date").over(date_window)
    latest_transition = col("latest_step")
    continued_count = when(
        latest_transition["seen_before"] == previous_date, latest_transition["postings"]
    ).otherwise(0)
    return daily_counts_df.select(
        "ingestion_date",
        previous_date.alias("previous_date"),
        "active",
        "first_time",
        continued_count.alias("continued"),
        (col("active") - col("first_time") - continued_count).alias("returned"),
        (lag("active", default=0).over(date_window) - continued_count).alias("gone"),
    )


def daily_posting_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report posting churn between consecutive load dates in the dataset."""
    return compute_churn(read_table(spark, data_dir, "staged_postings"))


def compute_applicant_trends(staged_df: DataFrame) -> DataFrame:
    """Compute each posting's first and last applicant counts and growth per day, using each date's maximum count."""
    daily_counts_df = (
        staged_df.groupBy(*STAGING_KEY)
        .agg(F.max(parse_applicant_count("applicant_count")).alias("reading"))
        .dropna()
    )
    trends_df = daily_counts_df.groupBy("job_id").agg(
        count("*").alias("readings"),
        F.min("ingestion_date").alias("first_date"),
        min_by("reading", "ingestion_date").alias("first_count"),
        F.max("ingestion_date").alias("last_date"),
        max_by("reading", "ingestion_date").alias("last_count"),
    )
    count_delta = col("last_count") - col("first_count")
    return trends_df.withColumn(
        "per_day", safe_divide(count_delta, datediff("last_date", "first_date"))
    )


def applicant_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the applicant growth rate of each posting in the dataset."""
    return compute_applicant_trends(read_table(spark, data_dir, "staged_postings"))
