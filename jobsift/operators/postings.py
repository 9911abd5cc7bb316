"""Common views of the staging and label tables, used as input by most jobs.

All of them aggregate before shuffling, so a posting with a very large number of rows doesn't cause skew.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    posexplode,
    sort_array,
    struct,
)

from jobsift.operators.parallel import lookup, filter_by_keys, repartition_if_small


def current_rows(staged: DataFrame, *columns: Column | str) -> DataFrame:
    """Return the given columns from each posting's latest row, along with its `first_seen` date.

    The latest row is chosen by greatest ingestion_date, then greatest source_file; both are also returned.
    """
    latest_row = F.max(struct("ingestion_date", "source_file", *columns))
    return (
        staged.groupBy("job_id")
        .agg(latest_row.alias("newest"), F.min("ingestion_date").alias("first_seen"))
        .select("job_id", "newest.*", "first_seen")
    )


def last_seen(staged: DataFrame) -> DataFrame:
    """Return the latest ingestion_date for each job_id."""
    return staged.groupBy("job_id").agg(F.max("ingestion_date").alias("ingestion_date"))


def get_latest_texts(staged: DataFrame, *columns: str) -> DataFrame:
    """Return job_id and the given large text columns from each posting's latest row.

    The latest dates are computed from the key columns alone, so text from older rows is never aggregated.
    """
    latest_rows = lookup(
        staged, last_seen(staged), ["job_id", "ingestion_date"], "left_semi"
    )
    return current_rows(latest_rows, *columns).select("job_id", *columns)


def get_latest_descriptions(staged: DataFrame) -> DataFrame:
    """Return each job_id with its latest job_description, repartitioning small inputs for text processing."""
    return repartition_if_small(get_latest_texts(staged, "job_description"), "job_id")


def deduplicate_daily_postings(staged: DataFrame, *columns: Column | str) -> DataFrame:
    """Keep the row with the greatest source_file per posting and date, adding the group size as `merged_rows`."""
    latest_row = F.max(struct("source_file", *columns))
    return (
        staged.groupBy("job_id", "ingestion_date")
        .agg(latest_row.alias("last"), count("*").alias("merged_rows"))
        .select("job_id", "ingestion_date", "last.*", "merged_rows")
    )


def latest_ingestion_date(staged: DataFrame) -> Column:
    """Return the latest ingestion_date as a scalar subquery, which Spark can use for partition pruning."""
    return staged.agg(F.max("ingestion_date")).scalar()


def get_latest_date_rows(staged: DataFrame) -> DataFrame:
    """Return the rows for the latest ingestion_date."""
    return staged.filter(col("ingestion_date") == latest_ingestion_date(staged))


def get_load_dates(staged: DataFrame) -> DataFrame:
    """Return each distinct ingestion_date with a zero-based `load_no` in date order."""
    dates = staged.agg(sort_array(collect_set("ingestion_date")).alias("dates"))
    return dates.select(posexplode("dates").alias("load_no", "ingestion_date"))


def drop_null_job_ids(df: DataFrame) -> DataFrame:
    """Drop rows with a null job_id."""
    return df.filter(col("job_id").isNotNull())


def get_posting_ids(df: DataFrame) -> DataFrame:
    """Return the distinct non-null job_ids."""
    return drop_null_job_ids(df).select("job_id").distinct()


def count_rows_per_posting(df: DataFrame, count_col: str, *keys: str) -> DataFrame:
    """Count rows per posting, optionally grouping by additional keys."""
    return (
        drop_null_job_ids(df).groupBy("job_id", *keys).agg(count("*").alias(count_col))
    )


def labelled(postings: DataFrame, labels: DataFrame) -> DataFrame:
    """Return rows whose posting has at least one label. Multiple labels don't duplicate rows."""
    return lookup(postings, get_posting_ids(labels), "job_id", "left_semi")


def unlabelled(postings: DataFrame, labels: DataFrame) -> DataFrame:
    """Return rows whose posting has no label."""
    return lookup(postings, get_posting_ids(labels), "job_id", "left_anti")


def filter_labels_by_postings(postings: DataFrame, labels: DataFrame) -> DataFrame:
    """Filter labels to the given postings, so a daily or batch run never aggregates the full label table."""
    return filter_by_keys(labels, get_posting_ids(postings), "job_id")


def find_unlabelled_in_batch(postings: DataFrame, labels: DataFrame) -> DataFrame:
    """Like `unlabelled`, but optimised for a batch of postings much smaller than the label table."""
    return unlabelled(
        postings, filter_labels_by_postings(postings, labels.select("job_id"))
    )


def row_count(df: DataFrame) -> Column:
    """Return the row count as a scalar subquery."""
    return df.agg(count("*")).scalar()
