"""Profile the staging table and audit its one-to-one relationship with the labels."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, when

from jobsift.functions.numbers import total
from jobsift.functions.text import NULL_PLACEHOLDERS, fingerprint, has_text
from jobsift.operators.postings import count_rows_per_posting
from jobsift.schemas import RECORD_COLUMNS
from jobsift.sources.dataset import read_table, read_tables

log = logging.getLogger(__name__)


def profile_columns(staged: DataFrame) -> DataFrame:
    """Profile each text column by date: nulls, blanks, null placeholders, exact distinct count and max length."""
    value = col("value")
    category = (
        when(value.isNull(), "null")
        .when(~has_text(value), "blank")
        .when(value.isin(*NULL_PLACEHOLDERS), "word")
        .otherwise("text")
    )
    value_counts = (
        staged.unpivot("ingestion_date", list(RECORD_COLUMNS), "column_name", "value")
        .withColumns({"state": category, "chars": length(value)})
        .groupBy("ingestion_date", "column_name", "state", "chars", fingerprint(value))
        .agg(count("*").alias("copies"))
    )
    return value_counts.groupBy("ingestion_date", "column_name").agg(
        total("copies").alias("row_count"),
        total("copies", col("state") == "null").alias("null_rows"),
        total("copies", col("state") == "blank").alias("blank_rows"),
        total("copies", col("state") == "word").alias("null_word_rows"),
        count("chars").alias("distinct_values"),
        F.max("chars").cast("bigint").alias("max_chars"),
    )


def staging_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the dataset's staging table by ingestion date."""
    return profile_columns(read_table(spark, data_dir, "staged_postings"))


def audit_join_cardinality(staged: DataFrame, labels: DataFrame) -> DataFrame:
    """Return staged and label row counts and a cardinality status for each job_id in either table."""
    staged_counts = (
        count_rows_per_posting(staged, "copies", "ingestion_date")
        .groupBy("job_id")
        .agg(F.sum("copies").alias("staged_rows"), count("*").alias("staged_dates"))
    )
    status = (
        when(col("staged_rows") == 0, "orphan_label")
        .when(col("label_rows") == 0, "unlabelled")
        .when(col("label_rows") > 1, "repeated_label")
        .otherwise("ok")
    )
    joined = staged_counts.join(
        count_rows_per_posting(labels, "label_rows"), "job_id", "full"
    )
    return joined.fillna(0).withColumn("status", status)


def one_to_one_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the dataset for unlabelled postings, orphan labels and duplicate labels."""
    staged, labels = read_tables(spark, data_dir, "staged_postings", "posting_labels")
    null_id_count = labels.filter(col("job_id").isNull()).count()
    log.log(
        logging.WARNING if null_id_count else logging.INFO,
        "%d label rows have no job_id",
        null_id_count,
    )
    return audit_join_cardinality(staged, labels)
