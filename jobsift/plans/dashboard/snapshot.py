"""Dashboard snapshot: postings from the latest ingestion date joined with their labels."""

import logging
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from jobsift.operators.postings import get_latest_date_rows
from jobsift.operators.skills import leaf
from jobsift.sources.dataset import read_tables
from jobsift.sources.table import Table
from jobsift.sources.warehouse import SNAPSHOT
from jobsift.sources.workspace import new_scratch_path

log = logging.getLogger(__name__)

_POSTING_OVERVIEW_COLUMNS = (
    "job_id",
    "ingestion_date",
    "source_file",
    "job_title",
    "company_name",
    "location",
    "workplace_type",
    "job_description",
)
_LABEL_OVERVIEW_FIELDS = (
    "role_title",
    "role_seniority",
    "visa_sponsorship",
    "company_type",
    "remote_status",
    "experience_years_min",
    "cloud_platforms",
)


class Published(NamedTuple):
    """The stored snapshot and its ingestion date, which is set even if no posting on that date has a label."""

    rows: DataFrame
    newest_date: date | None


def snapshot(staged_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Inner join the latest ingestion date's rows with their labels, without falling back to an earlier date."""
    return get_latest_date_rows(staged_df).join(labels_df, "job_id")


def publish_snapshot(
    staged_df: DataFrame, labels_df: DataFrame, table: Table
) -> Published:
    """Overwrite the snapshot table, including all posting columns and label structs."""
    (latest_date,) = staged_df.agg(F.max("ingestion_date")).first()
    snapshot_df = table.replace(
        staged_df.filter(col("ingestion_date") == lit(latest_date)).join(
            labels_df, "job_id"
        )
    )
    log.info("Published the snapshot of %s", latest_date)
    return Published(snapshot_df, latest_date)


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the dataset's snapshot and return its overview columns."""
    staged_df, labels_df = read_tables(
        spark, data_dir, "staged_postings", "posting_labels"
    )
    snapshot_df = publish_snapshot(
        staged_df,
        labels_df,
        Table(spark, new_scratch_path(spark, "snapshot"), SNAPSHOT),
    ).rows
    return snapshot_df.select(
        *_POSTING_OVERVIEW_COLUMNS, *map(leaf, _LABEL_OVERVIEW_FIELDS)
    )
