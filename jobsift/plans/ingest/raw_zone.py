"""Raw zone: store captured pages unchanged so they can be reparsed when selectors change."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, struct, substring, translate

from jobsift.functions.names import build_page_file_name
from jobsift.sources.dataset import read_table
from jobsift.sources.filesystem import literal_path
from jobsift.sources.workspace import new_scratch_path

log = logging.getLogger(__name__)

_FILENAME_COLUMNS = ("keywords", "search_location", "page_num", "card_job_id")


class RawZoneWriteResult(NamedTuple):
    """The full raw zone after a write, and the number of incomplete captures skipped."""

    pages: DataFrame
    skipped: int


def write_raw_pages(captures: DataFrame, raw_zone_path: str) -> RawZoneWriteResult:
    """Write captures deduplicated by run and sanitised file name, keeping the highest page_id.

    Output is partitioned by run_date and run_time. Rewriting a run overwrites only that run's partition.
    """
    required_columns = [*_FILENAME_COLUMNS, "html"]
    pages = (
        captures.dropna(subset=required_columns)
        .groupBy("run_at", build_page_file_name(*_FILENAME_COLUMNS).alias("file_name"))
        .agg(
            F.max(struct("page_id", *required_columns)).alias("last"),
            count("*").alias("captures"),
        )
        .select(
            "run_at",
            "file_name",
            "last.*",
            "captures",
            col("run_at").cast("date").alias("run_date"),
            translate(
                substring(col("run_at").cast("string"), 11, 16), " :", "T-"
            ).alias("run_time"),
        )
    )
    writer = pages.write.option("partitionOverwriteMode", "dynamic")
    writer.parquet(
        raw_zone_path,
        mode="overwrite",
        partitionBy=["run_date", "run_time"],
        compression="zstd",
    )
    skipped_count = captures.filter(
        " OR ".join(f"{name} IS NULL" for name in required_columns)
    ).count()
    log.info(
        "Skipped %d captures without a search, page number, card id or content",
        skipped_count,
    )
    return RawZoneWriteResult(
        captures.sparkSession.read.schema(pages.schema).parquet(
            literal_path(raw_zone_path)
        ),
        skipped_count,
    )


def land_raw_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dataset's captured pages to a new raw zone and list its contents."""
    pages = write_raw_pages(
        read_table(spark, data_dir, "job_pages"), new_scratch_path(spark, "raw-zone")
    ).pages
    html_chars = length("html").cast("bigint").alias("html_chars")
    return pages.select("run_at", "file_name", "page_id", html_chars, "captures")
