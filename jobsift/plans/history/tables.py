"""Tables derived from the daily snapshots: incremental extracts, current postings and version history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lag,
    lead,
    length,
    lit,
    row_number,
)

from jobsift.functions.text import fingerprint
from jobsift.operators.parallel import lookup, filter_by_keys
from jobsift.operators.postings import deduplicate_daily_postings, get_posting_ids
from jobsift.schemas import (
    BIGINT,
    DATE,
    INT,
    RECORD_COLUMNS,
    RECORD_SCHEMA,
    TEXT,
    merge_structs,
    struct,
)
from jobsift.sources.dataset import read_table
from jobsift.sources.table import TableLayout, Table
from jobsift.sources.workspace import materialise, new_scratch_path, write_parquet

_VERSIONED_COLUMNS = ("job_title", "company_name", "location", "workplace_type")
_EXTRACTED_COLUMNS = (
    "job_id",
    "ingestion_date",
    "source_file",
    "job_title",
    "company_name",
    "job_description",
)

EXTRACT_WATERMARK = TableLayout(
    struct(last_processed=DATE), description="The newest date handed on so far"
)
CURRENT_POSTINGS = TableLayout(
    merge_structs(RECORD_SCHEMA, struct(first_seen=DATE, last_seen=DATE)),
    cluster_by="job_id",
    description="The newest row of every posting",
)
POSTING_VERSIONS = TableLayout(
    merge_structs(
        struct(
            job_id=TEXT,
            version_no=INT,
            valid_from=DATE,
            valid_to=DATE,
            days_seen=BIGINT,
        ),
        struct(**dict.fromkeys(_VERSIONED_COLUMNS, TEXT), description_chars=BIGINT),
    ),
    description="Every version of a posting with the dates it held",
)


def rows_after(staged_df: DataFrame, last_processed: date) -> DataFrame:
    """Return rows ingested after `last_processed`, with `is_new` flagging postings first seen after that date."""
    is_processed = col("ingestion_date") <= lit(last_processed.isoformat()).cast("date")
    known_ids_df = get_posting_ids(staged_df.filter(is_processed)).withColumn(
        "is_new", lit(False)
    )
    return lookup(
        staged_df.filter(~is_processed).select(*_EXTRACTED_COLUMNS),
        known_ids_df,
        "job_id",
        "left",
    ).fillna({"is_new": True})


def extract_new_rows(
    staged_df: DataFrame, folder: str, last_processed: date | None = None
) -> DataFrame:
    """Write and return the rows ingested after `last_processed`, which defaults to the stored watermark.

    The watermark is updated only after the write. A first run without a date extracts everything; one with a
    date sets the watermark to at least that date. Each extract is named after its starting watermark.
    """
    watermark_table = Table(
        staged_df.sparkSession, f"{folder}/mark", EXTRACT_WATERMARK
    ).open()
    (stored_watermark,) = watermark_table.read().agg(F.max("last_processed")).first()
    watermark = last_processed or stored_watermark or date.min
    extract_df = write_parquet(
        rows_after(staged_df, watermark), f"{folder}/extract_after_{watermark}"
    )
    new_watermark = extract_df.agg(F.max("ingestion_date")).first()[0] or (
        None if stored_watermark else last_processed
    )
    if new_watermark:
        watermark_table.replace(
            staged_df.sparkSession.range(1, numPartitions=1).select(
                lit(new_watermark).alias("last_processed")
            )
        )
    return extract_df


def incremental_extract(
    spark: SparkSession, data_dir: str, last_processed: date = date(2025, 2, 2)
) -> DataFrame:
    """Extract the dataset's postings that were loaded after the last processed date."""
    staged_df = read_table(spark, data_dir, "staged_postings")
    return extract_new_rows(
        staged_df, new_scratch_path(spark, "extracts"), last_processed
    )


def upsert_current_postings(batch_df: DataFrame, table_path: str) -> DataFrame:
    """Upsert staged rows into the current postings table and return the stored table.

    The latest row per posting is kept, so batches can arrive late, out of order or more than once. Only postings
    in the batch are merged; the rest are copied unchanged into the new table version.
    """
    table = Table(batch_df.sparkSession, table_path, CURRENT_POSTINGS).open()
    ingestion_date = col("ingestion_date")
    incoming_df = batch_df.select(
        *RECORD_COLUMNS,
        ingestion_date.alias("first_seen"),
        ingestion_date.alias("last_seen"),
    )
    content_columns = [
        name for name in RECORD_COLUMNS if name not in ("job_id", "source_file")
    ]
    latest_record = F.max(F.struct("last_seen", "source_file", *content_columns)).alias(
        "newest"
    )
    existing_df = table.read()
    batch_ids_df = materialise(get_posting_ids(batch_df), "loaded-ids")
    candidates_df = filter_by_keys(existing_df, batch_ids_df, "job_id").unionByName(
        incoming_df
    )
    merged_df = candidates_df.groupBy("job_id").agg(
        latest_record, F.min("first_seen").alias("first_seen")
    )
    unchanged_df = existing_df.join(batch_ids_df, "job_id", "left_anti")
    return table.replace(
        unchanged_df.unionByName(merged_df.select("job_id", "newest.*", "first_seen"))
    )


def build_version_history(staged_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with a new version whenever a posting's versioned columns or description change.

    Rows are deduplicated per posting and date, and descriptions reduced to fingerprints, before windowing.
    """
    content = F.struct(
        *_VERSIONED_COLUMNS,
        length("job_description").alias("description_chars"),
        fingerprint("job_description").alias("description"),
    )
    posting_window = Window.partitionBy("job_id").orderBy("ingestion_date")
    daily_df = deduplicate_daily_postings(
        staged_df, content.alias("content")
    ).withColumns(
        {
            "unchanged": col("content").eqNullSafe(lag("content").over(posting_window)),
            "day_no": row_number().over(posting_window),
            "days": count("*").over(
                posting_window.rowsBetween(
                    Window.unboundedPreceding, Window.unboundedFollowing
                )
            ),
        }
    )
    versions_df = daily_df.filter(~col("unchanged")).select(
        "job_id",
        row_number().over(posting_window).alias("version_no"),
        col("ingestion_date").alias("valid_from"),
        lead("ingestion_date").over(posting_window).alias("valid_to"),
        (
            coalesce(lead("day_no").over(posting_window), col("days") + 1)
            - col("day_no")
        ).alias("days_seen"),
        "content.*",
    )
    return versions_df.drop("description")


def write_version_history(staged_df: DataFrame, table_path: str) -> DataFrame:
    """Overwrite the history table with the result of `build_version_history` and return it."""
    return Table(staged_df.sparkSession, table_path, POSTING_VERSIONS).replace(
        build_version_history(staged_df)
    )


def posting_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each posting's version history from the dataset's daily snapshots."""
    return write_version_history(
        read_table(spark, data_dir, "staged_postings"),
        new_scratch_path(spark, "posting-versions"),
    )
