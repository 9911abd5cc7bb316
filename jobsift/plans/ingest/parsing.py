"""Parse job: extract records from saved posting pages and land them as one Parquet file per day."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit, make_valid_utf8, when

from jobsift.functions.dates import moment
from jobsift.functions.names import build_landing_file_name, link_id
from jobsift.operators.html import Selector, extract_fields
from jobsift.operators.parallel import repartition_if_small, run_concurrently
from jobsift.schemas import RECORD_COLUMNS
from jobsift.sources.dataset import read_tables, collect_settings_rows
from jobsift.sources.folders import read_text_files
from jobsift.sources.landing import write_landing_file
from jobsift.sources.workspace import materialise, new_scratch_path

log = logging.getLogger(__name__)


def read_selectors(page_selectors: DataFrame) -> list[Selector]:
    """Collect selectors from a table with the columns field, selector and read_as."""
    return [
        Selector(*row)
        for row in collect_settings_rows(page_selectors.select(*Selector._fields))
    ]


def skip_reason() -> Column:
    """Return a file's skip reason ('other_file', 'unreadable', 'empty' or 'not_html'), or null if none applies."""
    file_name = col("source_file")
    html = col("html")
    return (
        when(~(file_name.endswith(".html") | file_name.endswith(".htm")), "other_file")
        .when(html.isNull(), "unreadable")
        .when(html == "", "empty")
        .when(~(html.contains("<html") | html.rlike("(?i)<html")), "not_html")
    )


def parse_pages(pages: DataFrame, selectors: Sequence[Selector]) -> DataFrame:
    """Replace `html` with the parsed record columns and `reason`, which is null unless the file was skipped.

    Record columns without a selector are null. Fields from additional selectors follow the record columns.
    Pages that fail to parse are skipped as 'unparsable'.
    """
    passthrough_columns = [
        name for name in pages.columns if name not in ("html", "source_file")
    ]
    extra_columns = [
        selector.field for selector in selectors if selector.field not in RECORD_COLUMNS
    ]
    valid_html = when(col("reason").isNull(), make_valid_utf8("html"))
    extracted = extract_fields(
        pages.withColumn("reason", skip_reason()).withColumn("html", valid_html),
        selectors,
    )
    missing_columns = {
        name: lit(None).cast("string")
        for name in RECORD_COLUMNS
        if name not in extracted.columns
    }
    records = extracted.withColumns(missing_columns).withColumn(
        "job_id", link_id("job_link")
    )
    reason = when(col("matched").isNull(), "unparsable").otherwise(col("reason"))
    return records.select(
        *passthrough_columns, *RECORD_COLUMNS, *extra_columns, reason.alias("reason")
    )


@dataclass(frozen=True)
class ParseResult:
    """Parse job output: records, skipped pages, counts and landing file paths by date."""

    records: DataFrame
    skipped: DataFrame
    page_count: int
    record_count: int
    landed_files: dict[date, str]


def land_records(
    parsed: DataFrame, landing_folder: str, keep_without_id: bool = True
) -> ParseResult:
    """Write the records from the latest run of each UTC date to the landing folder.

    `parsed` is materialised `parse_pages` output that includes run_at. A run without records writes and
    overwrites nothing.
    """
    is_record = col("reason").isNull() & (
        col("job_id").isNotNull() | lit(keep_without_id)
    )
    records = parsed.filter(is_record).drop("reason")
    run_counts = (
        parsed.groupBy("run_at", "reason")
        .agg(count("*"), count_if(is_record))
        .collect()
    )

    latest_runs: dict[date, datetime] = {}
    for run_at, reason, file_count, record_count in run_counts:
        if reason:
            log.warning("Run %s: skipped %d files as %s", run_at, file_count, reason)
        if record_count:
            latest_runs[run_at.date()] = max(
                run_at, latest_runs.get(run_at.date(), run_at)
            )
    landed_files = {
        day: f"{landing_folder}/{build_landing_file_name(day)}" for day in latest_runs
    }

    def write_daily_file(day: date) -> None:
        write_landing_file(
            records.filter(col("run_at") == moment(latest_runs[day])), landed_files[day]
        )

    run_concurrently(
        parsed.sparkSession, *(partial(write_daily_file, day) for day in landed_files)
    )
    return ParseResult(
        records=records,
        skipped=parsed.filter(col("reason").isNotNull()).select(
            "run_at", "source_file", "reason"
        ),
        page_count=sum(file_count for _, _, file_count, _ in run_counts),
        record_count=sum(record_count for _, _, _, record_count in run_counts),
        landed_files=landed_files,
    )


def parse_and_land(
    pages: DataFrame,
    selectors: Sequence[Selector],
    landing_folder: str,
    keep_without_id: bool = True,
) -> ParseResult:
    """Parse pages (run_at, source_file, html) from all runs in a single pass and land the records."""
    parsed = materialise(
        parse_pages(pages, selectors), "parsed-pages", partition_by="run_at"
    )
    return land_records(parsed, landing_folder, keep_without_id)


def read_page_folder(
    spark: SparkSession, folder: str, run_at: datetime | None = None
) -> DataFrame:
    """Read the files in one scrape run's folder as pages. `run_at` is in UTC and defaults to the current time."""
    return read_text_files(spark, folder, "html").withColumn(
        "run_at", moment(run_at or datetime.now(UTC))
    )


def parse_folder(
    spark: SparkSession,
    page_folder: str,
    landing_folder: str,
    selectors: Sequence[Selector],
    run_at: datetime | None = None,
    keep_without_id: bool = True,
) -> ParseResult:
    """Parse a folder of UTF-8 page files and write the records to a landing folder."""
    pages = read_page_folder(spark, page_folder, run_at)
    return parse_and_land(pages, selectors, landing_folder, keep_without_id)


def parse_pages_to_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and land the dataset's saved pages, and return every record with its page_id and scrape_date."""
    pages, selectors = read_tables(spark, data_dir, "job_pages", "page_selectors")
    pages = repartition_if_small(
        pages.select("page_id", "run_at", "source_file", "html"), "page_id"
    )
    records = parse_and_land(
        pages, read_selectors(selectors), new_scratch_path(spark, "landing")
    ).records
    return records.select(
        "page_id", col("run_at").cast("date").alias("scrape_date"), *RECORD_COLUMNS
    )
