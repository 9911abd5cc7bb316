"""Idempotent load job: append landing files to the staging table, excluding missing and already staged keys."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, struct, zeroifnull

from jobsift.functions.names import LANDING_PREFIX
from jobsift.operators.gate import (
    get_first_source_per_key,
    filter_valid_keys,
    filter_missing_keys,
    exclude_staged,
    exclude_quarantined,
    filter_by_source,
)
from jobsift.operators.parallel import lookup, run_concurrently
from jobsift.schemas import STAGING_SCHEMA
from jobsift.sources.dataset import read_table
from jobsift.sources.landing import LandedTable, LandingFolder, LandingZone
from jobsift.sources.table import Table, empty_dataframe
from jobsift.sources.warehouse import REJECTED_RECORDS, STAGING, Warehouse

log = logging.getLogger(__name__)


class UndatedFileError(ValueError):
    """Raised when the newest landing file has no valid date in its name."""


@dataclass(frozen=True)
class LoadReport:
    """Record counts by outcome for one loaded file, plus the appended rows."""

    landing_path: str
    ingestion_date: date
    without_id: int
    already_staged: int
    written: int
    table_rows: int
    rows: DataFrame


def quarantine_invalid_records(records: DataFrame, quarantine: Table) -> None:
    """Quarantine records with a missing key, unless an earlier load or delivery of the same file already did."""
    rejected = filter_missing_keys(records)
    if "delivery" in records.columns:
        rejected = rejected.withColumn(
            "record", struct(*quarantine.layout.schema.names)
        )
        first_deliveries = rejected.groupBy("record").agg(
            F.min("delivery").alias("delivery")
        )
        rejected = lookup(
            rejected, first_deliveries, ["record", "delivery"], "left_semi"
        )
    quarantine.open().append(exclude_quarantined(quarantine, rejected, "landing_path"))


def load_newest(
    zone: LandingZone,
    staging: Table,
    quarantine: Table,
    create: bool = False,
    overwrite: bool = False,
) -> LoadReport | None:
    """Append the newest file's records whose (job_id, ingestion_date) is not staged. Return None if there is no file.

    The table must exist unless `create` is set. With `overwrite`, the file's records replace the entire table.
    """
    latest_file = zone.newest()
    if latest_file is None:
        log.info("There is no landing file to load")
        return None
    if latest_file.day is None:
        raise UndatedFileError(
            f"The newest landing file has no real date in its name: {latest_file.path}"
        )

    staging.open(create)
    records = zone.records(latest_file.path).withColumn(
        "ingestion_date", lit(latest_file.day)
    )

    def count_and_quarantine() -> tuple[int, int]:
        record_count, valid_count = records.agg(count("*"), count("job_id")).first()
        if valid_count < record_count:
            quarantine_invalid_records(records, quarantine)
        return record_count - valid_count, valid_count

    def write_to_staging() -> DataFrame:
        if overwrite:
            return staging.replace(filter_valid_keys(records))
        return staging.append(
            exclude_staged(filter_valid_keys(records), staging.read([latest_file.day]))
        )

    (null_id_count, valid_count), written = run_concurrently(
        staging.spark, count_and_quarantine, write_to_staging
    )
    written_count, table_row_count = run_concurrently(
        staging.spark, written.count, staging.read().count
    )
    report = LoadReport(
        *latest_file,
        null_id_count,
        valid_count - written_count,
        written_count,
        table_row_count,
        written,
    )
    log.info(
        "%s: %d records without id, %d staged already, %d written; the table now has %d rows",
        *(
            latest_file.path,
            null_id_count,
            report.already_staged,
            written_count,
            table_row_count,
        ),
    )
    return report


def load_folder(
    spark: SparkSession,
    landing_folder: str,
    table_path: str,
    quarantine_path: str,
    prefix: str = LANDING_PREFIX,
    create: bool = False,
    overwrite: bool = False,
) -> LoadReport | None:
    """Run `load_newest` from a landing folder into the staging table at `table_path`."""
    staging = Table(spark, table_path, STAGING)
    quarantine = Table(spark, quarantine_path, REJECTED_RECORDS)
    return load_newest(
        LandingFolder(spark, landing_folder, prefix),
        staging,
        quarantine,
        create,
        overwrite,
    )


def load_latest_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the dataset's newest landing file on top of its staged postings and return the appended rows."""
    zone = LandedTable(read_table(spark, data_dir, "landed_records"))
    warehouse = Warehouse.on_top_of(spark, data_dir, "staged_postings")
    try:
        report = load_newest(zone, warehouse.staging, warehouse.rejected_records)
    except UndatedFileError as error:
        log.error("Nothing was loaded. %s", error)
        report = None
    return report.rows if report else empty_dataframe(spark, STAGING_SCHEMA)


def backfill(
    zone: LandingZone, staging: Table, quarantine: Table, create: bool = False
) -> DataFrame:
    """Load all dated files in a single append, as if loaded sequentially in path order; return the appended rows."""
    staged = staging.open(create).read(zone.dates())
    records = zone.records()
    quarantine_invalid_records(records, quarantine)
    return staging.append(
        filter_by_source(records, get_first_source_per_key(records, staged))
    )


def compute_growth_by_date(staged: DataFrame, appended: DataFrame) -> DataFrame:
    """Return row counts per ingestion date before and after an append. `staged` must already include `appended`."""
    counts_after = staged.groupBy("ingestion_date").agg(
        count("*").alias("rows_after"), count_distinct("job_id").alias("ids_after")
    )
    rows_added = zeroifnull("count")
    return counts_after.join(
        appended.groupBy("ingestion_date").count(), "ingestion_date", "left"
    ).select(
        "ingestion_date",
        (col("rows_after") - rows_added).alias("rows_before"),
        rows_added.alias("rows_added"),
        "rows_after",
        "ids_after",
    )


def backfill_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all of the dataset's landing files and report staging growth per ingestion date."""
    zone = LandedTable(read_table(spark, data_dir, "landed_records"))
    warehouse = Warehouse.on_top_of(spark, data_dir, "staged_postings")
    appended = backfill(zone, warehouse.staging, warehouse.rejected_records)
    return compute_growth_by_date(warehouse.staging.read(), appended)
