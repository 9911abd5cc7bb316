"""Daily pipeline from saved pages to dashboard metrics: parse, land, load, label, publish.

Every append uses the run timestamp as its idempotency token, so an interrupted pipeline can safely be
restarted: completed runs are skipped, and the interrupted run repeats only its uncommitted work.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit

from jobsift.functions.dates import moment
from jobsift.operators.gate import (
    filter_valid_keys,
    filter_missing_keys,
    exclude_staged,
)
from jobsift.operators.html import Selector
from jobsift.operators.parallel import repartition_if_small, run_concurrently
from jobsift.plans.dashboard.snapshot import publish_snapshot
from jobsift.plans.ingest.parsing import (
    ParseResult,
    land_records,
    parse_pages,
    read_selectors,
)
from jobsift.plans.labelling.job import LabelReport, label_postings
from jobsift.plans.labelling.labellers import Labeller, ReplayLabeller
from jobsift.plans.labelling.prompts import get_unlabelled_rows
from jobsift.sources.dataset import read_tables
from jobsift.sources.landing import read_conformed
from jobsift.sources.warehouse import Warehouse
from jobsift.sources.workspace import materialise


def _make_run_token(run_at: datetime) -> str:
    return f"run-{run_at:%Y%m%dT%H%M%S.%f}"


def run_pipeline(
    warehouse: Warehouse,
    pages: DataFrame,
    selectors: Sequence[Selector],
    labeller: Labeller,
) -> DataFrame:
    """Process each pending scrape run in `pages` through all stages, oldest first, and return the run log.

    Parsing is independent of earlier runs, so all pending runs are parsed in one pass. Staging is scanned once
    for unlabelled postings; each run then adds its own rows to those candidates.
    """
    run_log = warehouse.run_log.open()
    runs = sorted(run_at for (run_at,) in pages.select("run_at").distinct().collect())
    if pending_runs := [
        run_at for run_at in runs if not run_log.has_appended(_make_run_token(run_at))
    ]:
        pages = pages.filter(col("run_at").isin(*map(moment, pending_runs))).select(
            "run_at", "source_file", "html"
        )
        staged = warehouse.staging.open().read()
        labels = warehouse.labels.open().read()
        parsed, candidates = run_concurrently(
            warehouse.spark,
            lambda: materialise(
                parse_pages(pages, selectors), "parsed-pages", partition_by="run_at"
            ),
            lambda: materialise(
                get_unlabelled_rows(staged, labels), "label-candidates"
            ),
        )
        for run_at in pending_runs:
            parse_result = land_records(
                parsed.filter(col("run_at") == moment(run_at)), warehouse.landing_folder
            )
            appended = _load(warehouse, parse_result, run_at)
            candidates = candidates.union(appended.select(candidates.columns))
            label_report = label_postings(
                warehouse, labeller, _make_run_token(run_at), among=candidates
            )
            run_log.append(
                _publish_run(warehouse, run_at, parse_result, appended, label_report),
                _make_run_token(run_at),
            )
    return run_log.read()


def _load(
    warehouse: Warehouse, parse_result: ParseResult, run_at: datetime
) -> DataFrame:
    token = _make_run_token(run_at)
    staging = warehouse.staging
    landed = read_conformed(warehouse.spark, parse_result.landed_files.values())
    records = landed.withColumnRenamed("file_path", "landing_path").withColumn(
        "ingestion_date", lit(run_at.date())
    )
    appended, *_ = run_concurrently(
        warehouse.spark,
        lambda: staging.append(
            exclude_staged(filter_valid_keys(records), staging.read([run_at.date()])),
            token,
        ),
        lambda: warehouse.rejected_records.open().append(
            filter_missing_keys(records), token
        ),
        lambda: warehouse.skipped_pages.open().append(parse_result.skipped, token),
    )
    return appended


def _publish_run(
    warehouse: Warehouse,
    run_at: datetime,
    parse_result: ParseResult,
    appended: DataFrame,
    label_report: LabelReport,
) -> DataFrame:
    """Refresh the snapshot and return the run log entry for this run."""
    published = publish_snapshot(
        warehouse.staging.read(), warehouse.labels.read(), warehouse.snapshot
    )
    return published.rows.agg(
        moment(run_at).alias("run_at"),
        lit(parse_result.page_count).alias("pages"),
        lit(parse_result.record_count).alias("records"),
        lit(appended.count()).alias("appended"),
        lit(label_report.loaded).alias("labelled"),
        count("*").alias("total_jobs"),
        count_distinct("company_name").alias("unique_companies"),
    )


def daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline on the dataset's saved pages, using its existing tables and recorded model responses."""
    pages, selectors, replies = read_tables(
        spark, data_dir, "job_pages", "page_selectors", "label_replies"
    )
    warehouse = Warehouse.on_top_of(
        spark, data_dir, "staged_postings", "posting_labels"
    )
    return run_pipeline(
        warehouse,
        repartition_if_small(pages, "page_id"),
        read_selectors(selectors),
        ReplayLabeller(replies),
    )
