"""Tests for the landing zone, load job, warehouse tables and daily pipeline."""

from collections import Counter
from datetime import datetime

import pytest

from jobsift.operators.html import Selector
from jobsift.plans.ingest.daily import daily_run, run_pipeline
from jobsift.plans.ingest.landing import (
    DATED_STORE,
    read_clean_records,
    overwrite_date_partitions,
)
from jobsift.plans.ingest.loading import (
    UndatedFileError,
    backfill,
    load_folder,
    load_latest_file,
)
from jobsift.plans.ingest.tables import create_tables, register_tables
from jobsift.plans.labelling.labellers import ReplayLabeller
from jobsift.schemas import (
    BIGINT,
    RECORD_COLUMNS,
    RECORD_SCHEMA,
    STAGING_COLUMNS,
    TEXT,
    struct,
)
from jobsift.sources.dataset import read_tables
from jobsift.sources.landing import LandingFolder
from jobsift.sources.table import MissingTableError
from jobsift.sources.warehouse import Warehouse
from tests import plain
from tests.awkward import SELECTORS, page
from tests.support import (
    assert_rows,
    day,
    make_dataframe,
    posting,
    stopped_at,
    table_rows,
    write_dataset,
    write_file,
)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path)


def write_landing_records(warehouse, file_name, *job_ids):
    rows = [{"job_id": job_id, "source_file": file_name} for job_id in job_ids]
    write_file(f"{warehouse.landing_folder}/{file_name}", RECORD_SCHEMA, rows)


def load(warehouse, **options):
    paths = (
        warehouse.landing_folder,
        warehouse.staging.path,
        warehouse.rejected_records.path,
    )
    return load_folder(warehouse.spark, *paths, **options)


def counts(report):
    return report.without_id, report.already_staged, report.written, report.table_rows


def test_latest_file_is_conformed_and_loaded_idempotently(warehouse):
    write_landing_records(warehouse, "postings_2025-03-01.parquet", "1")
    assert counts(load(warehouse, create=True)) == (0, 0, 1, 1)
    drifted_schema = struct(experiments=TEXT, job_title=TEXT, job_id=BIGINT)
    rows = [{"job_id": job_id} for job_id in (1, 2, 2, None)]
    write_file(
        f"{warehouse.landing_folder}/postings_2025-03-02.parquet", drifted_schema, rows
    )
    write_landing_records(warehouse, "summary_2025-03-09.parquet", "9")

    report = load(warehouse)
    assert counts(report) == (1, 0, 3, 4)
    assert tuple(report.rows.columns) == STAGING_COLUMNS
    assert_rows(
        report.rows.select("job_id", "job_title"),
        [("1", None), ("2", None), ("2", None)],
    )
    assert counts(load(warehouse)) == (1, 3, 0, 4)
    assert_rows(warehouse.rejected_records.read().select("reason"), [("no_job_id",)])
    assert counts(load(warehouse, overwrite=True)) == (1, 0, 3, 3)


def test_load_with_missing_file_table_or_date(warehouse):
    assert load(warehouse) is None
    write_landing_records(warehouse, "postings_2025-03-01.parquet", "1")
    with pytest.raises(MissingTableError):
        load(warehouse)
    write_landing_records(warehouse, "sub/postings_2025-02-30.parquet", "2")
    with pytest.raises(UndatedFileError):
        load(warehouse, create=True)
    assert not warehouse.staging.exists()


def test_undated_latest_file_in_dataset_is_logged(spark, tmp_path, caplog):
    names = ("postings_2025-03-01.parquet", "postings_latest.parquet")
    data_dir = write_dataset(
        tmp_path,
        landed_records=[{"landing_path": name, "job_id": "1"} for name in names],
    )
    assert load_latest_file(spark, data_dir).collect() == []
    assert "postings_latest.parquet" in caplog.text


def test_interrupted_backfill_resumes_without_data_loss_or_duplicates(spark, warehouse):
    second = "postings_2025-03-01.parquet"
    third = "postings_2025-03-02.parquet"
    first = f"old/{second}"
    write_landing_records(warehouse, first, "1", "1")
    write_landing_records(warehouse, second, "1", "2", None, None)
    write_landing_records(warehouse, third, "1")
    write_landing_records(warehouse, "postings_trial.parquet", "3")
    args = (
        LandingFolder(spark, warehouse.landing_folder),
        warehouse.staging.open(),
        warehouse.rejected_records,
    )

    with stopped_at("ingestion_date=", occurrence=2):
        backfill(*args)
    assert backfill(*args).count() == 0

    staged = warehouse.staging.read().select("job_id", "source_file")
    assert_rows(staged, [("1", first), ("1", first), ("2", second), ("1", third)])
    assert_rows(
        warehouse.rejected_records.read().select("reason"),
        [("no_job_id",), ("no_job_id",), ("no_date",)],
    )


def test_mixed_schema_files_are_read_by_column_name(spark, tmp_path, caplog):
    write_file(
        tmp_path / "a",
        struct(job_title=TEXT, job_id=BIGINT, extra=TEXT),
        [{"job_id": 7, "job_title": " x\t"}],
    )
    write_file(tmp_path / "b", RECORD_SCHEMA, [{"job_id": "07", "job_title": " "}])
    records = read_clean_records(
        spark, [tmp_path / name for name in ("a", "b", "missing")]
    )
    assert records.columns == ["file_path", *RECORD_COLUMNS]
    assert_rows(
        records.select("job_id", "job_title", "location"),
        [("7", "x", None), ("07", None, None)],
    )
    assert "has no column location" in caplog.text
    assert read_clean_records(spark, [tmp_path / "missing"]).dtypes == records.dtypes


def test_upload_overwrites_only_matching_date_partitions(spark, tmp_path):
    def upload(*rows):
        records = make_dataframe(
            spark,
            DATED_STORE.schema,
            [
                {"job_id": job_id, "scrape_date": day(day_num)}
                for job_id, day_num in rows
            ],
        )
        return overwrite_date_partitions(records, str(tmp_path / "store")).select(
            "job_id"
        )

    upload(("a", 1), ("b", 2))
    assert_rows(upload(("c", 2)), [("a",), ("c",)])
    assert_rows(upload(), [("a",), ("c",)])


def test_historical_load_preserves_rows_and_is_idempotent(
    spark, warehouse, awkward_dir
):
    staged, labels = read_tables(
        spark, awkward_dir, "staged_postings", "posting_labels"
    )
    null_key_df = make_dataframe(
        spark, "staged_postings", [posting(None), {"job_id": "undated"}]
    )
    with stopped_at("ingestion_date=", occurrence=3):
        create_tables(warehouse, staged.union(null_key_df), labels)
    for _ in range(2):
        create_tables(warehouse, staged.union(null_key_df), labels)
        register_tables(warehouse, "moved")
    assert_rows(spark.table("moved.staging"), staged.collect())
    assert_rows(spark.table("moved.labels"), labels.collect())
    assert warehouse.rejected_records.read().count() == 2
    columns = spark.catalog.listColumns("moved.staging")
    assert all(column.description for column in columns)
    assert [column.name for column in columns if column.isPartition] == [
        "ingestion_date"
    ]

    warehouse.staging.replace(staged.limit(1))
    register_tables(warehouse, "moved")
    assert spark.table("moved.staging").count() == 1
    assert spark.read.parquet(*warehouse.staging.superseded()).count() == staged.count()


def test_daily_pipeline_matches_python_reference(spark, data_dir):
    staged, pages, replies = (
        table_rows(data_dir, name)
        for name in ("staged_postings", "job_pages", "label_replies")
    )
    label_counts = Counter(
        row["job_id"] for row in table_rows(data_dir, "posting_labels")
    )
    selectors = [Selector(**row) for row in table_rows(data_dir, "page_selectors")]
    expected = []
    for run_at in sorted({row["run_at"] for row in pages}):
        run_pages = [row for row in pages if row["run_at"] == run_at]
        records = [
            plain.parse_page_record(row, selectors)
            for row in run_pages
            if plain.is_page(row)
        ]
        excluded_ids = {
            None,
            *(
                row["job_id"]
                for row in staged
                if row["ingestion_date"] == run_at.date()
            ),
        }
        inserted = [
            {**record, "ingestion_date": run_at.date()}
            for record in records
            if record["job_id"] not in excluded_ids
        ]
        staged += inserted
        labelled_ids = [
            job_id
            for job_id, (_, label) in plain.label_outcomes(
                staged, label_counts, replies
            ).items()
            if label
        ]
        label_counts.update(labelled_ids)
        latest_date = max(row["ingestion_date"] for row in staged)
        joined = [
            row
            for row in staged
            if row["ingestion_date"] == latest_date
            for _ in range(label_counts[row["job_id"]])
        ]
        companies = {row["company_name"] for row in joined} - {None}
        expected.append(
            (
                run_at,
                len(run_pages),
                len(records),
                len(inserted),
                len(labelled_ids),
                len(joined),
                len(companies),
            )
        )
    assert_rows(daily_run(spark, data_dir), expected)


def test_pipeline_recovers_from_interruption_at_every_stage(spark, warehouse):
    run_at = datetime(2025, 3, 1, 6)
    texts = [
        page("10000001"),
        page("10000001"),
        page("10000002"),
        page(None),
        "sign in",
    ]
    pages = [
        {"run_at": run_at, "source_file": f"{i}.html", "html": html}
        for i, html in enumerate(texts)
    ]
    replies = make_dataframe(
        spark,
        "label_replies",
        [{"reply_id": 1, "job_id": "10000001", "raw_json": "{}"}],
    )
    args = (
        warehouse,
        make_dataframe(spark, "job_pages", pages),
        SELECTORS,
        ReplayLabeller(replies),
    )

    for stage in (
        "staging/_appended",
        f"{warehouse.labels.path}/_pending",
        "snapshot/v",
        "run_log/_pending",
    ):
        with stopped_at(stage):
            run_pipeline(*args)
    run_pipeline(*args)

    assert_rows(run_pipeline(*args), [(run_at, 5, 4, 3, 1, 2, 1)])
    tables = (warehouse.staging, warehouse.labels, warehouse.snapshot)
    quarantine_tables = (
        warehouse.skipped_pages,
        warehouse.rejected_records,
        warehouse.failed_labels,
    )
    assert [table.read().count() for table in (*tables, *quarantine_tables)] == [
        3,
        1,
        2,
        1,
        1,
        1,
    ]
