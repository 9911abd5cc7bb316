"""Test streaming jobs with out-of-order micro-batches, mid-batch failures and batch replays."""

import json
import os
import random
from datetime import UTC, datetime
from functools import partial

import pytest

from jobsift.operators.skills import leaf
from jobsift.plans.labelling.labellers import ReplayLabeller
from jobsift.schemas import BIGINT, RECORD_SCHEMA, struct
from jobsift.sources.dataset import read_table, stream_table
from jobsift.sources.warehouse import Warehouse
from jobsift.streaming import sql
from jobsift.streaming.dashboard import DailySkillDemand, TopCompanies
from jobsift.streaming.ingest import (
    FileLoader,
    PageParser,
    start_labelling,
    stream_label_new_postings,
    stream_parse_pages,
    watch_landing_folder,
    watch_page_folder,
)
from jobsift.streaming.runner import merge_batch
from jobsift.streaming.scraping import FirstSightings, ScrapeProgress
from tests import plain
from tests.awkward import SELECTORS, page
from tests.support import (
    assert_matches_sql,
    assert_rows,
    day,
    make_dataframe,
    label,
    posting,
    stopped_at,
    table_rows,
    write_file,
)


def replay_last_batch(folder):
    """Delete the latest checkpoint commit to simulate a failure after a batch is written but before it is committed."""
    commits_dir = f"{folder}/checkpoint/commits"
    last_batch_id = max(int(name) for name in os.listdir(commits_dir) if name.isdigit())
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        os.remove(f"{commits_dir}/{name}")


@pytest.fixture
def run_roughly(spark, awkward_dir, tmp_path):
    """Stream a table in three shuffled micro-batches, interrupting the second and replaying the third."""

    def run(table, start_query, folder, stop_at, occurrence=1):
        rows = table_rows(awkward_dir, table)
        random.Random(3).shuffle(rows)
        for part in range(3):
            write_file(
                tmp_path / "arriving" / f"{table}.parquet" / f"{part}.parquet",
                table,
                rows[part::3],
            )
        stream = stream_table(
            spark, str(tmp_path / "arriving"), table, files_per_batch=1
        )
        with stopped_at(stop_at, occurrence):
            start_query(stream).awaitTermination()
        start_query(stream).awaitTermination()
        replay_last_batch(folder)
        replay_query = start_query(stream)
        replay_query.awaitTermination()
        assert replay_query.recentProgress[0].batchId == 2

    return run


def test_first_sightings_recovers_from_failure(
    spark, awkward_dir, tmp_path, run_roughly
):
    job = FirstSightings(spark, tmp_path / "out")
    run_roughly("card_sightings", job.start, job.folder, "v00000002/_READY")
    assert_matches_sql(job.read(), awkward_dir, sql.FIRST_SIGHTINGS_SQL)
    emitted_keys = job.passed_on.read().select("search_id", "job_id").collect()
    assert len(emitted_keys) == len(set(emitted_keys))


def test_scrape_progress_recovers_from_failure(
    spark, awkward_dir, tmp_path, run_roughly
):
    job = ScrapeProgress(spark, tmp_path / "out")
    run_roughly("card_sightings", job.start, job.folder, "v00000002/_READY")
    assert_matches_sql(job.read(), awkward_dir, sql.HOURLY_PROGRESS_SQL)


def test_merge_batch_rejects_mismatched_checkpoint(spark, tmp_path):
    with pytest.raises(RuntimeError, match="holds 0 batches"):
        merge_batch(ScrapeProgress(spark, tmp_path).counts, 5, lambda counts: counts)


def test_daily_skill_demand_recovers_from_failure(
    spark, awkward_dir, tmp_path, run_roughly
):
    job = DailySkillDemand(spark, tmp_path / "out")
    labels = read_table(spark, awkward_dir, "posting_labels")
    run_roughly(
        "staged_postings",
        lambda stream: job.start(stream, labels),
        job.folder,
        "v00000002/_READY",
    )
    assert_matches_sql(job.counts.read(), awkward_dir, sql.DAILY_DEMAND_SQL)


def test_batch_rewrites_only_affected_date_partitions(spark, tmp_path):
    job = DailySkillDemand(spark, tmp_path / "out")
    labels = make_dataframe(
        spark, "posting_labels", [label(job_id, query=["q"]) for job_id in "ab"]
    )

    def run_and_list_day1_files(batch_number, *rows):
        write_file(
            tmp_path / "staged_postings.parquet" / f"{batch_number}.parquet",
            "staged_postings",
            rows,
        )
        job.start(
            stream_table(spark, str(tmp_path), "staged_postings"), labels
        ).awaitTermination()
        return job.counts.read([day(1)]).inputFiles()

    assert run_and_list_day1_files(
        1, posting("a", 1), posting("a", 2)
    ) == run_and_list_day1_files(2, posting("b", 2))
    assert_rows(job.counts.read(), [(day(1), "q", 1), (day(2), "q", 2)])


def test_top_companies_recovers_from_failure(spark, awkward_dir, tmp_path, run_roughly):
    job = TopCompanies(spark, tmp_path / "out")
    labels = read_table(spark, awkward_dir, "posting_labels")
    run_roughly(
        "staged_postings",
        lambda stream: job.start(stream, labels),
        job.folder,
        "chart/v00000002",
    )
    assert_matches_sql(job.chart.read(), awkward_dir, sql.COMPANY_CHART_SQL)


def test_chart_advances_to_latest_date_even_without_labels(spark, tmp_path):
    job = TopCompanies(spark, tmp_path / "out")
    labels = make_dataframe(spark, "posting_labels", [{"job_id": "known"}])

    def run_batch(batch_number, row):
        write_file(
            tmp_path / "staged_postings.parquet" / f"{batch_number}.parquet",
            "staged_postings",
            [row],
        )
        job.start(
            stream_table(spark, str(tmp_path), "staged_postings"), labels
        ).awaitTermination()
        return job.chart.read()

    assert_rows(
        run_batch(1, posting("known", 1, company_name="A")), [(1, day(1), "A", 1, 1)]
    )
    assert_rows(run_batch(2, posting("unknown", 2, company_name="B")), [])
    assert_rows(run_batch(3, posting("known", 1, company_name="Late")), [])


def page_outcomes(data_dir):
    selectors = [tuple(row.values()) for row in table_rows(data_dir, "page_selectors")]
    for row in table_rows(data_dir, "job_pages"):
        record = plain.parse_page_record(row, selectors) if plain.is_page(row) else {}
        skip_reason = (
            "not_html"
            if row["source_file"].endswith((".html", ".htm"))
            else "other_file"
        )
        status = ("parsed" if record["job_id"] else "no_id") if record else skip_reason
        text = record.get("job_description")
        field_values = map(
            record.get, ("job_id", "job_title", "company_name", "location")
        )
        yield row["page_id"], row["run_at"].date(), status, *field_values, (
            None if text is None else len(text)
        )


def test_page_parser_recovers_from_failure(spark, awkward_dir, tmp_path, run_roughly):
    job = PageParser(spark, tmp_path / "out")
    run_roughly(
        "job_pages",
        lambda stream: job.start(stream, SELECTORS),
        job.folder,
        "skipped/_pending",
        2,
    )
    assert_rows(job.outcomes(), page_outcomes(awkward_dir))


def test_page_parser_matches_reference(spark, data_dir):
    assert_rows(stream_parse_pages(spark, data_dir), page_outcomes(data_dir))


def test_parses_pages_from_watched_folder(spark, tmp_path):
    page_path = tmp_path / "pages" / "é 1.html"
    mtime = datetime(2025, 3, 1, 23, 30, tzinfo=UTC).timestamp()
    page_path.parent.mkdir()
    page_path.write_text(page("10000001"))
    os.utime(page_path, (mtime, mtime))
    page_path.with_name("no bytes%.html").touch()
    job = PageParser(spark, tmp_path / "out")
    job.start(watch_page_folder(spark, page_path.parent), SELECTORS).awaitTermination()
    assert_rows(
        job.records.read().select("job_id", "source_file", "scrape_date"),
        [("10000001", "é 1.html", day(1))],
    )
    assert_rows(
        job.skipped.read().select("source_file", "reason"),
        [("no bytes%.html", "empty")],
    )


def label_outcomes(data_dir):
    replies = plain.latest_replies(table_rows(data_dir, "label_replies"))
    job_ids = {
        row["job_id"]
        for row in table_rows(data_dir, "staged_postings")
        if plain.trim(row["job_description"])
    }
    for job_id in job_ids - {
        row["job_id"] for row in table_rows(data_dir, "posting_labels")
    }:
        status = plain.answer_status(replies.get(job_id))
        reply = json.loads(replies[job_id]) if status == "loaded" else None
        yield job_id, status, plain.get_leaf_value(
            reply, "role_title"
        ), plain.get_leaf_value(reply, "role_seniority")


def test_labelling_attempts_each_posting_once(
    spark, awkward_dir, tmp_path, run_roughly
):
    existing_labels = read_table(spark, awkward_dir, "posting_labels")
    warehouse = Warehouse(spark, tmp_path / "out", posting_labels=existing_labels)
    labeller = ReplayLabeller(read_table(spark, awkward_dir, "label_replies"))
    start_query = partial(start_labelling, warehouse, labeller=labeller)
    run_roughly(
        "staged_postings",
        start_query,
        f"{warehouse.root}/streams/labelling",
        "out/labels/_pending",
        2,
    )

    expected = list(label_outcomes(awkward_dir))
    assert_rows(
        warehouse.label_attempts.read().select("job_id", "status"),
        [row[:2] for row in expected],
    )
    failures = warehouse.failed_labels.read().select("job_id", "reason")
    assert_rows(failures, [row[:2] for row in expected if row[1] != "loaded"])
    new_labels = (
        warehouse.labels.read()
        .exceptAll(existing_labels)
        .select("job_id", leaf("role_title"))
    )
    assert_rows(
        new_labels, [(row[0], row[2]) for row in expected if row[1] == "loaded"]
    )


def test_labelling_matches_reference(spark, data_dir):
    assert_rows(stream_label_new_postings(spark, data_dir), label_outcomes(data_dir))


def test_file_loader_loads_each_key_once(spark, tmp_path):
    warehouse = Warehouse(
        spark, tmp_path, make_dataframe(spark, "staged_postings", [posting("old", 1)])
    )
    warehouse.staging.open()
    loader = FileLoader(warehouse)

    def write_landing_file(name, *job_ids):
        write_file(
            f"{warehouse.landing_folder}/{name}",
            RECORD_SCHEMA,
            [{"job_id": job_id} for job_id in job_ids],
        )

    def run_loader():
        loader.start(
            watch_landing_folder(spark, warehouse.landing_folder)
        ).awaitTermination()

    write_landing_file("postings_2025-03-01.parquet", "old", "a", "a", None)
    write_landing_file("postings_2025-03-02.parquet/part-0.parquet", "a")
    write_landing_file("postings_2025-03-02.parquet/part-1.parquet", "a")
    write_landing_file("postings_trial.parquet", "b")
    with stopped_at("ingestion_date=", 2):
        run_loader()
    run_loader()
    write_landing_file("again/postings_2025-03-01.parquet", "old", "a", "a", "c")
    with stopped_at("staging/_pending"):
        run_loader()
    run_loader()

    keys = loader.added_keys().selectExpr(
        "job_id", "substring_index(landing_path, 'landing/', -1)", "row_count"
    )
    assert_rows(
        keys,
        [
            ("a", "postings_2025-03-01.parquet", 2),
            ("a", "postings_2025-03-02.parquet", 2),
            ("c", "again/postings_2025-03-01.parquet", 1),
        ],
    )
    assert warehouse.staging.read().count() == 6
    assert_rows(
        warehouse.rejected_records.read().select("reason"),
        [("no_job_id",), ("no_date",)],
    )


def test_file_loader_deduplicates_deliveries_within_batch(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path / "out")
    warehouse.staging.open()
    records = [
        {"landing_path": "postings_2025-03-01.parquet", "job_id": job_id}
        for job_id in ("a", "b", "b", None)
    ]
    for delivery in range(2):
        write_file(
            tmp_path / "landed_records.parquet" / f"{delivery}.parquet",
            "landed_records",
            records,
        )
    loader = FileLoader(warehouse)
    loader.start(
        stream_table(spark, str(tmp_path), "landed_records")
    ).awaitTermination()
    assert_rows(loader.added_keys().select("job_id", "row_count"), [("a", 1), ("b", 2)])
    assert warehouse.rejected_records.read().count() == 1


def test_file_loader_handles_schema_mismatch_and_corrupt_files(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path / "a b")
    warehouse.staging.open()
    write_file(
        f"{warehouse.landing_folder}/postings_2025-03-01.parquet",
        struct(job_id=BIGINT),
        [{"job_id": 7}],
    )
    write_file(
        f"{warehouse.landing_folder}/postings_2025-03-02.parquet",
        RECORD_SCHEMA,
        [{"job_id": "08"}],
    )
    (tmp_path / "a b" / "landing" / "postings_2025-03-03.parquet").write_text(
        "made-up damage, no Parquet"
    )
    FileLoader(warehouse).start(
        watch_landing_folder(spark, warehouse.landing_folder)
    ).awaitTermination()
    assert_rows(warehouse.staging.read().select("job_id"), [("7",), ("08",)])
    assert_rows(warehouse.rejected_records.read().select("reason"), [("not_parquet",)])
