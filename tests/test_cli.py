"""End-to-end CLI tests, from a directory of HTML pages to the dashboard tables."""

import json

import pyarrow.parquet as pq
import pytest

from jobsift.cli import get_dataset_jobs, main
from jobsift.sources.warehouse import Warehouse
from tests.awkward import SELECTORS, page
from tests.support import assert_rows


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands '@' to a temp directory holding one page, its selectors and a vocabulary."""
    (tmp_path / "pages").mkdir()
    (tmp_path / "pages" / "one.html").write_text(
        page("10000001", description="Ruby for 3+ years")
    )
    (tmp_path / "selectors.json").write_text(
        json.dumps([selector._asdict() for selector in SELECTORS])
    )
    (tmp_path / "words.json").write_text(
        '[{"field": "general_purpose", "alias": "ruby", "canonical": "Ruby"}]'
    )
    return lambda command: main(
        [arg.replace("@", f"{tmp_path}/") for arg in command.split()]
    )


def test_pipeline_builds_dashboard_tables_from_pages(spark, tmp_path, run):
    assert (
        run(
            "parse @pages @landing --selectors @selectors.json --run-at 2025-03-01T06:00"
        )
        == 0
    )
    assert run("load @landing @warehouse") == 1
    assert run("setup @warehouse") == 0
    assert run("load @landing @warehouse") == 0
    assert run("label @warehouse --dictionary @words.json") == 0
    assert run("dashboard @warehouse --vocabulary @words.json") == 0

    cards = pq.read_table(tmp_path / "warehouse/dashboard/cards/v00000001").sort_by(
        "card_order"
    )
    assert cards["shown_value"].to_pylist() == [
        "1",
        "1",
        "3.0 Years",
        "N/A",
        "N/A",
        "0.0%",
    ]
    charts = pq.read_table(
        tmp_path / "warehouse/dashboard/charts/v00000001"
    ).to_pylist()
    assert {chart["title"]: chart["items"] for chart in charts} == {
        "Top 15 Company Name": ["Firm"],
        "Top 10 General Purpose": ["Ruby"],
    }
    assert Warehouse(spark, tmp_path / "warehouse").snapshot.read().count() == 1


def test_watch_loads_overwritten_landing_file_and_backfill_adds_no_duplicates(
    spark, tmp_path, run
):
    assert (
        run(
            "daily @pages @warehouse --selectors @selectors.json --dictionary @words.json --run-at 2025-03-01"
        )
        == 0
    )
    (tmp_path / "pages" / "two.html").write_text(page("10000002"))
    assert (
        run(
            "parse @pages @warehouse/landing --selectors @selectors.json --run-at 2025-03-01T18:00"
        )
        == 0
    )
    staging = Warehouse(spark, tmp_path / "warehouse").staging
    for command in ("watch", "backfill"):
        assert run(f"{command} @warehouse/landing @warehouse") == 0
        assert_rows(staging.read().select("job_id"), [("10000001",), ("10000002",)])


def test_run_command_executes_job_by_name(spark, awkward_dir, tmp_path):
    assert {"dashboard_kpis", "stream_file_load"} <= get_dataset_jobs().keys()
    assert (
        main(["run", "dashboard_kpis", awkward_dir, "--output", str(tmp_path / "out")])
        == 0
    )
    assert pq.read_table(tmp_path / "out").num_rows == 1
