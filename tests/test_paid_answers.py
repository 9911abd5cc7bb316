"""Test that interrupted labelling repeats at most one batch of paid model calls, using a stub model."""

import uuid
from collections import Counter
from datetime import datetime

import pytest

from jobsift.plans.ingest.daily import run_pipeline
from jobsift.plans.labelling.job import label_postings
from jobsift.plans.labelling.remote import CallPolicy, RemoteLabeller
from jobsift.sources.warehouse import Warehouse
from jobsift.streaming.ingest import start_labelling
from tests.awkward import SELECTORS, page
from tests.support import assert_rows, make_dataframe, posting, stopped_at

IDS = [f"1000000{i}" for i in range(5)]


def stage(warehouse):
    rows = [posting(job_id, job_description=job_id) for job_id in IDS]
    warehouse.staging.open().append(
        make_dataframe(warehouse.spark, "staged_postings", rows), "once"
    )


def batch_job(warehouse, labeller):
    stage(warehouse)
    label_postings(warehouse, labeller)


def stream(warehouse, labeller):
    stage(warehouse)
    start_labelling(warehouse, warehouse.staging.stream(), labeller).awaitTermination()


def daily_chain(warehouse, labeller):
    html_by_file = {
        f"{job_id}.html": page(job_id, description=job_id) for job_id in IDS
    }
    pages = [
        {"run_at": datetime(2025, 3, 1), "source_file": name, "html": html}
        for name, html in html_by_file.items()
    ]
    assert (
        run_pipeline(
            warehouse,
            make_dataframe(warehouse.spark, "job_pages", pages),
            SELECTORS,
            labeller,
        )
        .first()
        .labelled
        == 5
    )


@pytest.mark.parametrize("run", [batch_job, stream, daily_chain])
def test_restart_retries_only_in_flight_batch(spark, tmp_path, run):
    calls_dir = tmp_path / "calls"
    calls_dir.mkdir()

    def stub_model(prompt, schema):
        (calls_dir / uuid.uuid4().hex).write_text(prompt.splitlines()[-1])
        return "{}"

    warehouse = Warehouse(spark, tmp_path / "warehouse")
    labeller = RemoteLabeller(
        stub_model, CallPolicy(pause_seconds=0), lanes=2, wave_size=2
    )
    with stopped_at("label_attempts/_pending", occurrence=2):
        run(warehouse, labeller)
    run(warehouse, labeller)

    assert Counter(call_file.read_text() for call_file in calls_dir.iterdir()) == dict(
        zip(IDS, [1, 1, 2, 2, 1])
    )
    assert_rows(warehouse.labels.read().select("job_id"), [(job_id,) for job_id in IDS])
