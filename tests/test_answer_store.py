"""Tests that postings with identical descriptions share a cached answer. The model and its replies are fake."""

import json
import uuid
from collections import Counter
from operator import itemgetter

import pytest

from jobsift.plans.labelling.answer_store import model_answer_store, process_backlog
from jobsift.plans.labelling.job import label_new_postings
from jobsift.plans.labelling.remote import CallPolicy, RemoteLabeller
from jobsift.sources.warehouse import Warehouse
from tests.support import assert_rows, make_dataframe, posting, stopped_at, table_rows

DESCRIPTIONS = {
    "10": "a",
    "9": "a",
    "11": "A",
    "12": "broken",
    "13": "silent",
    "14": "silent",
    "15": " ",
    "16": None,
}


class Backlog:
    """Test harness with a warehouse of unlabelled postings and a fake model that records its calls."""

    def __init__(self, spark, base_dir):
        self.warehouse = Warehouse(spark, base_dir / "warehouse")
        self._calls = calls_dir = base_dir / "calls"
        calls_dir.mkdir()

        def fake_model(prompt, schema):
            text = prompt.splitlines()[-1]
            (calls_dir / uuid.uuid4().hex).write_text(text)
            return {"broken": "{", "silent": " "}.get(
                text, json.dumps({"job_summary": {"role_title": text}})
            )

        self._labeller = RemoteLabeller(
            fake_model, CallPolicy(pause_seconds=0), lanes=2, wave_size=2
        )
        self.stage(DESCRIPTIONS)

    def stage(self, descriptions):
        rows = [
            posting(job_id, job_description=text)
            for job_id, text in descriptions.items()
        ]
        self.warehouse.staging.open().append(
            make_dataframe(self.warehouse.spark, "staged_postings", rows)
        )

    def run(self):
        return process_backlog(self.warehouse, self._labeller)

    def calls(self):
        return Counter(call_file.read_text() for call_file in self._calls.iterdir())

    def titles(self):
        return self.warehouse.labels.read().select("job_id", "job_summary.role_title")


def test_duplicate_descriptions_reuse_answer_of_min_job_id(spark, data_dir):
    statuses = {
        row.job_id: row.status for row in label_new_postings(spark, data_dir).collect()
    }
    staged = sorted(
        table_rows(data_dir, "staged_postings"),
        key=itemgetter("ingestion_date", "source_file"),
    )
    descriptions = {row["job_id"]: row["job_description"] for row in staged}
    replies = sorted(table_rows(data_dir, "label_replies"), key=itemgetter("reply_id"))
    latest_replies = {row["job_id"]: row["raw_json"] for row in replies}
    min_id_by_description, expected = {}, []
    for job_id in sorted(
        job_id for job_id in statuses if statuses[job_id] != "blank_text"
    ):
        requested_id = min_id_by_description.setdefault(descriptions[job_id], job_id)
        answer = (
            None
            if statuses[requested_id] == "no_reply"
            else latest_replies[requested_id]
        )
        expected.append((job_id, requested_id, answer, statuses[requested_id]))
    assert_rows(model_answer_store(spark, data_dir), expected)


def test_rerun_requests_only_unanswered_descriptions(spark, tmp_path):
    backlog = Backlog(spark, tmp_path)
    first_run = backlog.run()
    assert (first_run.calls_made, first_run.calls_saved, first_run.left_open) == (
        4,
        2,
        1,
    )

    backlog.stage({"01": "a"})
    second_run = backlog.run()
    assert (second_run.calls_made, second_run.calls_saved, second_run.left_open) == (
        1,
        3,
        1,
    )
    assert_rows(
        second_run.postings.drop("answer"),
        [
            ("01", "10", "loaded"),
            ("12", "12", "bad_json"),
            ("13", "13", "no_reply"),
            ("14", "13", "no_reply"),
        ],
    )
    assert backlog.calls() == {"a": 1, "A": 1, "broken": 1, "silent": 2}
    assert_rows(backlog.titles(), [("01", "a"), ("10", "a"), ("9", "a"), ("11", "A")])


@pytest.mark.parametrize(
    "place, occurrence, broken_calls",
    [("model_answers/_pending", 2, 2), ("warehouse/labels/_pending", 1, 1)],
)
def test_rerun_after_crash_produces_same_answers_and_labels(
    spark, tmp_path, place, occurrence, broken_calls
):
    backlog = Backlog(spark, tmp_path)
    with stopped_at(place, occurrence):
        backlog.run()
    backlog.run()

    assert backlog.calls() == {"a": 1, "A": 1, "broken": broken_calls, "silent": 2}
    assert_rows(
        backlog.warehouse.model_answers.read().select("asked_for"),
        [("10",), ("11",), ("12",)],
    )
    assert_rows(backlog.titles(), [("10", "a"), ("9", "a"), ("11", "A")])
