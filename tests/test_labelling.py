"""Tests for the labelling job, label template, recorded replies and remote labeller. All replies are synthetic."""

import io
import json
import time
import urllib.error
from collections import defaultdict
from itertools import pairwise
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from jobsift.operators.skills import leaf
from jobsift.plans.labelling.job import (
    validate_answers,
    label_new_postings,
    label_postings,
)
from jobsift.plans.labelling.labellers import ReplayLabeller
from jobsift.plans.labelling.prompts import (
    build_vocabulary_preamble,
    build_response_schema,
)
from jobsift.plans.labelling.remote import (
    AccessDenied,
    CallPolicy,
    ChatEndpoint,
    RemoteLabeller,
    RequestRefused,
)
from jobsift.plans.labelling.replies import (
    REJECTED_REPLIES,
    label_template_fill,
    label_template_report,
    upsert_replies,
    relabel_merge,
    validate_replies,
)
from jobsift.schemas import LABEL_TEMPLATE, SKILL_LISTS
from jobsift.sources.dataset import read_table
from jobsift.sources.table import Table
from jobsift.sources.warehouse import Warehouse
from tests import plain
from tests.awkward import MALFORMED_JSON, EDGE_CASE_OBJECTS
from tests.support import (
    assert_rows,
    make_dataframe,
    label,
    posting,
    stopped_at,
    table_rows,
    write_dataset,
)

ANSWER = '{"job_id": "other", "job_summary": {"role_title": "Engineer"}}'


def replies(spark, **answers):
    rows = [
        {"reply_id": n, "job_id": job_id, "raw_json": text}
        for n, (job_id, text) in enumerate(answers.items())
    ]
    return make_dataframe(spark, "label_replies", rows)


def load_valid_replies(data_dir):
    parsed = (
        (row, plain.parse_json_object(row["raw_json"]))
        for row in table_rows(data_dir, "label_replies")
    )
    return [(row, answer) for row, answer in parsed if answer is not None]


def test_edge_case_answer_statuses_match_python_reference(spark):
    raw_answers = dict(enumerate(MALFORMED_JSON + EDGE_CASE_OBJECTS))
    answers_df = make_dataframe(
        spark,
        "label_replies",
        [{"reply_id": n, "raw_json": text} for n, text in raw_answers.items()],
    )
    answers_df = answers_df.withColumn("job_description", lit("text"))
    expected = [(n, plain.answer_status(text)) for n, text in raw_answers.items()]
    assert_rows(validate_answers(answers_df).select("reply_id", "status"), expected)


def test_label_outcomes_match_python_reference(spark, data_dir):
    labelled_ids = {row["job_id"] for row in table_rows(data_dir, "posting_labels")}
    staged_rows = table_rows(data_dir, "staged_postings")
    reply_rows = table_rows(data_dir, "label_replies")
    outcomes = plain.label_outcomes(staged_rows, labelled_ids, reply_rows)
    expected = [
        (
            job_id,
            status,
            *(
                plain.get_leaf_value(label_row, name)
                for name in ("role_title", "role_seniority", "experience_years_min")
            ),
            label_row
            and sum(
                len(plain.get_leaf_value(label_row, field.name))
                for field in SKILL_LISTS
            ),
        )
        for job_id, (status, label_row) in outcomes.items()
    ]
    assert_rows(label_new_postings(spark, data_dir), expected)


def test_template_fill_matches_python_reference(spark, data_dir):
    expected = [
        (
            row["reply_id"],
            row["job_id"],
            json.dumps(
                plain.conform_to_type(answer), ensure_ascii=False, separators=(",", ":")
            ),
        )
        for row, answer in load_valid_replies(data_dir)
    ]
    assert_rows(label_template_fill(spark, data_dir), expected)


def test_template_fill_is_idempotent(spark, awkward_dir, tmp_path):
    first_pass = label_template_fill(spark, awkward_dir).collect()
    write_dataset(
        tmp_path,
        label_replies=[
            {**row.asDict(), "raw_json": row.label_json} for row in first_pass
        ],
    )
    assert_rows(label_template_fill(spark, str(tmp_path)), first_pass)


def find_schema_violations(value, schema, prefix=""):
    yield from ((prefix + key, "unknown") for key in value if key not in schema.names)
    for field in schema:
        if field.name not in value:
            yield prefix + field.name, "missing"
        elif not plain.has_type(value[field.name], field.dataType):
            yield prefix + field.name, (
                "null" if value[field.name] is None else "wrong_type"
            )
        elif isinstance(field.dataType, StructType):
            yield from find_schema_violations(
                value[field.name], field.dataType, f"{prefix}{field.name}."
            )


def test_template_report_matches_python_reference(spark, data_dir):
    ids_by_violation = defaultdict(set)
    for row, answer in load_valid_replies(data_dir):
        for violation in find_schema_violations(answer, LABEL_TEMPLATE):
            ids_by_violation[violation].add(row["reply_id"])
    assert_rows(
        label_template_report(spark, data_dir),
        [(*key, len(ids), min(ids)) for key, ids in ids_by_violation.items()],
    )


def test_relabel_merge_matches_python_reference(spark, data_dir):
    existing_labels = table_rows(data_dir, "posting_labels")
    labelled_ids = {row["job_id"] for row in existing_labels}
    latest_replies = plain.latest_replies(
        row for row, _ in load_valid_replies(data_dir)
    )
    merged = [
        (row["job_id"], "kept", row)
        for row in existing_labels
        if row["job_id"] not in latest_replies
    ]
    for job_id, text in latest_replies.items():
        merged.append(
            (
                job_id,
                "replaced" if job_id in labelled_ids else "inserted",
                plain.conform_to_type(json.loads(text)),
            )
        )
    output_fields = ("role_title", "role_seniority", "company_type", "remote_status")
    expected = [
        (job_id, action, *(plain.get_leaf_value(row, name) for name in output_fields))
        for job_id, action, row in merged
    ]
    assert_rows(relabel_merge(spark, data_dir), expected)


@pytest.fixture
def warehouse(spark, tmp_path):
    staged_rows = [
        posting(job_id, job_description=job_id)
        for job_id in ("good", "bad", "silent", " ")
    ]
    warehouse = Warehouse(
        spark, tmp_path, make_dataframe(spark, "staged_postings", staged_rows)
    )
    warehouse.staging.open()
    return warehouse


def titles(table):
    return table.read().select("job_id", leaf("role_title"))


def test_job_creates_the_table_quarantines_failures_and_retries_them(spark, warehouse):
    report = label_postings(
        warehouse, ReplayLabeller(replies(spark, good=ANSWER, bad="x" * 600))
    )
    assert (report.new, report.loaded, report.skipped, report.failed) == (4, 1, 1, 2)
    assert warehouse.labels.read().first().asDict(True) == {
        "job_id": "good",
        **plain.conform_to_type(json.loads(ANSWER)),
    }
    failures_df = warehouse.failed_labels.read().drop("error")
    assert_rows(
        failures_df, [("bad", "bad_json", "x" * 500), ("silent", "no_reply", None)]
    )

    report = label_postings(
        warehouse, ReplayLabeller(replies(spark, good="{}", bad="{}"))
    )
    assert (report.new, report.loaded) == (3, 1)
    assert_rows(titles(warehouse.labels), [("good", "Engineer"), ("bad", None)])
    assert warehouse.failed_labels.read().count() == 2


def test_missing_api_key_fails_job_without_recording_attempts(warehouse):
    # The URL and environment variable are fake; no request is sent.
    endpoint = ChatEndpoint("https://model.example", "small", "UNSET_MODEL_KEY")
    with pytest.raises(Exception, match="no environment variable UNSET_MODEL_KEY"):
        label_postings(
            warehouse, RemoteLabeller(endpoint, CallPolicy(pause_seconds=0), lanes=1)
        )
    assert (
        warehouse.label_attempts.read().count()
        == warehouse.failed_labels.read().count()
        == 0
    )


def test_restart_reuses_persisted_answers(spark, warehouse):
    with stopped_at(f"{warehouse.labels.path}/_pending"):
        label_postings(warehouse, ReplayLabeller(replies(spark, good=ANSWER)))
    label_postings(warehouse, ReplayLabeller(replies(spark, good="{}")))
    assert_rows(titles(warehouse.labels), [("good", "Engineer")])


def test_batches_process_each_posting_exactly_once(spark, warehouse):
    labeller = ReplayLabeller(replies(spark, good=ANSWER))
    labeller.wave_size = 2
    assert label_postings(warehouse, labeller).new == 4
    assert len(warehouse.label_attempts.tokens()) == 2
    assert_rows(
        warehouse.label_attempts.read().select("job_id"),
        [("good",), ("bad",), ("silent",), (" ",)],
    )


def test_every_response_schema_field_has_a_description():
    def iter_descriptions(node):
        for child in node.get("properties", {}).values():
            yield child["description"]
            yield from iter_descriptions(child)

    assert len(set(iter_descriptions(build_response_schema()))) == 60


def test_preamble_lists_canonical_values_per_field(spark, awkward_dir):
    preamble = build_vocabulary_preamble(
        read_table(spark, awkward_dir, "label_vocabulary")
    )
    assert 'job_summary.role_seniority: ["Junior", "Senior"]' in preamble.splitlines()
    assert "no_such_leaf" not in preamble


def test_unreadable_label_table_fails_the_job(spark, warehouse):
    Path(warehouse.labels.open().location(), "part-0.parquet").write_text(
        "made-up damage, no Parquet"
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        label_postings(warehouse, ReplayLabeller(replies(spark, good=ANSWER)))


def test_upsert_replies_is_atomic_and_idempotent(spark, warehouse):
    labels = warehouse.labels.open()
    labels.append(
        make_dataframe(
            spark,
            "posting_labels",
            [label(job_id, role_title="Old") for job_id in ("a", "a", None)],
        )
    )
    with stopped_at("_READY"):
        upsert_replies(labels, replies(spark, a=ANSWER))
    assert_rows(titles(labels), [("a", "Old"), ("a", "Old"), (None, "Old")])
    for _ in range(2):
        upsert_replies(labels, replies(spark, a=ANSWER))
        assert_rows(titles(labels), [("a", "Engineer"), (None, "Old")])


def test_validation_persists_rejected_replies(spark, tmp_path):
    validate_replies(replies(spark, a="{}", b="[]", c=" "), str(tmp_path))
    rejected_df = Table(spark, tmp_path, REJECTED_REPLIES).read()
    assert_rows(rejected_df, [(1, "b", "not_object", "[]"), (2, "c", "empty", None)])


def test_remote_errors_are_retried_or_quarantined_without_failing_job(warehouse):
    seen = set()

    def flaky_model(prompt, schema):
        description = prompt.splitlines()[-1]
        if description == "bad":
            raise RequestRefused("too long")
        if description == "silent" or description not in seen:
            seen.add(description)
            raise TimeoutError("slow")
        return json.dumps({"job_summary": {"role_title": schema["type"]}})

    label_postings(
        warehouse,
        RemoteLabeller(
            flaky_model, CallPolicy(pause_seconds=0, backoff_seconds=0), lanes=2
        ),
    )
    assert_rows(titles(warehouse.labels), [("good", "object")])
    failures_df = warehouse.failed_labels.read().select("job_id", "error")
    assert_rows(
        failures_df,
        [("bad", "RequestRefused: too long"), ("silent", "TimeoutError: slow")],
    )


def test_rate_limit_is_shared_across_partitions(spark):
    requests_df = spark.range(9).select(
        col("id").cast("string").alias("job_id"), lit("text").alias("job_description")
    )
    labeller = RemoteLabeller(
        lambda prompt, schema: str(time.time()), CallPolicy(pause_seconds=0.3), lanes=3
    )
    call_times = sorted(float(row.raw_json) for row in labeller(requests_df).collect())
    assert (
        len(call_times)
        == len({(call_time + 0.01) // 0.3 for call_time in call_times})
        == 9
    )
    assert min(later - earlier for earlier, later in pairwise(call_times)) > 0.15


def test_default_rate_limit_slots_are_evenly_spaced():
    slot_times = [
        100 + CallPolicy().seconds_until_turn(100, partition_id, lanes=4)
        for partition_id in range(4)
    ]
    assert sorted(slot_times) == pytest.approx([102, 107.1, 112.2, 117.3])


def test_refused_request_is_not_retried():
    send_request = mock.Mock(side_effect=RequestRefused("no"))
    assert CallPolicy(pause_seconds=0).ask(send_request, 0, 1) == (
        None,
        "RequestRefused: no",
    )
    assert send_request.call_count == 1


def test_chat_endpoint_sends_prompt_schema_and_api_key(monkeypatch):
    # The URL, API key and payloads are fake; no request is sent.
    monkeypatch.setenv("MODEL_KEY", "not-a-real-key")
    endpoint = ChatEndpoint(
        "https://model.example/v1/chat/completions", "small", "MODEL_KEY"
    )
    response = io.BytesIO(
        json.dumps({"choices": [{"message": {"content": "{}"}}]}).encode()
    )
    with mock.patch("urllib.request.urlopen", return_value=response) as mock_urlopen:
        assert endpoint("a prompt", build_response_schema()) == "{}"
    request = mock_urlopen.call_args.args[0]
    body = json.loads(request.data)
    assert request.get_header("Authorization") == "Bearer not-a-real-key"
    assert body["messages"] == [{"role": "user", "content": "a prompt"}]
    assert (
        body["response_format"]["json_schema"]["schema"]["required"]
        == LABEL_TEMPLATE.names
    )


@pytest.mark.parametrize(
    ("code", "raised"),
    [
        (400, RequestRefused),
        (401, AccessDenied),
        (429, urllib.error.HTTPError),
        (503, urllib.error.HTTPError),
    ],
)
def test_chat_endpoint_distinguishes_permanent_from_transient_errors(code, raised):
    error = urllib.error.HTTPError("https://model.example", code, "made up", {}, None)
    with mock.patch("urllib.request.urlopen", side_effect=error), pytest.raises(raised):
        ChatEndpoint("https://model.example", "small")("a prompt", {})
