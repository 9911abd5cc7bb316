"""Tests for what the jobs broadcast through the driver when every table is below Spark's broadcast threshold."""

from unittest import mock

import pytest

from jobsift.plans.cleansing.refresh import warehouse_refresh
from jobsift.plans.learning import training_set
from jobsift.schemas import LEAF_BY_NAME
from jobsift.sources import table
from tests.support import assert_rows, label, posting, write_dataset
from tests.test_plans import steps

LATEST_DATE_COLUMNS = ("ingestion_date", "job_id")
RELABELLED_ID_COLUMNS = ("job_id",)
VOCABULARY_COLUMNS = ("field", "final_name", "term")
CATALOGUE_COLUMNS = ("chart_group", "chart_path", "tab", "tab_id", "title", "top_n")
ROLE_TITLE_PATH = LEAF_BY_NAME["role_title"].path


@pytest.fixture
def small_dir(tmp_path):
    # The postings, labels and names are synthetic.
    return write_dataset(
        tmp_path,
        staged_postings=[
            posting(job_id, company_name="Firm", job_description="Text")
            for job_id in "12"
        ],
        posting_labels=[label(job_id, role_title="Role 1") for job_id in "12"],
        # Larger on disk than the labels, so Spark estimates the label terms to be the smaller side of the join.
        label_vocabulary=[
            {"field": "role_title", "alias": f"Role {n}", "canonical": f"Name {n}"}
            for n in range(5000)
        ],
        chart_catalogue=[
            {"chart_path": path, "chart_group": "general", "top_n": 1}
            for path in ("company_name", ROLE_TITLE_PATH)
        ],
    )


def spy_on_writer(module, writer_name):
    return mock.patch.object(module, writer_name, wraps=getattr(module, writer_name))


def broadcast_columns(writer_spy):
    """For each call to the writer, return the columns of every BroadcastExchange in the written DataFrame's plan."""
    return [
        {
            tuple(sorted(node.schema().fieldNames()))
            for node in steps(call.args[0], "BroadcastExchange")
        }
        for call in writer_spy.call_args_list
    ]


def test_training_set_broadcasts_neither_answers_nor_descriptions(spark, small_dir):
    with spy_on_writer(training_set, "write_json_lines") as jsonl_spy:
        assert training_set.build_training_set(spark, small_dir).count() == 2
    assert broadcast_columns(jsonl_spy) == [{LATEST_DATE_COLUMNS}]


def test_refresh_broadcasts_no_postings_labels_or_items(spark, small_dir):
    with spy_on_writer(table, "write_laid_out") as table_spy, spy_on_writer(
        training_set, "write_json_lines"
    ) as jsonl_spy:
        charts_df = warehouse_refresh(spark, small_dir)
    assert_rows(
        charts_df,
        [
            ("General", "company_name", 1, "firm", 2, 2),
            ("General", ROLE_TITLE_PATH, 1, "Name 1", 2, 2),
        ],
    )
    assert broadcast_columns(jsonl_spy) == [{LATEST_DATE_COLUMNS}]
    *cleansing_broadcasts, chart_broadcasts = broadcast_columns(table_spy)
    assert chart_broadcasts == {LATEST_DATE_COLUMNS, CATALOGUE_COLUMNS}
    assert set().union(*cleansing_broadcasts) == {
        VOCABULARY_COLUMNS,
        RELABELLED_ID_COLUMNS,
    }
