"""Tests for the shuffles and scans in physical plans with automatic broadcast joins disabled."""

import pytest

from jobsift.plans.cleansing.postings import CLEAN_POSTINGS, deduplicate_postings
from jobsift.plans.dashboard.charts import get_top_items
from jobsift.plans.dashboard.figures import compute_latest_kpis
from jobsift.plans.vocabulary.names import unknown_terms
from jobsift.schemas import BIGINT, RECORD_SCHEMA, TEXT, struct
from jobsift.sources.dataset import read_table, read_tables
from jobsift.sources.folders import read_text_files
from jobsift.sources.landing import read_conformed
from tests.support import assert_rows, write_file


@pytest.fixture(autouse=True)
def without_broadcasts(spark):
    conf_key = "spark.sql.autoBroadcastJoinThreshold"
    original_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, "-1")
    yield
    spark.conf.set(conf_key, original_value)


def walk(node):
    yield node
    for index in range(node.children().size()):
        yield from walk(node.children().apply(index))


def steps(df, node_name):
    """Return the physical plan nodes whose name contains `node_name`."""
    plan = df._jdf.queryExecution().executedPlan()
    return [node for node in walk(plan.initialPlan()) if node_name in node.nodeName()]


def shuffled_columns(df):
    return [node.schema().simpleString() for node in steps(df, "Exchange")]


def test_deduplication_shuffles_text_once(spark, sample_dir):
    df = deduplicate_postings(read_table(spark, sample_dir, "staged_postings"))
    assert len(shuffled_columns(df)) == 1 and CLEAN_POSTINGS.prearranged


def test_kpis_and_charts_aggregate_only_labels_for_latest_date(spark, sample_dir):
    staged, labels, charts = read_tables(
        spark, sample_dir, "staged_postings", "posting_labels", "chart_catalogue"
    )
    for df in (
        compute_latest_kpis(staged, labels),
        get_top_items(staged, labels, charts),
    ):
        label_aggregates = [
            tree
            for node in steps(df, "Aggregate")
            if "posting_labels" in (tree := node.toString())
        ]
        assert label_aggregates and all("Join" in tree for tree in label_aggregates)


def test_suggestions_join_on_segments_with_bounded_edit_distance(spark, sample_dir):
    df = unknown_terms(
        *read_tables(spark, sample_dir, "posting_labels", "label_vocabulary")
    )
    (join,) = [
        text
        for node in steps(df, "Join")
        if "levenshtein" in (text := node.simpleString(99))
    ]
    assert "segment" in join and "Some(2)" in join


def test_file_contents_are_not_shuffled(spark, tmp_path):
    for name in ("a.html", "_b.html"):
        (tmp_path / name).write_text("text")
    assert not any(
        "content" in columns
        for columns in shuffled_columns(read_text_files(spark, tmp_path, "html"))
    )


def test_landing_files_are_read_with_one_scan_per_schema(spark, tmp_path):
    schema_variants = [
        (RECORD_SCHEMA, str),
        (struct(job_id=BIGINT), int),
        (struct(extra=TEXT, job_id=TEXT), str),
    ]
    paths = [str(tmp_path / f"é {i}%41+.parquet") for i in range(1000)]
    for i, path in enumerate(paths):
        schema, id_type = schema_variants[i % 3]
        write_file(path, schema, [{"job_id": id_type(i)}])
    records = read_conformed(spark, paths)
    assert len(steps(records, "Scan parquet")) == 3
    assert_rows(
        records.select("job_id", "file_path"),
        [(str(i), path) for i, path in enumerate(paths)],
    )
