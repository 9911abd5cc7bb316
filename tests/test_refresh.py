"""Tests for the refresh pipeline that builds clean tables, charts and training examples from loaded tables."""

import json
from pathlib import Path
from unittest import mock

import pytest

from jobsift.operators.skills import leaf
from jobsift.plans.cleansing import refresh
from jobsift.plans.cleansing.labels import one_label_per_posting
from jobsift.plans.cleansing.refresh import (
    refresh_warehouse,
    get_training_folder,
    warehouse_refresh,
)
from jobsift.schemas import LEAF_BY_NAME
from jobsift.sources.dataset import read_tables
from jobsift.sources.warehouse import Warehouse
from tests.support import assert_rows, make_dataframe, label, posting, write_dataset

CLOUD_PLATFORMS_PATH = LEAF_BY_NAME["cloud_platforms"].path


@pytest.fixture
def loaded(spark, tmp_path):
    """Return a populated warehouse, its label vocabulary and its chart catalogue."""
    data_dir = write_dataset(
        tmp_path,
        staged_postings=[
            posting("1", 1, company_name="Former", job_description="Old text"),
            *[posting("1", 2, company_name="ACME, Inc", job_description="New TÉXT!")]
            * 2,
            posting("2", 2, company_name="acme  inc", job_description="None"),
            posting("3", 2, company_name="Long", job_description="word " * 5000),
            posting("4", 1, company_name="Acme Inc", job_description="Gone"),
            posting("5", 2, company_name="Unlabelled", job_description="Waiting"),
        ],
        posting_labels=[
            label("1", cloud_platforms=["nimbus", "NMB"]),
            label("1", cloud_platforms=["Nimbus"]),
            label("2", cloud_platforms=["nmb", "Cirrus"]),
            label("3", cloud_platforms=[" "], role_title="Writer"),
            label("4", cloud_platforms=["Nimbus"]),
            label(None, cloud_platforms=["Cirrus"]),
        ],
        label_vocabulary=[
            {"field": "cloud_platforms", "alias": alias, "canonical": "Nimbus"}
            for alias in ("Nimbus", "NMB", "NMB")
        ],
        chart_catalogue=[
            {"chart_path": path, "chart_group": group, "top_n": 10}
            for path, group in {
                "company_name": "general",
                "experience_level": "general",
                CLOUD_PLATFORMS_PATH: "skill",
            }.items()
        ],
    )
    warehouse = Warehouse.on_top_of(
        spark, data_dir, "staged_postings", "posting_labels"
    )
    return warehouse, *read_tables(
        spark, data_dir, "label_vocabulary", "chart_catalogue"
    )


def test_posting_labels_are_merged_per_leaf_field(spark):
    labels = [
        label("1", role_title="B", locations=["y", " x"], experience_years_min=3),
        label("1", role_title=" B ", locations=["x", None, ""], visa_sponsorship=True),
        label("1", role_title="A"),
        label("2", role_title="B"),
        label("2", role_title="A"),
        label("3", locations=["b", "a", "b"]),
        *[label("4", role_title=" ")] * 2,
        label(None, role_title="C"),
    ]
    leaf_cols = map(
        leaf, ("role_title", "locations", "experience_years_min", "visa_sponsorship")
    )
    assert_rows(
        one_label_per_posting(make_dataframe(spark, "posting_labels", labels)).select(
            "job_id", *leaf_cols
        ),
        [
            ("1", "B", ["x", "y"], 3, True),
            ("2", "A", [], None, None),
            ("3", None, ["a", "b"], None, None),
            ("4", None, None, None, None),
        ],
    )


def test_refresh_builds_charts_and_examples_from_clean_tables_idempotently(loaded):
    refresh_warehouse(*loaded)
    result = refresh_warehouse(*loaded)
    warehouse = loaded[0]
    assert_rows(
        warehouse.clean_charts.read(),
        [
            ("General", "company_name", 1, "acme inc", 2, 2),
            ("General", "company_name", 2, "long", 1, 0),
            ("Core Technical Skills", CLOUD_PLATFORMS_PATH, 1, "Nimbus", 2, 2),
            ("Core Technical Skills", CLOUD_PLATFORMS_PATH, 2, "Cirrus", 1, 0),
        ],
    )
    assert result.unknown_paths == ["experience_level"]
    assert (
        result.training_set.dropped_empty,
        result.training_set.dropped_too_long,
    ) == (1, 1)
    part_files = Path(get_training_folder(warehouse).removeprefix("file:")).glob(
        "examples.jsonl/part-*"
    )
    examples = [
        json.loads(line)
        for part in part_files
        for line in part.read_text("utf-8").splitlines()
    ]
    descriptions = sorted(
        (row["job_id"], row["example"].splitlines()[4]) for row in examples
    )
    assert descriptions == [("1", "new téxt"), ("4", "gone")]


def test_duplicate_label_keys_block_publishing(loaded):
    skip_merge_patch = mock.patch.object(
        refresh,
        "one_label_per_posting",
        lambda labels: labels.filter("job_id IS NOT NULL"),
    )
    with skip_merge_patch, pytest.raises(ValueError, match="not unique"):
        refresh_warehouse(*loaded)
    assert not loaded[0].clean_labels.exists() and not loaded[0].clean_charts.exists()


def test_empty_tables_produce_no_charts(spark, empty_dir):
    assert warehouse_refresh(spark, empty_dir).collect() == []
