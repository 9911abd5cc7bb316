"""Tests for incremental extracts, current-posting upserts, cleansing and repost grouping."""

import random

import pytest

from jobsift.plans.cleansing.postings import cleanse, require_unique_key
from jobsift.plans.history.reposts import group_reposts
from jobsift.plans.history.tables import (
    CURRENT_POSTINGS,
    extract_new_rows,
    upsert_current_postings,
)
from jobsift.sources.table import Table
from tests.support import assert_rows, day, make_dataframe, posting, stopped_at


def test_watermark_advances_only_after_extract_is_committed(spark, tmp_path):
    def extract(*rows):
        return extract_new_rows(
            make_dataframe(spark, "staged_postings", rows), str(tmp_path)
        ).select("job_id", "is_new")

    with stopped_at("v00000001/_READY"):
        extract(posting("a", 1))
    assert_rows(extract(posting("a", 1)), [("a", True)])
    assert_rows(extract(posting("a", 1)), [])
    assert_rows(
        extract(posting("a", 1), posting("a", 2), posting("b", 3)),
        [("a", False), ("b", True)],
    )


def test_empty_first_extract_persists_initial_watermark(spark, tmp_path):
    staged_df = make_dataframe(spark, "staged_postings", [posting("a", 1)])
    assert extract_new_rows(staged_df, str(tmp_path), day(5)).count() == 0
    assert extract_new_rows(staged_df, str(tmp_path)).count() == 0


def test_cleanse_deduplicates_skewed_key(spark, tmp_path):
    skewed_rows = [
        posting("a", 1, f"{i:05d}.html", job_title=str(i)) for i in range(12_000)
    ]
    clean_df = cleanse(
        make_dataframe(
            spark, "staged_postings", [*skewed_rows, posting("a", 2), posting("b")]
        ),
        str(tmp_path),
    )
    assert_rows(
        clean_df.select("job_id", "job_title", "merged_rows"),
        [("a", "11999", 12_000), ("a", None, 1), ("b", None, 1)],
    )


def test_current_postings_upsert_is_idempotent_and_order_independent(spark, tmp_path):
    def upsert(*rows):
        return upsert_current_postings(
            make_dataframe(spark, "staged_postings", rows), str(tmp_path)
        )

    latest_row = posting("a", 3, job_title=None)
    late_arriving_row = posting("a", 1, "z.html", job_title="Old")
    upsert(latest_row)
    with stopped_at("_READY"):
        upsert(late_arriving_row, posting("b", 2))
    assert Table(spark, tmp_path, CURRENT_POSTINGS).read().count() == 1
    upsert(late_arriving_row, posting("b", 2, job_title="New"))
    current_df = upsert(latest_row).select(
        "job_id", "job_title", "first_seen", "last_seen"
    )
    assert_rows(current_df, [("a", None, day(1), day(3)), ("b", "New", day(2), day(2))])


def test_cleanse_overwrites_table_and_is_idempotent(spark, tmp_path):
    def cleanse_title(day_of_month, title):
        staged_df = make_dataframe(
            spark, "staged_postings", [posting("a", day_of_month, job_title=title)]
        )
        return cleanse(staged_df, str(tmp_path)).select("job_title")

    assert_rows(cleanse_title(1, "K++ / K# & .ORV!"), [("k++ k# .orv",)])
    assert_rows(cleanse_title(2, "k++ k# .orv"), [("k++ k# .orv",)])


def test_rejects_duplicate_key(spark):
    with pytest.raises(ValueError, match="not unique"):
        require_unique_key(
            make_dataframe(spark, "staged_postings", [posting("a"), posting("a")])
        )


def test_long_chain_and_many_duplicates_each_form_one_repost_group(spark):
    job_ids = [f"{i:03d}" for i in range(200)]
    random.Random(1).shuffle(job_ids)
    chain = [
        posting(
            job_id,
            company_name="Chain",
            location="Here",
            job_title=str(n // 2),
            job_description=str((n + 1) // 2),
        )
        for n, job_id in enumerate(job_ids)
    ]
    duplicates = [
        posting(f"copy{i:05d}", 2, company_name="Copier", job_description="1")
        for i in range(20_000)
    ]
    groups_df = (
        group_reposts(make_dataframe(spark, "staged_postings", chain + duplicates))
        .groupBy("group_id", "group_size")
        .count()
    )
    assert_rows(groups_df, [("000", 200, 200), ("copy00000", 20_000, 20_000)])
