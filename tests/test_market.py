"""Tests for market reports with no SQL equivalent, plus edge cases for those that have one."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

from jobsift.plans.market.careers import learning_path
from jobsift.plans.market.demand import (
    compute_skill_pair_lift,
    compute_skill_trends,
    find_frequent_skill_sets,
)
from jobsift.plans.market.estimates import (
    FREE_TEXT_LISTS,
    approx_description_lengths,
    approx_market_reach,
    approx_top_keywords,
    find_frequent_keywords,
    estimate_reach_between,
    store_daily_summaries,
)
from tests import plain
from tests.support import assert_rows, day, make_dataframe, label, posting, table_rows


def greedy_steps(baskets):
    selected, uncovered = set(), baskets
    for step in range(1, 11):
        skill_counts = Counter(
            skill for skills in uncovered for skill in skills - selected
        )
        if not skill_counts:
            return
        skill = min(skill_counts, key=lambda name: (-skill_counts[name], name))
        selected.add(skill)
        uncovered = [
            skills for skills in uncovered if 2 * len(skills & selected) < len(skills)
        ]
        yield step, skill, skill_counts[skill], len(baskets) - len(uncovered)


def test_learning_paths_match_python_reference(spark, data_dir):
    labels = table_rows(data_dir, "posting_labels")
    skills = plain.skills_by_posting(labels)
    ids_by_role = defaultdict(set)
    for row in labels:
        if skills.get(row["job_id"]):
            ids_by_role[
                plain.trim(plain.get_leaf_value(row, "role_title")).lower()
            ].add(row["job_id"])
    roles = {
        role: [skills[job_id] for job_id in ids]
        for role, ids in ids_by_role.items()
        if role and len(ids) >= 5
    }
    assert_rows(
        learning_path(spark, data_dir),
        [(role, *step) for role in roles for step in greedy_steps(roles[role])],
    )


def test_skill_pairs_fully_count_postings_with_many_skills(spark):
    skills = [f"s{i:05d}" for i in range(20_000)]
    large_labels = [label(f"wide{i}", other_tools=skills) for i in range(4)]
    small_labels = [label(skill, other_tools=[skill]) for skill in skills[2:]] + [
        label("both", query=skills[:2])
    ]
    pairs = compute_skill_pair_lift(
        make_dataframe(spark, "posting_labels", large_labels + small_labels)
    ).drop("lift")
    assert_rows(pairs, [("s00000", "s00001", 5, 5, 5)])


def test_frequent_skill_set_size_is_capped(spark):
    labels = [label(str(i), other_tools=[f"s{n}" for n in range(30)]) for i in range(5)]
    sizes = (
        find_frequent_skill_sets(make_dataframe(spark, "posting_labels", labels))
        .groupBy("bundle_size", "postings")
        .count()
    )
    assert_rows(sizes, [(2, 5, 435), (3, 5, 4060), (4, 5, 27405)])


def test_trend_at_exact_threshold_is_rising(spark):
    staged = [posting(f"old{n}", 1) for n in range(10)] + [
        posting(f"new{n}", 29) for n in range(10)
    ]
    ids_with_skill = {"old0", "old1", "new0", "new1", "new2"}
    labels = [
        label(row["job_id"], query=["x"] * (row["job_id"] in ids_with_skill))
        for row in staged
    ]
    trends = compute_skill_trends(
        make_dataframe(spark, "staged_postings", staged),
        make_dataframe(spark, "posting_labels", labels),
    )
    assert_rows(trends, [("x", 3, 2, 0.3, 0.2, "rising")])


def is_close(estimate, exact):
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def test_approx_reach_is_close_to_exact_counts(spark, data_dir):
    staged = table_rows(data_dir, "staged_postings")
    estimates = approx_market_reach(spark, data_dir).collect()
    assert sorted(row.ingestion_date for row in estimates) == sorted(
        {row["ingestion_date"] for row in staged}
    )
    for window_end, window_rows, postings, companies in estimates:
        window = [
            row for row in staged if 0 <= (window_end - row["ingestion_date"]).days < 28
        ]
        assert window_rows == len(window)
        assert is_close(postings, len({row["job_id"] for row in window}))
        assert is_close(
            companies, len({row["company_name"] for row in window} - {None})
        )


def test_incremental_daily_summaries_support_date_range_queries(spark, tmp_path):
    def store_day(day_num, first_id):
        df = spark.range(first_id, first_id + 100_000).selectExpr(
            "string(id) AS job_id",
            "string(NULL) AS company_name",
            f"DATE '{day(day_num)}' AS ingestion_date",
        )
        return store_daily_summaries(df, str(tmp_path))

    store_day(1, 0)
    store_day(2, 900_000)
    summaries = store_day(2, 50_000)
    row_count, postings, companies = estimate_reach_between(
        summaries, day(1), day(2)
    ).first()
    assert (row_count, companies) == (200_000, 0)
    assert is_close(postings, 150_000)
    assert_rows(estimate_reach_between(summaries, day(5), day(6)), [(0, 0, 0)])


def assert_keywords_within_bounds(result, labels):
    estimates = result.collect()
    for field in FREE_TEXT_LISTS:
        exact_counts = Counter(
            plain.trim(item).lower()
            for row in labels
            for item in plain.get_leaf_value(row, field) or []
        )
        del exact_counts[""]
        field_rows, total = [
            row for row in estimates if row.field == field
        ], exact_counts.total()
        assert {
            word for word, count in exact_counts.items() if 100 * count >= total
        } <= {row.keyword for row in field_rows}
        for row in field_rows:
            assert row.field_total == total
            assert (
                exact_counts[row.keyword]
                >= 0.005 * total
                >= abs(row.approx_count - exact_counts[row.keyword])
            )


def test_keyword_counts_are_within_error_bounds(spark, data_dir):
    assert_keywords_within_bounds(
        approx_top_keywords(spark, data_dir), table_rows(data_dir, "posting_labels")
    )


def test_frequent_keywords_are_found_when_long_tail_exceeds_sketch_size(spark):
    labels = [
        label("1", other_tools=["one percent", *(f"{row}-{n}" for n in range(99))])
        for row in range(1000)
    ]
    assert_keywords_within_bounds(
        find_frequent_keywords(make_dataframe(spark, "posting_labels", labels)), labels
    )


def test_length_quantiles_are_within_error_bounds(spark, data_dir):
    lengths_by_week = defaultdict(list)
    for row in table_rows(data_dir, "staged_postings"):
        if plain.trim(row["job_description"]):
            week_start = row["ingestion_date"] - timedelta(
                row["ingestion_date"].weekday()
            )
            lengths_by_week[week_start].append(len(row["job_description"]))
    estimates = approx_description_lengths(spark, data_dir).collect()
    assert sorted(row.week_start for row in estimates) == sorted(lengths_by_week)
    for week_start, count, over_limit, max_length, *quantiles in estimates:
        lengths = sorted(lengths_by_week[week_start])
        assert (count, over_limit, max_length) == (
            len(lengths),
            sum(n > 10_000 for n in lengths),
            lengths[-1],
        )
        for probability, length in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert length in lengths
            assert bisect_left(lengths, length) / count <= probability + 0.005
            assert bisect_right(lengths, length) / count >= probability - 0.005
