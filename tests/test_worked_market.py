"""Test market, landing and dashboard reports on small synthetic datasets against hand-calculated results."""

from datetime import date

import pytest

from jobsift.cli import get_dataset_jobs
from jobsift.schemas import LEAF_BY_NAME
from tests.support import assert_rows, day, label, posting, write_dataset

# After normalisation, posting a has skills x and y, b has x, c has z, and d has none.
SKILL_LABELS = [
    label("a", query=[" X", "x", None], other_tools=["x"]),
    label("a", other_tools=["Y", " "]),
    label("b", query=["x"]),
    label("c", query=["z"]),
    label("d"),
    label(None, query=["x"]),
]
FIRST, SECOND, IMPOSSIBLE = (
    f"s://zone/raw/postings_2025-03-{file_day}.parquet"
    for file_day in ("01", "02", "32")
)
LANDED_IDS = {
    FIRST: ["a", "a", "b", "b", None],
    SECOND: ["a"],
    IMPOSSIBLE: ["a"],
    "notes.txt": ["a"],
}
LANDED = [
    {"landing_path": path, "job_id": job_id}
    for path, ids in LANDED_IDS.items()
    for job_id in ids
]


@pytest.fixture
def run(spark, tmp_path):
    return lambda job_name, **tables: get_dataset_jobs()[job_name](
        spark, write_dataset(tmp_path, **tables)
    )


def test_demand_counts_distinct_postings_and_ranks_ties_equally(run):
    expected = [("x", 2, 0.5, 1), ("y", 1, 0.25, 2), ("z", 1, 0.25, 2)]
    assert_rows(run("skill_demand_share", posting_labels=SKILL_LABELS), expected)


def test_weekly_demand_compares_with_previous_calendar_week(run):
    staged = [
        posting("b", 2),
        posting("b", 3),
        posting("b", 9),
        posting("d", 4),
        posting("e", 4),
        posting("b", 17),
    ]
    assert_rows(
        run(
            "skill_demand_by_week", staged_postings=staged, posting_labels=SKILL_LABELS
        ),
        [
            (date(2025, 2, 24), "x", 1, 1, 1.0, 0),
            (day(3), "x", 1, 2, 0.5, 1),
            (day(17), "x", 1, 1, 1.0, 0),
        ],
    )


def test_regional_demand_uses_latest_location(run):
    staged = [
        posting("b", 1, location="Peru"),
        posting("b", 2, location="Oslo, Viken, NORWAY "),
        posting("d", location="Norway"),
        posting("c", location="nan"),
    ]
    assert_rows(
        run(
            "skill_demand_by_region",
            staged_postings=staged,
            posting_labels=SKILL_LABELS,
        ),
        [("norway", "x", 1, 2, 0.5, 1.5), ("unknown", "z", 1, 1, 1.0, 3.0)],
    )


def test_role_profile_requires_at_least_five_postings(run):
    roles = [label(job_id, role_title=" Analyst") for job_id in "abdef"] + [
        label("c", role_title="Rare")
    ]
    assert_rows(
        run("role_skill_profile", posting_labels=SKILL_LABELS + roles),
        [("analyst", 1, "x", 2, 0.4, 1.2), ("analyst", 2, "y", 1, 0.2, 1.2)],
    )


def test_skill_gaps_require_increased_share_and_minimum_sample_size(run):
    levels = {"Junior": "cde", "Mid-Level": "abfg", "Senior": "ab"}
    roles = [
        label(job_id, role_title="R", role_seniority=level)
        for level, ids in levels.items()
        for job_id in ids
    ]
    assert_rows(
        run("seniority_skill_gaps", posting_labels=SKILL_LABELS + roles),
        [
            ("r", "Junior", "Mid-Level", 1, "x", 0.0, 0.5),
            ("r", "Junior", "Mid-Level", 2, "y", 0.0, 0.25),
        ],
    )


def test_experience_uses_minimum_years_per_posting(run):
    required_years = [("a", 0), ("a", 9), ("b", 2), ("c", 7), ("d", None), (None, 30)]
    labels = [
        label(job_id, role_title="R", experience_years_min=years)
        for job_id, years in required_years
    ]
    assert_rows(
        run("experience_by_role", posting_labels=labels),
        [("r", "unknown", 3, 0, 7, 3.0, 2.0, 6.0)],
    )


def test_hiring_profile_groups_postings_by_latest_company_name(run):
    staged = [
        posting("a", 1, company_name="Former"),
        posting("a", 3, company_name="Big  Firm", workplace_type="Fully REMOTE"),
        posting("b", 2, company_name=" big firm"),
        posting("c", 3, company_name="None"),
        posting("d", 2, company_name="Small"),
    ]
    assert_rows(
        run(
            "company_hiring_profile",
            staged_postings=staged,
            posting_labels=SKILL_LABELS,
        ),
        [("big firm", 2, 1, 1, day(1), "x", 2), ("small", 1, 0, 0, day(2), None, 0)],
    )


def test_benefits_report_deduplicates_labels(run):
    label_row = label(
        "a",
        visa_sponsorship=True,
        paid_time_off_days=30,
        other_benefits_keywords=["Tea", "tea", "Gym"],
    )
    labels = [
        label_row,
        label_row,
        label("b", paid_time_off_days=25),
        label("c", company_type="Startup "),
    ]
    assert_rows(
        run("benefits_by_company_type", posting_labels=labels),
        [
            ("unknown", 2, 1, 0, 1, 27.5, "gym", 1),
            ("startup", 1, 0, 0, 1, None, None, 0),
        ],
    )


def test_rollup_subtotals_count_distinct_companies(run):
    staged = [
        posting("a", 1, company_name="F", location="Peru"),
        posting("b", 2, company_name="F", location="Mali"),
    ]
    counts_by_country = {"peru": (1, 1, 0), "mali": (1, 1, 1), "ALL": (2, 1, 1)}
    type_pairs = [
        (workplace, employment)
        for workplace in ("unknown", "ALL")
        for employment in ("unknown", "ALL")
    ]
    expected = [
        (country, *pair, *counts)
        for country, counts in counts_by_country.items()
        for pair in type_pairs
    ]
    assert_rows(run("market_rollup", staged_postings=staged), expected)


def test_latest_landing_file_can_have_invalid_date(run):
    assert_rows(
        run("landing_file_inventory", landed_records=LANDED).drop(
            "object_key", "base_name"
        ),
        [
            (FIRST, "zone", True, day(1), 5, False),
            (SECOND, "zone", True, day(2), 1, False),
            (IMPOSSIBLE, "zone", True, None, 1, True),
            ("notes.txt", None, False, None, 1, False),
        ],
    )


def test_duplicate_load_keys_do_not_cause_join_fanout(run):
    existing_keys = run(
        "existing_load_keys",
        landed_records=LANDED,
        staged_postings=[posting("a")] * 3 + [posting("b", 2)],
    )
    assert_rows(existing_keys, [("a", day(1), 2, 3)])


def test_dry_run_evaluates_files_independently(run):
    assert_rows(
        run("load_dry_run", landed_records=LANDED, staged_postings=[posting("a")] * 3),
        [(FIRST, day(1), 5, 1, 2, 2, 1, 5), (SECOND, day(2), 1, 0, 0, 1, 1, 4)],
    )


def test_daily_kpis_round_half_to_even(run):
    staged = [
        posting("a", location="Oslo"),
        posting("b", company_name="", workplace_type="remote"),
        posting("c", 2),
    ]
    labels = [
        *[label("a", experience_years_min=2)] * 3,
        label("b", experience_years_min=3, role_title="R"),
    ]
    assert_rows(
        run("daily_kpi_history", staged_postings=staged, posting_labels=labels),
        [
            (day(1), 2, 4, 1, 2.2, "R", "Oslo", 25.0),
            (day(2), 1, 0, 0, None, None, None, None),
        ],
    )


def test_list_view_fills_nulls_and_preserves_empty_strings(run):
    staged = [
        posting("a", 2, job_title="", location="Oslo"),
        posting("b", 1),
        posting("e", 2),
    ]
    assert_rows(
        run("job_list_view", staged_postings=staged, posting_labels=SKILL_LABELS),
        [("a", "", "N/A", "Oslo", "N/A - Oslo", "/jobs/a")] * 2,
    )


def test_chart_layout_assigns_tabs_titles_and_statuses(run):
    groups = {
        LEAF_BY_NAME["query"].path: "skill",
        "company_name": "general",
        "no.such_leaf": "skill",
    }
    catalogue = [
        {"chart_path": path, "chart_group": group, "top_n": 10}
        for path, group in groups.items()
    ]
    charts = run(
        "chart_layout",
        staged_postings=[posting("a")] * 2,
        posting_labels=SKILL_LABELS,
        chart_catalogue=catalogue,
    )
    assert_rows(
        charts.drop("chart_path", "tab"),
        [
            ("db-tab-programming-languages", "Top 10 Query", 4, "ok"),
            ("db-tab-general", "Top 10 Company Name", 0, "no_data"),
            ("db-tab-miscellaneous", "Top 10 Such Leaf", 0, "unknown_path"),
        ],
    )
