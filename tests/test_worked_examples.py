"""Test reports on small synthetic datasets against hand-calculated results."""

from datetime import date, datetime

import pytest

from jobsift.cli import get_dataset_jobs
from tests.support import assert_rows, day, label, posting, write_dataset

MORNING = datetime(2025, 3, 1, 6)
# There is no load on day 3. Posting a is absent on day 4 and reappears on day 5; b is last seen on day 4.
PRESENCE = [
    posting(job_id, load_day)
    for job_id, days in {"a": (1, 1, 2, 5), "b": (2, 4)}.items()
    for load_day in days
]


@pytest.fixture
def run(spark, tmp_path):
    return lambda job_name, **tables: get_dataset_jobs()[job_name](
        spark, write_dataset(tmp_path, **tables)
    )


def test_detail_view_includes_only_populated_fields(run):
    label_row = label(
        "a",
        locations=["Oslo", " ", None, "Oslo"],
        visa_sponsorship=False,
        experience_years_min=0,
        company_type="",
    )
    staged = [
        posting("a", 2, company_name=" Firm"),
        posting("a", 1, company_name="Old"),
        posting("b", 2, company_name="B"),
    ]
    assert_rows(
        run("job_detail_view", staged_postings=staged, posting_labels=[label_row]).drop(
            "job_id", "source_file"
        ),
        [
            ("Job Overview", 1, "Company", " Firm"),
            ("Job Overview", 7, "Locations", "Oslo; Oslo"),
            ("Job Overview", 8, "Visa Sponsorship", "No"),
            ("Qualifications Summary", 11, "Experience Min (Yrs)", "0"),
        ],
    )


def test_detail_lookup_resolves_routes_to_latest_labelled_row(run):
    routes = ["/jobs/a/apply", "/jobs/b", "/Jobs/a", "/jobs/", None]
    responses = run(
        "job_detail_lookup",
        detail_requests=[
            {"request_id": request_id, "pathname": route}
            for request_id, route in enumerate(routes)
        ],
        staged_postings=[
            posting("a", 1, "2.html", job_title="Second"),
            posting("a", 1, "1.html", location="Oslo"),
            posting("b"),
        ],
        posting_labels=[label("a"), label("a")],
    )
    details = ("Job Details", "N/A", "Oslo", "No description available.", None)
    null_details = [None] * 5
    assert_rows(
        responses,
        [
            (0, "a", "found", *details),
            (1, "b", "not_found", *null_details),
            *((n, None, "no_id", *null_details) for n in (2, 3, 4)),
        ],
    )


def test_chart_movers_include_previous_rank_outside_top_n(run, caplog):
    last_week = [
        posting(job_id, 9, company_name=name) for job_id, name in zip("1234", "AABC")
    ]
    this_week = [
        posting(job_id, 10, company_name=name) for job_id, name in zip("4566", "CCDD")
    ]
    movers = run(
        "weekly_chart_movers",
        staged_postings=last_week + this_week,
        posting_labels=list(map(label, "123456")),
        chart_catalogue=[
            {"chart_path": path, "chart_group": "general", "top_n": 2}
            for path in ("company_name", "salary")
        ],
    )
    expected = [
        (day(3), 1, "A", 2, None),
        (day(3), 2, "B", 1, None),
        (day(10), 1, "C", 2, 3),
        (day(10), 2, "D", 1, None),
    ]
    assert_rows(movers.drop("chart_path"), expected)
    assert "Chart salary names neither" in caplog.text


def test_extracts_experience_years_from_text(run):
    cases = {
        "2 years, better 1-6 years": ("range", 1, 6),
        "3+ YEARS": ("plus", 3, None),
        "1year": ("single", 1, None),
        "125 years": ("none", None, None),
        "2.5 years or 4 yearly": ("none", None, None),
    }
    staged = [posting(text, job_description=text) for text in cases]
    assert_rows(
        run("experience_years_from_text", staged_postings=staged),
        [(text, *row) for text, row in cases.items()],
    )


def test_standardises_posted_dates(run):
    raw_dates = {
        "a": [" Reposted 2 weeks ago", "3 hours ago"],
        "b": ["28/02/2025", "2025-02-30"],
        "c": ["yesterday"],
    }
    staged = [
        posting(job_id, 20, reposted_info=text)
        for job_id, texts in raw_dates.items()
        for text in texts
    ]
    expected = [
        ("a", day(6), 2, 0, True),
        ("b", date(2025, 2, 28), 1, 1, False),
        ("c", None, 0, 1, False),
    ]
    assert_rows(run("standardise_posted_dates", staged_postings=staged), expected)


def test_standardises_work_models(run):
    labels = [
        label(
            "a",
            locations=["new  YORK", "Berlin ", "New York", " "],
            remote_status="hybrid",
        ),
        label(None, specification_level="Not Specified"),
    ]
    location_row = (
        "a",
        ["Berlin", "New York"],
        "Not Specified",
        "Specific Location / Remote Status Identified",
        True,
    )
    assert_rows(
        run("standardise_work_model", posting_labels=labels),
        [location_row, (None, [], "Not Specified", "Not Specified", False)],
    )


def test_applicant_growth_per_day(run):
    counts = [
        ("a", 1, "Over 100 applicants"),
        ("a", 1, "7"),
        ("a", 5, "1,204 applicants"),
        ("b", 1, "3"),
        ("c", 1, "many"),
    ]
    staged = [
        posting(job_id, load_day, applicant_count=text)
        for job_id, load_day, text in counts
    ]
    expected = [
        ("a", 2, day(1), 100, day(5), 1204, 276.0),
        ("b", 1, day(1), 3, day(1), 3, None),
    ]
    assert_rows(run("applicant_growth", staged_postings=staged), expected)


def test_posting_lifetimes(run):
    expected = [
        ("a", day(1), day(5), 5, 3, 2, 2, True),
        ("b", day(2), day(4), 3, 2, 1, 2, False),
    ]
    assert_rows(run("posting_lifetimes", staged_postings=PRESENCE), expected)


def test_daily_posting_churn(run):
    assert_rows(
        run("daily_posting_churn", staged_postings=PRESENCE),
        [
            (day(1), None, 1, 1, 0, 0, 0),
            (day(2), day(1), 2, 1, 1, 0, 0),
            (day(4), day(2), 1, 0, 1, 0, 1),
            (day(5), day(4), 1, 0, 0, 1, 1),
        ],
    )


def test_one_to_one_audit_reports_cardinality_and_logs_null_keys(run, caplog):
    labels = list(map(label, ["a", "a", "c", "x", None, None]))
    audit = run(
        "one_to_one_audit",
        staged_postings=[*PRESENCE, posting("c")],
        posting_labels=labels,
    )
    expected = [
        ("a", 4, 3, 2, "repeated_label"),
        ("b", 2, 2, 0, "unlabelled"),
        ("c", 1, 1, 1, "ok"),
        ("x", 0, 0, 1, "orphan_label"),
    ]
    assert_rows(audit, expected)
    assert "2 label rows have no job_id" in caplog.text


def test_column_profile(run):
    staged = [
        posting("a", job_title=title)
        for title in (None, "\u00a0", "nan", "nan", "😀 dev")
    ]
    profile = run("staging_column_profile", staged_postings=staged).filter(
        "column_name IN ('job_title', 'location')"
    )
    assert_rows(
        profile,
        [
            (day(1), "job_title", 5, 1, 1, 2, 3, 5),
            (day(1), "location", 5, 5, 0, 0, 0, None),
        ],
    )


def test_field_coverage(run):
    labels = [
        label(None),
        label("a", locations=[" ", None]),
        label("a", locations=["x"]),
        label("b", paid_time_off_days=0),
    ]
    coverage = run("label_field_coverage", posting_labels=labels).filter(
        "leaf_path RLIKE '(locations|_days)$'"
    )
    assert_rows(
        coverage,
        [
            ("location_and_work_model.locations", 2, 1, 1, 0.25),
            ("benefits.paid_time_off_days", 3, 0, 1, 0.25),
        ],
    )


def test_repeat_label_agreement(run):
    labels = [
        label("a", locations=["x", "y"], role_title="T"),
        label("a", locations=["y", None, "x", "x"]),
        label("b", locations=[]),
        label("b"),
        label("once", role_title="T"),
    ]
    agreement = run("repeat_label_agreement", posting_labels=labels).filter(
        "leaf_path RLIKE '(locations|role_title)$'"
    )
    assert_rows(
        agreement,
        [
            ("location_and_work_model.locations", 2, 2, 1.0),
            ("job_summary.role_title", 2, 1, 0.5),
        ],
    )


def test_crosscheck_compares_job_board_fields_with_labels(run):
    staged = [
        posting("a", 1, workplace_type="Hybrid"),
        posting("a", 2, workplace_type="Remote "),
        posting("b", workplace_type="remote"),
    ]
    labels = [label("a", remote_status="Fully Remote")] * 2 + [
        label("b", remote_status="None")
    ]
    assert_rows(
        run("board_label_crosscheck", staged_postings=staged, posting_labels=labels),
        [
            ("work_model", "remote", "fully remote", 1, 0.5),
            ("work_model", "remote", "unknown", 1, 0.5),
            ("seniority", "unknown", "unknown", 2, 1.0),
        ],
    )


def test_page_validation_statuses(run):
    files = {
        "a.HTML": "<html>",
        "b.html": None,
        "c.htm": "",
        "d.html": "<HTML>",
        "e.html": "<html></HTML>",
    }
    pages = [
        {"run_at": MORNING, "source_file": name, "html": html}
        for name, html in files.items()
    ]
    assert_rows(
        run("page_validation_report", job_pages=pages).drop("run_at"),
        [
            ("other_file", 1, 6, "a.HTML", 0.2),
            ("empty", 2, 0, "b.html", 0.4),
            ("cut_short", 1, 6, "d.html", 0.2),
            ("valid", 1, 13, "e.html", 0.2),
        ],
    )


def test_link_id_audit_by_extraction_rule(run):
    links = [
        "/view/12345678",
        "/jobs/87654321",
        "/x/1234567890",
        "/x-12345678",
        "/x?id=12345678",
    ]
    staged = [posting("a", 1, "p_id12345678.html", job_link=link) for link in links]
    audit = run("link_id_audit", staged_postings=staged).drop("ingestion_date")
    assert_rows(audit, [(1, 2, 2, 1), (2, 1, 1, 1), (3, 1, 1, 0), (0, 1, 0, 0)])


def test_scrape_funnel_counts_each_stage(run):
    search = {
        "search_id": 1,
        "seen_at": MORNING,
        "keywords": "data",
        "search_location": "Oslo",
    }
    cards = [
        {**search, "sighting_id": sighting_id, "job_id": job_id}
        for sighting_id, job_id in enumerate(["a", "a", "b", "c", "", None])
    ]
    funnel = run(
        "scrape_funnel",
        card_sightings=cards + cards[:1],
        staged_postings=[posting("a"), posting("b"), posting("c", 2)],
        posting_labels=[label("a"), label("c")],
    )
    assert_rows(funnel, [(day(1), "data", "Oslo", 1, 6, 3, 2, 1)])
