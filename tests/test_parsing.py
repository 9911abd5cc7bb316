"""Tests for field extraction from saved HTML pages, the parse job and the raw zone."""

import time
from datetime import datetime, timedelta, timezone
from unittest import mock

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from jobsift.operators.html import PageReader, Selector
from jobsift.plans.ingest.parsing import (
    parse_and_land,
    parse_folder,
    parse_pages,
    parse_pages_to_records,
)
from jobsift.plans.ingest.raw_zone import write_raw_pages
from jobsift.plans.quality.scraping import selector_hit_rates
from jobsift.schemas import RECORD_COLUMNS
from tests import plain
from tests.awkward import SELECTORS, page
from tests.support import assert_rows, day, make_dataframe, stopped_at, table_rows

MORNING = datetime(2025, 3, 1, 6)
EVENING = datetime(2025, 3, 1, 18)


def usable_pages_and_selectors(data_dir):
    selectors = [Selector(**row) for row in table_rows(data_dir, "page_selectors")]
    return list(filter(plain.is_page, table_rows(data_dir, "job_pages"))), selectors


def test_records_match_reference_parser(spark, data_dir):
    pages, selectors = usable_pages_and_selectors(data_dir)
    expected = [
        (
            row["page_id"],
            row["run_at"].date(),
            *plain.parse_page_record(row, selectors).values(),
        )
        for row in pages
    ]
    assert_rows(parse_pages_to_records(spark, data_dir), expected)


def test_hit_rates_match_reference_parser(spark, data_dir):
    pages, selectors = usable_pages_and_selectors(data_dir)
    expected, previous_rates = [], {}
    for run_at in sorted({row["run_at"] for row in pages}):
        extracted = [
            plain.extract_page_fields(row["html"], selectors)
            for row in pages
            if row["run_at"] == run_at
        ]
        for field, _, _ in selectors:
            hits = sum(field in fields for fields in extracted)
            rate = hits / len(extracted)
            change = rate - previous_rates[field] if field in previous_rates else None
            expected.append((run_at, field, len(extracted), hits, rate, change))
            previous_rates[field] = rate
    assert_rows(selector_hit_rates(spark, data_dir), expected)


TAGS = st.sampled_from(["div", "span"])
MARKUP = st.recursive(
    st.sampled_from(
        [
            "a",
            " b&amp;c ",
            "<!-- <div> -->",
            "<br>",
            "<script><div>x</div></script>",
            "&nbsp;",
        ]
    ),
    lambda children: st.builds(
        lambda tag, attributes, content: f"<{tag}{attributes}>{''.join(content)}</{tag}>",
        TAGS,
        st.sampled_from(["", ' class="a"', ' class="ab a"', " id='x' class=ab"]),
        st.lists(children, max_size=4),
    ),
    max_leaves=25,
)
COMPOUNDS = st.sampled_from(
    [
        "div",
        "span",
        ".a",
        "#x",
        "[class*='b']",
        "div:first-child",
        "span:nth-child(2)",
        "div:nth-of-type(2)",
    ]
)
SELECTOR_STEPS = st.lists(
    st.tuples(st.sampled_from([" ", " > "]), COMPOUNDS), max_size=2
)


@settings(max_examples=400, deadline=None, derandomize=True, database=None)
@given(st.lists(MARKUP, max_size=3), COMPOUNDS, SELECTOR_STEPS)
def test_generated_selectors_match_reference_parser(
    fragments, first_compound, extra_steps
):
    html = "".join(fragments)
    selector = first_compound + "".join(map("".join, extra_steps))
    selectors = [
        Selector("lines", selector, "lines"),
        Selector("classes", selector, "class"),
    ]
    assert PageReader(selectors).read(html) == plain.extract_page_fields(
        html, selectors
    )


# Synthetic, intentionally malformed HTML.
@pytest.mark.parametrize(
    ("html", "selector", "expected"),
    [
        ("<p>cut <b>off", "p", "cut\noff"),
        ('<p>cut<a href="inside a tag', "p", "cut"),
        ("<p>cut<!-- inside <b>a comment", "p", "cut"),
        ("<p>cut<script>inside <b>a script", "p", "cut"),
        ("<ul><li>one<li>two<li>three</ul>", "li:nth-child(2)", "two"),
        ("<div><p>in<i>side</div>outside", "div", "in\nside"),
        ("<div>stray</span></div>outside", "div", "stray"),
        ("<div><svg><path d='1'/><g/></svg><b>bold</b></div>", "div > b", "bold"),
        ("<p>1 < 2 &#" + "9" * 5000 + "<", "i", None),
        ("<scripted>text</scripted>", "scripted", "text"),
        (
            "<title><h1>no</h1></title><textarea><h1>no</h1></textarea><h1>yes</h1>",
            "h1",
            "yes",
        ),
        ("<title>a <b> &amp; c</title>", "title", "a <b> & c"),
        ("<div id=d><p>intro<div class=m>text", "#d > div.m", "text"),
        ("<ul><li><b>a<li>b</ul>", "ul > li:nth-child(2)", "b"),
        ("<ul><li>a<ol><li>b<li>c</ol></ul>", "ul > li", "a\nb\nc"),
        ("<p>a<![odd]>b &c", "p", "a\nb &c"),
    ],
    ids=range(16),
)
def test_parses_malformed_html(html, selector, expected):
    assert (
        PageReader([Selector("field", selector, "lines")]).read(html).get("field")
        == expected
    )


def test_unmatched_end_tags_are_parsed_in_linear_time():
    start_time = time.process_time()
    PageReader(SELECTORS).read("<b>" * 16_000 + "</i>" * 16_000)
    assert time.process_time() - start_time < 1


def test_page_is_skipped_when_reader_raises(spark):
    original_read = PageReader.read

    def failing_read(reader, html):
        if "fatal" in html:
            raise RuntimeError("made-up failure")
        return original_read(reader, html)

    pages = [
        {"source_file": f"{title}.html", "html": page("10000001", title)}
        for title in ("fine", "fatal")
    ]
    with mock.patch.object(PageReader, "read", failing_read):
        parsed = parse_pages(make_dataframe(spark, "job_pages", pages), SELECTORS)
    assert_rows(
        parsed.select("job_title", "reason"), [("fine", None), (None, "unparsable")]
    )


def test_unsupported_selector_is_rejected():
    with pytest.raises(ValueError, match="Unsupported"):
        PageReader([Selector("field", "a + b", "text")])


def test_folder_is_parsed_and_bad_files_are_reported(spark, tmp_path):
    pages_dir = tmp_path / "run [1] é"
    (pages_dir / "sub=1").mkdir(parents=True)
    (pages_dir / "sub=1" / "nested.html").write_text(page("10000009"))
    (pages_dir / "a b+%20é.html").write_text(page("10000001", title="Ingénieur"))
    (pages_dir / "no_id.htm").write_text(page(None))
    (pages_dir / "empty.html").write_text("")
    (pages_dir / ".hidden.html").write_text("sign in")
    (pages_dir / "notes.txt").write_text(page("10000002"))
    # Simulate corrupt files: an invalid encoding and a checksum mismatch.
    (pages_dir / "latin.html").write_bytes("<html>é".encode("latin-1"))
    (pages_dir / "damaged.html").write_text(page("10000003"))
    (pages_dir / ".damaged.html.crc").write_bytes(b"crc\0\0\0\2\0\0\0\0\0")
    non_utc_run_at = datetime(2025, 3, 1, 23, tzinfo=timezone(timedelta(hours=-5)))

    result = parse_folder(
        spark,
        pages_dir,
        tmp_path / "landing",
        SELECTORS,
        non_utc_run_at,
        keep_without_id=False,
    )

    assert dict(result.skipped.select("source_file", "reason").collect()) == {
        "empty.html": "empty",
        ".hidden.html": "not_html",
        "notes.txt": "other_file",
        "latin.html": "unreadable",
        "damaged.html": "unreadable",
    }
    landed = pq.read_table(tmp_path / "landing" / "postings_2025-03-02.parquet")
    assert landed.column_names == list(RECORD_COLUMNS)
    assert landed.select(["job_id", "job_title", "source_file"]).to_pylist() == [
        {"job_id": "10000001", "job_title": "Ingénieur", "source_file": "a b+%20é.html"}
    ]


def test_missing_or_empty_folder_writes_nothing(spark, tmp_path):
    (tmp_path / "empty").mkdir()
    for name in ("missing", "empty"):
        assert (
            parse_folder(
                spark, tmp_path / name, tmp_path / "landing", SELECTORS
            ).page_count
            == 0
        )
    assert not (tmp_path / "landing").exists()


def test_landing_file_is_overwritten_only_by_later_nonempty_run(spark, tmp_path):
    def land_runs(*runs):
        rows = [
            {"run_at": run_at, "source_file": "a.html", "html": html}
            for run_at, html in runs
        ]
        parse_and_land(
            make_dataframe(spark, "job_pages", rows), SELECTORS, str(tmp_path)
        )
        return pq.read_table(tmp_path / "postings_2025-03-01.parquet")[
            "job_id"
        ].to_pylist()

    assert land_runs((EVENING, page("10000002")), (MORNING, page("10000001"))) == [
        "10000002"
    ]
    with stopped_at("_replaced"):
        land_runs((EVENING, page("10000003")))
    assert land_runs((EVENING, "sign in")) == ["10000002"]
    assert land_runs((EVENING, page("10000003"))) == ["10000003"]


def test_raw_zone_rewrite_overwrites_only_matching_run(spark, tmp_path):
    def write_run(run_at, *texts):
        metadata = {
            "keywords": "k",
            "search_location": "l",
            "page_num": 1,
            "card_job_id": "1",
            "run_at": run_at,
        }
        rows = [
            {**metadata, "page_id": page_id, "html": html}
            for page_id, html in enumerate(texts)
        ]
        return write_raw_pages(
            make_dataframe(spark, "job_pages", rows), str(tmp_path / "raw")
        )

    write_run(MORNING, "first")
    write_run(EVENING, "evening")
    pages, skipped = write_run(MORNING, "overwritten", " <html>\r\n", None)
    assert_rows(
        pages.select("run_date", "html", "captures"),
        [(day(1), " <html>\r\n", 2), (day(1), "evening", 1)],
    )
    assert skipped == 1
