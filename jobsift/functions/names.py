"""Build and parse URLs, routes and file names that contain posting ids, dates and buckets."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    format_string,
    lit,
    regexp_extract,
    substring_index,
    when,
)

from jobsift.functions.dates import parse_iso_date
from jobsift.functions.text import extract_first_match, slugify

LANDING_PREFIX = "postings_"
LANDING_SUFFIX = ".parquet"
DETAIL_ROUTE = "/jobs/"

# Posting id extraction rules, most reliable first: (pattern, whether to also search the query string).
LINK_ID_RULES = (
    (r"/(?:view|jobs|postings|opportunities)/([0-9]{8,})", True),
    (r"/([0-9]{10,})", False),
    (r"([0-9]{8,})", False),
)


def _extract_ids_by_rule(url: Column | str) -> list[Column]:
    path = substring_index(url, "?", 1)
    return [
        extract_first_match(url if include_query else path, pattern)
        for pattern, include_query in LINK_ID_RULES
    ]


def link_id(url: Column | str) -> Column:
    """Extract the posting id from a URL using the first matching rule."""
    return coalesce(*_extract_ids_by_rule(url))


def link_id_rule(url: Column | str) -> Column:
    """Return the 1-based index of the rule used by `link_id`, or 0 if no rule matches."""
    matches = [
        when(job_id.isNotNull(), index)
        for index, job_id in enumerate(_extract_ids_by_rule(url), start=1)
    ]
    return coalesce(*matches, lit(0))


def build_page_file_name(
    keywords: str, location: str, page_num: str, job_id: str
) -> Column:
    """Build a page's raw zone file name from the keywords, location, page number and job id columns."""
    return format_string(
        "board_%s_%s_p%02d_id%s.html",
        slugify(keywords),
        slugify(location),
        page_num,
        job_id,
    )


def card_id(file_name: Column | str) -> Column:
    """Extract the clicked job card's id from a file name produced by `build_page_file_name`."""
    return extract_first_match(file_name, r"_id([0-9]+)\.html\z")


def build_detail_route(job_id: Column | str) -> Column:
    """Build the dashboard route for a posting's detail page."""
    return concat(lit(DETAIL_ROUTE), job_id)


def parse_route_id(pathname: Column | str) -> Column:
    """Return the posting id from a dashboard detail route, or null for any other route."""
    return extract_first_match(pathname, f"^{DETAIL_ROUTE}([^/]*)")


def base_name(path: Column | str) -> Column:
    """Return the part of the path after the last slash."""
    return substring_index(path, "/", -1)


def parse_bucket_and_key(uri: Column | str) -> tuple[Column, Column]:
    """Split scheme://bucket/key into bucket and key. Both are null if either is missing."""
    pattern = r"(?s)^[^:/]+://([^/]+)/(.+)\z"
    return extract_first_match(uri, pattern, 1), extract_first_match(uri, pattern, 2)


def build_landing_file_name(day: date, prefix: str = LANDING_PREFIX) -> str:
    """Build the landing file name for a date."""
    return f"{prefix}{day.isoformat()}{LANDING_SUFFIX}"


def is_landing_file(path: Column | str, prefix: str = LANDING_PREFIX) -> Column:
    """Check whether the base name has the landing file prefix and suffix. A date is not required."""
    name = base_name(path)
    return name.startswith(prefix) & name.endswith(LANDING_SUFFIX)


def parse_landing_date(path: Column | str, prefix: str = LANDING_PREFIX) -> Column:
    """Parse the date in a name produced by `build_landing_file_name`; null for other names and invalid dates."""
    return parse_iso_date(
        regexp_extract(
            base_name(path), rf"^\Q{prefix}\E(.{{10}})\Q{LANDING_SUFFIX}\E\z", 1
        )
    )
