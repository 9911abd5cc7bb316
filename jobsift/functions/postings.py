"""Extract structured fields from a posting's free text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    regexp_substr,
    replace,
    substring_index,
    when,
)

from jobsift.functions.text import normalise_category, extract_first_match

# Descriptions above this many characters may not fit the model's context window.
LONG_DESCRIPTION_CHARS = 10_000

_FIRST_NUMBER_PATTERN = r"(?i)[0-9](?<![0-9.,][0-9])[0-9]? *"
_YEARS_PATTERN = r"years?(?![a-z])"
# Years-of-experience patterns, most specific first: '1-6 years', '3+ years', '2 years'.
_EXPERIENCE_PATTERNS = (
    _FIRST_NUMBER_PATTERN + r"(?:-|–|to) *[0-9]{1,2} *" + _YEARS_PATTERN,
    _FIRST_NUMBER_PATTERN + r"\+ *" + _YEARS_PATTERN,
    _FIRST_NUMBER_PATTERN + _YEARS_PATTERN,
)


def is_remote(workplace_type: Column | str) -> Column:
    """Check whether the workplace type mentions remote work; false for null."""
    return coalesce(lower(workplace_type).contains("remote"), lit(False))


def country(location: Column | str) -> Column:
    """Extract the last part of 'City, Region, Country' as a normalised grouping key."""
    return normalise_category(substring_index(location, ",", -1))


def parse_applicant_count(applicant_count: Column | str) -> Column:
    """The number in '1,204 applicants' or 'Over 100 applicants'; null if absent or implausibly long."""
    digits = extract_first_match(
        replace(applicant_count, lit(",")), r"^[^0-9]*+([0-9]{1,9})(?![0-9])"
    )
    return digits.cast("bigint")


def extract_experience_phrase(description: Column | str) -> Column:
    """Return the first match of the most specific years-of-experience pattern that matches, or null."""
    return coalesce(
        *(regexp_substr(description, lit(pattern)) for pattern in _EXPERIENCE_PATTERNS)
    )


def parse_experience_years(phrase: Column) -> dict[str, Column]:
    """Parse the output of `extract_experience_phrase` into phrase_kind, years_min and years_max columns."""
    years_max = extract_first_match(phrase, r"^[0-9]+[^0-9]+([0-9]+)").cast("int")
    return {
        "phrase_kind": when(phrase.isNull(), "none")
        .when(years_max.isNotNull(), "range")
        .when(phrase.contains("+"), "plus")
        .otherwise("single"),
        "years_min": extract_first_match(phrase, r"^([0-9]+)").cast("int"),
        "years_max": years_max,
    }
