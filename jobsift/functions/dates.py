"""Date parsing helpers. Invalid dates return null instead of raising an error."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    create_map,
    date_sub,
    lit,
    regexp_extract,
    regexp_replace,
    trunc,
    try_element_at,
)

# Days per unit in the job board's relative dates, such as '2 weeks ago'.
DAYS_PER_UNIT = {"minute": 0, "hour": 0, "day": 1, "week": 7, "month": 30}

_RELATIVE_DATE_PATTERN = (
    rf"^(?:reposted ?)?([0-9]{{1,3}}) ({'|'.join(DAYS_PER_UNIT)})s? ago\z"
)
_ISO_DATE_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_DAY_FIRST_DATE_PATTERN = r"^([0-9]{2})/([0-9]{2})/([0-9]{4})\z"


def parse_iso_date(text: Column | str) -> Column:
    """Parse a date in strict yyyy-MM-dd format."""
    return regexp_extract(text, _ISO_DATE_PATTERN, 0).try_cast("date")


def posted_date(normalised_text: Column | str, reference_date: Column | str) -> Column:
    """Parse '2025-01-31' or '31/01/2025', or resolve 'reposted 2 weeks ago' against `reference_date`."""
    days_per_unit = create_map(
        *(lit(part) for entry in DAYS_PER_UNIT.items() for part in entry)
    )
    amount = regexp_extract(normalised_text, _RELATIVE_DATE_PATTERN, 1).try_cast("int")
    days_ago = (
        try_element_at(
            days_per_unit, regexp_extract(normalised_text, _RELATIVE_DATE_PATTERN, 2)
        )
        * amount
    )
    absolute_date = parse_iso_date(
        regexp_replace(normalised_text, _DAY_FIRST_DATE_PATTERN, "$3-$2-$1")
    )
    return coalesce(date_sub(reference_date, days_ago), absolute_date)


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before the given date."""
    return trunc(day, "week")


def moment(value: datetime) -> Column:
    """Return a UTC TIMESTAMP_NTZ literal, regardless of the session time zone. Naive values are treated as UTC."""
    naive_utc = value.astimezone(UTC).replace(tzinfo=None) if value.tzinfo else value
    return lit(naive_utc.isoformat()).cast("timestamp_ntz")
