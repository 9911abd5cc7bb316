"""Trim, normalise, clean and tokenise text. Whitespace always follows the Unicode definition."""

import json
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    col,
    concat,
    from_json,
    lit,
    lower,
    ltrim,
    nullif,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sha2,
    split,
    substr,
    substring,
    transform,
    translate,
    trim,
    upper,
    when,
)

# Every code point with the Unicode White_Space property.
WHITESPACE = "\t\n\v\f\r " + "".join(
    map(
        chr,
        (
            0x85,
            0xA0,
            0x1680,
            *range(0x2000, 0x200B),
            0x2028,
            0x2029,
            0x202F,
            0x205F,
            0x3000,
        ),
    )
)
# Placeholder strings that legacy loads wrote instead of null.
NULL_PLACEHOLDERS = ("None", "nan")
UNKNOWN = "unknown"
MAX_SLUG_LENGTH = 50

_WHITESPACE_PATTERN = r"\p{IsWhite_Space}+"
_UNSAFE_FILENAME_CHARS = "\\/*?:\"<>|'."
# '+', '#' and '.' count as word characters because technology names contain them.
_NON_WORD_PATTERN = r"[^\p{L}\p{N}+#.]+"
_TOKEN_PATTERN = r"(?<!\.)[\p{L}\p{N}+#.]*[\p{L}\p{N}+#]"


def string_array_literal(values: Iterable[str]) -> Column:
    """Build a constant string array, which may be empty, from a single literal regardless of its length."""
    return from_json(lit(json.dumps(list(values))), "array<string>")


def trim_whitespace(text: Column | str) -> Column:
    """Remove leading and trailing whitespace."""
    return btrim(text, lit(WHITESPACE))


def has_text(text: Column | str) -> Column:
    """Check whether the text contains a non-whitespace character; false for null."""
    return coalesce(ltrim(text, lit(WHITESPACE)) != "", lit(False))


def folded(text: Column | str) -> Column:
    """Trim and lowercase the text for case-insensitive comparison."""
    return lower(trim_whitespace(text))


def collapse_whitespace(text: Column | str) -> Column:
    """Trim the text and collapse consecutive whitespace into a single space."""
    return trim(regexp_replace(text, _WHITESPACE_PATTERN, " "))


def null_if_empty(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def null_if_placeholder(lowercase_text: Column) -> Column:
    """Replace empty strings and missing-value placeholders with null."""
    placeholders = ("", *(word.lower() for word in NULL_PLACEHOLDERS))
    return reduce(
        lambda text, placeholder: nullif(text, lit(placeholder)),
        placeholders,
        lowercase_text,
    )


def normalise_category(text: Column | str) -> Column:
    """Trim and lowercase job board text for grouping. Null, blank and placeholder values become 'unknown'."""
    return coalesce(null_if_placeholder(folded(text)), lit(UNKNOWN))


def normalise_label(text: Column | str) -> Column:
    """Trim and lowercase a label for grouping. Null and blank values become 'unknown'."""
    return coalesce(null_if_empty(folded(text)), lit(UNKNOWN))


def normalise_text(text: Column | str) -> Column:
    """Normalise to lowercase words separated by single spaces; null if the result is empty or a placeholder."""
    return null_if_placeholder(
        trim(regexp_replace(lower(text), _NON_WORD_PATTERN, " "))
    )


def tokens(text: Column | str) -> Column:
    """Tokenise the text into lowercase words without trailing full stops."""
    return regexp_extract_all(lower(text), lit(_TOKEN_PATTERN), 0)


def capitalise_words(text: Column | str, lower_rest: bool = True) -> Column:
    """Uppercase the first character of each space-separated word and, by default, lowercase the rest."""

    def capitalise(word: Column) -> Column:
        rest = substr(word, lit(2))
        return concat(upper(substring(word, 1, 1)), lower(rest) if lower_rest else rest)

    return array_join(transform(split(text, " "), capitalise), " ")


def slugify(text: Column | str) -> Column:
    """Convert the text to a short slug that is safe to use in a file name."""
    sanitised = translate(
        substring(text, 1, MAX_SLUG_LENGTH), _UNSAFE_FILENAME_CHARS, ""
    )
    return btrim(regexp_replace(sanitised, _WHITESPACE_PATTERN, "_"), lit("_"))


def extract_first_match(text: Column | str, pattern: str, group: int = 1) -> Column:
    """Return a capture group from the first regex match, or null if there is no match."""
    return null_if_empty(regexp_extract(text, pattern, group))


def remove_blank_items(items: Column | str) -> Column:
    """Remove null and blank elements from an array."""
    return F.filter(items, has_text)


def fingerprint(text: Column | str) -> Column:
    """Return a compact comparison key, to avoid shuffling long strings.

    The key is the SHA-256 hex digest, or the text itself if it is shorter than a digest.
    """
    value = col(text) if isinstance(text, str) else text
    return when(octet_length(value) < 64, value).otherwise(sha2(value, 256))
