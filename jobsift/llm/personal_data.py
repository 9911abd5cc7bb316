"""Column expressions for detecting personally identifiable information (PII) in text.

A *mention* is a matched span of text. Its *identity* is its normalised value, with case and formatting removed,
so two mentions with the same identity refer to the same entity.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    concat,
    concat_ws,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    split,
    upper,
    when,
    zip_with,
)

# Common given names by script and gender.
GIVEN_NAMES = {
    "latin female": (
        "Alice Amanda Anna Barbara Camille Carmen Claire Elena Elizabeth Emily Emma Fatima Greta Hannah Ingrid Isabel "
        "Jane Jennifer Jessica Julia Karen Laura Linda Lucía Maria María Marie Mary Monika Olivia Patricia Priya "
        "Sarah Sophie Susan Ursula"
    ),
    "latin male": (
        "Ahmed Andrew Antonio Bob Carlos Charles Daniel David Diego François George Hans Henry Jacques James Javier "
        "John José Joseph Juan Jürgen Klaus Louis Lukas Matthew Michael Miguel Mohammed Pablo Paul Peter Pierre "
        "Richard Robert Thomas William"
    ),
    "cyrillic female": "Анастасия Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия",
    "cyrillic male": "Александр Алексей Андрей Борис Владимир Дмитрий Иван Максим Михаил Николай Павел Сергей",
    "greek female": "Αγγελική Αικατερίνη Βασιλική Γεωργία Δήμητρα Ελένη Μαρία Σοφία",
    "greek male": "Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Παναγιώτης Χρήστος",
}

HEX_DIGIT_PATTERN = "[0-9A-Fa-f]"
HEX_GROUP_PATTERN = f"(?::{HEX_DIGIT_PATTERN}{{1,4}})"
OCTET_PATTERN = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
# Regex for each PII type, in match priority order.
PII_PATTERNS = {
    "email": r"[\p{L}\p{N}_][\p{L}\p{N}._%+-]{0,255}+@(?:[\p{L}\p{N}-]++\.){1,9}\p{L}{2,}",
    "iban": r"[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2}(?: ?(?=[A-Z]{0,3}\d)[A-Z0-9]{4}){1,5}(?: ?\d{1,3})?",
    "card": r"\d{16}|\d{4}(?: \d{4}){3}|\d{4}(?:-\d{4}){3}|3[47]\d{2}[ -]?\d{6}[ -]?\d{5}",
    "ip": rf"(?<!\d\.)(?:{OCTET_PATTERN}\.){{3}}{OCTET_PATTERN}(?!\.\d)",
    # Global and local addresses. The first group distinguishes them from code identifiers such as `face::add`.
    "ipv6": rf"(?:[23]{HEX_DIGIT_PATTERN}{{3}}|[Ff][C-Ec-e]\d{HEX_DIGIT_PATTERN})(?:{HEX_GROUP_PATTERN}{{7}}|{HEX_GROUP_PATTERN}{{0,5}}:{HEX_GROUP_PATTERN}{{1,6}})",
    "mac": rf"(?<!\b{HEX_DIGIT_PATTERN}{{2}}:){HEX_DIGIT_PATTERN}{{2}}(?::{HEX_DIGIT_PATTERN}{{2}}){{5}}(?!:{HEX_DIGIT_PATTERN})",
    "ssn": r"\d{3}-\d{2}-\d{4}",
    "phone": r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ .-]?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+\d{1,3}(?:[ .-]?\d){7,12}",
}
# PII types whose spaces, dashes and brackets are only formatting.
KINDS_WITH_SEPARATORS = ("iban", "card", "ssn", "phone")
COUNTRY_CODE_PATTERN = r"^\+(?:\d{1,3}(?=\D)|\d)"

BEGINS = r"(?<![\p{L}\p{N}])"
ENDS = r"(?![\p{L}\p{N}])"
STRUCTURED_PII_PATTERN = "|".join(PII_PATTERNS.values())
HONORIFIC_PATTERN = r"(?:(?:Mr|Mrs|Ms|Dr|Prof|Mme|Sr|Sra)\.?|Miss|Herr|Frau|Monsieur|Madame|Señor|Señora)"
FAMILY_NAME_PATTERN = r"(?:\p{Lu}['’])?\p{Lu}\p{Ll}++(?:-?\p{Lu}\p{Ll}++)?"


def flatten_name_pools(pools: Mapping[str, str]) -> list[str]:
    """Flatten pools such as `GIVEN_NAMES`, validating that each name can be substituted within exactly one pool."""
    names = [name for pool in pools.values() for name in pool.split()]
    if (
        not pools
        or any(len(pool.split()) < 2 for pool in pools.values())
        or len(set(names)) < len(names)
    ):
        raise ValueError(
            "Each list needs two given names or more, and no name may be listed twice"
        )
    if invalid_names := [
        name
        for name in names
        if not (name.isalpha() and name.istitle() and len(name) > 1)
    ]:
        raise ValueError(
            f"A given name must be one capitalised word, unlike {invalid_names[0]!r}"
        )
    return names


def _build_full_name_pattern(given_names: Sequence[str]) -> str:
    """Build a regex that treats a capitalised word as a name only after an honorific or a known given name."""
    return (
        rf"(?=\p{{Lu}}\p{{Ll}}++\.? \p{{Lu}}){BEGINS}(?:(?:{HONORIFIC_PATTERN}|{'|'.join(given_names)}) ){{1,4}}"
        rf"(?:\p{{Lu}}\. )?{FAMILY_NAME_PATTERN}{ENDS}"
    )


def has_personal_data(text: Column, given_names: Sequence[str]) -> Column:
    """Check whether the text may contain PII. Most texts have no digit or @ and skip the more expensive regex."""
    return text.rlike("[0-9@]") & text.rlike(
        f"{BEGINS}(?:{STRUCTURED_PII_PATTERN}){ENDS}"
    ) | text.rlike(_build_full_name_pattern(given_names))


def build_mention_pattern(text: Column, given_names: Sequence[str]) -> Column:
    """Build a per-row regex for PII mentions. Each word of a detected full name also matches anywhere on its own."""
    name_words = split(
        array_join(
            regexp_extract_all(text, lit(_build_full_name_pattern(given_names)), 0), " "
        ),
        " ",
    )
    names = F.filter(
        array_distinct(name_words),
        lambda word: ~word.rlike(rf"^(?:{HONORIFIC_PATTERN}|\p{{Lu}}\.|)$"),
    )
    # Sort descending so a compound name is tried before its prefix.
    alternatives = concat_ws(
        "|", lit(STRUCTURED_PII_PATTERN), sort_array(names, asc=False)
    )
    return concat(lit(f"{BEGINS}(?:"), alternatives, lit(f"){ENDS}"))


def classify_mention(mention: Column, given_names: Sequence[str]) -> Column:
    """Return the mention's PII type: a key of `PII_PATTERNS`, 'given_name' or 'family_name'."""
    given_name_case = when(mention.isin(*given_names), "given_name")
    case_expr = reduce(
        lambda acc, kind: acc.when(mention.rlike(f"^(?:{PII_PATTERNS[kind]})$"), kind),
        PII_PATTERNS,
        given_name_case,
    )
    return case_expr.otherwise("family_name")


def normalise_mention(kind: Column, mention: Column) -> Column:
    """Lowercase the mention and strip formatting separators and any phone country code."""
    stripped = regexp_replace(mention, f"{COUNTRY_CODE_PATTERN}|[^0-9A-Z]", "")
    return lower(when(kind.isin(*KINDS_WITH_SEPARATORS), stripped).otherwise(mention))


def format_like_mention(kind: Column, mention: Column, replacement: Column) -> Column:
    """Apply the mention's case and formatting to a normalised replacement value."""
    separators = split(regexp_replace(mention, COUNTRY_CODE_PATTERN, ""), "[0-9A-Z]")
    interleaved = zip_with(
        separators,
        split(upper(replacement), ""),
        lambda sep, char: concat_ws("", sep, char),
    )
    cased_chars = zip_with(
        split(mention, ""),
        split(replacement, ""),
        lambda original, char: when(original != lower(original), upper(char)).otherwise(
            char
        ),
    )
    formatted = concat(
        regexp_extract(mention, COUNTRY_CODE_PATTERN, 0), array_join(interleaved, "")
    )
    return when(kind.isin(*KINDS_WITH_SEPARATORS), formatted).otherwise(
        array_join(cased_chars, "")
    )
