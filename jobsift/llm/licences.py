"""Detect licences by hashing canonicalised text, using only built-in Spark functions.

Documents and known licences are normalised to the same canonical form, hashed, and joined on the digest. There is no
fuzzy matching, since changing one word makes a different licence. Each paragraph and line is looked up as well as
the full text, to find headers and notices within longer documents.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_position,
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_set,
    contains,
    create_map,
    explode,
    length,
    lit,
    lower,
    regexp_replace,
    replace,
    sha2,
    sort_array,
    split,
    struct,
    when,
)

from jobsift.llm.corpus import (
    document_key,
    let,
    create_literal_df,
    read_documents,
    text_or_empty,
)
from jobsift.llm.licence_texts import ALL_RIGHTS_RESERVED, get_known_licence_texts
from jobsift.sources.filesystem import decode_path, literal_path

SCOPES = ("text", "paragraph", "line")
# Shorter paragraphs, such as headings or addresses, are too generic to identify a licence.
MIN_PARAGRAPH_CHARS = 90

# Maps variants that are equivalent in licence text to their canonical spelling.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "authoris": "authoriz",
    "favour": "favor",
    "https": "http",
    "judgement": "judgment",
    "licenc": "licens",
    "noderivs": "noderivatives",
    "organis": "organiz",
    "owner": "holder",
    "programme": "program",
    "whilst": "while",
}
LINE_PREFIX_PATTERN = r"(?md)^[^\p{L}\p{N}\n©]*+"
# Matches a copyright statement up to the end of the line or the start of licence terms on the same line.
COPYRIGHT_PATTERN = (
    r"(?:copyright:? *(?:\(c\)|©|\d{4}|[<\[{])|c\) *\d{4}|©)"
    r".*?(?=all rights reserved|(?:licen[cs]ed|released) under|permission (?:is|to) |redistribution and use|$)"
)
LIST_NUMBER_PATTERN = r"(?:\d{1,2}|[a-z])[.)][ \t](?!\d)"
# These match canonicalised text: notice prefixes, and an optional title and "all rights reserved" before a licence.
NOTICE_PREFIX_PATTERN = (
    r"^(?:this(?:work|file|project|software|code|content|text|article|page)is)?"
    r"(?:licensed|released|distributed|published|available)under(?:thetermsof)?(?:the|a(?=creative|cc))?"
)
HEADING_PATTERN = (
    r"^(?:(?:the)?(?:mit|isc|bsd[23]clause)license(?:mit)?)?(?:allrightsreserved)?(?=.)"
)


def canonicalise_lines(text: Column) -> Column:
    """Lowercase text, normalise spelling, and strip copyright statements, list numbers, punctuation and spaces."""
    stripped = regexp_replace(
        lower(text),
        f"{LINE_PREFIX_PATTERN}(?:{COPYRIGHT_PATTERN}|{LIST_NUMBER_PATTERN})",
        "",
    )
    without_spaces = replace(replace(stripped, lit("&"), lit("and")), lit(" "))
    alphanumeric = regexp_replace(without_spaces, r"[^\p{L}\p{N}\n]+", "")
    return reduce(
        lambda acc, pair: replace(acc, lit(pair[0]), lit(pair[1])),
        EQUIVALENT_SPELLINGS.items(),
        alphanumeric,
    )


def _compute_digests(texts: DataFrame, *passthrough: Column | str) -> DataFrame:
    """Return the passthrough columns plus `scope`, canonical `length` and `digest` per text, paragraph and line."""

    def split_by_scope(canonical: Column) -> Column:
        def split_distinct(separator: str) -> Column:
            # Text without the separator is already covered by the full-text scope.
            parts = array_distinct(array_remove(split(canonical, separator), ""))
            return when(contains(canonical, lit(separator)), parts)

        return create_map(
            lit("text"),
            array(canonical),
            lit("paragraph"),
            split_distinct("\n\n"),
            lit("line"),
            split_distinct("\n"),
        )

    by_scope = texts.select(
        *passthrough,
        explode(let(canonicalise_lines(text_or_empty()), split_by_scope)).alias(
            "scope", "units"
        ),
    )
    segment = replace(col("unit"), lit("\n"))
    segment = regexp_replace(
        regexp_replace(segment, HEADING_PATTERN, ""),
        NOTICE_PREFIX_PATTERN,
        "licensedunder",
    )
    exploded = by_scope.withColumn("unit", explode("units"))
    return exploded.withColumns(
        {"length": length(segment), "digest": sha2(segment, 256)}
    ).drop("unit", "units")


def compute_licence_digests(licences: DataFrame) -> DataFrame:
    """Build a `digest` to `licence` lookup table from the full text and long paragraphs of each licence.

    The input needs `licence` and `text` columns. Paragraphs shared by several licences are ambiguous and are
    excluded. Licences with identical full text resolve to the name that sorts first.
    """
    is_full_text = col("scope") == "text"
    is_long_paragraph = (col("scope") == "paragraph") & (
        col("length") >= MIN_PARAGRAPH_CHARS
    )
    digests = _compute_digests(licences, "licence").filter(
        is_full_text & (col("length") > 0) | is_long_paragraph
    )
    unique_licence = when(F.min("licence") == F.max("licence"), F.min("licence"))
    resolved = digests.groupBy("digest").agg(
        coalesce(F.min(when(is_full_text, col("licence"))), unique_licence).alias(
            "licence"
        )
    )
    return resolved.filter(col("licence").isNotNull())


def load_builtin_licences(spark: SparkSession) -> DataFrame:
    """Load a few hundred common licence texts and notices as `licence` and `text` columns."""
    return create_literal_df(spark, ["licence", "text"], get_known_licence_texts())


def read_licence_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of licence files, such as the SPDX list, as `licence` (file name without `.txt`) and `text`."""
    name = regexp_replace(decode_path(col("_metadata.file_name")), r"\.txt$", "")
    texts = spark.read.text(literal_path(str(folder)), wholetext=True)
    return texts.select(name.alias("licence"), col("value").alias("text"))


def scan_licences(documents: DataFrame, licences: DataFrame | None = None) -> DataFrame:
    """Return each document's `doc_id`, best `licence` and its match `scope`, all `licences`, and `text_digest`.

    The `licences` argument needs `licence` and `text` columns and defaults to the built-in table. Licence grants
    rank above "all rights reserved"; ties are broken by widest scope, then by ascending name. Null, empty and
    unmatched texts get a null licence. Rows are deduplicated by ID and text, and null IDs are kept. Empty input
    produces an empty result.
    """
    if licences is None:
        licence_digests = broadcast(
            compute_licence_digests(load_builtin_licences(documents.sparkSession))
        )
    else:
        licence_digests = compute_licence_digests(licences)
    joined = _compute_digests(documents, document_key().alias("key")).join(
        licence_digests, "digest", "left"
    )
    is_match = col("licence").isNotNull()
    is_full_text = col("scope") == "text"
    scope_rank = array_position(lit(list(SCOPES)), col("scope"))
    sort_key = struct(
        (col("licence") == ALL_RIGHTS_RESERVED).alias("reserved"),
        scope_rank.alias("breadth"),
        "licence",
        "scope",
    )
    licences_by_document = (
        joined.filter(is_match | is_full_text)
        .groupBy("key")
        .agg(
            F.min(when(is_match, sort_key)).alias("best"),
            sort_array(collect_set("licence")).alias("licences"),
            F.max(when(is_full_text, col("digest"))).alias("text_digest"),
        )
    )
    return licences_by_document.select(
        "key.doc_id", "best.licence", "best.scope", "licences", "text_digest"
    )


def licence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the detected licence, if any, for every document in the corpus."""
    return scan_licences(read_documents(spark, data_dir)).withColumn(
        "licences", array_join("licences", ",")
    )
