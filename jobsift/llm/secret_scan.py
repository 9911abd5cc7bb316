"""Secret detection and redaction using three regex patterns and randomness tests on long strings.

The corpus is scanned twice and no text is shuffled. The first pass computes a p-value for each distinct long string
with the randomness test suite. The Benjamini-Hochberg procedure then sets one threshold per encoding and length band,
so many long words don't mask a few keys, and many keys don't cause false positives on ordinary words. The second pass
extracts the spans.
"""

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, sha2, size
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from jobsift.llm.batches import chunk_texts
from jobsift.llm.corpus import read_documents, format_spans, text_or_empty, replace_text
from jobsift.llm.randomness import LENGTH_BANDS, RandomnessTestSuite
from jobsift.llm.shipping import broadcast_model

FALSE_DISCOVERY_RATE = 0.01
REDACTION_PLACEHOLDER = "[REDACTED]"
PATTERN_KINDS = ("assign", "access", "hex")
SECRET_KINDS = (*PATTERN_KINDS, "random")

ASSIGNMENT_PATTERN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
MIN_ASSIGNED_VALUE_CHARS = 8
ACCESS_KEY_PATTERN = re.compile(r"AKIA[A-Z0-9]{12,}")
LONG_HEX_PATTERN = re.compile(r"[0-9a-f]{32,}")
# Access keys, long hex strings and all randomness test candidates occur within tokens matching this pattern.
LONG_TOKEN_PATTERN = re.compile(r"[A-Za-z0-9+/_-]{16,}")
LONG_WORD_PATTERN = re.compile(f"[A-Za-z0-9]{{{LENGTH_BANDS[0]},}}")

SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)
CANDIDATE_SCORES_SCHEMA = pa.schema(
    {
        "encoding": pa.string(),
        "band": pa.int32(),
        "p_value": pa.float64(),
        "digest": pa.binary(),
    }
)


class Span(NamedTuple):
    """The location of a detected secret. Offsets are in code points and `end` is exclusive."""

    kind: str
    start: int
    end: int


def _find_long_tokens(text: str) -> list[tuple[int, int]]:
    return [match.span() for match in LONG_TOKEN_PATTERN.finditer(text)]


def _candidates(text: str, runs: list[tuple[int, int]]) -> dict[tuple[int, int], str]:
    """Return the strings to test for randomness, keyed by (start, end) offsets.

    Includes whole tokens and their long alphanumeric substrings, since a key may be the suffix of a path or name.
    """
    offsets = {
        *runs,
        *(
            word.span()
            for run in runs
            for word in LONG_WORD_PATTERN.finditer(text, *run)
        ),
    }
    return {
        (start, end): text[start:end]
        for start, end in offsets
        if end - start >= LENGTH_BANDS[0]
    }


def _find_pattern_spans(text: str, runs: list[tuple[int, int]]) -> list[Span]:
    assignments = (
        ASSIGNMENT_PATTERN.finditer(text) if "=" in text or ":" in text else ()
    )
    return [
        *(
            Span("assign", *match.span())
            for match in assignments
            if len(match[2]) >= MIN_ASSIGNED_VALUE_CHARS
        ),
        *(
            Span("access", *match.span())
            for run in runs
            for match in ACCESS_KEY_PATTERN.finditer(text, *run)
        ),
        *(
            Span("hex", *match.span())
            for run in runs
            for match in LONG_HEX_PATTERN.finditer(text, *run)
        ),
    ]


def _sort_and_prune_spans(spans: list[Span]) -> list[Span]:
    """Sort spans by start offset and kind, dropping "random" spans that are contained in another span."""
    retained, max_end = [], 0
    for span in sorted(
        spans, key=lambda span: (span.start, -span.end, span.kind == "random")
    ):
        if span.kind != "random" or span.end > max_end:
            retained.append(span)
        max_end = max(max_end, span.end)
    return sorted(
        retained, key=lambda span: (span.start, SECRET_KINDS.index(span.kind))
    )


def _redact_spans(text: str | None, spans: list[Span]) -> str | None:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], REDACTION_PLACEHOLDER]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]]) if spans else text


@dataclass
class _SecretScanner:
    """Second-pass scanner. `limits` holds the inclusive p-value threshold for each (encoding, length band)."""

    limits: dict[tuple[str, int], float]
    battery: RandomnessTestSuite = field(default_factory=RandomnessTestSuite)

    def spans(self, texts: pa.Array) -> pa.Array:
        return pa.array([spans for _, spans in self._scan(texts)], SPANS_TYPE)

    def redact(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            (_redact_spans(text, spans) for text, spans in self._scan(texts)),
            pa.string(),
            size=len(texts),
        )

    def _scan(self, column: pa.Array) -> Iterator[tuple[str | None, list[Span]]]:
        for chunk in chunk_texts(column):
            texts = column[chunk].to_pylist()
            runs = [_find_long_tokens(text or "") for text in texts]
            candidates_per_text = list(map(_candidates, texts, runs))
            scores = self.battery.judge(
                string
                for candidates in candidates_per_text
                for string in candidates.values()
            )
            flagged = {
                string
                for string, (encoding, band, p_value) in scores.items()
                if p_value <= self.limits.get((encoding, band), 0)
            }
            for text, text_runs, candidates in zip(texts, runs, candidates_per_text):
                random_spans = [
                    Span("random", *offsets)
                    for offsets, string in candidates.items()
                    if string in flagged
                ]
                yield text, _sort_and_prune_spans(
                    _find_pattern_spans(text or "", text_runs) + random_spans
                )


def score_candidates(documents: DataFrame) -> DataFrame:
    """Return the `encoding`, `band`, `p_value` and `digest` of each distinct candidate string.

    Candidates are deduplicated by digest, so the raw strings are never shuffled.
    """
    test_suite = broadcast_model(documents.sparkSession, RandomnessTestSuite())

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_texts(batch["text"]):
                texts = batch["text"][chunk].to_pylist()
                strings = (
                    string
                    for text in texts
                    for string in _candidates(text, _find_long_tokens(text)).values()
                )
                scores = [
                    score._asdict()
                    | {
                        "digest": hashlib.blake2b(
                            string.encode(), digest_size=12
                        ).digest()
                    }
                    for string, score in test_suite.value.judge(strings).items()
                ]
                yield pa.RecordBatch.from_pylist(scores, CANDIDATE_SCORES_SCHEMA)

    texts = documents.select(text_or_empty().alias("text"))
    return texts.mapInArrow(
        score_batches, from_arrow_schema(CANDIDATE_SCORES_SCHEMA)
    ).distinct()


def compute_fdr_thresholds(
    scores: DataFrame, false_discovery_rate: float
) -> dict[tuple[str, int], float]:
    """Compute the Benjamini-Hochberg threshold for each (encoding, band) with at least one discovery.

    There are fewer than 10,000 distinct p-values, which bounds each window partition regardless of corpus size.
    """
    window = Window.partitionBy("encoding", "band")
    counts = scores.groupBy("encoding", "band", "p_value").agg(
        count("*").alias("strings")
    )
    rank_fraction = F.sum("strings").over(window.orderBy("p_value")) / F.sum(
        "strings"
    ).over(window)
    significant = counts.withColumn(
        "allowed", false_discovery_rate * rank_fraction
    ).where("p_value <= allowed")
    thresholds = significant.groupBy("encoding", "band").agg(F.max("p_value"))
    return {
        (encoding, band): threshold
        for encoding, band, threshold in thresholds.collect()
    }


def _broadcast_calibrated_scanner(
    documents: DataFrame, false_discovery_rate: float
) -> Broadcast:
    return broadcast_model(
        documents.sparkSession,
        _SecretScanner(
            compute_fdr_thresholds(score_candidates(documents), false_discovery_rate)
        ),
    )


def find_secrets(
    documents: DataFrame, false_discovery_rate: float = FALSE_DISCOVERY_RATE
) -> DataFrame:
    """Return `doc_id` and `secrets`, the spans detected in the full text, for each input row.

    Spans are sorted by start offset, then in `SECRET_KINDS` order. An assignment span includes the variable name.
    Null and empty texts have no spans. Null and duplicate ids are preserved, and each distinct string counts only
    once towards the thresholds. Empty input returns no rows.
    """
    scanner = _broadcast_calibrated_scanner(documents, false_discovery_rate)

    @arrow_udf(from_arrow_type(SPANS_TYPE))
    def find_secret_spans(texts: pa.Array) -> pa.Array:
        return scanner.value.spans(texts)

    return documents.select(
        "doc_id", find_secret_spans(text_or_empty()).alias("secrets")
    )


def redact_secrets(
    documents: DataFrame, false_discovery_rate: float = FALSE_DISCOVERY_RATE
) -> DataFrame:
    """Replace each secret with a placeholder, preserving all rows and columns.

    Overlapping secrets share one placeholder. Null text stays null.
    """
    scanner = _broadcast_calibrated_scanner(documents, false_discovery_rate)

    @arrow_udf("string")
    def redact_texts(texts: pa.Array) -> pa.Array:
        return scanner.value.redact(texts)

    return replace_text(documents, redact_texts(col("text").cast("string")))


def summarise_secrets(findings: DataFrame) -> DataFrame:
    """Summarise `find_secrets` output as counts per kind, a digest of the regex spans, and all spans as a string."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    return findings.select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        sha2(format_spans(filter_by_kind(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        size(filter_by_kind("random")).cast("long").alias("n_random"),
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the secrets detected in each document of the corpus."""
    return summarise_secrets(find_secrets(read_documents(spark, data_dir)))
