"""Evaluate document quality rules into a failure bitmask, using only built-in Spark functions.

Texts are scanned once to compute metrics and set one bit per failed rule. Downstream steps use the stored metrics
table: a policy is a bitmask, and ablations aggregate over the distinct failure masks. Most thresholds
follow Rae et al., "Scaling Language Models" (2021), and Raffel et al., "Exploring the Limits of Transfer Learning"
(2020). Only the abusive-words rule, which the standard policy excludes, assumes English.
"""

import logging
import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    col,
    count,
    expr,
    flatten,
    get,
    inline,
    left,
    length,
    lit,
    ltrim,
    regexp_count,
    regexp_replace,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zeroifnull,
)

from jobsift.llm.corpus import let, once, read_documents, shingles, text_or_empty, words
from jobsift.sources.workspace import materialise

log = logging.getLogger(__name__)

WINDOW_WORDS = 3
# Common English insults.
ABUSIVE_WORDS = (
    "clown",
    "disgusting",
    "dumb",
    "fool",
    "garbage",
    "hate",
    "idiot",
    "imbecile",
    "jerk",
    "loser",
    "moron",
    "pathetic",
    "scum",
    "stupid",
    "trash",
    "ugly",
    "worthless",
)

# Failure condition per rule. Position determines the bit, so append new rules to keep stored bitmasks valid.
QUALITY_RULES = {
    "too_short": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "100 * n_symbols > 10 * n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines AND 100 * dup_line_chars > 20 * n_text_chars",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 12 * n_words",
    "few_letters": "100 * n_letters < 60 * word_chars",
    "shouting": "100 * n_capitals > 50 * n_letters",
    "bullet_list": "100 * n_bullet_lines > 90 * n_lines",
    "cut_off_lines": "n_ellipsis_lines > 1 AND 100 * n_ellipsis_lines > 30 * n_lines",
    "broken_encoding": "100 * n_broken_chars > word_chars",
    "abusive": "n_abusive_words > 1 AND 100 * n_abusive_words > n_words",
}
RULE_BITS = {name: 1 << pos for pos, name in enumerate(QUALITY_RULES)}


@dataclass(frozen=True)
class QualityPolicy:
    """A versioned set of rules that a document must pass."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return reduce(operator.or_, (RULE_BITS[rule] for rule in self.rules), 0)

    def accepts(self, failures: Column) -> Column:
        return failures.bitwiseAND(self.mask) == 0


BASE_POLICY = QualityPolicy("base-1", ("too_short", "repeated_phrases"))
STANDARD_POLICY = QualityPolicy(
    "standard-1",
    (
        *BASE_POLICY.rules,
        "many_symbols",
        "repeated_lines",
        "odd_word_length",
        "few_letters",
        "shouting",
        "bullet_list",
        "cut_off_lines",
        "broken_encoding",
    ),
)
STRICT_POLICY = QualityPolicy("strict-1", (*STANDARD_POLICY.rules, "abusive"))


def _count_repeated_words(tokens: Column) -> Column:
    """Count the words covered by duplicate n-grams. Sorting keeps this O(n log n) in the text length."""

    def find_duplicates(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, pos: Column) -> Column:
            prev_entry = get(sorted_ngrams, pos - 1)
            next_entry = get(sorted_ngrams, pos + 1)
            return (entry["window"] == prev_entry["window"]) | (
                entry["window"] == next_entry["window"]
            )

        return F.filter(sorted_ngrams, is_duplicate)

    ngrams = transform(
        shingles(tokens, WINDOW_WORDS),
        lambda ngram, pos: struct(ngram.alias("window"), pos.alias("at")),
    )
    starts = let(sort_array(ngrams), find_duplicates)["at"]
    return size(
        array_distinct(
            flatten(
                transform(starts, lambda pos: sequence(pos, pos + WINDOW_WORDS - 1))
            )
        )
    )


def _compute_metrics(text: Column, tokens: Column, lines: Column) -> Column:
    def count_matches(pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    def count_chars(strings: Column) -> Column:
        return length(array_join(strings, ""))

    distinct_lines = array_distinct(lines)
    metrics = {
        "n_words": size(tokens),
        "word_chars": count_chars(tokens),
        "n_symbols": count_matches(r"[#*$%&|<>]"),
        "n_dup_lines": size(lines) - size(distinct_lines),
        "n_repeat_words": _count_repeated_words(tokens),
        "n_text_chars": length(text),
        "n_lines": size(lines),
        "dup_line_chars": count_chars(lines) - count_chars(distinct_lines),
        "n_letters": length(
            regexp_replace(array_join(tokens, ""), r"[^\p{L}\p{M}]", "")
        ),
        "n_capitals": count_matches(r"\p{Lu}"),
        "n_bullet_lines": size(
            F.filter(lines, lambda line: left(ltrim(line), lit(1)).isin(*"-*•‣◦"))
        ),
        "n_ellipsis_lines": size(
            F.filter(lines, lambda line: right(line, lit(8)).rlike(r"(\.{3}|…)\s*$"))
        ),
        "n_broken_chars": count_matches(r"[\x00-\x08\uFFFD]"),
        "n_abusive_words": size(
            F.filter(tokens, lambda word: word.isin(*ABUSIVE_WORDS))
        ),
    }
    return struct(*(value.cast("long").alias(name) for name, value in metrics.items()))


def _evaluate_rules(documents_df: DataFrame, *passthrough_cols: Column) -> DataFrame:
    """Return the passthrough columns, the quality metrics and the `failures` bitmask."""
    text = text_or_empty()
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    metrics = let(
        words(text),
        lambda tokens: let(
            lines, lambda nonblank_lines: _compute_metrics(text, tokens, nonblank_lines)
        ),
    )
    failure_bits = (
        when(expr(condition), RULE_BITS[name]).otherwise(0).cast("long")
        for name, condition in QUALITY_RULES.items()
    )
    metrics_df = (
        documents_df.select(*passthrough_cols, once(metrics).alias("measured"))
        .select("*", "measured.*")
        .drop("measured")
    )
    return metrics_df.withColumn(
        "failures", reduce(lambda mask, bit: mask.bitwiseOR(bit), failure_bits)
    )


def build_quality_metrics(documents_df: DataFrame) -> DataFrame:
    """Return `doc_id`, the full-text quality metrics and the `failures` bitmask for each input row.

    A null or empty text has all-zero metrics and fails `too_short`. Rows are evaluated independently, so null and
    duplicate IDs pass through unchanged. Empty input produces an empty DataFrame.
    """
    return _evaluate_rules(documents_df, col("doc_id"))


def apply_policy(
    metrics_df: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Add the policy's `kept` flag, its `policy_version`, and the names of all `failed_rules`."""
    failures = col("failures")
    failed_rules = array_compact(
        array(
            *(
                when(failures.bitwiseAND(bit) != 0, name)
                for name, bit in RULE_BITS.items()
            )
        )
    )
    return metrics_df.withColumns(
        {
            "kept": policy.accepts(failures),
            "policy_version": lit(policy.version),
            "failed_rules": failed_rules,
        }
    )


def compute_rule_ablations(
    metrics_df: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """For each rule, count the documents that fail it and those the policy would keep with and without it."""
    mask_counts_df = metrics_df.groupBy("failures").agg(count("*").alias("documents"))

    def count_passing(mask: int) -> Column:
        return zeroifnull(
            F.sum(when(col("failures").bitwiseAND(mask) == 0, col("documents")))
        )

    rule_stats = [
        struct(
            lit(name).alias("rule"),
            lit(name in policy.rules).alias("in_policy"),
            (count_passing(0) - count_passing(bit)).alias("n_failed"),
            count_passing(policy.mask | bit).alias("kept_with"),
            count_passing(policy.mask & ~bit).alias("kept_without"),
        )
        for name, bit in RULE_BITS.items()
    ]
    return mask_counts_df.agg(array(*rule_stats).alias("rules")).select(inline("rules"))


def filter_by_policy(
    documents_df: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Return the rows that pass the policy, unchanged. Failure bits are computed inline to avoid a shuffle."""
    evaluated_df = _evaluate_rules(documents_df, struct("*").alias("document"))
    return evaluated_df.filter(policy.accepts(col("failures"))).select("document.*")


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialise the corpus metrics, log rule ablations, and return each document's metrics and policy results."""
    metrics_df = materialise(
        build_quality_metrics(read_documents(spark, data_dir)), "quality-ledger"
    )
    for rule, _, *counts in compute_rule_ablations(metrics_df).collect():
        log.info(
            "Rule %s fails %d documents; %d are kept with it and %d without",
            rule,
            *counts
        )
    return apply_policy(metrics_df).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~BASE_POLICY.accepts(col("failures"))).alias("base_failed"),
        "kept",
        "failures",
        array_join("failed_rules", ",").alias("failed_rules"),
        "policy_version",
    )
