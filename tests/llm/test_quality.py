"""Test quality metrics against a pure Python reference and the corpus labels."""

import re
from collections import Counter

from jobsift.llm.quality import (
    BASE_POLICY,
    QUALITY_RULES,
    STANDARD_POLICY,
    STRICT_POLICY,
    compute_rule_ablations,
    apply_policy,
    build_quality_metrics,
    filter_by_policy,
    quality_report,
)
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_no_python,
    documents,
    executed_plan,
    generate_text,
)
from tests.support import assert_rows, table_rows

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]
CLEAN_TEXT = generate_text(1, 300)
# Synthetic low-quality texts, each failing exactly one rule.
LOW_QUALITY_TEXTS = {
    "too_short": generate_text(2, 49),
    "repeated_phrases": CLEAN_TEXT + " buy it now" * 200,
    "many_symbols": CLEAN_TEXT.replace(" ", "# "),
    "repeated_lines": CLEAN_TEXT + "\nbadebadebade fifififififi" * 40,
    "odd_word_length": CLEAN_TEXT.replace(" ", "extraordinarily "),
    "few_letters": " ".join(map(str, range(1000, 1200))),
    "shouting": CLEAN_TEXT.upper(),
    "bullet_list": "• " + CLEAN_TEXT.replace("\n", "\n• "),
    "cut_off_lines": CLEAN_TEXT.replace(".\n", "...\n"),
    "broken_encoding": CLEAN_TEXT.replace("é", "\ufffd"),
    "abusive": CLEAN_TEXT + " you stupid worthless pathetic clown",
}


def expected_base_metrics(doc_id, text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\r\x0b\x0c")]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_report_matches_python_reference_and_labels(spark, sample_dir):
    report_df = quality_report(spark, sample_dir)
    reference_metrics = [
        expected_base_metrics(row["doc_id"], row["text"])
        for row in table_rows(sample_dir, "documents")
    ]
    expected = [
        (*row, row[1] < 50 or 100 * row[5] > 50 * row[1]) for row in reference_metrics
    ]
    assert_rows(report_df.select(*BASE_COLUMNS, "base_failed"), expected)
    rows_by_id = {row.doc_id: row for row in report_df.collect()}
    labelled_rows = [
        (rows_by_id[row["doc_id"]], row["quality"])
        for row in table_rows(sample_dir, "labels")
    ]
    assert all(
        row.kept == (quality == 1 and not row.base_failed)
        for row, quality in labelled_rows
    )


def test_computes_metrics_for_edge_case_rows(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (20, "a a a a"),
        (21, "x\n \n \nx\nx\r\n"),
        (22, "a b c " * 30_000),
    ]
    metrics_df = build_quality_metrics(documents(spark, rows, CONFLICTING_COLUMNS))
    assert_rows(
        metrics_df.select(BASE_COLUMNS), [expected_base_metrics(*row) for row in rows]
    )
    assert_no_python(metrics_df)


def test_rules_are_flagged_independently_and_enforced_per_policy(spark):
    metrics_df = build_quality_metrics(
        documents(spark, list(enumerate([CLEAN_TEXT, *LOW_QUALITY_TEXTS.values()])))
    ).cache()
    assert list(LOW_QUALITY_TEXTS) == list(QUALITY_RULES)
    for policy in (BASE_POLICY, STANDARD_POLICY, STRICT_POLICY):
        expected = [
            ([], True),
            *(([rule], rule not in policy.rules) for rule in QUALITY_RULES),
        ]
        assert_rows(
            apply_policy(metrics_df, policy).select("failed_rules", "kept"), expected
        )
    n_kept = 2
    enabled_rule_ablations = [
        (rule, True, 1, n_kept, n_kept + 1) for rule in STANDARD_POLICY.rules
    ]
    assert_rows(
        compute_rule_ablations(metrics_df),
        [*enabled_rule_ablations, ("abusive", False, 1, n_kept - 1, n_kept)],
    )


def test_filter_returns_rows_unchanged_without_a_shuffle(spark):
    filtered_df = filter_by_policy(
        documents(spark, EDGE_CASE_ROWS, CONFLICTING_COLUMNS)
    )
    assert "Exchange" not in executed_plan(filtered_df)
    expected = [
        (*row, *CONFLICTING_COLUMNS)
        for row in EDGE_CASE_ROWS
        if len((row[1] or "").split()) >= 50
    ]
    assert LONG_TEXT in [row[1] for row in expected]
    assert_rows(filtered_df, expected)


def test_empty_input_returns_no_metrics_or_failures(spark):
    metrics_df = build_quality_metrics(documents(spark, []))
    assert metrics_df.collect() == []
    assert {row.n_failed for row in compute_rule_ablations(metrics_df).collect()} == {0}
