"""Test latent semantic decontamination against a dense SVD, brute-force search and injected leaks."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from jobsift.llm.batches import pack_int32_lists
from jobsift.llm.decontamination import (
    SearchSettings,
    contamination_report,
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from jobsift.llm.latent import fit_latent_space
from jobsift.llm.overlap import longest_common_substring, longest_common_subsequence
from jobsift.llm.passages import FIRST_TERM, Passages, split_words, encode_term_ids
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    generate_text,
)
from tests.support import assert_rows, table_rows

TERMS = st.lists(st.integers(2, 5), max_size=25)


def benchmark(spark, items):
    return documents(spark, items).withColumnRenamed("doc_id", "item_id")


def pad_with_random_text(seed, text):
    return f"{generate_text(f'before {seed}', random.Random(seed).randint(0, 90))} {text} {generate_text(f'after {seed}', 40)}"


def replace_words(text, keep_mask):
    """Replace each word whose position in the repeating `keep_mask` is 0."""
    return " ".join(
        word if keep_mask[i % len(keep_mask)] == "1" else f"new{i}"
        for i, word in enumerate(text.split())
    )


@settings(deadline=None, database=None)
@given(TERMS, TERMS)
def test_longest_subsequence_and_substring_match_dynamic_programming(
    item_terms, doc_terms
):
    subsequence, substring = np.zeros((2, len(item_terms) + 1, len(doc_terms) + 1), int)
    for i, j in np.ndindex(len(item_terms), len(doc_terms)):
        is_match = item_terms[i] == doc_terms[j]
        subsequence[i + 1, j + 1] = max(
            subsequence[i, j] + is_match, subsequence[i, j + 1], subsequence[i + 1, j]
        )
        substring[i + 1, j + 1] = (substring[i, j] + 1) * is_match
    assert longest_common_subsequence(item_terms, doc_terms) == subsequence[-1, -1]
    assert longest_common_substring(item_terms, doc_terms) == substring.max()


def test_split_words_ignores_case_and_punctuation():
    words, offsets = split_words(pa.array(["“Straße”—ÉTÉ_2", None, "", "漢字x", "y"]))
    assert words.to_pylist() == ["strasse", "été", "2", "漢", "字", "x", "y"]
    assert offsets.tolist() == [0, 3, 3, 3, 6, 7]


def test_distributed_svd_matches_dense_svd(spark):
    queries = pa.array([generate_text(seed, 20) for seed in range(3)])
    texts = pa.array([generate_text(seed, 150) for seed in range(40)])
    vocabulary = split_words(queries)[0].unique()
    n_terms = FIRST_TERM + len(vocabulary)
    query_passages = Passages.cut(*encode_term_ids(queries, vocabulary))
    corpus_df = spark.createDataFrame(
        pa.table({"terms": pack_int32_lists(*encode_term_ids(texts, vocabulary))})
    ).repartition(3)
    space = fit_latent_space(corpus_df, query_passages, n_terms, rank=3, passes=3)

    def to_dense_matrix(passages):
        vectors = passages.weighted(space.idf)
        matrix = np.zeros((len(passages.terms), n_terms))
        np.add.at(
            matrix, (np.arange(len(matrix))[:, None], vectors.terms), vectors.values
        )
        return matrix

    corpus_matrix = to_dense_matrix(Passages.cut(*encode_term_ids(texts, vocabulary)))
    _, singular_values, right_vectors = np.linalg.svd(
        np.vstack(
            [
                to_dense_matrix(query_passages),
                corpus_matrix * np.sqrt(3 / len(corpus_matrix)),
            ]
        )
    )
    assert space.singular_values == pytest.approx(singular_values[:3], rel=1e-3)
    assert np.linalg.norm(right_vectors[:3] @ space.basis, axis=1) == pytest.approx(
        1, abs=1e-3
    )


def test_corpus_leaks_agree_with_brute_force_ngram_search(spark, sample_dir):
    def extract_ngrams(text, n):
        words = re.findall(r"\w+", text.casefold())
        return {tuple(words[i : i + n]) for i in range(len(words) - n + 1)}

    def find_overlapping_doc_ids(n):
        benchmark_ngrams = set().union(
            *(
                extract_ngrams(item["text"], n)
                for item in table_rows(sample_dir, "benchmark")
            )
        )
        return {
            row["doc_id"]
            for row in table_rows(sample_dir, "documents")
            if extract_ngrams(row["text"], n) & benchmark_ngrams
        }

    contaminated_ids = {
        row.doc_id
        for row in contamination_report(spark, sample_dir)
        .filter("contaminated")
        .collect()
    }
    assert (
        set()
        < find_overlapping_doc_ids(13)
        <= contaminated_ids
        <= find_overlapping_doc_ids(6)
    )


def test_finds_copies_and_paraphrases_when_items_far_outnumber_dimensions(spark):
    items = [
        (seed, generate_text(f"item {seed}", 15 + seed % 60)) for seed in range(1200)
    ]
    transforms = [
        str.upper,
        lambda text: replace_words(text, "1110"),
        lambda text: text.replace(", ", ", well, "),
    ]
    leaked_rows = [
        (item_id, pad_with_random_text(item_id, transforms[item_id % 3](text)))
        for item_id, text in items[:600]
    ]
    clean_rows = [
        (-seed, generate_text(f"clean {seed}", 300)) for seed in range(1, 400)
    ]
    docs_df = documents(spark, leaked_rows + clean_rows)
    matches = (
        find_leaks(docs_df, benchmark(spark, items))
        .select("key.doc_id", "item_id")
        .collect()
    )
    assert all(doc_id == item_id for doc_id, item_id in matches)
    assert {item_id for _, item_id in matches} >= set(range(0, 600, 3))
    assert len(matches) >= 0.98 * len(leaked_rows)


def test_finds_all_excerpts_regardless_of_word_frequency_or_position(spark):
    # Synthetic data: each item embeds 13 common words among rare ones, covering every offset.
    # The background documents use the same common words.
    rng = random.Random(1)
    common_words = [f"common{j}" for j in range(30)]
    excerpts = [rng.sample(common_words, 13) for _ in range(116)]
    rare_words = [[f"item{i}word{j}" for j in range(115)] for i in range(116)]
    items = [
        (i, " ".join(rare_words[i][:i] + excerpt + rare_words[i][i:]))
        for i, excerpt in enumerate(excerpts)
    ]
    texts = [
        pad_with_random_text(i, " ".join(words)) if i % 2 else " ".join(words)
        for i, words in enumerate(excerpts)
    ]
    texts += [" ".join(part) for words in excerpts for part in (words[:12], words[12:])]
    texts += [" ".join(rng.choices(common_words, k=300)) for _ in range(300)]
    leaks_df = find_leaks(
        documents(spark, list(enumerate(texts))), benchmark(spark, items)
    )
    evidence_df = leaks_df.selectExpr(
        "key.doc_id", "item_id", "verdict", "longest_run", "cosine > 0 AND cosine < 1"
    )
    assert_rows(evidence_df, [(i, i, "excerpt", 13, True) for i in range(116)])


def test_classifies_each_leak_type_across_blocks(spark):
    question = generate_text("question", 40)
    long_item = generate_text("long item", 300)
    items = [
        (1, question, "forty two apples"),
        (2, long_item, None),
        (3, "Whom did Zorvath betray?", None),
    ]
    words = question.split()
    cases = {
        (1, "paraphrase"): replace_words(question, "110101010") + " Forty-two apples.",
        (2, None): replace_words(question, "110101010") + " Nine pears.",
        (3, "paraphrase"): " ".join(
            words[30:] + words[20:30] + words[10:20] + words[:10]
        ),
        (4, "excerpt"): " ".join(long_item.split()[100:130]),
        (5, "copy"): long_item,
        (6, "copy"): "whom did zorvath betray",
        (7, None): "did zorvath betray whom",
    }
    docs_df = documents(
        spark,
        [
            (doc_id, pad_with_random_text(doc_id, text))
            for (doc_id, _), text in cases.items()
        ],
    )
    benchmark_df = spark.createDataFrame(
        items, "item_id long, text string, answer string"
    )
    assert_rows(
        flag_contaminated(
            docs_df, benchmark_df, SearchSettings(block_chars=1000)
        ).select("doc_id", "verdict"),
        cases,
    )


def test_drop_contaminated_handles_edge_cases_and_widely_leaked_item(spark):
    common_item = generate_text("common", 30)
    items = [
        (None, LONG_TEXT[-200:]),
        (2, None),
        (3, "?!"),
        (4, generate_text(77, 70)),
        (4, generate_text(77, 70)),
        (5, common_item),
    ]
    docs_df = documents(
        spark,
        EDGE_CASE_ROWS
        + [
            (100 + seed, pad_with_random_text(seed, common_item)) for seed in range(300)
        ],
        CONFLICTING_COLUMNS,
    )
    expected = [
        (*row, *CONFLICTING_COLUMNS)
        for row in EDGE_CASE_ROWS
        if row[1] not in (LONG_TEXT, generate_text(77, 70))
    ]
    assert_rows(drop_contaminated(docs_df, benchmark(spark, items)), expected)


@pytest.mark.parametrize(
    "rows, items",
    [([], [(1, "some words")]), ([(1, "some words")], []), ([(1, None)], [(1, "a")])],
)
def test_finds_no_leaks_when_corpus_or_benchmark_has_no_words(spark, rows, items):
    flags_df = flag_contaminated(documents(spark, rows), benchmark(spark, items))
    assert_rows(
        flags_df.select("doc_id", "contaminated", "n_items"),
        [(doc_id, False, 0) for doc_id, _ in rows],
    )
