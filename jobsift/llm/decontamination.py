"""Detect benchmark contamination in a corpus using latent semantic retrieval.

1. Encode each document once as term IDs from the benchmark vocabulary and materialise the result.
2. Fit a low-dimensional latent space with a randomised SVD of all TF-IDF passage vectors.
3. Score corpus passages (50% overlap) against benchmark passages by cosine similarity in that space.
   Short excerpts can fall below any useful threshold, so excerpt-length n-grams are also matched exactly.
4. Verify the region around each candidate using the longest common subsequence and the item's answer.

The benchmark is the query set. It is processed in blocks of bounded size, which also bounds the vocabulary and all
broadcast or collected data. No text is shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, lit, struct, zeroifnull
from pyspark.sql.pandas.types import from_arrow_schema

from jobsift.llm.batches import pack_int32_lists, chunk_texts
from jobsift.llm.corpus import (
    document_key,
    read_corpus_table,
    read_documents,
    unique_column_name,
    text_or_empty,
)
from jobsift.llm.latent import LatentSpace, fit_latent_space, iter_term_chunks
from jobsift.llm.overlap import LeakThresholds, NgramIndex, measure_overlap
from jobsift.llm.passages import (
    FIRST_TERM,
    PASSAGE_WORDS,
    Passages,
    split_words,
    encode_term_ids,
)
from jobsift.llm.shipping import broadcast_model
from jobsift.operators.parallel import lookup
from jobsift.sources.table import empty_dataframe
from jobsift.sources.workspace import materialise

# Number of trailing words used as the answer when an item has no explicit answer.
CLOSING_WORDS = 3
SCORES_PER_BATCH = 1 << 18
PAIRS_PER_BATCH = 1 << 13
LEAK_SCHEMA = pa.schema(
    {
        "key": pa.struct({"doc_id": pa.int64(), "text_hash": pa.int64()}),
        "item_id": pa.int64(),
        "verdict": pa.string(),
        "cosine": pa.float64(),
        "subsequence_share": pa.float64(),
        "weight_share": pa.float64(),
        "longest_run": pa.int64(),
        "answer_found": pa.bool_(),
    }
)


@dataclass(frozen=True)
class SearchSettings:
    """Latent space rank, minimum candidate cosine similarity, benchmark block size and leak thresholds."""

    rank: int = 128
    least_cosine: float = 0.2
    block_chars: int = 500_000
    rules: LeakThresholds = LeakThresholds()


class _BenchmarkBlock:
    """A block of benchmark items encoded as term IDs from the block's own vocabulary."""

    def __init__(self, items: list[Row]):
        texts, answers = (
            pa.array([item[name] or "" for item in items], pa.string())
            for name in ("text", "answer")
        )
        self.item_ids = [item["item_id"] for item in items]
        self.vocabulary = split_words(pa.concat_arrays([texts, answers]))[0].unique()
        terms, offsets = encode_term_ids(texts, self.vocabulary)
        self.passages = Passages.cut_evenly(terms, offsets)
        self.items = np.split(terms, offsets[1:-1])
        terms, offsets = encode_term_ids(answers, self.vocabulary)
        answer_terms = np.split(terms, offsets[1:-1])
        self.answers = [
            answer if len(answer) else item[-CLOSING_WORDS:]
            for item, answer in zip(self.items, answer_terms)
        ]


class _LeakSearcher:
    """Retrieves and verifies leak candidates (steps 3 and 4) for one benchmark block."""

    def __init__(
        self, block: _BenchmarkBlock, space: LatentSpace, settings: SearchSettings
    ):
        self._block = block
        self._space = space
        self._rules = settings.rules
        self._queries = block.passages.weighted(space.idf)
        # Relax the threshold for queries with few or common words: they score lower even when a passage contains them.
        relative_norms = block.passages.lengths(space.idf) / (
            np.sqrt(PASSAGE_WORDS / 4) * space.idf.max()
        )
        self._least_cosines = settings.least_cosine * np.minimum(relative_norms, 1)
        # SVD truncation shrinks a query's norm. Rescale so that its dot product with an embedded exact copy is 1.
        embeddings = self._queries.times(space.basis)
        self._probes = (
            embeddings / np.maximum((embeddings**2).sum(axis=1, keepdims=True), 1e-9)
        ).T.copy()
        self._runs = NgramIndex(block.items, settings.rules.excerpt_words)

    def leaks(
        self, keys: pa.Array, terms: np.ndarray, offsets: np.ndarray
    ) -> pa.RecordBatch:
        """Return the best verified match for each (document, benchmark item) pair."""
        matches: dict[tuple[int, int], dict] = {}
        for (doc_idx, item_idx, passage_idx), cosine in self._candidates(
            terms, offsets
        ).items():
            item_terms = self._block.items[item_idx]
            answer = self._block.answers[item_idx]
            start = passage_idx * PASSAGE_WORDS
            margin = 2 * PASSAGE_WORDS + len(item_terms) // 2 + len(answer)
            region = terms[offsets[doc_idx] : offsets[doc_idx + 1]][
                max(start - margin, 0) : start + len(item_terms) + margin
            ]
            overlap = measure_overlap(item_terms, answer, region, self._space.idf)
            verdict = self._rules.verdict(overlap)
            best = matches.get((doc_idx, item_idx))
            if verdict and (
                best is None or overlap.subsequence_share > best["subsequence_share"]
            ):
                id_fields = {
                    "key": keys[doc_idx].as_py(),
                    "item_id": self._block.item_ids[item_idx],
                }
                matches[doc_idx, item_idx] = (
                    id_fields
                    | {"verdict": verdict, "cosine": cosine}
                    | overlap._asdict()
                )
        return pa.RecordBatch.from_pylist(list(matches.values()), LEAK_SCHEMA)

    def _candidates(
        self, terms: np.ndarray, offsets: np.ndarray
    ) -> dict[tuple[int, int, int], float]:
        """Return the highest cosine similarity per (document, item, passage where the item would start)."""
        best_cosines: dict[tuple[int, int, int], float] = {}
        for shift in (0, PASSAGE_WORDS // 2):
            passages = Passages.cut(terms, offsets, shift).weighted(self._space.idf)
            for rows, query_rows in self._near_in_latent_space(passages):
                cosines = passages.cosines(rows, self._queries, query_rows)
                start_passages = (
                    passages.first_word[rows] - self._queries.first_word[query_rows]
                ) // PASSAGE_WORDS
                candidates = np.column_stack(
                    [
                        passages.text[rows],
                        self._queries.text[query_rows],
                        start_passages,
                    ]
                )
                is_similar = cosines >= self._least_cosines[query_rows]
                for candidate, cosine in zip(
                    map(tuple, candidates[is_similar].tolist()),
                    cosines[is_similar].tolist(),
                ):
                    best_cosines[candidate] = max(
                        cosine, best_cosines.get(candidate, 0)
                    )
        for doc_idx, item_idx, doc_pos, item_pos in self._runs.matches(terms, offsets):
            if (
                candidate := (doc_idx, item_idx, (doc_pos - item_pos) // PASSAGE_WORDS)
            ) not in best_cosines:
                passage = terms[offsets[doc_idx] : offsets[doc_idx + 1]][
                    doc_pos : doc_pos + PASSAGE_WORDS
                ]
                best_cosines[candidate] = self._best_cosine(passage, item_idx)
        return best_cosines

    def _best_cosine(self, passage: np.ndarray, item_idx: int) -> float:
        """Return the highest cosine similarity between `passage` and any passage of the benchmark item."""
        vector = Passages.cut(passage, np.array([0, len(passage)])).weighted(
            self._space.idf
        )
        query_rows = np.arange(
            *np.searchsorted(self._queries.text, [item_idx, item_idx + 1])
        )
        return float(
            vector.cosines(np.zeros_like(query_rows), self._queries, query_rows).max()
        )

    def _near_in_latent_space(
        self, passages: Passages
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        embeddings = passages.times(self._space.basis)
        n_queries = self._probes.shape[1]
        batch_size = max(SCORES_PER_BATCH // n_queries, 1)
        for row_start in range(0, len(embeddings), batch_size):
            pairs = np.flatnonzero(
                embeddings[row_start : row_start + batch_size] @ self._probes
                >= self._least_cosines
            )
            for pair_start in range(0, len(pairs), PAIRS_PER_BATCH):
                rows, query_rows = np.divmod(
                    pairs[pair_start : pair_start + PAIRS_PER_BATCH], n_queries
                )
                yield row_start + rows, query_rows


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_chars: int
) -> Iterator[_BenchmarkBlock]:
    """Yield benchmark blocks, ending each with the item that reaches or exceeds `block_chars`."""
    answer = col("answer") if "answer" in benchmark.columns else lit(None)
    columns = [
        col("item_id").cast("long").alias("item_id"),
        text_or_empty().alias("text"),
    ]
    items, n_chars = [], 0
    for item in benchmark.select(
        *columns, answer.cast("string").alias("answer")
    ).toLocalIterator():
        items.append(item)
        n_chars += len(item["text"]) + len(item["answer"] or "") + 1
        if n_chars >= block_chars:
            yield _BenchmarkBlock(items)
            items, n_chars = [], 0
    if items:
        yield _BenchmarkBlock(items)


def _search_block(
    texts: DataFrame, block: _BenchmarkBlock, settings: SearchSettings
) -> DataFrame:
    spark = texts.sparkSession
    vocabulary_bc = broadcast_model(spark, block.vocabulary)

    @arrow_udf("binary")
    def encode_terms(column: pa.Array) -> pa.Array:
        chunks = [
            pack_int32_lists(*encode_term_ids(column[rows], vocabulary_bc.value))
            for rows in chunk_texts(column)
        ]
        return pa.concat_arrays(chunks)

    corpus = materialise(
        texts.select("key", encode_terms("text").alias("terms")), "terms"
    )
    space = fit_latent_space(
        corpus, block.passages, FIRST_TERM + len(block.vocabulary), settings.rank
    )
    searcher_bc = broadcast_model(spark, _LeakSearcher(block, space, settings))

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, terms, offsets in iter_term_chunks(batches):
            yield searcher_bc.value.leaks(chunk["key"], terms, offsets)

    return materialise(
        corpus.mapInArrow(search_partition, from_arrow_schema(LEAK_SCHEMA)), "leaks"
    )


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Return one `LEAK_SCHEMA` row for each document row and benchmark row that it copies or paraphrases.

    `benchmark` needs `item_id` and `text` columns; `answer` is optional. Matching ignores case, punctuation and
    whitespace. Null texts and texts without words never match, on either side. A document's `key` holds its ID,
    which may be null or duplicated, and a hash of its text. The result is empty if either input is empty.
    """
    texts = documents.select(document_key().alias("key"), text_or_empty().alias("text"))
    blocks = (
        block
        for block in _iter_benchmark_blocks(benchmark, settings.block_chars)
        if len(block.passages.terms)
    )
    block_leaks = [_search_block(texts, block, settings) for block in blocks]
    return reduce(
        DataFrame.union,
        block_leaks,
        empty_dataframe(documents.sparkSession, from_arrow_schema(LEAK_SCHEMA)),
    )


def flag_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Return `doc_id`, `contaminated`, `n_items` and the best match per input row, breaking ties by lowest item ID."""
    evidence_columns = [
        "item_id",
        "verdict",
        "cosine",
        "subsequence_share",
        "longest_run",
        "answer_found",
    ]
    best_match = F.min(
        struct((-col("subsequence_share")).alias("order"), *evidence_columns)
    ).alias("closest")
    leaks = find_leaks(documents, benchmark, settings).distinct()
    leaks_by_document = leaks.groupBy("key").agg(
        count("*").alias("n_items"), best_match
    )
    return lookup(
        documents.select(document_key().alias("key")), leaks_by_document, "key", "left"
    ).select(
        "key.doc_id",
        col("n_items").isNotNull().alias("contaminated"),
        zeroifnull("n_items").alias("n_items"),
        *(f"closest.{name}" for name in evidence_columns),
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Drop documents that leak a benchmark item, leaving the other rows unchanged."""
    join_key = unique_column_name(documents, "key")
    contaminated_keys = (
        find_leaks(documents, benchmark, settings)
        .select(col("key").alias(join_key))
        .distinct()
    )
    return lookup(
        documents.withColumn(join_key, document_key()),
        contaminated_keys,
        join_key,
        "left_anti",
    ).drop(join_key)


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every document in the corpus with its best-matching leaked benchmark item, if any."""
    return flag_contaminated(
        read_documents(spark, data_dir), read_corpus_table(spark, data_dir, "benchmark")
    )
