"""Fit a latent semantic space with a distributed randomised SVD of the TF-IDF passage matrix.

Applies the range finder of Halko, Martinsson and Tropp, "Finding Structure with Randomness" (2011), to the Gram
matrix. The passage matrix A is never materialised or shuffled. In each pass, tasks compute partial sums of
`A.T @ A @ X` for a tall-and-skinny matrix X, and Spark aggregates them by term. Only matrices with one row per term
are collected.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from jobsift.llm.batches import (
    unflatten_lists,
    flatten_lists,
    chunk_texts,
    unpack_int32_lists,
)
from jobsift.llm.passages import PADDING, UNKNOWN, Passages
from jobsift.llm.shipping import broadcast_model

OVERSAMPLING = 16


@dataclass(frozen=True)
class LatentSpace:
    """Passage-level IDF per term, the top right singular vectors as columns, and their singular values."""

    idf: np.ndarray
    basis: np.ndarray
    singular_values: np.ndarray


def iter_term_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield chunks of each batch with the term IDs and offsets unpacked from their `terms` column."""
    for batch in batches:
        for rows in chunk_texts(batch["terms"]):
            yield batch[rows], *unpack_int32_lists(batch["terms"][rows])


def _sum_over_corpus(
    corpus: DataFrame, map_fn: Callable[[Passages], np.ndarray], shape: tuple[int, int]
) -> np.ndarray:
    """Apply `map_fn` to each chunk of corpus passages and sum the resulting matrices, which have one row per term."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for _, terms, offsets in iter_term_chunks(batches):
            total += map_fn(Passages.cut(terms, offsets))
        nonzero_terms = np.flatnonzero(total.any(axis=1))
        yield pa.record_batch(
            {
                "term": nonzero_terms,
                "sums": unflatten_lists(
                    total[nonzero_terms].ravel(),
                    np.arange(len(nonzero_terms) + 1) * shape[1],
                ),
            }
        )

    partial_sums = corpus.select("terms").mapInArrow(
        sum_partition, "term long, sums array<double>"
    )
    sum_exprs = ", ".join(f"sum(sums[{column}])" for column in range(shape[1]))
    term_sums = (
        partial_sums.groupBy("term")
        .agg(expr(f"array({sum_exprs})").alias("sums"))
        .toArrow()
    )
    result = np.zeros(shape)
    result[term_sums["term"].to_numpy()] = flatten_lists(
        term_sums["sums"].combine_chunks()
    )[0].reshape(-1, shape[1])
    return result


def fit_latent_space(
    corpus: DataFrame, queries: Passages, n_terms: int, rank: int, passes: int = 2
) -> LatentSpace:
    """Fit a truncated SVD on the passages of `corpus` (packed `terms`) and `queries` (raw term counts).

    The corpus is scaled to the same total weight as the queries. Otherwise its common terms would dominate the top
    components, and the rare terms that identify a query would be lost. More passes refine the singular vectors.
    """
    corpus_counts = _sum_over_corpus(
        corpus, lambda passages: passages.frequencies(n_terms)[:, None], (n_terms, 1)
    )[:, 0]
    frequencies = corpus_counts + queries.frequencies(n_terms)
    frequencies[UNKNOWN] = 1
    idf = np.log1p(frequencies[PADDING] / np.maximum(frequencies, 1)).astype(np.float32)
    idf[PADDING] = 0
    corpus_weight = len(queries.terms) / max(corpus_counts[PADDING], 1)

    def multiply_by_gram(matrix: np.ndarray) -> np.ndarray:
        matrix_bc = broadcast_model(
            corpus.sparkSession, matrix.astype(np.float32, order="C")
        )

        def multiply_chunk(passages: Passages) -> np.ndarray:
            vectors = passages.weighted(idf)
            return vectors.transposed_times(vectors.times(matrix_bc.value), n_terms)

        return corpus_weight * _sum_over_corpus(
            corpus, multiply_chunk, matrix.shape
        ) + multiply_chunk(queries)

    sketch = np.random.default_rng(0).standard_normal(
        (n_terms, min(rank + OVERSAMPLING, n_terms))
    )
    for _ in range(passes):
        range_basis = np.linalg.qr(sketch)[0]
        sketch = multiply_by_gram(range_basis)
    eigenvalues, eigenvectors = np.linalg.eigh(range_basis.T @ sketch)
    top_indices = np.argsort(-eigenvalues)[:rank]
    basis = (range_basis @ eigenvectors[:, top_indices]).astype(np.float32, order="C")
    return LatentSpace(idf, basis, np.sqrt(np.maximum(eigenvalues[top_indices], 0)))
