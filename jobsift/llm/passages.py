"""Encode texts as term IDs and represent their passages as rows of a sparse TF-IDF matrix."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from jobsift.llm.batches import (
    from_utf8_buffer,
    sizes_to_offsets,
    positions_within_groups,
    to_utf8_buffer,
)

PASSAGE_WORDS = 32
# Term IDs for padding in short passages, out-of-vocabulary words, and the first vocabulary word.
PADDING, UNKNOWN, FIRST_TERM = 0, 1, 2
# Sized so the dense matrix rows gathered for one batch of passages fit in the CPU cache.
ROWS_PER_BATCH = 32


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into lowercase alphanumeric words, returning a flat word array and per-text offsets.

    Chinese and Japanese have no spaces, so each character is treated as a word.
    """
    texts = pc.replace_substring(pc.utf8_lower(texts), "ß", "ss")
    texts = pc.replace_substring_regex(
        texts, r"([\p{Han}\p{Hiragana}\p{Katakana}])|[^\x00-\x7F\pL\pN\pM]", r" \1 "
    )
    data, offsets = to_utf8_buffer(texts)
    in_word = (data >= 0x80) | (data - ord("a") < 26) | (data - ord("0") < 10)
    prev_in_word = np.concatenate([[False], in_word])
    prev_in_word[offsets] = False
    is_word_start = in_word & ~prev_in_word[:-1]
    word_bytes = data[in_word]
    words = from_utf8_buffer(
        word_bytes, np.append(np.flatnonzero(is_word_start[in_word]), len(word_bytes))
    )
    return words, np.searchsorted(np.flatnonzero(is_word_start), offsets)


def encode_term_ids(
    texts: pa.Array, vocabulary: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Map every word to its term ID, returning a flat ID array and per-text offsets."""
    words, offsets = split_words(texts)
    return (
        pc.index_in(words, vocabulary).fill_null(UNKNOWN - FIRST_TERM).to_numpy()
        + FIRST_TERM,
        offsets,
    )


def _compute_padded_layout(
    sizes: np.ndarray, left_pad: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Lay out groups of the given sizes in rows of width `PASSAGE_WORDS`, each starting `left_pad` cells into a row.

    Returns the row count of each group and the flat index of each element.
    """
    row_counts = -(-(sizes + left_pad) // PASSAGE_WORDS) * (sizes > 0)
    shift = (
        PASSAGE_WORDS * sizes_to_offsets(row_counts)[:-1]
        + left_pad
        - sizes_to_offsets(sizes)[:-1]
    )
    return row_counts, np.arange(sizes.sum()) + np.repeat(shift, sizes)


def _build_padded_matrix(
    row_counts: np.ndarray, flat_indices: np.ndarray, values: np.ndarray
) -> np.ndarray:
    matrix = np.zeros(row_counts.sum() * PASSAGE_WORDS, values.dtype)
    matrix[flat_indices] = values
    return matrix.reshape(-1, PASSAGE_WORDS)


def _weighted_sums(
    indices: np.ndarray, weights: np.ndarray, dense: np.ndarray
) -> np.ndarray:
    """Return the weighted sum of the `dense` rows selected by each row of `indices`."""
    sums = np.empty((len(indices), 1, dense.shape[1]), np.float32)
    for start in range(0, len(indices), ROWS_PER_BATCH):
        batch = slice(start, start + ROWS_PER_BATCH)
        np.matmul(
            weights[batch, None, :], dense.take(indices[batch], axis=0), out=sums[batch]
        )
    return sums[:, 0]


@dataclass
class Passages:
    """Sparse matrix with one row per passage and ascending term IDs. A repeated term's total is stored in one cell."""

    text: np.ndarray
    first_word: np.ndarray
    terms: np.ndarray
    values: np.ndarray

    @classmethod
    def cut(
        cls, term_ids: np.ndarray, offsets: np.ndarray, left_pad: int = 0
    ) -> "Passages":
        """Split texts into passages of term counts. Each text's first passage is `left_pad` words shorter."""
        row_counts, flat_indices = _compute_padded_layout(np.diff(offsets), left_pad)
        matrix = np.sort(
            _build_padded_matrix(row_counts, flat_indices, term_ids), axis=1
        )
        is_run_end = np.ones(matrix.shape, bool)
        is_run_end[:, :-1] = matrix[:, :-1] != matrix[:, 1:]
        run_ends = np.flatnonzero(is_run_end)
        term_counts = _build_padded_matrix(
            row_counts, run_ends, np.diff(run_ends, prepend=-1).astype(np.float32)
        )
        return cls(
            np.repeat(np.arange(len(row_counts)), row_counts),
            positions_within_groups(row_counts) * PASSAGE_WORDS - left_pad,
            matrix,
            term_counts,
        )

    @classmethod
    def cut_evenly(cls, term_ids: np.ndarray, offsets: np.ndarray) -> "Passages":
        """Like `cut`, but split each text evenly to avoid a trailing passage of only a word or two."""
        sizes = np.diff(offsets)
        row_counts = -(-sizes // PASSAGE_WORDS)
        text_indices = np.repeat(np.arange(len(row_counts)), row_counts)
        starts = (
            positions_within_groups(row_counts)
            * sizes[text_indices]
            // row_counts[text_indices]
        )
        passages = cls.cut(
            term_ids, np.append(offsets[text_indices] + starts, len(term_ids))
        )
        return cls(text_indices, starts, passages.terms, passages.values)

    def frequencies(self, n_terms: int) -> np.ndarray:
        """Count the passages containing each term. The `PADDING` index holds the total passage count."""
        passage_counts = np.bincount(self.terms[self.values > 0], minlength=n_terms)
        passage_counts[PADDING] = len(self.terms)
        return passage_counts

    def lengths(self, idf: np.ndarray) -> np.ndarray:
        """Return the L2 norm of each passage's TF-IDF vector. `values` must hold raw term counts."""
        return np.sqrt(np.einsum("ij,ij->i", self.values, (idf**2).take(self.terms)))

    def weighted(self, idf: np.ndarray) -> "Passages":
        """Return the passages as L2-normalised vectors of sqrt(TF) * IDF.

        Out-of-vocabulary words can't contribute to cosine similarity with the vocabulary's texts. Each counts as a
        distinct term in the norm and is then zeroed out.
        """
        values = np.sqrt(self.values) * idf.take(self.terms) * (self.terms != UNKNOWN)
        return Passages(
            self.text, self.first_word, self.terms, values / self.lengths(idf)[:, None]
        )

    def times(self, dense: np.ndarray) -> np.ndarray:
        """Multiply this matrix by a dense matrix with one row per term."""
        return _weighted_sums(self.terms, self.values, dense)

    def transposed_times(self, dense: np.ndarray, n_terms: int) -> np.ndarray:
        """Multiply this matrix's transpose by a dense matrix with one row per passage."""
        nonzero = np.flatnonzero(self.values)
        sorted_keys = np.sort(
            self.terms.ravel()[nonzero].astype(np.int64) << 32 | nonzero
        )
        nonzero = sorted_keys & 0xFFFFFFFF
        row_counts, flat_indices = _compute_padded_layout(
            np.bincount(sorted_keys >> 32, minlength=n_terms)
        )
        passage_indices = _build_padded_matrix(
            row_counts, flat_indices, nonzero // PASSAGE_WORDS
        )
        weights = _build_padded_matrix(
            row_counts, flat_indices, self.values.ravel()[nonzero]
        )
        product = np.zeros((n_terms, dense.shape[1]), np.float32)
        product[row_counts > 0] = np.add.reduceat(
            _weighted_sums(passage_indices, weights, dense),
            sizes_to_offsets(row_counts)[:-1][row_counts > 0],
        )
        return product

    def cosines(
        self, rows: np.ndarray, other: "Passages", other_rows: np.ndarray
    ) -> np.ndarray:
        """Return the exact cosine similarity of each corresponding pair in `rows` and `other_rows`."""
        term_matches = self.terms[rows, :, None] == other.terms[other_rows, None, :]
        return np.einsum(
            "pi,pij,pj->p", self.values[rows], term_matches, other.values[other_rows]
        )
