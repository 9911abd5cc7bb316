"""Overlap metrics for detecting document spans that copy or paraphrase a benchmark item."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from jobsift.llm.batches import sizes_to_offsets
from jobsift.llm.passages import UNKNOWN

NGRAM_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Overlap(NamedTuple):
    """Overlap metrics between a document span and a benchmark item."""

    item_words: int
    subsequence_share: float
    weight_share: float
    longest_run: int
    answer_found: bool


@dataclass(frozen=True)
class LeakThresholds:
    """Thresholds for leak detection. Ratios are relative to the item's word count, or its total IDF for weights."""

    copy_subsequence: float = 0.6
    least_subsequence: float = 0.3
    least_weight: float = 0.5
    reordered_weight: float = 0.8
    excerpt_words: int = 13
    # Shorter items share their words with too many texts, so they only count on an exact match.
    least_item_words: int = 8

    def verdict(self, overlap: Overlap) -> str | None:
        """Classify the overlap as 'copy', 'excerpt' or 'paraphrase', or return None if it is coincidental."""
        is_significant = (
            overlap.item_words >= self.least_item_words
            and overlap.weight_share >= self.least_weight
        )
        if (
            overlap.longest_run == overlap.item_words
            or is_significant
            and overlap.subsequence_share >= self.copy_subsequence
        ):
            return "copy"
        if overlap.longest_run >= self.excerpt_words:
            return "excerpt"
        is_confirmed = (
            overlap.answer_found or overlap.weight_share >= self.reordered_weight
        )
        return (
            "paraphrase"
            if is_significant
            and is_confirmed
            and overlap.subsequence_share >= self.least_subsequence
            else None
        )


def _hash_ngrams(
    term_ids: np.ndarray, offsets: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hash, text index and start position of every n-gram of `length` in-vocabulary words."""
    cumulative_unknown = sizes_to_offsets(term_ids == UNKNOWN)
    starts = np.flatnonzero(cumulative_unknown[length:] == cumulative_unknown[:-length])
    starts = starts[
        starts + length <= offsets[np.searchsorted(offsets, starts, side="right")]
    ]
    hashes = np.zeros(len(starts), np.uint64)
    for i in range(length):
        hashes = hashes * NGRAM_HASH_MULTIPLIER + term_ids[starts + i].astype(np.uint64)
    text_indices = np.searchsorted(offsets, starts, side="right") - 1
    return hashes, text_indices, starts - offsets[text_indices]


class NgramIndex:
    """Hash index over all n-grams of `length` words in the given items."""

    def __init__(self, items: Sequence[np.ndarray], length: int):
        self._length = length
        ngrams = _hash_ngrams(
            np.concatenate(items),
            sizes_to_offsets([len(item) for item in items]),
            length,
        )
        order = np.argsort(ngrams[0], kind="stable")
        hashes, item_indices, starts = (column[order] for column in ngrams)
        # Deduplicate to one position per n-gram and item so repetitive texts don't multiply the matches.
        is_first = np.ones(len(order), bool)
        is_first[1:] = (hashes[1:] != hashes[:-1]) | (
            item_indices[1:] != item_indices[:-1]
        )
        self._hashes = hashes[is_first]
        self._places = np.column_stack([item_indices, starts])[is_first]

    def matches(
        self, term_ids: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int, int, int]]:
        """Yield (text index, item index, start in text, start in item) for each n-gram hash match."""
        hashes, text_indices, starts = _hash_ngrams(term_ids, offsets, self._length)
        lows, highs = (
            np.searchsorted(self._hashes, hashes, side=side)
            for side in ("left", "right")
        )
        for ngram_idx in np.flatnonzero(lows < highs):
            for item_idx, item_start in self._places[
                lows[ngram_idx] : highs[ngram_idx]
            ].tolist():
                yield int(text_indices[ngram_idx]), item_idx, int(
                    starts[ngram_idx]
                ), item_start


def _build_match_masks(item: Sequence[int], span: Sequence[int]) -> list[int]:
    """Return a bitmask of matching item positions for each word in the span."""
    masks_by_term: dict[int, int] = {}
    for pos, term in enumerate(item):
        masks_by_term[term] = masks_by_term.get(term, 0) | 1 << pos
    return [masks_by_term.get(term, 0) for term in span]


def longest_common_subsequence(item: Sequence[int], span: Sequence[int]) -> int:
    """Return the LCS length, using the bit-vector recurrence of Crochemore et al. (2001)."""
    unmatched = full_mask = (1 << len(item)) - 1
    for mask in _build_match_masks(item, span):
        unmatched = (unmatched + (unmatched & mask) | unmatched & ~mask) & full_mask
    return len(item) - unmatched.bit_count()


def longest_common_substring(item: Sequence[int], span: Sequence[int]) -> int:
    """Return the length in words of the longest common substring. Term IDs must be valid code points."""
    needle = "".join(map(chr, item))
    haystack = "".join(map(chr, span))
    longest = 0
    for end in range(1, len(needle) + 1):
        longest += needle[end - longest - 1 : end] in haystack
    return longest


def measure_overlap(
    item: np.ndarray, answer: np.ndarray, region: np.ndarray, idf: np.ndarray
) -> Overlap:
    """Compute overlap metrics, taking ratios from the window (1.5x the item's length) with the most matching IDF."""
    window_size = min(len(region), len(item) * 3 // 2 + 1)
    cumulative_idf = np.concatenate(
        [[0], np.cumsum(idf[region] * np.isin(region, item))]
    )
    start = np.argmax(
        cumulative_idf[window_size:]
        - cumulative_idf[: len(cumulative_idf) - window_size]
    )
    span = region[start : start + window_size]
    return Overlap(
        item_words=len(item),
        subsequence_share=longest_common_subsequence(item.tolist(), span.tolist())
        / len(item),
        weight_share=float(idf[item[np.isin(item, span)]].sum() / idf[item].sum()),
        longest_run=longest_common_substring(item.tolist(), region.tolist()),
        answer_found=0
        < len(answer)
        == longest_common_substring(answer.tolist(), region.tolist()),
    )
