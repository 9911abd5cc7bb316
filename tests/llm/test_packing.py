"""Test best-fit packing against the tokenizer and a sequential best-fit-decreasing reference."""

import random
import struct
from bisect import bisect_left, insort
from collections import defaultdict
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from jobsift.llm.packing import pack_best_fit, pack_documents, corpus_packing_report
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    crc32,
    documents,
    token_ids,
)
from tests.support import assert_rows, table_rows


def expected_chunks(doc_id, text, capacity):
    ids = token_ids(text)
    for chunk_index, end in enumerate(
        range(len(ids) % capacity or capacity, len(ids) + 1, capacity)
    ):
        start = max(end - capacity, 0)
        yield doc_id, chunk_index, start, end - start, crc32(ids[start:end])


def best_fit_decreasing(lengths, capacity):
    remaining_capacities = []
    for length in sorted(lengths, reverse=True):
        bin_index = bisect_left(remaining_capacities, length)
        insort(
            remaining_capacities,
            (
                remaining_capacities.pop(bin_index)
                if bin_index < len(remaining_capacities)
                else capacity
            )
            - length,
        )
    return len(remaining_capacities)


def count_valid_sequences(placements, capacity):
    sequences = defaultdict(list)
    for row in placements:
        sequences[row.sequence_id].append((row.offset, row.length))
    for chunks in map(sorted, sequences.values()):
        *offsets, total_length = accumulate((length for _, length in chunks), initial=0)
        assert [offset for offset, _ in chunks] == offsets and total_length <= capacity
    return len(sequences)


def test_corpus_packing_is_lossless_and_close_to_sequential_best_fit(spark, sample_dir):
    report_df = corpus_packing_report(spark, sample_dir)
    rows = table_rows(sample_dir, "documents")
    expected = [
        chunk
        for row in rows
        for chunk in expected_chunks(row["doc_id"], row["text"], 2048)
    ]
    assert_rows(report_df.drop("sequence_id", "offset"), expected)
    lengths = [chunk[3] for chunk in expected]
    assert count_valid_sequences(
        report_df.collect(), 2048
    ) <= 1.01 * best_fit_decreasing(lengths, 2048)


def test_packs_edge_case_rows_into_sequences(spark):
    packing = pack_documents(
        documents(spark, EDGE_CASE_ROWS, CONFLICTING_COLUMNS), capacity=64
    )
    expected = [chunk for row in EDGE_CASE_ROWS for chunk in expected_chunks(*row, 64)]
    assert_rows(
        packing.layout(F.crc32("token_bytes")).drop("sequence_id", "offset"), expected
    )
    actual = []
    for row in packing.sequences().collect():
        ids = struct.unpack(f"<{len(row.token_bytes) // 4}I", row.token_bytes)
        assert len(ids) <= 64
        end_offsets = [*row.offsets[1:], len(ids)]
        actual += [
            (doc_id, crc32(ids[start:end]))
            for doc_id, start, end in zip(row.doc_ids, row.offsets, end_offsets)
        ]
    assert sorted(actual, key=str) == sorted(
        ((chunk[0], chunk[4]) for chunk in expected), key=str
    )


@pytest.mark.parametrize(
    "lengths",
    [
        [1] * 5000,
        [51] * 300 + [1],
        [60, 70, 80, 20, 30, 40],
        [34] * 1000 + random.Random(1).choices(range(1, 101), k=2000),
    ],
    ids=["tiny", "over half", "exact fits", "one common length"],
)
def test_packs_tied_and_extreme_lengths(spark, lengths):
    chunks_df = spark.createDataFrame(enumerate(lengths), "piece_id long, length int")
    placements = pack_best_fit(chunks_df, 100).join(chunks_df, "piece_id").collect()
    assert sorted(row.piece_id for row in placements) == list(range(len(lengths)))
    assert count_valid_sequences(placements, 100) <= 1.02 * best_fit_decreasing(
        lengths, 100
    )


def test_rejects_chunk_exceeding_capacity(spark):
    with pytest.raises(ValueError, match="between 1 and 10"):
        pack_best_fit(spark.sql("SELECT 1L AS piece_id, 11 AS length"), 10)


def test_empty_input_returns_no_sequences(spark):
    assert pack_documents(documents(spark, [])).sequences().collect() == []
