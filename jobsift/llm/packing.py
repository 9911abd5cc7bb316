"""Pack documents into training sequences using bulk-synchronous best-fit bin packing.

Each pass range-sorts the pending pieces together with the gaps (free space) of the open sequences, largest first.
Assignment then reduces to bracket matching: a gap opens a bracket and a piece closes one, which pairs each piece
with the smallest gap that fits it and is not taken by a higher-ranked piece. Bracket depth is a prefix sum, so the
sweep is distributed and a heavily skewed length is split across partitions like any other range. Gaps then shrink
by their assigned pieces and the next pass begins. Only per-size piece and gap counts are collected between passes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    crc32,
    desc,
    explode,
    lag,
    lit,
    monotonically_increasing_id,
    sequence,
    sort_array,
    spark_partition_id,
    split,
    struct,
    when,
)

from jobsift.llm.batches import (
    sizes_to_offsets,
    pack_int32_lists,
    positions_within_groups,
    chunk_texts,
)
from jobsift.llm.corpus import read_documents, text_or_empty
from jobsift.llm.tokens import END_ID, broadcast_encoder
from jobsift.sources.workspace import materialise

MAX_SEQUENCE_TOKENS = 2048
PIECE_SCHEMA = "doc_id long, piece int, start long, length long, token_bytes binary"


@dataclass(frozen=True)
class PackingResult:
    """Document pieces and their placements. `token_bytes` holds token IDs as little-endian 32-bit integers."""

    pieces: DataFrame
    placements: DataFrame

    def layout(self, *derived_cols: Column) -> DataFrame:
        """Join each piece to its `sequence_id` and `offset`. `derived_cols` are computed before the join."""
        pieces_df = self.pieces.select(
            "piece_id", "doc_id", "piece", "start", "length", *derived_cols
        )
        return pieces_df.join(self.placements, "piece_id").drop("piece_id")

    def sequences(self) -> DataFrame:
        """Return one row per sequence, with its `token_bytes` and the `doc_ids` and `offsets` of its pieces."""
        parts = sort_array(
            collect_list(struct("offset", "doc_id", "token_bytes"))
        ).alias("parts")
        return (
            self.layout(col("token_bytes"))
            .groupBy("sequence_id")
            .agg(parts)
            .select(
                "sequence_id",
                aggregate(
                    "parts.token_bytes", lit(b""), lambda acc, part: concat(acc, part)
                ).alias("token_bytes"),
                col("parts.doc_id").alias("doc_ids"),
                col("parts.offset").alias("offsets"),
            )
        )


def pack_documents(
    documents_df: DataFrame,
    capacity: int = MAX_SEQUENCE_TOKENS,
    tokenizer_file: str | None = None,
    end_id: int = END_ID,
) -> PackingResult:
    """Tokenise each text in full, append `end_id`, and pack it into sequences of at most `capacity` tokens.

    Only documents over capacity are split: the first piece holds the remainder and the rest are full. A null or empty
    text becomes a one-token piece. Rows with null or duplicate IDs are packed too. Empty input produces no pieces.
    """
    encoder = broadcast_encoder(documents_df.sparkSession, tokenizer_file)

    def encode_and_split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in chunk_texts(batch["text"]):
                token_ids, offsets = encoder.value.encode(batch["text"][rows], end_id)
                yield _split_into_pieces(
                    batch["doc_id"][rows], token_ids, np.diff(offsets), capacity
                )

    texts_df = documents_df.select(
        col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )
    pieces_df = texts_df.mapInArrow(encode_and_split, PIECE_SCHEMA).withColumn(
        "piece_id", monotonically_increasing_id()
    )
    pieces_df = materialise(pieces_df, "pieces")
    return PackingResult(pieces_df, pack_best_fit(pieces_df, capacity))


def _split_into_pieces(
    doc_ids: pa.Array, token_ids: np.ndarray, doc_lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    piece_counts = -(-doc_lengths // capacity)
    doc_idx = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    piece_idx = positions_within_groups(piece_counts)
    end = doc_lengths[doc_idx] - (piece_counts[doc_idx] - 1 - piece_idx) * capacity
    start = np.maximum(end - capacity, 0)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": start,
            "length": end - start,
            "token_bytes": pack_int32_lists(token_ids, sizes_to_offsets(end - start)),
        }
    )


def pack_best_fit(pieces_df: DataFrame, capacity: int) -> DataFrame:
    """Assign each `piece_id` a `sequence_id` and `offset`. Requires unique IDs and a `length` of 1 to `capacity`."""
    spark = pieces_df.sparkSession
    # Each state row is either a pending piece (piece_id is set) or a gap (sequence_id is set).
    state_df = pieces_df.select(
        col("length").cast("int").alias("size"),
        "piece_id",
        _null_id().alias("sequence_id"),
    )
    placement_dfs = [
        state_df.select("piece_id", "sequence_id", _null_id().alias("offset")).limit(0)
    ]
    n_sequences = 0
    pending_counts, gap_counts = _count_by_size(state_df, capacity)
    while pending_counts.any():
        n_additional = min_additional_sequences(pending_counts, gap_counts)
        new_gaps_df = spark.range(n_sequences, n_sequences + n_additional).select(
            lit(capacity), _null_id(), "id"
        )
        n_sequences += n_additional
        gap_counts[capacity] += n_additional
        result_df = materialise(
            _apply_placements(
                _match_pieces_to_gaps(
                    state_df.union(new_gaps_df),
                    slots_per_gap(pending_counts, gap_counts),
                ),
                capacity,
            ),
            "packing",
        )
        placement_dfs.append(result_df.filter(col("offset").isNotNull()).drop("size"))
        state_df = result_df.filter(col("offset").isNull()).drop("offset")
        pending_counts, gap_counts = _count_by_size(state_df, capacity)
    return reduce(DataFrame.unionByName, placement_dfs)


def _null_id() -> Column:
    return lit(None).cast("long")


def _count_by_size(state_df: DataFrame, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the counts of pending pieces and of gaps, indexed by size."""
    valid_size = when(col("size").between(1, capacity), col("size"))
    pending_counts, gap_counts = np.zeros((2, capacity + 1), np.int64)
    for size, n_pending, n_gaps in (
        state_df.groupBy(valid_size)
        .agg(count("piece_id"), count("sequence_id"))
        .collect()
    ):
        if size is None:
            raise ValueError(
                f"{n_pending} pieces have no length between 1 and {capacity}"
            )
        pending_counts[size], gap_counts[size] = n_pending, n_gaps
    return pending_counts, gap_counts


def min_additional_sequences(pending_counts: np.ndarray, gap_counts: np.ndarray) -> int:
    """Return a lower bound on the new sequences the pending pieces need, so none is opened unnecessarily.

    For every length, the pieces at least that long must fit both by token count and by piece count.
    """
    sizes = np.arange(len(pending_counts))
    capacity = sizes[-1]
    n_additional = 0
    for min_size in np.flatnonzero(pending_counts):
        excess_tokens = (pending_counts[min_size:] - gap_counts[min_size:]) @ sizes[
            min_size:
        ]
        excess_pieces = (pending_counts - gap_counts) @ (sizes // min_size)
        n_additional = max(
            n_additional,
            -(-excess_tokens // capacity),
            -(-excess_pieces // (capacity // min_size)),
        )
    return int(n_additional)


def slots_per_gap(pending_counts: np.ndarray, gap_counts: np.ndarray) -> np.ndarray:
    """Return how many pieces a gap of each size can accept per pass, assuming each is the longest piece that fits.

    This avoids a separate pass for each short piece. Slots are capped by the number of pieces available to fill them.
    """
    sizes = np.arange(len(pending_counts))
    longest_fitting = np.maximum.accumulate(np.where(pending_counts > 0, sizes, 1))
    return np.minimum(
        sizes // longest_fitting,
        -(-np.cumsum(pending_counts) // np.maximum(gap_counts, 1)),
    )


def _match_pieces_to_gaps(state_df: DataFrame, slots_by_size: np.ndarray) -> DataFrame:
    """Set `sequence_id` on each piece that matches a gap, and drop gaps too small for any piece."""
    is_piece = col("piece_id").isNotNull()
    n_copies = when(is_piece, 1).otherwise(_array_literal(slots_by_size)[col("size")])
    brackets_df = state_df.filter(n_copies > 0).withColumn(
        "slot", explode(sequence(lit(1), n_copies))
    )
    brackets_df = brackets_df.withColumn("step", when(is_piece, -1).otherwise(1))
    sort_keys = [desc("size"), desc("step")]
    # Brackets at the same depth alternate between opening and closing, with at most two per size.
    depth_window = Window.partitionBy("depth").orderBy(*sort_keys)
    matched_id = coalesce("sequence_id", lag("sequence_id").over(depth_window))
    matched_df = _with_depth(
        brackets_df.orderBy(*sort_keys, "piece_id", "sequence_id")
    ).withColumn("sequence_id", matched_id)
    return matched_df.filter(col("slot") == 1).select("size", "piece_id", "sequence_id")


def _with_depth(sorted_df: DataFrame) -> DataFrame:
    """Add each bracket's depth, computed from its rank within its run and the run's starting depth.

    A run is the pieces, or the slots, of one size in one range partition, so there are at most 2 * capacity plus the
    number of partitions. The partitions are materialised because their sampled bounds could change on recomputation.
    """
    ranked_df = sorted_df.withColumns(
        {"slice": spark_partition_id(), "rank": monotonically_increasing_id()}
    )
    ranked_df = materialise(ranked_df, "packing-sweep")
    run_keys = ["slice", "size", "step"]
    runs_df = ranked_df.groupBy(*run_keys).agg(
        F.min("rank").alias("first_rank"), F.sum("step").alias("change")
    )
    depth_before = F.sum("change").over(Window.orderBy("first_rank")) - col("change")
    runs_df = runs_df.select(
        *run_keys,
        "first_rank",
        (depth_before + (col("step") > 0).cast("int")).alias("first_depth"),
    )
    depth = col("first_depth") + col("step") * (col("rank") - col("first_rank"))
    return ranked_df.join(broadcast(runs_df), run_keys).withColumn("depth", depth)


def _apply_placements(matched_df: DataFrame, capacity: int) -> DataFrame:
    """Compute the `offset` of each matched piece, and shrink each gap by the total size of its assigned pieces."""
    is_piece = col("piece_id").isNotNull()
    has_sequence = col("sequence_id").isNotNull()
    # Partition unmatched pieces by piece_id to avoid skew on the null sequence_id.
    sequence_window = Window.partitionBy(
        "sequence_id", when(~has_sequence, col("piece_id"))
    )
    running_window = sequence_window.orderBy(desc("size"), "piece_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    piece_size = when(is_piece, col("size")).otherwise(0)
    gap_size = F.max(when(~is_piece, col("size"))).over(sequence_window)
    return matched_df.select(
        when(is_piece, col("size"))
        .otherwise(gap_size - F.sum(piece_size).over(sequence_window))
        .cast("int")
        .alias("size"),
        "piece_id",
        "sequence_id",
        when(
            is_piece,
            capacity - gap_size + F.sum(piece_size).over(running_window) - piece_size,
        ).alias("offset"),
    ).filter(col("size") > 0)


def _array_literal(values: np.ndarray) -> Column:
    """Build an array literal, passing all values to the JVM in a single call."""
    return split(lit(",".join(map(str, values))), ",").cast("array<int>")


def packing_report(documents_df: DataFrame) -> DataFrame:
    """Pack the documents and return each piece's document and sequence positions, with a CRC-32 of its token IDs."""
    return pack_documents(documents_df).layout(crc32("token_bytes").alias("ids_crc32"))


def corpus_packing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the placement of every piece of the corpus in 2,048-token sequences."""
    return packing_report(read_documents(spark, data_dir))
