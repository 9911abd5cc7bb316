"""Near-duplicate detection using SimHash and meet-in-the-middle Hamming ball hashing.

Two fingerprints are within Hamming distance r if and only if some variant is within ceil(r / 2) of one and
floor(r / 2) of the other. Each distinct fingerprint therefore emits the variants in its half-radius ball, the rows are
shuffled by variant, and fingerprints that share a variant are linked. Each is linked only to the fingerprint nearest
to the variant, which preserves the connected components without generating all pairs in a large bucket.

For r = 3 the ball has 2,081 variants, which are shuffled as 196 bundles. A bundle treats one quarter of the bits as
wildcards and represents all variants that differ only in those bits. Only bundles whose keys collide are expanded.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations, pairwise
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    coalesce,
    col,
    expr,
    inline,
    lower,
    lpad,
    size,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from jobsift.llm.batches import flatten_lists
from jobsift.llm.corpus import (
    document_key,
    let,
    once,
    read_documents,
    shingles,
    unique_column_name,
    text_or_empty,
    words,
)
from jobsift.operators.components import connected_components
from jobsift.operators.parallel import lookup
from jobsift.sources.workspace import materialise

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
# Masking one quarter leaves a 48-bit key, so unrelated texts rarely collide even with 10^10 documents.
QUARTER_BIT_RANGES = [range(start, start + 16) for start in range(0, 64, 16)]
HASHES_PER_VOTE = 65_535


def fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Return the `key` and SimHash `fingerprint` of each row.

    A fingerprint bit is set if it is set in more than half of the shingles' XXH64 hashes, including duplicates.
    ASCII letters are lower-cased first. A text with fewer than `shingle_words` words is treated as a single shingle,
    and a text with no words has fingerprint 0.
    """

    def hash_shingles(tokens: Column) -> Column:
        is_short = size(tokens).between(1, shingle_words - 1)
        ngrams = when(is_short, array(array_join(tokens, " "))).otherwise(
            shingles(tokens, shingle_words)
        )
        return transform(ngrams, lambda ngram: xxhash64(ngram))

    lowered = translate(text_or_empty(), ascii_uppercase, ascii_lowercase)
    hashed = documents.select(
        document_key().alias("key"),
        once(let(words(lowered), hash_shingles)).alias("hashes"),
    )
    return hashed.select(
        "key", arrow_udf(_majority_bits, "long")("hashes").alias("fingerprint")
    )


def _majority_bits(hash_lists: pa.Array) -> pa.Array:
    hashes, offsets = flatten_lists(hash_lists)
    bit_counts = np.zeros((len(hash_lists), 64), np.int64)
    for row, (start, end) in enumerate(pairwise(offsets.tolist())):
        for chunk_start in range(start, end, HASHES_PER_VOTE):
            bits = np.unpackbits(
                hashes[chunk_start : min(chunk_start + HASHES_PER_VOTE, end)].view(
                    np.uint8
                )
            )
            bit_counts[row] += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return pa.array(
        np.packbits(2 * bit_counts > np.diff(offsets)[:, None]).view(np.int64)
    )


def _bitmask(bits: Sequence[int]) -> int:
    """Return a signed 64-bit integer with the given bits set."""
    return sum(-(1 << bit) if bit == 63 else 1 << bit for bit in bits)


def _bit_flip_masks(bits: Sequence[int], max_flips: int) -> list[int]:
    """Return all XOR masks that flip at most `max_flips` of the given bits."""
    return [
        _bitmask(subset)
        for count in range(max_flips + 1)
        for subset in combinations(bits, count)
    ]


def _hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64))


@dataclass(frozen=True)
class _HalfRadiusHammingBall:
    """The variants within half of `radius` of a fingerprint, represented as bundles.

    With an odd radius, one differing bit of a pair can always be assigned to a wildcard quarter. The remaining bits
    then match within `radius // 2` flips of each fingerprint. An even radius has no extra bit and uses no wildcards.
    """

    radius: int

    @property
    def open_parts(self) -> list[range]:
        return QUARTER_BIT_RANGES if self.radius % 2 else [range(0)]

    def bundles(self, distinct_fps: DataFrame) -> DataFrame:
        """Return one row per bundle: `variant` (wildcard bits zeroed), `fingerprint` and the wildcard `part` index."""
        mask_structs = ", ".join(
            f"struct({part}Y AS part, {~_bitmask(bits)}L AS fixed, {flip}L AS flip)"
            for part, bits in enumerate(self.open_parts)
            for flip in _bit_flip_masks(
                [bit for bit in range(64) if bit not in bits], self.radius // 2
            )
        )
        variant = col("fingerprint").bitwiseXOR(col("flip")).bitwiseAND(col("fixed"))
        exploded = distinct_fps.select(
            "fingerprint", inline(expr(f"array({mask_structs})"))
        )
        return exploded.select(variant.alias("variant"), "fingerprint", "part")

    def links(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield edges between fingerprints from batches of bundles sorted by variant.

        Only the last variant's bundles are carried over to the next batch. They come from distinct fingerprints that
        nearly match outside the wildcard bits, so the buffer is bounded regardless of how many duplicates a text has.
        """
        carryover = np.empty((3, 0), np.int64)
        for batch in batches:
            rows = np.hstack(
                [carryover, [column.to_numpy() for column in batch.columns]]
            )
            last_variant_start = np.searchsorted(rows[0], rows[0, -1])
            carryover = rows[:, last_variant_start:]
            yield self._link(*rows[:, :last_variant_start])
        yield self._link(*carryover)

    def _link(
        self, keys: np.ndarray, fps: np.ndarray, parts: np.ndarray
    ) -> pa.RecordBatch:
        _, bucket_sizes = np.unique(keys, return_counts=True)
        has_collision = np.repeat(bucket_sizes > 1, bucket_sizes)
        variants, fps = self._unfold(
            keys[has_collision], fps[has_collision], parts[has_collision]
        )
        order = np.lexsort((fps, _hamming_distance(variants, fps), variants))
        variants, fps = variants[order], fps[order]
        nearest = fps[np.searchsorted(variants, variants)]
        is_edge = (fps != nearest) & (_hamming_distance(fps, nearest) <= self.radius)
        pairs = np.unique(np.sort([fps[is_edge], nearest[is_edge]], axis=0), axis=1)
        return pa.record_batch({"low": pairs[0], "high": pairs[1]})

    def _unfold(
        self, keys: np.ndarray, fps: np.ndarray, parts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Expand bundles into parallel arrays of variants and their source fingerprints."""
        variants, source_fps = [], []
        for part, bits in enumerate(self.open_parts):
            centres = keys | (fps & _bitmask(bits))
            for flips_used in range(self.radius // 2 + 1):
                selected = (parts == part) & (
                    _hamming_distance(centres, fps) == flips_used
                )
                flip_masks = np.array(
                    _bit_flip_masks(bits, (self.radius + 1) // 2 - flips_used), np.int64
                )
                variants.append((centres[selected, None] ^ flip_masks).ravel())
                source_fps.append(np.repeat(fps[selected], len(flip_masks)))
        return np.concatenate(variants), np.concatenate(source_fps)


def find_fingerprint_edges(
    distinct_fps: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return (`low`, `high`) edges between distinct `fingerprint` values within Hamming distance `max_distance`.

    The edges give the same connected components as the full set of such pairs. The output may contain duplicates.
    """
    ball = _HalfRadiusHammingBall(max_distance)
    bundles = (
        ball.bundles(distinct_fps)
        .repartition("variant")
        .sortWithinPartitions("variant")
    )
    return bundles.mapInArrow(ball.links, "low long, high long")


def _cluster_documents(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's `key`, `fingerprint` and `group`, the smallest fingerprint in its connected component."""
    fingerprinted = materialise(fingerprints(documents, shingle_words), "fingerprints")
    # Each row explodes into about 200 bundles, so set the partition count explicitly to prevent AQE coalescing.
    num_partitions = int(
        documents.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    distinct_fps = (
        fingerprinted.select("fingerprint")
        .distinct()
        .repartition(num_partitions, xxhash64("fingerprint"))
    )
    components = connected_components(
        find_fingerprint_edges(distinct_fps, max_distance), "low", "high"
    )
    joined = lookup(
        fingerprinted,
        components.withColumnRenamed("node", "fingerprint"),
        "fingerprint",
        "left",
    )
    return joined.select(
        "key", "fingerprint", coalesce("component", "fingerprint").alias("group")
    )


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the smallest id in its connected component.

    Null, empty and blank texts have fingerprint 0 and are grouped like any other. Rows with duplicate ids are grouped
    independently by their text. Null ids are ignored when labelling a group, so `component_id` is null only if every
    id in the group is null. Empty input returns no rows.
    """
    grouped = _cluster_documents(documents, shingle_words, max_distance).select(
        "key.doc_id", "fingerprint", "group"
    )
    component_ids = grouped.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return lookup(grouped, component_ids, "group").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, unchanged, from each near-duplicate group.

    The row with the smallest id (nulls last) is kept, with ties broken by text hash.
    """
    counts = (
        _cluster_documents(documents, shingle_words, max_distance)
        .groupBy("group", "key")
        .agg(F.count("*").alias("copies"))
    )
    first = F.min(
        struct(col("key.doc_id").isNull().alias("unnamed"), "key", "copies")
    ).alias("first")
    canonical_keys = materialise(
        counts.groupBy("group").agg(first).select("first.key", "first.copies"),
        "keepers",
    )
    key_column = unique_column_name(documents, "key")
    keyed = documents.withColumn(key_column, document_key())

    def filter_by_keys(keys: DataFrame) -> DataFrame:
        return keyed.join(
            keys.select(col("key").alias(key_column)), key_column, "left_semi"
        )

    deduplicated = filter_by_keys(canonical_keys.filter(col("copies") == 1))
    # Rows with the same id and text share a join key, so only those rows need dropDuplicates.
    duplicate_keys = canonical_keys.filter(col("copies") > 1)
    if not duplicate_keys.isEmpty():
        deduplicated = deduplicated.union(
            filter_by_keys(duplicate_keys).dropDuplicates([key_column])
        )
    return deduplicated.drop(key_column)


def simhash_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))
