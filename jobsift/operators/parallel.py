"""Helpers for controlling parallelism and handling data skew."""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, explode, xxhash64

from jobsift.sources.filesystem import FileSystem, count_input_files, list_input_files

MAX_CONCURRENT_ACTIONS = 8
# An input within both limits counts as small: Spark sizes partitions by bytes and would leave cores idle.
SMALL_INPUT_FILES = 256
SMALL_INPUT_BYTES_PER_CORE = 8 << 20


def repartition_if_small(rows: DataFrame, key: str) -> DataFrame:
    """Repartition a small input across all cores by a unique key, ahead of expensive per-row work.

    A large input already has enough partitions and is not shuffled.
    """
    if not 0 < count_input_files(rows) <= SMALL_INPUT_FILES:
        return rows
    spark = rows.sparkSession
    cores = spark.sparkContext.defaultParallelism
    input_bytes = sum(
        FileSystem(spark, path).size(path)
        for path in map(unquote, list_input_files(rows))
    )
    # Hash the key; otherwise Spark could reuse an earlier shuffle and coalesce its small partitions again.
    return (
        rows.repartition(cores, xxhash64(key))
        if input_bytes < cores * SMALL_INPUT_BYTES_PER_CORE
        else rows
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently, so that straggler tasks don't leave the cluster idle.

    Returns the results in input order. Waits for all actions to finish before raising any failure.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def _clear_known_partitioning(rows: DataFrame, key: str) -> DataFrame:
    """Return the same rows, hiding any existing partitioning by `key` from the query planner."""
    return rows.withColumn(key, explode(array(key)))


def lookup(
    rows: DataFrame, per_key: DataFrame, keys: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed rows to a lookup table that has one row per join key.

    Adaptive query execution splits a hot key across tasks, but only if both sides of the join come directly
    from a shuffle. A side that was just aggregated by the key doesn't: Spark reuses its partitioning, and
    the hot key ends up in one task. Recomputing the key hides that partitioning. This costs an extra shuffle
    of the aggregated side, but only when it is too large to broadcast.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    return rows.join(_clear_known_partitioning(per_key, keys[0]), keys, how)


def filter_by_keys(rows: DataFrame, distinct_keys: DataFrame, key: str) -> DataFrame:
    """Semi-join `rows` to `distinct_keys`, ahead of an aggregation by the same key.

    The output partitioning is hidden because Spark won't split a hot key in the join if the aggregation
    could reuse the join's partitioning.
    """
    return _clear_known_partitioning(lookup(rows, distinct_keys, key, "left_semi"), key)


def disable_broadcast(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join for a DataFrame whose size Spark underestimates, so the next join shuffles both sides.

    Spark's estimate is based on compressed file sizes and assumes one element per array and 20 bytes per string,
    so it could otherwise broadcast a hundred times its threshold.
    """
    return rows.hint("merge")
