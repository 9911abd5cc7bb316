"""Ranking and row numbering without sorting an entire group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from jobsift.sources.workspace import materialise


def top_n_per_group(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the top `limit` rows of each group, numbered from 1 in `rank_col`.

    With a constant limit, Spark keeps only each task's top rows per group before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*groups).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= limit)


def most_frequent_value(value: Column, count: Column) -> Column:
    """Aggregate pre-counted values to their non-null mode, breaking ties by the smallest value."""
    return F.min(
        when(value.isNotNull(), struct((-count).alias("order"), value.alias("value")))
    )["value"]


def rank_by_count(df: DataFrame, count_col: str, rank_col: str) -> DataFrame:
    """Rank rows by `count_col` descending. As with SQL RANK, ties share a rank and leave gaps.

    Only the distinct counts are sorted, and counts that sum to n have fewer than sqrt(2n) distinct values.
    """
    tie_counts = df.groupBy(count_col).agg(F.count("*").alias("ties"))
    preceding = Window.orderBy(desc(count_col)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return df.join(
        tie_counts.select(
            count_col, (zeroifnull(F.sum("ties").over(preceding)) + 1).alias(rank_col)
        ),
        count_col,
    )


def add_row_numbers(
    df: DataFrame, order: Sequence[str], groups: Sequence[str] = ()
) -> DataFrame:
    """Add a one-based `row_no` per group (or across the whole table) and the group size as `group_rows`.

    A distributed sort splits the rows into evenly sized range partitions, regardless of group skew. Rows are
    numbered within each partition, then offset using just one count per group and partition. The partitions
    are materialised because their boundaries are sampled and could change on recomputation.
    """
    sorted_df = df.orderBy(*groups, *order).withColumns(
        {"slice_no": spark_partition_id(), "serial": monotonically_increasing_id()}
    )
    sorted_df = materialise(sorted_df, "numbered-rows")
    running_window = Window.partitionBy(*groups).orderBy("slice_no")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        sorted_df.groupBy(*groups, "slice_no")
        .agg(F.count("*").alias("size"), F.max("serial").alias("last_serial"))
        .select(
            *groups,
            "slice_no",
            (F.sum("size").over(running_window) - col("last_serial")).alias("shift"),
            F.sum("size").over(full_window).alias("group_rows"),
        )
    )
    if not groups:
        # Safe to broadcast: there is only one row per shuffle partition.
        offsets = broadcast(offsets)
    row_no = (col("serial") + col("shift")).alias("row_no")
    return sorted_df.join(offsets, [*groups, "slice_no"]).select(
        *df.columns, row_no, "group_rows"
    )
