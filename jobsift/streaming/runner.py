"""Shared streaming helpers for starting queries, deduplicating rows and merging batches idempotently."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, timestamp_millis
from pyspark.sql.streaming import StreamingQuery

from jobsift.sources.filesystem import literal_path
from jobsift.sources.table import TableLayout, Table, write_laid_out
from jobsift.sources.workspace import materialise

_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKS_DB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

BatchHandler = Callable[[DataFrame, int], None]


def batch_token(batch_id: int) -> str:
    """Return a batch's idempotency token, which prevents a replayed batch from being appended twice."""
    return f"batch-{batch_id:012d}"


def start(
    stream: DataFrame, handler: BatchHandler, folder: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that runs `handler` on each batch's new or updated rows, checkpointing under `folder`."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream.writeStream.outputMode("update").option(
        "checkpointLocation", f"{folder}/checkpoint"
    )
    return writer.foreachBatch(handler).trigger(**trigger).start()


def start_stateful(
    stream: DataFrame, handler: BatchHandler, folder: str, every: str | None = None
) -> StreamingQuery:
    """Like `start`, for aggregations. State is kept off-heap in RocksDB unless the session sets a provider."""

    def materialise_and_handle(batch_df: DataFrame, batch_id: int) -> None:
        # State is committed as the batch is read, so it must be read once and in full, whatever `handler` does.
        batch_df.write.parquet(f"{folder}/last_batch", mode="overwrite")
        # Read through the stream's session because the batch's session has adaptive query execution disabled.
        handler(
            stream.sparkSession.read.schema(batch_df.schema).parquet(
                literal_path(f"{folder}/last_batch")
            ),
            batch_id,
        )

    conf = stream.sparkSession.conf
    if conf.get(_STATE_STORE, None):
        return start(stream, materialise_and_handle, folder, every)
    conf.set(_STATE_STORE, _ROCKS_DB)
    try:
        return start(stream, materialise_and_handle, folder, every)
    finally:
        conf.unset(_STATE_STORE)


def read_batch_file_list(spark: SparkSession, folder: str, batch_id: int) -> DataFrame:
    """Read the `uri` and `modified` time of a batch's input files from the checkpoint's file source log."""
    log_path = (
        f"{literal_path(folder)}/checkpoint/sources/0/{{{batch_id},{batch_id}.compact}}"
    )
    entries = spark.read.schema("path string, timestamp long, batchId long").json(
        log_path
    )
    batch_entries = entries.filter(col("batchId") == batch_id)
    return batch_entries.select(
        col("path").alias("uri"), timestamp_millis("timestamp").alias("modified")
    )


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the batch where it first appears.

    `dropDuplicates` would shuffle all copies of a row to one task, whereas partial aggregation combines them
    before the shuffle. A row is new if its only batch timestamp is the current one.
    """
    timestamped = stream.withColumn("batch_time", current_timestamp())
    distinct_rows = timestamped.groupBy(*stream.columns).agg(
        (F.min("batch_time") == F.max("batch_time")).alias("is_new")
    )
    return distinct_rows.filter("is_new").drop("is_new")


def merge_batch(
    table: Table, batch_id: int, merge_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Overwrite a table with `merge_fn` applied to its rows, exactly once per batch, and return the result.

    The table version equals the number of committed batches, which distinguishes a replayed batch from a new one.
    """
    committed_batches = table.open().version()
    if committed_batches not in (batch_id, batch_id + 1):
        raise RuntimeError(
            f"{table.path} holds {committed_batches} batches, but the stream's checkpoint is at {batch_id}"
        )
    return (
        table.replace(merge_fn(table.read()))
        if committed_batches == batch_id
        else table.read()
    )


def merge_into_partitions(
    table: Table,
    batch_id: int,
    updates: DataFrame,
    merge_fn: Callable[[DataFrame], DataFrame],
) -> None:
    """Merge a batch into a table exactly once, overwriting only the affected partitions.

    `merge_fn` aggregates the union of those partitions' rows and `updates`. The result is saved to a side table
    before the partitions are overwritten, so a replayed batch only repeats the overwrite.
    """

    def merge_updates(_: DataFrame) -> DataFrame:
        materialised_updates = materialise(updates, "batch-gains")
        affected_partitions = [
            value
            for (value,) in materialised_updates.select(table.layout.partition_by)
            .distinct()
            .collect()
        ]
        return merge_fn(
            table.read(affected_partitions).unionByName(materialised_updates)
        )

    changes_table = Table(
        table.spark, f"{table.path}_changes", TableLayout(table.layout.schema)
    )
    write_laid_out(
        merge_batch(changes_table, batch_id, merge_updates),
        table.location(),
        table.layout,
        only_own_dates=True,
    )
