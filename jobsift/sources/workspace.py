"""Store intermediate results on shared storage, so that they survive executor loss.

Everything is written under `spark.checkpoint.dir`. Returned DataFrames read from there lazily, so jobs don't
clean up after themselves; set a retention policy on that folder.
"""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from jobsift.sources.filesystem import literal_path


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, falling back to a temporary one only in local mode."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="jobsift-"))
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch folder path on shared storage."""
    return f"{get_checkpoint_folder(spark)}/jobsift/{prefix}-{uuid.uuid4().hex}"


def write_parquet(
    rows: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Overwrite `path` with `rows` and return a DataFrame that reads them back."""
    rows.write.parquet(
        path, mode="overwrite", partitionBy=partition_by, compression="snappy"
    )
    stored_df = rows.sparkSession.read.schema(rows.schema).parquet(literal_path(path))
    return stored_df.select(rows.columns) if partition_by else stored_df


def materialise(
    rows: DataFrame, prefix: str, partition_by: str | None = None
) -> DataFrame:
    """Write `rows` to a scratch folder to compute them once and truncate their lineage.

    Unlike a checkpoint, Parquet allows downstream column pruning and gives the planner an accurate
    size, so that the result is broadcast only when it really is small.
    """
    return write_parquet(
        rows, new_scratch_path(rows.sparkSession, prefix), partition_by
    )
