"""Back up the label table as human-readable JSON Lines and restore it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import get_json_object, struct

from jobsift.functions.json import to_compact_json
from jobsift.operators.postings import drop_null_job_ids
from jobsift.schemas import LABEL_SCHEMA
from jobsift.sources.dataset import read_table
from jobsift.sources.filesystem import literal_path
from jobsift.sources.jsonlines import write_json_lines
from jobsift.sources.workspace import new_scratch_path

_EXPORT_FILENAME = "labels.jsonl"


def export_labels(labels_df: DataFrame, folder: str) -> DataFrame:
    """Write labels with a non-null job_id to `labels.jsonl` in `folder` and return the written documents."""
    return write_json_lines(
        drop_null_job_ids(labels_df),
        to_compact_json(struct(*LABEL_SCHEMA.names)),
        f"{folder}/{_EXPORT_FILENAME}",
    )


def restore_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Read exported labels back with their original schema and values."""
    return spark.read.json(
        literal_path(f"{folder}/{_EXPORT_FILENAME}"), LABEL_SCHEMA, mode="FAILFAST"
    )


def label_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the dataset's labels and return each document with its job_id."""
    documents_df = export_labels(
        read_table(spark, data_dir, "posting_labels"),
        new_scratch_path(spark, "label-export"),
    )
    return documents_df.select(
        get_json_object("document", "$.job_id").alias("job_id"), "document"
    )
