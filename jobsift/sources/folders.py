"""Read folders of small text files, such as saved pages and JSON documents, as one row per file."""

import re

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    col,
    lit,
    size,
    split,
    try_validate_utf8,
    when,
)

from jobsift.functions.names import base_name
from jobsift.schemas import TEXT, struct
from jobsift.sources.filesystem import (
    FileSystem,
    decode_path,
    input_file_table,
    literal_path,
)
from jobsift.sources.table import empty_dataframe
from jobsift.sources.workspace import materialise


def read_text_files(spark: SparkSession, folder: str, text_col: str) -> DataFrame:
    """Read each file directly in the folder, with its name in `source_file` and its content in `text_col`.

    The content is null if it can't be read or isn't UTF-8. A missing folder is treated as empty. Each file
    is read once and no content is shuffled.
    """
    file_system = FileSystem(spark, str(folder))
    if not file_system.exists(str(folder)):
        return empty_dataframe(spark, struct(source_file=TEXT, **{text_col: TEXT}))
    folder = file_system.qualified(str(folder))
    contents_df = _read_visible_files(spark, folder)
    if hidden_files := file_system.hidden_files(folder):
        contents_df = contents_df.union(_read_hidden_files(spark, folder, hidden_files))
    return contents_df.select(
        "source_file", try_validate_utf8(col("content").cast("string")).alias(text_col)
    )


def _read_visible_files(spark: SparkSession, folder: str) -> DataFrame:
    options = {
        "recursiveFileLookup": True,
        "ignoreCorruptFiles": True,
        "ignoreMissingFiles": True,
    }
    scan_df = spark.read.load(literal_path(folder), "binaryFile", **options)
    depth = len([part for part in folder.split("/") if part]) + 1

    def select_top_level_files(df: DataFrame, uri_col: str, *columns: str) -> DataFrame:
        top_level_df = df.filter(size(split(uri_col, "/+")) == depth)
        return top_level_df.select(
            decode_path(base_name(uri_col)).alias("source_file"), *columns
        )

    contents_df = materialise(
        select_top_level_files(scan_df, "_metadata.file_path", "content"),
        "folder-contents",
    )
    # The scan skips empty and unreadable files. A metadata-only scan lists the latter, so a null length means empty.
    skipped_df = select_top_level_files(input_file_table(scan_df), "uri").join(
        contents_df, "source_file", "left_anti"
    )
    sizes_df = skipped_df.join(
        select_top_level_files(scan_df, "_metadata.file_path", "length"),
        "source_file",
        "left",
    )
    return contents_df.union(
        sizes_df.select("source_file", when(col("length").isNull(), lit(b"")))
    )


def _read_hidden_files(
    spark: SparkSession, folder: str, file_names: list[str]
) -> DataFrame:
    """Read hidden files on the executors through Arrow, since Spark skips names starting with '_' or '.'.

    Files on a file system that Arrow can't access are treated as unreadable.
    """
    base_uri, path = re.fullmatch(
        r"(?s)([^:]+:(?://[^/]*)?)(.*)", re.sub("^s3a:", "s3:", folder)
    ).groups()

    def read_file(file_name: str) -> bytes | None:
        try:
            file_system, root = fs.FileSystem.from_uri(f"{base_uri}/")
            with file_system.open_input_file(
                f"{root.rstrip('/')}{path}/{file_name}"
            ) as file:
                return file.read()
        except (OSError, pa.ArrowException):
            return None

    @arrow_udf("binary")
    def read_files_udf(names: pa.Array) -> pa.Array:
        return pa.array(map(read_file, names.to_pylist()), pa.binary())

    files_df = spark.createDataFrame(pa.table({"source_file": file_names})).repartition(
        spark.sparkContext.defaultParallelism
    )
    return files_df.withColumn("content", read_files_udf("source_file"))
