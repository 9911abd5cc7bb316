"""The landing zone: dated Parquet files of parsed records, in a folder or consolidated into one table."""

import logging
import uuid
from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from datetime import date
from functools import cache, partial, reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, regexp_replace

from jobsift.functions.names import (
    LANDING_PREFIX,
    LANDING_SUFFIX,
    is_landing_file,
    parse_landing_date,
)
from jobsift.schemas import RECORD_COLUMNS, RECORD_SCHEMA, TEXT, struct
from jobsift.sources.filesystem import FileSystem, decode_path, literal_path
from jobsift.sources.table import empty_dataframe

log = logging.getLogger(__name__)


def conform_columns(
    df: DataFrame, columns: Sequence[str] = RECORD_COLUMNS, source_name: str = "input"
) -> DataFrame:
    """Select `columns` in order, cast to string. Fill missing columns with null and log a warning."""
    for name in columns:
        if name not in df.columns:
            log.warning("%s has no column %s; it is left null", source_name, name)
    input_columns = set(df.columns)
    return df.selectExpr(
        *(
            f"string({name if name in input_columns else 'NULL'}) AS {name}"
            for name in columns
        )
    )


class FileLayout(NamedTuple):
    """The grouping key for files that can be read in one scan. `schema` is None for a non-Parquet file."""

    is_folder: bool
    schema: str | None


def group_files_by_layout(
    spark: SparkSession, paths: Iterable[str]
) -> dict[FileLayout, list[str]]:
    """Group paths by footer schema, using a folder's first part file. Skip missing files and empty folders."""
    groups = defaultdict(list)
    get_file_system = cache(partial(FileSystem, spark))
    for path in map(str, paths):
        file_system = get_file_system(path.rpartition("/")[0] or path)
        if not file_system.exists(path):
            log.warning("%s does not exist; it is read as empty", path)
        elif not file_system.is_folder(path):
            groups[FileLayout(False, file_system.parquet_layout(path))].append(path)
        elif part_files := file_system.visible_entries(path):
            groups[
                FileLayout(
                    True, file_system.parquet_layout(f"{path}/{part_files[0].name}")
                )
            ].append(path)
    return groups


def _read_file_group(
    spark: SparkSession, layout: FileLayout, paths: list[str], columns: Sequence[str]
) -> DataFrame:
    df = spark.read.parquet(*map(literal_path, paths))
    if len(paths) == 1:
        return conform_columns(df, columns, paths[0]).withColumn(
            "file_path", lit(paths[0])
        )

    def strip_scheme(uri: Column | str) -> Column:
        return regexp_replace(uri, "^[^/]*/+", "")

    path_lookup = {
        "file_path": paths,
        "place": list(map(FileSystem(spark, paths[0]).qualified, paths)),
    }
    path_lookup_df = spark.createDataFrame(pa.table(path_lookup)).withColumn(
        "place", strip_scheme("place")
    )
    uri = (
        regexp_replace("_metadata.file_path", "/[^/]*$", "")
        if layout.is_folder
        else "_metadata.file_path"
    )
    keyed_df = conform_columns(
        df.withColumn("place", strip_scheme(decode_path(uri))),
        [*columns, "place"],
        paths[0],
    )
    # The lookup table has only one row per input path, so it is safe to broadcast.
    return keyed_df.join(broadcast(path_lookup_df), "place", "left").drop("place")


def read_file_groups(
    spark: SparkSession,
    groups: Mapping[FileLayout, list[str]],
    columns: Sequence[str] = RECORD_COLUMNS,
) -> DataFrame:
    """Read the groups from `group_files_by_layout` into one DataFrame of string columns plus `file_path`."""
    empty_df = empty_dataframe(
        spark, struct(**dict.fromkeys([*columns, "file_path"], TEXT))
    )
    return reduce(
        DataFrame.union,
        (_read_file_group(spark, *group, columns) for group in groups.items()),
        empty_df,
    )


def read_conformed(
    spark: SparkSession, paths: Iterable[str], columns: Sequence[str] = RECORD_COLUMNS
) -> DataFrame:
    """Read Parquet files with differing schemas into one DataFrame, adding each row's `file_path`.

    Spark's schema merging fails on a column that is a string in one file and numeric in another, so each
    distinct schema gets its own scan. A missing path is treated as empty.
    """
    return read_file_groups(spark, group_files_by_layout(spark, paths), columns)


def write_landing_file(records_df: DataFrame, path: str) -> None:
    """Write a landing file to a temporary path and then rename it, so that no load sees a partial write.

    An existing file at `path` stays in place until the new one is complete, then is archived under `_replaced`.
    """
    folder, _, name = path.rpartition("/")
    file_system = FileSystem(records_df.sparkSession, path)
    unique_name = f"{uuid.uuid4().hex}-{name}"
    records_df.to(RECORD_SCHEMA).write.parquet(
        f"{folder}/_incoming/{unique_name}", compression="snappy"
    )
    if file_system.exists(path):
        file_system.move(path, f"{folder}/_replaced/{unique_name}")
    file_system.move(f"{folder}/_incoming/{unique_name}", path)


class LandingFile(NamedTuple):
    """A file in the landing zone; `day` is None if its name contains no valid date."""

    path: str
    day: date | None


class LandingZone(ABC):
    """A source of `<prefix>YYYY-MM-DD.parquet` files, which may be in any subfolder and mixed with other files."""

    prefix: str

    @abstractmethod
    def paths(self) -> DataFrame:
        """Return the distinct landing_path values, one per file."""

    @abstractmethod
    def _rows(self, path: str | None) -> DataFrame:
        """Return landing_path and the record columns for one file, or for all files if `path` is None."""

    def records(self, path: str | None = None) -> DataFrame:
        """Return the records of one or all files, with landing_path and the ingestion_date parsed from it."""
        return self._rows(path).withColumn(
            "ingestion_date", parse_landing_date("landing_path", self.prefix)
        )

    def dates(self) -> list[date]:
        """Return the sorted dates that have a landing file."""
        dates_df = self.paths().select(
            parse_landing_date("landing_path", self.prefix).alias("day")
        )
        return sorted(row.day for row in dates_df.dropna().distinct().collect())

    def newest(self) -> LandingFile | None:
        """Return the file whose full path sorts last among those with the landing prefix and suffix, if any."""
        landing_files_df = self.paths().filter(
            is_landing_file("landing_path", self.prefix)
        )
        max_path_df = landing_files_df.agg(F.max("landing_path").alias("path"))
        path, day = max_path_df.select(
            "path", parse_landing_date("path", self.prefix)
        ).first()
        return None if path is None else LandingFile(path, day)


class LandedTable(LandingZone):
    """A landing zone whose files were consolidated into one table with a landing_path column.

    If a file can be delivered more than once, a `delivery` column distinguishes the copies.
    """

    def __init__(self, landed_df: DataFrame, prefix: str = LANDING_PREFIX):
        self.prefix = prefix
        delivery_cols = ["delivery"] if "delivery" in landed_df.columns else []
        self._landed = conform_columns(
            landed_df,
            ["landing_path", *delivery_cols, *RECORD_COLUMNS],
            "The landed table",
        )

    def paths(self) -> DataFrame:
        return self._landed.select("landing_path").distinct()

    def _rows(self, path: str | None) -> DataFrame:
        return (
            self._landed
            if path is None
            else self._landed.filter(col("landing_path") == path)
        )


class LandingFolder(LandingZone):
    """A landing zone on a file system. A `.parquet` folder of part files is treated as a single file."""

    def __init__(self, spark: SparkSession, folder: str, prefix: str = LANDING_PREFIX):
        self.prefix = prefix
        self._spark = spark
        self._folder = str(folder).rstrip("/")
        self._files = FileSystem(spark, self._folder)

    def paths(self) -> DataFrame:
        file_paths = pa.array(list(self._walk(self._folder)), pa.string())
        return self._spark.createDataFrame(pa.table({"landing_path": file_paths}))

    def _rows(self, path: str | None) -> DataFrame:
        df = read_conformed(
            self._spark, self._walk(self._folder) if path is None else [path]
        )
        return df.withColumnRenamed("file_path", "landing_path")

    def _walk(self, folder: str) -> Iterator[str]:
        for name, is_folder in self._files.visible_entries(folder):
            if name.endswith(LANDING_SUFFIX):
                yield f"{folder}/{name}"
            elif is_folder:
                yield from self._walk(f"{folder}/{name}")
