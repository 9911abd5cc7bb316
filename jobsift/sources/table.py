"""A versioned Parquet table in which an interrupted job can't corrupt data or duplicate rows.

    <path>/v00000003/ingestion_date=2025-02-09/part-*.parquet   data files, as plain partitioned Parquet
    <path>/v00000003/_READY                                     commit marker; the latest marked version is current
    <path>/_incoming/<token>/                                   temporary output of an append
    <path>/_pending/<token>, <path>/_appended/<token>           manifest of that append's files

Spark's own append is neither atomic nor idempotent, and its overwrite deletes the old data first. Here an
append is committed once its manifest is in `_pending`, after which any later run can finish moving the
files into place, and a replacement writes a new version alongside the old one.
A table supports only one writer at a time.
"""

import re
import uuid
from collections.abc import Callable, Collection, Iterator
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, input_file_name, substring_index
from pyspark.sql.types import StructType

from jobsift.sources.filesystem import FileSystem, literal_path


class MissingTableError(FileNotFoundError):
    """Raised when a table has not been created."""

    def __init__(self, path: str):
        super().__init__(f"There is no table at {path}")


@dataclass(frozen=True)
class TableLayout:
    """A table's schema and physical layout.

    Each `partition_by` value has its own folder. Files are sorted by `cluster_by`, so that lookups can use
    Parquet statistics for data skipping. A null in a `required` column fails the entire write.
    Rows are shuffled by the partition column before writing; set `prearranged` if the job already groups them.
    """

    schema: StructType
    partition_by: str | None = None
    cluster_by: str | None = None
    required: tuple[str, ...] = ()
    description: str = ""
    prearranged: bool = False


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer knows is empty."""
    return spark.sql("SELECT 1 LIMIT 0").to(schema)


def write_laid_out(
    df: DataFrame, path: str, layout: TableLayout, only_own_dates: bool = False
) -> None:
    """Overwrite `path` using `layout`. With `only_own_dates`, overwrite only the partitions present in `df`.

    Rebalancing writes a small partition as one file and splits a large one across many tasks.
    """

    def enforce_not_null(name: str) -> str:
        error_expr = f"raise_error('{name} must not be null')"
        return (
            f"coalesce({name}, {error_expr}) AS {name}"
            if name in layout.required
            else name
        )

    partition_cols = [layout.partition_by] if layout.partition_by else []
    df = df.selectExpr(*map(enforce_not_null, layout.schema.names)).to(layout.schema)
    if partition_cols and not layout.prearranged:
        df = df.hint("rebalance", *partition_cols)
    if layout.cluster_by:
        df = df.sortWithinPartitions(*partition_cols, layout.cluster_by)
    writer = df.write.option(
        "partitionOverwriteMode", "dynamic" if only_own_dates else "static"
    )
    writer.parquet(
        path, mode="overwrite", partitionBy=partition_cols, compression="snappy"
    )


class Table:
    """A versioned Parquet table. `history` seeds it with external rows, which are read in place, never copied."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: TableLayout,
        history: DataFrame | None = None,
    ):
        self.spark = spark
        self.path = str(path)
        self.layout = layout
        self._history = history
        self._files = FileSystem(spark, self.path)
        self._version: int | None = None

    def version(self) -> int | None:
        """Return the current version (0 when new, incremented by each replacement), or None if there is no table.

        The version is cached once found. Later calls only probe for the next one instead of listing them all.
        """
        if self._version is None:
            names = (
                name
                for name, _ in reversed(self._files.entries(self.path))
                if re.fullmatch(r"v\d{8}", name)
            )
            self._version = next(
                (int(name[1:]) for name in names if self._is_ready(int(name[1:]))), None
            )
        version = self._version
        while version is not None and self._is_ready(version + 1):
            self._version = version = version + 1
        return version

    def exists(self) -> bool:
        return self.version() is not None

    def location(self) -> str:
        """Return the current version's folder, which any Parquet reader can open."""
        version = self.version()
        if version is None:
            raise MissingTableError(self.path)
        return self._folder(version)

    def open(self, create: bool = True) -> "Table":
        """Prepare for writing: create a missing table if `create` is set, and recover any interrupted append."""
        if not self.exists():
            if not create:
                raise MissingTableError(self.path)
            self._files.write_text(f"{self._folder(0)}/_READY")
        for token, _ in self._files.entries(f"{self.path}/_pending"):
            self._move_in(token)
        return self

    def read(self, dates: Collection[date] | None = None) -> DataFrame:
        """Read the whole table, or only the given date partitions without listing the others.

        Files from pending appends are excluded.
        """
        location = self.location()
        partition_col = self.layout.partition_by
        folders = (
            [location]
            if dates is None
            else [f"{location}/{partition_col}={day}" for day in set(dates)]
        )
        pending_files = self._pending_files()
        df = self._scan(
            location, [folder for folder in folders if self._files.exists(folder)]
        )
        if pending_files := pending_files | self._pending_files():
            df = df.filter(
                ~substring_index(input_file_name(), "/", -1).isin(*pending_files)
            )
        if self._history is not None and location == self._folder(0):
            df = df.unionByName(self._history.selectExpr(*self.layout.schema.names))
        return df if dates is None else df.filter(col(partition_col).isin(list(dates)))

    def stream(self) -> DataFrame:
        """Stream the rows stored in the current version, including later appends."""
        reader = self.spark.readStream.schema(self.layout.schema).option(
            "basePath", self.location()
        )
        return reader.parquet(literal_path(self.location()))

    def tokens(self) -> set[str]:
        """Return the idempotency tokens of all completed appends."""
        return {name for name, _ in self._files.entries(f"{self.path}/_appended")}

    def has_appended(self, token: str = "") -> bool:
        """Return whether the append with this token has completed, or any append if no token is given."""
        return self._files.exists(f"{self.path}/_appended/{token}")

    def appended(self, *tokens: str) -> DataFrame:
        """Return the rows added by the given appends, which must all belong to the same version."""
        folder, paths = self.path, []
        for token in tokens:
            folder, relative_paths = self._file_list(f"_appended/{token}")
            paths += [f"{folder}/{path}" for path in relative_paths]
        return self._scan(folder, paths)

    def append(self, df: DataFrame, token: str | None = None) -> DataFrame:
        """Append `df` atomically and return the stored rows. Reusing a token appends nothing."""
        token = token or uuid.uuid4().hex
        if not self.open(create=False).has_appended(token):
            incoming_folder = f"{self.path}/_incoming/{token}"
            write_laid_out(df, incoming_folder, self.layout)
            manifest = [str(self.version()), *self._data_files(incoming_folder)]
            self._files.write_text(f"{incoming_folder}/_FILES", "\n".join(manifest))
            self._files.move(
                f"{incoming_folder}/_FILES", f"{self.path}/_pending/{token}"
            )
            self._move_in(token)
        return self.appended(token)

    def replace(
        self, df: DataFrame, check: Callable[[DataFrame], None] | None = None
    ) -> DataFrame:
        """Replace the table's contents with `df` and return the stored rows. `df` may be derived from `read`.

        `check` validates the stored rows before they are committed; if it raises, the table is unchanged.
        """
        folder = self._folder((self.version() or 0) + 1)
        write_laid_out(df, folder, self.layout)
        stored_df = self._scan(folder, [folder])
        if check:
            check(stored_df)
        self._files.write_text(f"{folder}/_READY")
        return stored_df

    def superseded(self) -> list[str]:
        """List the folders of earlier versions, for a retention job to expire once they have no readers."""
        current_folder = self.location()
        folders = (f"{self.path}/{name}" for name, _ in self._files.entries(self.path))
        return [
            folder for folder in folders if self._folder(0) <= folder < current_folder
        ]

    def _folder(self, version: int) -> str:
        return f"{self.path}/v{version:08d}"

    def _is_ready(self, version: int) -> bool:
        return self._files.exists(f"{self._folder(version)}/_READY")

    def _pending_files(self) -> set[str]:
        """Return the base names of the files in pending appends. These names are unique across writes."""
        manifests = (
            self._file_list(f"_pending/{token}")[1]
            for token, _ in self._files.entries(f"{self.path}/_pending")
        )
        return {path.rpartition("/")[2] for manifest in manifests for path in manifest}

    def _scan(self, location: str, paths: list[str]) -> DataFrame:
        if not paths:
            return empty_dataframe(self.spark, self.layout.schema)
        reader = self.spark.read.schema(self.layout.schema).option("basePath", location)
        return reader.parquet(*map(literal_path, paths)).selectExpr(
            *self.layout.schema.names
        )

    def _data_files(self, folder: str, prefix: str = "") -> Iterator[str]:
        for name, is_folder in self._files.visible_entries(folder):
            if is_folder:
                yield from self._data_files(f"{folder}/{name}", f"{prefix}{name}/")
            else:
                yield prefix + name

    def _file_list(self, name: str) -> tuple[str, list[str]]:
        version, *relative_paths = self._files.read_text(
            f"{self.path}/{name}"
        ).splitlines()
        return self._folder(int(version)), relative_paths

    def _move_in(self, token: str) -> None:
        folder, _ = self._file_list(f"_pending/{token}")
        self._merge_folder(f"{self.path}/_incoming/{token}", folder)
        self._files.move(
            f"{self.path}/_pending/{token}", f"{self.path}/_appended/{token}"
        )

    def _merge_folder(self, source: str, target: str) -> None:
        """Move the data files in `source` into `target`. A new partition takes one rename, regardless of file count."""
        for name, is_folder in self._files.visible_entries(source):
            if is_folder and self._files.exists(f"{target}/{name}"):
                self._merge_folder(f"{source}/{name}", f"{target}/{name}")
            else:
                self._files.move(f"{source}/{name}", f"{target}/{name}")
