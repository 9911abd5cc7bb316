"""File operations that Spark's readers and writers don't cover, for any Hadoop file system."""

import re
from contextlib import closing
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, replace, url_decode


class Entry(NamedTuple):
    """A file or subfolder in a folder listing."""

    name: str
    is_folder: bool


def literal_path(path: str) -> str:
    """Escape glob characters so that Spark readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", str(path))


def count_input_files(df: DataFrame) -> int:
    """Count the DataFrame's input files without fetching their names from the JVM."""
    return len(df._jdf.inputFiles())


def list_input_files(df: DataFrame) -> list[str]:
    """Fetch the input file URIs in one transfer; `DataFrame.inputFiles` makes a JVM call per file."""
    string_utils = getattr(df.sparkSession._jvm, "org.apache.hadoop.util.StringUtils")
    return string_utils.join("\n", df._jdf.inputFiles()).splitlines()


def input_file_table(df: DataFrame) -> DataFrame:
    """Return the input file URIs in a `uri` column, built directly from Spark's own file listing."""
    spark = df.sparkSession
    uris = getattr(spark._jvm, "scala.collection.immutable.ArraySeq").unsafeWrapArray(
        df._jdf.inputFiles()
    )
    string_encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(uris, string_encoder).toDF(), spark
    ).toDF("uri")


def decode_path(uri: Column | str) -> Column:
    """Percent-decode a URI or part of one, preserving plus signs."""
    return url_decode(replace(uri, lit("+"), lit("%2B")))


class FileSystem:
    """A wrapper around the Hadoop file system for `root`, using the session's credentials."""

    def __init__(self, spark: SparkSession, root: str):
        self._jvm = spark._jvm
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._hadoop = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._hadoop.exists(self._path(path))

    def size(self, path: str) -> int:
        return self._hadoop.getFileStatus(self._path(path)).getLen()

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._hadoop.makeQualified(self._path(path)).toString()

    def entries(self, folder: str) -> list[Entry]:
        """List the folder's entries sorted by name. A missing folder is treated as empty."""
        if not self.exists(folder):
            return []
        statuses = self._hadoop.listStatus(self._path(folder))
        return sorted(
            Entry(status.getPath().getName(), status.isDirectory())
            for status in statuses
        )

    def visible_entries(self, folder: str) -> list[Entry]:
        """List the folder's entries, excluding those Spark treats as hidden ('_' or '.' prefix)."""
        return [
            entry
            for entry in self.entries(folder)
            if not entry.name.startswith(("_", "."))
        ]

    def is_folder(self, path: str) -> bool:
        return self._hadoop.getFileStatus(self._path(path)).isDirectory()

    def hidden_files(self, folder: str) -> list[str]:
        """List the names of the folder's hidden files, which Spark's readers skip."""
        matches = self._hadoop.globStatus(self._path(f"{literal_path(folder)}/[_.]*"))
        return [match.getPath().getName() for match in matches if match.isFile()]

    def parquet_layout(self, path: str) -> str | None:
        """Return the schema in the Parquet footer as a string, or None if the file isn't Parquet."""
        file_cls = getattr(self._jvm, "org.apache.parquet.hadoop.util.HadoopInputFile")
        reader_cls = getattr(self._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
        try:
            with closing(
                reader_cls.open(
                    file_cls.fromPath(self._path(path), self._hadoop.getConf())
                )
            ) as reader:
                return reader.getFileMetaData().getSchema().toString()
        except Py4JJavaError as error:
            if "is not a Parquet file" in str(error.java_exception):
                return None
            raise

    def move(self, source: str, target: str) -> None:
        """Rename a file or folder, creating the target's parent folder if needed."""
        target_path = self._path(target)
        self._hadoop.mkdirs(target_path.getParent())
        if not self._hadoop.rename(self._path(source), target_path):
            raise OSError(f"Could not move {source} to {target}")

    def read_text(self, path: str) -> str:
        with closing(self._hadoop.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, path: str, text: str = "") -> None:
        with closing(self._hadoop.create(self._path(path))) as stream:
            stream.write(bytearray(text.encode()))
