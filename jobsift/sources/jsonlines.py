"""Export data as UTF-8 JSON Lines."""

from pyspark.sql import Column, DataFrame

from jobsift.sources.filesystem import literal_path


def write_json_lines(df: DataFrame, document: Column, path: str) -> DataFrame:
    """Overwrite `path` with one document per row, and read them back as column `document`."""
    df.select(document).write.mode("overwrite").text(path, lineSep="\n")
    return df.sparkSession.read.text(literal_path(path), lineSep="\n").toDF("document")
