"""Corpus table readers and column expressions shared by several operators."""

import json
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    coalesce,
    col,
    concat_ws,
    explode,
    from_json,
    greatest,
    inline,
    lit,
    regexp_replace,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from jobsift.operators.parallel import repartition_if_small
from jobsift.sources.filesystem import literal_path


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory `<name>.parquet` from a corpus."""
    return spark.read.parquet(literal_path(f"{data_dir}/{name}.parquet"))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning if needed to use all cores."""
    return repartition_if_small(
        read_corpus_table(spark, data_dir, "documents"), "doc_id"
    )


def text_or_empty(column: str = "text") -> Column:
    """Cast the column to string and replace nulls with an empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def document_key() -> Column:
    """Build a join key from the ID and text hash, to distinguish documents with duplicate or null IDs."""
    return struct(
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(text_or_empty()).alias("text_hash"),
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that doesn't collide with an existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def replace_text(documents: DataFrame, text: Column) -> DataFrame:
    """Replace the `text` column and recompute `n_chars`, if present, for rows whose text changed."""
    updates = {"text": text}
    if "n_chars" in documents.columns:
        length = F.length(text).cast(documents.schema["n_chars"].dataType)
        updates["n_chars"] = when(
            text.eqNullSafe(col("text")), col("n_chars")
        ).otherwise(length)
    return documents.withColumns(updates)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if `body` references it for each array element."""
    return transform(array(value), lambda bound: body(bound))[0]


def once(value: Column) -> Column:
    """Wrap an expression so that Spark won't inline it into downstream filters or Python UDF calls."""
    return explode(array(value))


def words(text: Column) -> Column:
    """Split text on ASCII whitespace, dropping empty tokens."""
    return array_remove(split(regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")


def shingles(tokens: Column, n: int) -> Column:
    """Return space-joined word n-grams, or an empty array for fewer than `n` tokens. Bind `tokens` with `let`."""
    first_words = F.slice(tokens, 1, greatest(size(tokens) - (n - 1), lit(0)))
    return transform(
        first_words,
        lambda word, i: concat_ws(
            " ", word, *(tokens[i + offset] for offset in range(1, n))
        ),
    )


def format_spans(spans: Column) -> Column:
    """Format an array of spans as comma-separated `kind:start:end` entries."""
    formatted = transform(
        spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return array_join(formatted, ",")


def create_literal_df(
    spark: SparkSession, columns: Sequence[str], rows: Iterable[Sequence[str]]
) -> DataFrame:
    """Embed a small string table in the query plan. Unlike `createDataFrame`, this needs no Python workers."""
    records_json = json.dumps([dict(zip(columns, row)) for row in rows])
    fields = ", ".join(f"{column}: string" for column in columns)
    return spark.range(0, 1, 1, 1).select(
        inline(from_json(lit(records_json), f"array<struct<{fields}>>"))
    )
