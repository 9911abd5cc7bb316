"""Compile a folder of schemaless JSON files into one Parquet table whose columns are the union of their keys."""

import logging
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    array_except,
    bool_and,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    format_string,
    get,
    is_variant_null,
    length,
    lit,
    map_filter,
    map_keys,
    nullif,
    posexplode,
    schema_of_variant,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    transform_keys,
    try_element_at,
    when,
)
from pyspark.sql.types import StructField, StructType

from jobsift.functions.json import (
    to_compact_json,
    classify_json,
    json_type,
    variant_to_map,
    with_parsed_json,
)
from jobsift.functions.text import string_array_literal
from jobsift.operators.parallel import (
    disable_broadcast,
    repartition_if_small,
    run_concurrently,
)
from jobsift.sources.dataset import read_table
from jobsift.sources.folders import read_text_files
from jobsift.sources.workspace import materialise, new_scratch_path, write_parquet

log = logging.getLogger(__name__)

PREVIEW_RECORDS = 5
# Table width limit. Above it, only the TOP_KEYS_LIMIT most frequent keys get columns; the rest go in OVERFLOW_COLUMN.
MAX_COLUMNS = 20_000
TOP_KEYS_LIMIT = 500
OVERFLOW_COLUMN = "other_keys"
_INEXACT_NUMBER_PATTERN = r"[:,\[]\s*+-?(?:[0-9.]{39}|[0-9.]++[eE])"

# A key whose values all share one of these types gets a column of that type; other keys get a VARIANT column.
_PRIMITIVE_TYPES = ("STRING", "BOOLEAN", "BIGINT")


def validate_files(files_df: DataFrame) -> DataFrame:
    """Validate source_file and body, adding the parsed `document` and a skip `reason` (null for valid files)."""
    skip_reason = (
        when(~col("source_file").endswith(".json"), "other_file")
        .when(col("body").isNull(), "unreadable")
        .otherwise(nullif(classify_json("body"), lit("object")))
    )
    return with_parsed_json(files_df, "body").withColumn("reason", skip_reason)


def get_skipped_files(files_df: DataFrame) -> DataFrame:
    """Return each file that is not a .json file containing exactly one strict JSON object, with its skip reason."""
    skipped_df = validate_files(files_df).filter(col("reason").isNotNull())
    return skipped_df.select(
        "source_file", "reason", length("body").cast("bigint").alias("body_chars")
    )


def json_skip_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the dataset's JSON files that are skipped during compilation."""
    return get_skipped_files(
        repartition_if_small(read_table(spark, data_dir, "json_files"), "source_file")
    )


@dataclass(frozen=True)
class Compiled:
    """The compiled table, skipped files with reasons, raw text of files that may lose precision, and a preview."""

    table: DataFrame
    skipped: DataFrame
    originals: DataFrame
    preview: list[str]


def _top_level_entries() -> Column:
    """Return a map of the document's top-level fields, renaming source_file to the first unused source_file_<n>."""
    fields = variant_to_map("document")
    candidate_names = transform(
        sequence(lit(1), size(fields)), lambda n: format_string("source_file_%d", n)
    )
    unused_name = array_except(candidate_names, map_keys(fields))[0]
    return transform_keys(
        fields, lambda key, _: when(key == "source_file", unused_name).otherwise(key)
    )


def _disambiguate_column_names(keys: Iterable[str]) -> Iterator[str]:
    """Yield a column name per key, appending '~' until it is non-empty and unique in case-insensitive SQL."""
    used_names = {"source_file", ""}
    for name in keys:
        while name.lower() in used_names:
            name += "~"
        used_names.add(name.lower())
        yield name


def _infer_key_types(records_df: DataFrame) -> tuple[dict[str, str], bool]:
    """Return the narrowest type of each key that gets a column, in code-point order, and whether any keys overflow."""
    entries_df = records_df.select(explode("fields")).withColumn(
        "type", schema_of_variant("value")
    )
    type_checks = {
        name: bool_and(col("type").isin(name, "VOID")) for name in _PRIMITIVE_TYPES
    }
    column_type = coalesce(
        *(when(all_match, name) for name, all_match in type_checks.items()),
        lit("VARIANT"),
    )
    key_stats_df = entries_df.groupBy("key").agg(
        column_type.alias("type"), count("*").alias("files")
    )
    key_types = (
        key_stats_df.orderBy(desc("files"), "key")
        .select("key", "type")
        .take(MAX_COLUMNS + 1)
    )
    has_overflow = len(key_types) > MAX_COLUMNS
    return (
        dict(sorted(key_types[:TOP_KEYS_LIMIT] if has_overflow else key_types)),
        has_overflow,
    )


def _to_wide_format(
    records_df: DataFrame, key_types: dict[str, str], has_overflow: bool
) -> DataFrame:
    """Return source_file and one column per key. Values are accessed by position, as keys may contain any character."""
    values = transform(
        string_array_literal(key_types), lambda key: try_element_at("fields", key)
    )
    cast_exprs = [
        f"cells[{index}]::{data_type}"
        for index, data_type in enumerate(key_types.values())
    ]
    wide_df = (
        records_df.withColumn(
            "cells",
            transform(values, lambda value: when(~is_variant_null(value), value)),
        )
        .withColumn(
            OVERFLOW_COLUMN,
            map_filter(
                "fields",
                lambda key, _: ~array_contains(string_array_literal(key_types), key),
            ),
        )
        .selectExpr("source_file", *cast_exprs, *[OVERFLOW_COLUMN] * has_overflow)
        .toDF(
            "source_file",
            *_disambiguate_column_names(
                [*key_types, *[OVERFLOW_COLUMN] * has_overflow]
            ),
        )
    )
    source_file_field, *value_fields = wide_df.schema
    annotated_fields = (
        StructField(field.name, field.dataType, metadata={"key": key})
        for field, key in zip(value_fields, key_types)
    )
    return wide_df.to(
        StructType(
            [source_file_field, *annotated_fields, *value_fields[len(key_types) :]]
        )
    )


def compile_files(files_df: DataFrame, output_folder: str) -> Compiled:
    """Write `compiled.parquet`, `skipped.parquet` and `originals.parquet` into a folder, if some file is kept.

    The table has source_file and then one column per key, null where a file lacks it. Each column's
    metadata holds its exact key. With more keys than a table can have columns, the commonest get one and a
    last column maps all others to their values. Numbers with an exponent or over 38 digits become doubles,
    so the text of every file that may have one is kept among the originals.
    """
    is_valid = col("reason").isNull()
    original_body = when(
        is_valid & col("body").rlike(_INEXACT_NUMBER_PATTERN), col("body")
    ).alias("body")
    validated_df = validate_files(files_df).select(
        "source_file",
        "reason",
        when(is_valid, _top_level_entries()).alias("fields"),
        original_body,
    )
    validated_df = materialise(validated_df, "json-documents")
    records_df = validated_df.filter(is_valid)
    key_types, has_overflow = _infer_key_types(records_df)
    outputs = {
        "compiled": _to_wide_format(records_df, key_types, has_overflow),
        "skipped": validated_df.filter(~is_valid).select("source_file", "reason"),
        "originals": validated_df.select("source_file", "body").dropna(subset="body"),
    }
    compiled_df, skipped_df, originals_df = outputs.values()
    if key_types or not records_df.isEmpty():
        write_tasks = (
            partial(write_parquet, df, f"{output_folder}/{name}.parquet")
            for name, df in outputs.items()
        )
        compiled_df, skipped_df, originals_df = run_concurrently(
            files_df.sparkSession, *write_tasks
        )
    preview_df = (
        compiled_df.orderBy("source_file")
        .limit(PREVIEW_RECORDS)
        .select(to_compact_json(struct("*")))
    )
    preview = [record for (record,) in preview_df.collect()]
    log.info(
        "Compiled %d columns. The first records:\n%s",
        len(key_types),
        "\n".join(preview),
    )
    return Compiled(compiled_df, skipped_df, originals_df, preview)


def compile_folder(
    spark: SparkSession, json_folder: str, output_folder: str
) -> Compiled:
    """Run `compile_files` on a folder's files, non-recursively. A missing folder is treated as empty."""
    return compile_files(read_text_files(spark, json_folder, "body"), output_folder)


def _unpivot_keys(compiled_df: DataFrame) -> DataFrame:
    """Unpivot a compiled table into source_file, key_name, key_order and value for every file and key."""
    keys = [
        field.metadata["key"] for field in compiled_df.schema if "key" in field.metadata
    ]
    positional_df = compiled_df.toDF(
        "source_file",
        *(f"value_{index}" for index in range(len(compiled_df.columns) - 1)),
    )
    values_sql = ", ".join(f"value_{index}::variant" for index in range(len(keys)))
    long_df = positional_df.selectExpr(
        "source_file",
        f"posexplode(array({values_sql})::array<variant>) AS (index, value)",
    )
    long_df = long_df.withColumn("key_name", get(string_array_literal(keys), "index"))
    if len(compiled_df.columns) > len(keys) + 1:
        overflow_df = positional_df.select(
            "source_file", explode(positional_df.columns[-1]).alias("key_name", "value")
        )
        entries_df = long_df.drop("index").unionByName(overflow_df)
        all_keys = (
            entries_df.agg(sort_array(collect_set("key_name"))).scalar().alias("keys")
        )
        exploded_keys = posexplode("keys").alias("index", "key_name")
        file_key_pairs_df = compiled_df.select("source_file", all_keys).select(
            "source_file", exploded_keys
        )
        long_df = file_key_pairs_df.join(
            disable_broadcast(entries_df), ["source_file", "key_name"], "left"
        )
    return long_df.withColumn("key_order", col("index") + 1)


def to_long_format(compiled_df: DataFrame) -> DataFrame:
    """Convert a compiled table to one row per file and key, with the value's type and its text, number or size."""
    value = col("value")
    value_type = col("value_type")
    items = value.cast("array<variant>")
    entries = variant_to_map(value)
    member_count = when(value_type == "array", size(items)).when(
        value_type == "object", size(entries)
    )
    return (
        _unpivot_keys(compiled_df)
        .withColumn("value_type", json_type(value))
        .select(
            "source_file",
            "key_name",
            "key_order",
            "value_type",
            when(value_type.isin("string", "boolean"), value.cast("string")).alias(
                "text_value"
            ),
            when(value_type == "number", value.cast("double")).alias("number_value"),
            member_count.alias("member_count"),
        )
    )


def compile_json_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compile the dataset's JSON files and return the written table in long format."""
    files_df = repartition_if_small(
        read_table(spark, data_dir, "json_files"), "source_file"
    )
    return to_long_format(
        compile_files(files_df, new_scratch_path(spark, "compiled-json")).table
    )
