"""Strict JSON parsing using Spark's VARIANT type."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    create_map,
    explode,
    explode_outer,
    lit,
    ltrim,
    schema_of_variant,
    substring,
    to_json,
    transform,
    try_element_at,
    try_parse_json,
    try_variant_get,
    variant_get,
    when,
    xxhash64,
)

VARIANT_MAP_TYPE = "map<string,variant>"


def with_parsed_json(
    df: DataFrame, json_col: str, objects_only: bool = False
) -> DataFrame:
    """Parse `json_col` into a VARIANT column `document`, which is null unless the input is one RFC 8259 value.

    Enables duplicate keys in the VARIANT parser for the whole session; the last value is kept.
    The parser stops after the first value and would accept trailing text, so the input is wrapped as
    `[<text>,<its hash>]`. The hash is a sentinel: it is the second element only if the input is a single value.

    RFC 8259 allows parser limits. This parser supports 999 nesting levels, 1,000-digit numbers and
    50,000-character keys; input that exceeds these limits is treated as invalid.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    sentinel = xxhash64(json_col)
    wrapped = try_parse_json(
        concat(lit("["), json_col, lit(","), sentinel.cast("string"), lit("]"))
    )
    valid_pairs = F.filter(
        array(wrapped), lambda pair: try_variant_get(pair, "$[1]", "bigint") == sentinel
    )
    documents = transform(
        valid_pairs, lambda pair: variant_get(pair, "$[0]", "variant")
    )
    # Using explode stops the optimizer from inlining the parse into every downstream filter and projection.
    if objects_only:
        return df.filter(is_json_object(json_col)).withColumn(
            "document", explode(documents)
        )
    return df.withColumn("document", explode_outer(documents))


def is_json_object(text: Column | str) -> Column:
    """Check whether a JSON string is an object, assuming it is valid."""
    return ltrim(text, lit(" \t\r\n")).startswith("{")


def classify_json(text: Column | str) -> Column:
    """Classify a row from `with_parsed_json` as 'invalid_json', 'not_object' or 'object'."""
    return (
        when(col("document").isNull(), "invalid_json")
        .when(is_json_object(text), "object")
        .otherwise("not_object")
    )


def variant_to_map(value: Column | str, path: str = "$") -> Column:
    """Return the object at `path` as a map from key to VARIANT, or null if it is not an object."""
    return try_variant_get(value, path, VARIANT_MAP_TYPE)


def json_type(value: Column | str) -> Column:
    """Return the JSON type: 'string', 'number', 'boolean', 'array', 'object' or 'null' (also for SQL NULL)."""
    type_names = {
        "STR": "string",
        "BOO": "boolean",
        "ARR": "array",
        "OBJ": "object",
        "VOI": "null",
    }
    type_by_prefix = create_map(
        *(lit(part) for entry in type_names.items() for part in entry)
    )
    schema_prefix = substring(coalesce(schema_of_variant(value), lit("VOID")), 1, 3)
    return coalesce(try_element_at(type_by_prefix, schema_prefix), lit("number"))


def to_compact_json(value: Column | str) -> Column:
    """Serialise to JSON with keys in schema order, null fields included and minimal escaping."""
    return to_json(value, {"ignoreNullFields": "false"})
