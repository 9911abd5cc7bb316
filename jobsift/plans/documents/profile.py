"""Schema profiling for a folder of JSON files."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    element_at,
    flatten,
    inline,
    lit,
    map_entries,
    octet_length,
    replace,
    sequence,
    size,
    struct,
    transform,
    when,
)

from jobsift.functions.json import json_type, variant_to_map, with_parsed_json
from jobsift.functions.numbers import total
from jobsift.operators.parallel import repartition_if_small
from jobsift.sources.dataset import read_table
from jobsift.sources.workspace import materialise


def extract_typed_paths(document: Column, max_depth: Column) -> Column:
    """Return a document's distinct (key_path, value_type) pairs up to `max_depth`. Arrays are not traversed.

    The traversal is breadth-first within a single expression, so deeper nesting needs no extra passes over the data.
    """

    def get_children(parent: Column) -> Column:
        return transform(
            map_entries(variant_to_map(parent["value"])),
            lambda entry: struct(
                concat_ws("/", parent["key_path"], entry["key"]).alias("key_path"),
                json_type(entry["value"]).alias("value_type"),
                entry["value"].alias("value"),
            ),
        )

    def append_next_level(levels: Column, _: Column) -> Column:
        object_nodes = F.filter(
            element_at(levels, -1), lambda node: node["value_type"] == "object"
        )
        extended_levels = concat(
            levels, array(flatten(transform(object_nodes, get_children)))
        )
        return when(size(element_at(levels, -1)) > 0, extended_levels).otherwise(levels)

    root = array(array(struct(lit(None), lit("object"), document)))
    initial_levels = root.cast(
        "array<array<struct<key_path: string, value_type: string, value: variant>>>"
    )
    nodes = flatten(
        aggregate(sequence(lit(1), max_depth), initial_levels, append_next_level)
    )
    return array_distinct(transform(nodes, lambda node: node.dropFields("value")))


def profile_keys(files_df: DataFrame) -> DataFrame:
    """Return the count and share of valid files for each key path and type, flagging type conflicts."""
    valid_df = with_parsed_json(
        files_df.filter(col("source_file").endswith(".json")), "body", objects_only=True
    )
    open_brace_count = octet_length("body") - octet_length(replace("body", lit("{")))
    paths_df = valid_df.select(
        inline(extract_typed_paths(col("document"), open_brace_count))
    )
    counts_df = materialise(
        paths_df.groupBy("key_path", "value_type").agg(count("*").alias("files")),
        "key-counts",
    )
    # Each document's root has a null path, so that row holds the total number of valid files.
    total_files = counts_df.agg(total("files", col("key_path").isNull())).scalar()
    type_count = count_if(col("value_type") != "null").over(
        Window.partitionBy("key_path")
    )
    metrics = {"file_share": col("files") / total_files, "type_clash": type_count > 1}
    return counts_df.filter(col("key_path").isNotNull()).withColumns(metrics)


def json_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the keys and value types of the dataset's JSON files."""
    return profile_keys(
        repartition_if_small(read_table(spark, data_dir, "json_files"), "source_file")
    )
