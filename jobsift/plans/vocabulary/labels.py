"""Rewrite labels with canonical names so that charts and training sets don't count aliases separately."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat_ws,
    explode,
    map_from_entries,
    posexplode,
    regexp_replace,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)
from pyspark.sql.types import StructField, StructType

from jobsift.functions.json import to_compact_json
from jobsift.functions.text import folded, trim_whitespace, remove_blank_items
from jobsift.operators.parallel import lookup, disable_broadcast
from jobsift.operators.skills import as_texts, lookup_list_name
from jobsift.plans.vocabulary.conformance import get_controlled_leaves
from jobsift.plans.vocabulary.names import TERM_KEY, resolve_final_names
from jobsift.schemas import LABEL_SECTIONS, LABEL_TEMPLATE, Leaf
from jobsift.sources.dataset import read_table
from jobsift.sources.warehouse import Warehouse

# Matches the version suffix of a normalised name, as in 'name3', 'name 3.x' or 'name v2.1'.
_VERSION_SUFFIX_PATTERN = r"(?: v| )?[0-9]+(?:\.[0-9x]+)*\z"


def _lookup_keys(item: Column) -> list[Column]:
    """Return an item's normalised lookup keys in priority order: with its version suffix, then without."""
    return [folded(item), regexp_replace(folded(item), _VERSION_SUFFIX_PATTERN, "")]


def _standardise_items(items: Column, list_no: Column) -> Column:
    def standardise_item(item: Column) -> Column:
        candidates = (
            try_element_at("names", concat_ws(" ", list_no, term))
            for term in _lookup_keys(item)
        )
        return coalesce(*candidates, trim_whitespace(item))

    return array_distinct(transform(remove_blank_items(items), standardise_item))


def _with_name_lookup(
    labels: DataFrame, leaves: list[Leaf], vocabulary: DataFrame
) -> DataFrame:
    """Add `lists` (the leaf values) and `names` (a map from list index and term to current canonical name).

    The maps are joined to the labels on a hash of their values, so each map only holds one label's terms.
    """
    leaf_values = array(*map(as_texts, leaves)).cast("array<array<string>>")
    # The explode stops the optimizer from inferring join conditions for every combination of the leaves.
    hashed = labels.withColumn("lists", explode(array(leaf_values))).withColumn(
        "content", xxhash64("lists")
    )
    terms = (
        hashed.select("content", posexplode("lists").alias("list_no", "items"))
        .withColumns(
            {
                "field": lookup_list_name(leaf.name for leaf in leaves),
                "item": explode("items"),
            }
        )
        .withColumn("term", explode(array_distinct(array(*_lookup_keys(col("item"))))))
    )
    entry = when(
        col("final_name").isNotNull(),
        struct(concat_ws(" ", "list_no", "term"), "final_name"),
    )
    # A left join lets Spark broadcast a small vocabulary, but never the terms, whose size it underestimates.
    resolved_terms = lookup(terms, resolve_final_names(vocabulary), TERM_KEY, "left")
    name_maps = resolved_terms.groupBy("content").agg(
        map_from_entries(collect_set(entry)).alias("names")
    )
    return lookup(hashed, disable_broadcast(name_maps), "content", "left")


def with_standard_names(labels: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Replace controlled field values with their current canonical names, preserving the label schema.

    Alias chains are fully resolved, and version suffixes are ignored unless listed in the vocabulary. Unknown
    values are only trimmed. Blank values and duplicate list items are removed. The vocabulary can be any size.
    """
    leaves = get_controlled_leaves(vocabulary)
    replacements = {
        leaf.path: (
            f"standard[{index}]" if leaf.is_list else f"get(standard[{index}], 0)"
        )
        for index, leaf in enumerate(leaves)
    }

    def build_field_expr(path: str, field: StructField) -> str:
        if not isinstance(field.dataType, StructType):
            return f"{replacements.get(path, path)} AS {field.name}"
        child_exprs = ", ".join(
            build_field_expr(f"{path}.{child.name}", child) for child in field.dataType
        )
        return f"if({path} IS NULL, NULL, struct({child_exprs})) AS {field.name}"

    sections = (build_field_expr(section.name, section) for section in LABEL_TEMPLATE)
    enriched = _with_name_lookup(labels, leaves, vocabulary)
    return enriched.withColumn(
        "standard", transform("lists", _standardise_items)
    ).selectExpr("job_id", *sections)


def refresh_standard_labels(warehouse: Warehouse, vocabulary: DataFrame) -> DataFrame:
    """Overwrite the warehouse's standardised labels table, from which charts and training sets can be built."""
    return warehouse.standard_labels.replace(
        with_standard_names(warehouse.labels.read(), vocabulary)
    )


def standardise_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise and store the dataset's labels, and return each as JSON."""
    warehouse = Warehouse.on_top_of(spark, data_dir, "posting_labels")
    labels = refresh_standard_labels(
        warehouse, read_table(spark, data_dir, "label_vocabulary")
    )
    return labels.select(
        "job_id", to_compact_json(struct(*LABEL_SECTIONS)).alias("label_json")
    )
