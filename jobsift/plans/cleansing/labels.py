"""Build the analytics-ready label table: one label per posting, with deduplicated lists."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    collect_list,
    explode_outer,
    flatten,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StructField, StructType

from jobsift.functions.text import trim_whitespace, remove_blank_items
from jobsift.operators.parallel import lookup
from jobsift.operators.postings import count_rows_per_posting, drop_null_job_ids
from jobsift.operators.ranking import most_frequent_value
from jobsift.operators.skills import as_texts
from jobsift.schemas import LABEL_TEMPLATE, LEAVES
from jobsift.sources.workspace import materialise

_LEAF_INDEX_BY_PATH = {field.path: index for index, field in enumerate(LEAVES)}


def _normalise_items(items: Column) -> Column:
    trimmed_items = transform(
        remove_blank_items(coalesce(items, array())), lambda item: trim_whitespace(item)
    )
    return sort_array(array_distinct(trimmed_items))


def _merge_labels(labels: DataFrame) -> DataFrame:
    """Merge into one `leaves` row per job_id, counting values first to avoid collecting all of a posting's labels."""
    leaf_values = labels.select(
        "job_id", posexplode("leaves").alias("leaf_no", "items")
    )
    exploded_items = leaf_values.select(
        "job_id", "leaf_no", explode_outer("items").alias("item")
    )
    is_list = col("leaf_no").isin(
        [index for index, field in enumerate(LEAVES) if field.is_list]
    )
    list_items = sort_array(collect_list(when(is_list, col("item"))))
    scalar_mode = array_compact(array(most_frequent_value(col("item"), col("count"))))
    return (
        exploded_items.groupBy("job_id", "leaf_no", "item")
        .count()
        .groupBy("job_id", "leaf_no")
        .agg(when(is_list, list_items).otherwise(scalar_mode).alias("items"))
        .groupBy("job_id")
        .agg(
            sort_array(collect_list(struct("leaf_no", "items")))["items"].alias(
                "leaves"
            )
        )
    )


def _nested_field_sql(path: str, field: StructField) -> str:
    """Build SQL that reconstructs a label field from the flat `leaves` array."""
    if isinstance(field.dataType, StructType):
        children_sql = ", ".join(
            f"{_nested_field_sql(f'{path}.{child.name}', child)} AS {child.name}"
            for child in field.dataType
        )
        return f"struct({children_sql})"
    index = _LEAF_INDEX_BY_PATH[path]
    items_sql = f"leaves[{index}]"
    return (
        items_sql
        if LEAVES[index].is_list
        else f"cast(get({items_sql}, 0) AS {field.dataType.simpleString()})"
    )


def one_label_per_posting(labels: DataFrame) -> DataFrame:
    """Merge each posting's labels into one with the full template schema. Labels without a job_id are dropped.

    Values are trimmed and blanks dropped. Lists hold the sorted, distinct items from all labels. Scalars take the
    most frequent value, with ties broken by ascending string order. A label with no values has null sections.
    """
    raw_leaves = array(*map(as_texts, LEAVES)).cast("array<array<string>>")
    flattened = drop_null_job_ids(labels).select(
        "job_id", transform(raw_leaves, _normalise_items).alias("leaves")
    )
    duplicate_ids = materialise(
        count_rows_per_posting(labels, "labels").filter("labels > 1").select("job_id"),
        "relabelled",
    )
    single_labels, labels_to_merge = (
        lookup(flattened, duplicate_ids, "job_id", how)
        for how in ("left_anti", "left_semi")
    )
    merged = single_labels.union(_merge_labels(labels_to_merge)).withColumn(
        "has_value", size(flatten("leaves")) > 0
    )
    section_exprs = (
        f"if(has_value, {_nested_field_sql(field.name, field)}, NULL) AS {field.name}"
        for field in LABEL_TEMPLATE
    )
    return merged.selectExpr("job_id", *section_exprs)
