"""Flatten nested labels into long-format DataFrames of values, skills and roles."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    get,
    posexplode,
    sort_array,
)

from jobsift.functions.text import folded, has_text, string_array_literal
from jobsift.operators.parallel import lookup, disable_broadcast
from jobsift.operators.postings import drop_null_job_ids
from jobsift.schemas import LEAF_BY_NAME, SKILL_LISTS, Leaf


def leaf(name: str) -> Column:
    """Return a label leaf column by its unqualified name. The value is null if a parent struct is null."""
    return col(LEAF_BY_NAME[name].path)


def as_texts(field: Leaf) -> Column:
    """Return a leaf as a string array, wrapping a scalar in a single-element array."""
    return col(field.path) if field.is_list else array(col(field.path).cast("string"))


def explode_lists(
    df: DataFrame, array_cols: Sequence[Column], *keep_cols: str
) -> DataFrame:
    """Explode several arrays in one pass, returning `keep_cols`, a zero-based `list_no` and each non-null `item`."""
    nested_array = array(*array_cols).cast("array<array<string>>")
    per_list = df.select(*keep_cols, posexplode(nested_array).alias("list_no", "items"))
    return per_list.selectExpr(*keep_cols, "list_no", "explode(items) AS item").filter(
        "item IS NOT NULL"
    )


def lookup_list_name(names: Iterable[str]) -> Column:
    """Return the element of `names` at index `list_no`."""
    return get(string_array_literal(names), "list_no")


def explode_label_leaves(labels: DataFrame, leaves: Sequence[Leaf]) -> DataFrame:
    """Return job_id, field and item for every non-null leaf value, without normalising or deduplicating."""
    items = explode_lists(labels, list(map(as_texts, leaves)), "job_id")
    return items.select(
        "job_id",
        lookup_list_name(field.name for field in leaves).alias("field"),
        "item",
    )


def skill_terms(labels: DataFrame) -> DataFrame:
    """Return job_id, field and the normalised `term` for every non-blank skill list item, including duplicates."""
    items = explode_label_leaves(drop_null_job_ids(labels), SKILL_LISTS).filter(
        has_text("item")
    )
    return items.select("job_id", "field", folded("item").alias("term"))


def posting_skills(labels: DataFrame) -> DataFrame:
    """Return the distinct (job_id, skill) pairs across all skill lists and all of a posting's labels."""
    return skill_terms(labels).select("job_id", col("term").alias("skill")).distinct()


def skill_sets(labels: DataFrame) -> DataFrame:
    """Return job_id and the sorted, distinct `skills` for each posting with at least one skill."""
    return (
        skill_terms(labels)
        .groupBy("job_id")
        .agg(sort_array(collect_set("term")).alias("skills"))
    )


def get_posting_roles(labels: DataFrame, *extra_cols: Column) -> DataFrame:
    """Return distinct rows of job_id, normalised role title and `extra_cols` for labels with a role title."""
    labels_with_role = drop_null_job_ids(labels).filter(has_text(leaf("role_title")))
    return labels_with_role.select(
        "job_id", folded(leaf("role_title")).alias("role"), *extra_cols
    ).distinct()


def join_skills(postings: DataFrame, labels: DataFrame) -> DataFrame:
    """Join postings to their skills, producing one row per input row and `skill`."""
    return postings.join(disable_broadcast(posting_skills(labels)), "job_id")


def join_skill_set(
    postings: DataFrame, labels: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each row to its posting's `skills` array."""
    return postings.join(disable_broadcast(skill_sets(labels)), "job_id", how)


def count_postings_by(
    postings: DataFrame, *group_cols: str, name: str = "postings"
) -> DataFrame:
    """Count the postings in each group. Expects one row per posting and group."""
    return postings.groupBy(*group_cols).agg(count("*").alias(name))


def count_skills_by_group(
    postings: DataFrame, labels: DataFrame, *group_cols: str
) -> DataFrame:
    """Count `postings` per group and skill, and add the group total as `group_postings`."""
    counts = count_postings_by(join_skills(postings, labels), *group_cols, "skill")
    return lookup(
        counts,
        count_postings_by(postings, *group_cols, name="group_postings"),
        group_cols,
    )
