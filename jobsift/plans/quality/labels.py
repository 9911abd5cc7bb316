"""Quality checks for model-generated labels: completeness, consistency and agreement with job board metadata."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    count_distinct,
    count_if,
    expr,
    inline,
    isnotnull,
    lit,
    posexplode,
    struct,
    when,
)

from jobsift.functions.numbers import safe_divide
from jobsift.functions.text import normalise_category, has_text, string_array_literal
from jobsift.operators.parallel import filter_by_keys
from jobsift.operators.postings import current_rows, count_rows_per_posting
from jobsift.operators.skills import as_texts, leaf
from jobsift.schemas import LEAVES, Leaf
from jobsift.sources.dataset import read_table, read_tables

# Attributes available from both sources: topic -> (job board column, label leaf field).
CROSSCHECK_FIELDS = {
    "work_model": ("workplace_type", "remote_status"),
    "seniority": ("experience_level", "role_seniority"),
}


def _count_leaf_outcomes(
    df: DataFrame, leaf_values: list[Column], outcome: Column, **conditions: Column
) -> DataFrame:
    """Evaluate `outcome` on each leaf `value` and count matches per leaf_path and condition (zero for empty input)."""
    outcomes = df.select(
        posexplode(array(*leaf_values)).alias("list_no", "value")
    ).withColumn("outcome", outcome)
    counts = outcomes.groupBy("list_no").agg(
        *(count_if(condition).alias(name) for name, condition in conditions.items())
    )
    paths = posexplode(string_array_literal(field.path for field in LEAVES)).alias(
        "list_no", "leaf_path"
    )
    all_leaves = df.sparkSession.range(1, numPartitions=1).select(paths)
    return all_leaves.join(counts, "list_no", "left").drop("list_no").fillna(0)


def compute_field_coverage(labels: DataFrame) -> DataFrame:
    """Return the null, empty and filled row counts and the fill rate for each leaf field."""
    texts = [
        (
            as_texts(field)
            if field.is_list
            else when(isnotnull(field.path), as_texts(field))
        )
        for field in LEAVES
    ]
    outcome = when(isnotnull("value"), has_text(array_join("value", "")))
    is_filled = col("outcome")
    counts = _count_leaf_outcomes(
        labels,
        texts,
        outcome,
        null_rows=is_filled.isNull(),
        empty_rows=~is_filled,
        filled_rows=is_filled,
    )
    total_rows = col("null_rows") + col("empty_rows") + col("filled_rows")
    return counts.withColumn("fill_rate", safe_divide("filled_rows", total_rows))


def label_field_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often the model populated each label field in the dataset."""
    return compute_field_coverage(read_table(spark, data_dir, "posting_labels"))


def compute_label_agreement(labels: DataFrame) -> DataFrame:
    """For each leaf field, compute how often all labels agree among postings labelled more than once."""

    def all_labels_agree(field: Leaf) -> Column:
        sorted_set_sql = (
            f"sort_array(array_except(coalesce({field.path}, array()), array(NULL)))"
        )
        comparison_key = sorted_set_sql if field.is_list else f"array({field.path})"
        return expr(f"min({comparison_key}) = max({comparison_key})").alias(field.name)

    repeated_ids = count_rows_per_posting(labels, "label_rows").filter(
        col("label_rows") > 1
    )
    postings = (
        filter_by_keys(labels, repeated_ids, "job_id")
        .groupBy("job_id")
        .agg(*map(all_labels_agree, LEAVES))
    )
    agreement_flags = [col(field.name) for field in LEAVES]
    counts = _count_leaf_outcomes(
        postings,
        agreement_flags,
        col("value"),
        postings=lit(True),
        agreeing=col("outcome"),
    )
    return counts.withColumn("agreement_rate", safe_divide("agreeing", "postings"))


def repeat_label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the model's consistency on the dataset's postings that were labelled more than once."""
    return compute_label_agreement(read_table(spark, data_dir, "posting_labels"))


def crosscheck_labels(staged: DataFrame, labels: DataFrame) -> DataFrame:
    """Cross-tabulate postings by job board value and label value per topic, with shares within each board value."""
    board_values = current_rows(
        staged, *(column for column, _ in CROSSCHECK_FIELDS.values())
    )
    label_values = labels.select(
        "job_id",
        *(
            normalise_category(leaf(name)).alias(name)
            for _, name in CROSSCHECK_FIELDS.values()
        ),
    )
    value_pairs = [
        struct(
            lit(topic).alias("topic"),
            normalise_category(column).alias("board_value"),
            col(name).alias("label_value"),
        )
        for topic, (column, name) in CROSSCHECK_FIELDS.items()
    ]
    counts = (
        label_values.distinct()
        .join(board_values, "job_id")
        .select("job_id", inline(array(*value_pairs)))
        .groupBy("topic", "board_value", "label_value")
        .agg(count_distinct("job_id").alias("postings"))
    )
    board_value_total = F.sum("postings").over(
        Window.partitionBy("topic", "board_value")
    )
    return counts.withColumn("board_share", col("postings") / board_value_total)


def board_label_crosscheck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare job board metadata with the model-inferred labels for the dataset's postings."""
    return crosscheck_labels(
        *read_tables(spark, data_dir, "staged_postings", "posting_labels")
    )
