"""Validate the model's labels against the vocabulary. Only exact matches of a field's canonical names conform."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from jobsift.functions.numbers import safe_divide, total
from jobsift.functions.text import folded
from jobsift.operators.parallel import lookup
from jobsift.operators.postings import drop_null_job_ids
from jobsift.operators.skills import explode_label_leaves
from jobsift.plans.vocabulary.names import TERM_KEY, spellings
from jobsift.schemas import LEAVES, TEXT, TEXTS, Leaf
from jobsift.sources.dataset import read_tables

_TABLES = ("posting_labels", "label_vocabulary")


def get_controlled_leaves(vocabulary: DataFrame) -> list[Leaf]:
    """Return the string and string array leaf fields that have vocabulary entries."""
    text_leaves = {
        leaf.name: leaf for leaf in LEAVES if leaf.data_type in (TEXT, TEXTS)
    }
    field_rows = (
        vocabulary.filter(col("field").isin(*text_leaves))
        .select("field")
        .distinct()
        .collect()
    )
    return [text_leaves[name] for (name,) in sorted(field_rows)]


def _get_canonical_values(vocabulary: DataFrame) -> DataFrame:
    return vocabulary.select(
        "field", col("canonical").alias("item"), lit(True).alias("conforms")
    ).distinct()


def find_vocabulary_violations(labels: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Count occurrences of each non-canonical label value per posting and controlled field."""
    values = explode_label_leaves(
        drop_null_job_ids(labels), get_controlled_leaves(vocabulary)
    )
    invalid = lookup(
        values, _get_canonical_values(vocabulary), ["field", "item"], "left_anti"
    )
    return invalid.groupBy("job_id", "field", col("item").alias("bad_value")).agg(
        count("*").alias("occurrences")
    )


def vocabulary_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the vocabulary violations in the dataset's labels for each posting."""
    return find_vocabulary_violations(*read_tables(spark, data_dir, *_TABLES))


def summarise_conformance(labels: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Count the values of each controlled field that conform, are fixable via an alias, or are unmatched."""
    leaves = get_controlled_leaves(vocabulary)
    value_counts = (
        explode_label_leaves(labels, leaves)
        .groupBy("field", "item")
        .agg(count("*").alias("copies"))
        .join(_get_canonical_values(vocabulary), ["field", "item"], "left")
        .withColumn("term", folded("item"))
        .join(spellings(vocabulary), TERM_KEY, "left")
    )
    is_violation = col("conforms").isNull()
    has_alias = col("canonical").isNotNull()
    field_counts = value_counts.groupBy("field").agg(
        total("copies").alias("value_count"),
        total("copies", ~is_violation).alias("conforming"),
        total("copies", is_violation & has_alias).alias("fixable"),
        total("copies", is_violation & ~has_alias).alias("unmatched"),
    )
    fields = (
        vocabulary.select("field")
        .filter(col("field").isin([leaf.name for leaf in leaves]))
        .distinct()
    )
    violation_rate = safe_divide(col("fixable") + col("unmatched"), "value_count")
    return (
        fields.join(field_counts, "field", "left")
        .fillna(0)
        .withColumn("violation_rate", violation_rate)
    )


def vocabulary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report vocabulary conformance for each controlled field in the dataset's labels."""
    return summarise_conformance(*read_tables(spark, data_dir, *_TABLES))
