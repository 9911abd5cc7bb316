"""Cue phrases: a multi-label model trained on co-occurrence counts in a single pass.

A phrase is a cue for a target if postings with the phrase reliably have the target. The model is a
human-readable table of cues, and inference is a join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    explode,
    explode_outer,
    size,
    sqrt,
    transform,
    try_divide,
    xxhash64,
)

from jobsift.operators.parallel import lookup, disable_broadcast
from jobsift.operators.postings import row_count
from jobsift.operators.skills import count_postings_by

# Minimum number of postings in which a phrase and target co-occur, and the z-score that allows for sampling error.
MIN_SUPPORT = 3
WILSON_Z_SCORE = 1.65


def wilson_lower_bound(successes: Column, trials: Column) -> Column:
    """Return the lower bound of the Wilson score interval for a proportion, which penalises small samples."""
    margin = WILSON_Z_SCORE * sqrt(
        successes * (1 - successes / trials) + WILSON_Z_SCORE**2 / 4
    )
    return (successes + WILSON_Z_SCORE**2 / 2 - margin) / (trials + WILSON_Z_SCORE**2)


def learn_cues(examples: DataFrame) -> DataFrame:
    """Learn (phrase, target, confidence) from materialised rows of distinct `phrases` and a few distinct `targets`.

    A cue's confidence must be at least halfway between its target's base rate and 1.
    Phrase-target co-occurrences dominate the data volume, so they are counted by 64-bit hash keys.
    """

    def count_support(name: str) -> DataFrame:
        counts = count_postings_by(
            examples.select(explode(f"{name}s").alias(name)), name, name=f"with_{name}"
        )
        return counts.filter(col(f"with_{name}") >= MIN_SUPPORT).withColumn(
            f"{name}_key", xxhash64(name)
        )

    cooccurrences = (
        examples.withColumn(
            "target_keys", transform("targets", lambda target: xxhash64(target))
        )
        .select(explode("phrases").alias("phrase"), "target_keys")
        .withColumn("phrase_key", xxhash64("phrase"))
        .select("phrase_key", explode_outer("target_keys").alias("target_key"))
    )
    return (
        count_postings_by(cooccurrences, "phrase_key", "target_key")
        .filter(col("postings") >= MIN_SUPPORT)
        .join(disable_broadcast(count_support("phrase")), "phrase_key")
        .withColumn(
            "confidence", wilson_lower_bound(col("postings"), col("with_phrase"))
        )
        .transform(lookup, count_support("target"), "target_key")
        .filter(col("confidence") >= (1 + col("with_target") / row_count(examples)) / 2)
        .select("phrase", "target", "confidence")
    )


def apply_cues(examples: DataFrame, cues: DataFrame) -> DataFrame:
    """Match each row's `phrases` against the cues and return the highest confidence per job_id and target."""
    phrases = examples.select("job_id", explode_outer("phrases").alias("phrase"))
    return (
        phrases.join(cues, "phrase")
        .groupBy("job_id", "target")
        .agg(F.max("confidence").alias("confidence"))
    )


def f1_score(predicted: Column, actual: Column) -> Column:
    """Aggregate two array columns into a micro-averaged F1 score, or null if both are always empty."""
    return try_divide(
        2 * F.sum(size(array_intersect(predicted, actual))),
        F.sum(size(predicted) + size(actual)),
    )
