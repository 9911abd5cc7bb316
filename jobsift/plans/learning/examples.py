"""Shared model utilities: train/test splitting and text tokenisation."""

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    coalesce,
    col,
    concat_ws,
    lit,
    size,
    substring,
    when,
    zip_with,
)

from jobsift.functions.text import tokens
from jobsift.sources.workspace import materialise

TRAIN = "train"
TEST = "test"
UNLABELLED = "unlabelled"


@dataclass(frozen=True)
class EvaluationResult:
    """Predictions for all postings, with the test score, a baseline that ignores the text, and any per-field scores."""

    predictions: DataFrame
    score: float | None = None
    baseline: float | None = None
    field_scores: dict[str, float] = field(default_factory=dict)


def split_postings(postings: DataFrame, has_label: Column) -> DataFrame:
    """Add `split` and materialise the result, since training and scoring read it several times.

    Labelled postings whose ID ends in 0 or 5 form the test set, so the split is stable across runs.
    """
    is_test = substring("job_id", -1, 1).isin("0", "5")
    split = when(~has_label, UNLABELLED).when(is_test, TEST).otherwise(TRAIN)
    return materialise(postings.withColumn("split", split), "examples")


def part(examples: DataFrame, split: str) -> DataFrame:
    """Filter the examples to the given split."""
    return examples.filter(col("split") == split)


def words(text_column: str) -> Column:
    """Tokenise a text column, treating null as an empty string."""
    return tokens(coalesce(text_column, lit("")))


def with_phrases(df: DataFrame, text_column: str) -> DataFrame:
    """Replace a text column with `phrases`: its distinct unigrams and bigrams."""
    next_words = F.slice("words", 2, size("words"))
    bigrams = zip_with(
        "words", next_words, lambda first, second: concat_ws(" ", first, second)
    )
    tokenised = df.withColumn("words", words(text_column))
    return tokenised.withColumn("phrases", array_union("words", bigrams)).drop(
        text_column, "words"
    )
