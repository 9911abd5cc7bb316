"""Dictionary-based labelling: match vocabulary skills in job descriptions without calling a model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, count_distinct, count_if, explode, lit

from jobsift.functions.numbers import safe_divide
from jobsift.operators.phrases import find_phrases
from jobsift.operators.postings import (
    get_latest_descriptions,
    labelled,
    get_posting_ids,
)
from jobsift.operators.template import build_answers
from jobsift.plans.cleansing.postings import extract_required_years
from jobsift.plans.labelling.job import label_new_postings
from jobsift.plans.labelling.labellers import as_successful_answers
from jobsift.plans.vocabulary.names import standardise_skills
from jobsift.schemas import SKILL_LISTS
from jobsift.sources.dataset import read_table, read_tables

_SKILL_FIELDS = [leaf.name for leaf in SKILL_LISTS]


def tag_descriptions(descriptions: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Count skill mentions in the descriptions by job_id, field and canonical name."""
    aliases = vocabulary.filter(col("field").isin(_SKILL_FIELDS))
    matches = find_phrases(
        descriptions.select("job_id", "job_description"),
        "job_description",
        aliases,
        "alias",
    )
    return matches.groupBy("job_id", "field", "canonical").agg(
        count_distinct("position").alias("mentions")
    )


def dictionary_tagging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag the latest description of each posting in the dataset with vocabulary skills."""
    staged, vocabulary = read_tables(
        spark, data_dir, "staged_postings", "label_vocabulary"
    )
    return tag_descriptions(get_latest_descriptions(staged), vocabulary)


def score_tagger(
    staged: DataFrame, labels: DataFrame, vocabulary: DataFrame
) -> DataFrame:
    """Compute the tagger's precision and recall per skill field against the model's standardised labels."""
    predicted = tag_descriptions(
        labelled(get_latest_descriptions(staged), labels), vocabulary
    )
    ground_truth = standardise_skills(labels, vocabulary).join(
        get_posting_ids(staged), "job_id", "left_semi"
    )
    combined = predicted.select(
        "job_id", "field", "canonical", lit(True).alias("tagged")
    ).union(ground_truth.select("job_id", "field", "term", lit(False)))
    tags = combined.groupBy("job_id", "field", "canonical").agg(
        bool_or("tagged").alias("predicted"), bool_or(~col("tagged")).alias("true")
    )
    is_predicted = col("predicted")
    is_true = col("true")
    counts = tags.groupBy("field").agg(
        count_if(is_predicted & is_true).alias("true_positives"),
        count_if(~is_true).alias("false_positives"),
        count_if(~is_predicted).alias("false_negatives"),
    )
    fields = staged.sparkSession.range(1, numPartitions=1).select(
        explode(lit(_SKILL_FIELDS)).alias("field")
    )
    true_positives = col("true_positives")
    metrics = {
        "tag_precision": safe_divide(
            true_positives, true_positives + col("false_positives")
        ),
        "tag_recall": safe_divide(
            true_positives, true_positives + col("false_negatives")
        ),
    }
    return fields.join(counts, "field", "left").fillna(0).withColumns(metrics)


def tagger_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the dictionary tagger on the dataset to find fields where it could replace paid model calls."""
    return score_tagger(
        *read_tables(
            spark, data_dir, "staged_postings", "posting_labels", "label_vocabulary"
        )
    )


class DictionaryLabeller:
    """Labeller that answers requests by extracting skills and years of experience from each description."""

    def __init__(self, vocabulary: DataFrame):
        self._vocabulary = vocabulary

    def __call__(self, requests: DataFrame) -> DataFrame:
        skills = (
            tag_descriptions(requests, self._vocabulary)
            .drop("mentions")
            .withColumnRenamed("canonical", "item")
        )
        bounds = [
            col(f"years_{bound}").cast("string").alias(f"experience_years_{bound}")
            for bound in ("min", "max")
        ]
        years = (
            extract_required_years(requests)
            .unpivot("job_id", bounds, "field", "item")
            .dropna()
        )
        return as_successful_answers(build_answers(requests, skills.union(years)))


def dictionary_labelling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the labelling job on the dataset's new postings using the dictionary instead of a model."""
    return label_new_postings(
        spark,
        data_dir,
        DictionaryLabeller(read_table(spark, data_dir, "label_vocabulary")),
    )
