"""A label extractor trained on LLM-generated labels that needs no GPU and no further model calls.

It has two count-based components. Most values appear verbatim in the description, so a lexicon holds
those that the LLM usually extracts when they appear. Low-cardinality fields that the text only implies
are inferred from cue phrases. The extractor is not a language model and has low recall on free-text
fields; its per-field scores show which fields are reliable.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_list,
    count,
    count_if,
    desc,
    inline,
    lit,
    struct,
    when,
)

from jobsift.functions.text import has_text
from jobsift.operators.parallel import filter_by_keys, run_concurrently
from jobsift.operators.phrases import find_phrases
from jobsift.operators.postings import get_latest_descriptions, get_posting_ids
from jobsift.operators.ranking import top_n_per_group
from jobsift.operators.skills import explode_label_leaves, count_postings_by
from jobsift.operators.template import build_answers
from jobsift.plans.cleansing.work_model import NOT_SPECIFIED, REMOTE_STATUSES, SPECIFIED
from jobsift.plans.labelling.labellers import as_successful_answers
from jobsift.plans.learning.cues import apply_cues, learn_cues
from jobsift.plans.learning.examples import (
    TEST,
    TRAIN,
    EvaluationResult,
    part,
    split_postings,
    with_phrases,
)
from jobsift.schemas import LEAVES
from jobsift.sources.dataset import read_tables
from jobsift.sources.filesystem import literal_path
from jobsift.sources.workspace import materialise, new_scratch_path, write_parquet

log = logging.getLogger(__name__)

INFERRED_FIELDS = [
    "role_title",
    "role_seniority",
    "visa_sponsorship",
    "company_type",
    "remote_status",
    "flexibility",
    "experience_years_min",
    "experience_years_max",
    "training_development",
    "paid_time_off_days",
]
_VALUE_KEY = ["field", "item"]


def _get_label_values(labels: DataFrame, postings: DataFrame) -> DataFrame:
    """Return distinct (job_id, field, item) rows from the given postings' labels, excluding blank items."""
    return (
        explode_label_leaves(filter_by_keys(labels, postings, "job_id"), LEAVES)
        .filter(has_text("item"))
        .distinct()
    )


def _find_lexicon_matches(descriptions: DataFrame, lexicon: DataFrame) -> DataFrame:
    texts = descriptions.select("job_id", "job_description")
    return find_phrases(
        texts, "job_description", lexicon.withColumn("phrase", col("item")), "phrase"
    )


def _learn_lexicon(descriptions: DataFrame, values: DataFrame) -> DataFrame:
    """Return values labelled in more than one posting whose text matches have a precision of at least 0.5."""
    candidates = materialise(
        count_postings_by(values, *_VALUE_KEY)
        .filter(col("postings") > 1)
        .select(_VALUE_KEY),
        "candidates",
    )
    text_matches = (
        _find_lexicon_matches(descriptions, candidates)
        .select("job_id", *_VALUE_KEY)
        .distinct()
    )
    flagged_matches = text_matches.join(
        values.withColumn("copied", lit(1)), ["job_id", *_VALUE_KEY], "left"
    )
    precision_by_value = flagged_matches.groupBy(_VALUE_KEY).agg(
        (count("copied") / count("*")).alias("confidence")
    )
    return precision_by_value.filter(col("confidence") >= 0.5)


def _learn_value_cues(descriptions: DataFrame, values: DataFrame) -> DataFrame:
    """Learn cue phrases for label values, skipping fields on which a posting's labels conflict."""
    targets = (
        values.groupBy("job_id", "field")
        .agg(F.min("item").alias("item"), count("*").alias("items"))
        .filter(col("items") == 1)
        .groupBy("job_id")
        .agg(collect_list(struct(*_VALUE_KEY)).alias("targets"))
    )
    return learn_cues(
        materialise(
            with_phrases(descriptions.join(targets, "job_id"), "job_description"),
            "examples",
        )
    )


def _with_specification_level(
    candidates: DataFrame, descriptions: DataFrame
) -> DataFrame:
    """Add the specification_level implied by a location or remote status, plus a fallback for every posting."""
    field = col("field")
    item = col("item")
    level_field = lit("specification_level").alias("field")
    specifies_location = (field == "locations") | (
        (field == "remote_status") & item.isin(*REMOTE_STATUSES)
    )
    level = when(specifies_location, struct(level_field, lit(SPECIFIED).alias("item")))
    with_level = inline(array_compact(array(struct(field, item), level)))
    expanded = candidates.select("job_id", with_level, "confidence")
    return expanded.union(
        descriptions.select("job_id", level_field, lit(NOT_SPECIFIED), lit(0.0))
    )


class LexiconExtractor:
    """A saved extractor. Implements `Labeller`, so the labelling job can use it in place of the LLM."""

    def __init__(self, spark: SparkSession, model_dir: str):
        self.lexicon = spark.read.parquet(literal_path(f"{model_dir}/lexicon"))
        self.cues = spark.read.parquet(literal_path(f"{model_dir}/cues"))

    @classmethod
    def train(
        cls, descriptions: DataFrame, labels: DataFrame, model_dir: str
    ) -> "LexiconExtractor":
        """Train on (job_id, job_description) rows and their labels, then save and reload the extractor."""
        values = materialise(_get_label_values(labels, descriptions), "label-values")
        is_inferred = col("field").isin(INFERRED_FIELDS)
        run_concurrently(
            descriptions.sparkSession,
            lambda: write_parquet(
                _learn_lexicon(descriptions, values.filter(~is_inferred)),
                f"{model_dir}/lexicon",
            ),
            lambda: write_parquet(
                _learn_value_cues(descriptions, values.filter(is_inferred)),
                f"{model_dir}/cues",
            ),
        )
        return cls(descriptions.sparkSession, model_dir)

    def values(self, descriptions: DataFrame) -> DataFrame:
        """Extract (job_id, field, item) rows: all items for list fields, the highest-confidence one for scalars."""
        lexicon_matches = _find_lexicon_matches(descriptions, self.lexicon).select(
            "job_id", *_VALUE_KEY, "confidence"
        )
        cue_matches = apply_cues(
            with_phrases(descriptions, "job_description"), self.cues
        )
        inferred = cue_matches.select("job_id", "target.*", "confidence")
        list_item_key = when(
            col("field").isin([field.name for field in LEAVES if field.is_list]),
            col("item"),
        )
        candidates = _with_specification_level(
            lexicon_matches.union(inferred), descriptions
        ).withColumn("slot", list_item_key)
        top_candidates = top_n_per_group(
            candidates,
            ["job_id", "field", "slot"],
            [desc("confidence"), "item"],
            1,
            "choice",
        )
        return top_candidates.select("job_id", *_VALUE_KEY)

    def __call__(self, requests: DataFrame) -> DataFrame:
        return as_successful_answers(build_answers(requests, self.values(requests)))


def train_extractor(
    staged: DataFrame, labels: DataFrame, model_dir: str
) -> EvaluationResult:
    """Train an extractor and predict label_json for every posting. The score is micro-averaged F1 over all values."""
    labelled_ids = get_posting_ids(labels).withColumn("has_label", lit(True))
    postings = get_latest_descriptions(staged).join(labelled_ids, "job_id", "left")
    examples = split_postings(postings, col("has_label").isNotNull())
    extractor = LexiconExtractor.train(part(examples, TRAIN), labels, model_dir)
    extracted = materialise(extractor.values(examples), "extracted-values")

    test = part(examples, TEST)
    predicted_and_actual = extracted.join(test, "job_id", "left_semi").union(
        _get_label_values(labels, test)
    )
    value_counts = count_postings_by(
        predicted_and_actual, "job_id", *_VALUE_KEY, name="sides"
    )
    field_counts = (
        value_counts.groupBy("field")
        .agg(2 * count_if(col("sides") == 2), F.sum("sides"))
        .collect()
    )
    field_scores = {
        field: matched / total for field, matched, total in sorted(field_counts)
    }
    score = (
        sum(row[1] for row in field_counts) / sum(row[2] for row in field_counts)
        if field_counts
        else None
    )
    log.info(
        "Held-out F1 score over all label values: %s; by field: %s", score, field_scores
    )
    answers = build_answers(examples.select("job_id", "split"), extracted)
    return EvaluationResult(
        answers.withColumnRenamed("raw_json", "label_json"),
        score,
        field_scores=field_scores,
    )


def lexicon_extractor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn a lexicon and cue phrases from the dataset's labels, and label every posting with them."""
    tables = read_tables(spark, data_dir, "staged_postings", "posting_labels")
    return train_extractor(*tables, new_scratch_path(spark, "extractor")).predictions
