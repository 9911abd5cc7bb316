"""Linear models that predict a posting's seniority and years of experience from its title and description."""

import logging
from collections.abc import Sequence

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    col,
    concat,
    count,
    count_if,
    format_string,
    greatest,
    lit,
    transform,
    when,
)

from jobsift.functions.postings import extract_experience_phrase, parse_experience_years
from jobsift.operators.postings import get_latest_texts, drop_null_job_ids
from jobsift.operators.skills import leaf
from jobsift.plans.learning.examples import (
    TEST,
    TRAIN,
    EvaluationResult,
    part,
    split_postings,
    words,
)
from jobsift.sources.dataset import read_tables
from jobsift.sources.workspace import new_scratch_path

log = logging.getLogger(__name__)

# Number of hashed features. Bounds the model size without dropping any terms.
TERM_DIMENSIONS = 1 << 16
# Disable feature standardisation so that regularisation shrinks rare terms the most.
_FIT_PARAMS = {"standardization": False, "maxIter": 30}


def extract_posting_terms(staged: DataFrame) -> DataFrame:
    """Return job_id and `terms`: tokens from the latest title and description, plus the minimum years required."""
    years = parse_experience_years(extract_experience_phrase("job_description"))[
        "years_min"
    ]
    terms = concat(
        transform(words("job_title"), lambda word: concat(lit("title:"), word)),
        words("job_description"),
        array(format_string("years:%s", years)),
    )
    latest_texts = get_latest_texts(staged, "job_title", "job_description")
    return latest_texts.select("job_id", array_distinct(terms).alias("terms"))


def _fit_and_predict(
    examples: DataFrame,
    train: DataFrame,
    stages: Sequence[Estimator | Transformer],
    model_dir: str,
) -> DataFrame:
    """Fit the stages on term vectors, save the pipeline, and apply the saved model to all examples."""
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=TERM_DIMENSIONS, binary=True
    )
    Pipeline(stages=[hashing_tf, *stages]).fit(train).write().overwrite().save(
        f"{model_dir}/model"
    )
    return load_model(model_dir).transform(examples)


def load_model(model_dir: str) -> PipelineModel:
    """Load a saved model that adds `predicted` to the output of `extract_posting_terms`."""
    return PipelineModel.load(f"{model_dir}/model")


def _get_unanimous_seniority(labels: DataFrame, vocabulary: DataFrame) -> DataFrame:
    level = leaf("role_seniority")
    is_unanimous = (count(level) == count("*")) & (F.min(level) == F.max(level))
    postings = (
        drop_null_job_ids(labels)
        .groupBy("job_id")
        .agg(when(is_unanimous, F.min(level)).alias("label"))
    )
    canonical_levels = vocabulary.filter(col("field") == "role_seniority").select(
        col("canonical").alias("label")
    )
    return postings.join(canonical_levels, "label", "left_semi")


def classify_seniority(
    staged: DataFrame, labels: DataFrame, vocabulary: DataFrame, model_dir: str
) -> EvaluationResult:
    """Train a seniority classifier on postings whose labels agree on a canonical level. The score is accuracy."""
    postings = extract_posting_terms(staged).join(
        _get_unanimous_seniority(labels, vocabulary), "job_id", "left"
    )
    examples = split_postings(postings, col("label").isNotNull())
    train = part(examples, TRAIN)
    output_columns = ["job_id", "split", "label"]
    if train.isEmpty():
        return EvaluationResult(
            examples.select(
                *output_columns, lit(None).cast("string").alias("predicted")
            )
        )

    indexer = StringIndexer(inputCol="label", outputCol="level").fit(train)
    stages = [
        LogisticRegression(
            labelCol="level", family="multinomial", regParam=1e-3, **_FIT_PARAMS
        ),
        IndexToString(
            inputCol="prediction", outputCol="predicted", labels=indexer.labels
        ),
    ]
    predictions = _fit_and_predict(
        examples, indexer.transform(train), stages, model_dir
    ).select(*output_columns, "predicted")
    correct_count = count_if(col("predicted") == col("label")).alias("right")
    level_counts = (
        part(predictions, TEST)
        .groupBy("label")
        .agg(count("*").alias("postings"), correct_count)
    )
    score, baseline = level_counts.agg(
        F.sum("right") / F.sum("postings"), F.max("postings") / F.sum("postings")
    ).first()
    log.info(
        "Held-out accuracy: %s, against %s for the commonest level", score, baseline
    )
    return EvaluationResult(predictions, score, baseline)


def seniority_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a seniority level for every posting in the dataset, labelled or not."""
    tables = read_tables(
        spark, data_dir, "staged_postings", "posting_labels", "label_vocabulary"
    )
    return classify_seniority(
        *tables, new_scratch_path(spark, "seniority-model")
    ).predictions


def estimate_experience(
    staged: DataFrame, labels: DataFrame, model_dir: str
) -> EvaluationResult:
    """Predict the minimum years of experience with ridge regression. The score is the mean absolute error."""
    labelled_years = (
        drop_null_job_ids(labels)
        .groupBy("job_id")
        .agg(F.min(leaf("experience_years_min")).alias("label_years"))
    )
    examples = split_postings(
        extract_posting_terms(staged).join(labelled_years, "job_id", "left"),
        col("label_years").isNotNull(),
    )
    train = part(examples, TRAIN)
    output_columns = ["job_id", "split", "label_years"]
    (train_mean,) = train.agg(avg("label_years")).first()
    if train_mean is None:
        return EvaluationResult(
            examples.select(
                *output_columns, lit(None).cast("double").alias("predicted_years")
            )
        )

    ridge = LinearRegression(
        labelCol="label_years",
        predictionCol="predicted",
        solver="l-bfgs",
        regParam=0.01,
        **_FIT_PARAMS,
    )
    raw_predictions = _fit_and_predict(examples, train, [ridge], model_dir)
    predictions = raw_predictions.select(
        *output_columns, greatest("predicted", lit(0.0)).alias("predicted_years")
    )

    def compute_mae(prediction: Column) -> Column:
        return avg(F.abs(prediction - col("label_years")))

    score, baseline = (
        part(predictions, TEST)
        .agg(compute_mae(col("predicted_years")), compute_mae(lit(train_mean)))
        .first()
    )
    log.info(
        "Held-out mean absolute error: %s years, against %s for the mean",
        score,
        baseline,
    )
    return EvaluationResult(predictions, score, baseline)


def experience_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the required years of experience for every posting in the dataset, even if no label states them."""
    tables = read_tables(spark, data_dir, "staged_postings", "posting_labels")
    return estimate_experience(
        *tables, new_scratch_path(spark, "experience-model")
    ).predictions
