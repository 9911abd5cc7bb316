"""Skill tagger for the most frequent skills, distilled from the LLM-generated labels."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_contains,
    array_intersect,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    lit,
)

from jobsift.operators.postings import get_latest_descriptions, get_posting_ids
from jobsift.operators.skills import count_postings_by, join_skill_set
from jobsift.plans.learning.cues import apply_cues, f1_score, learn_cues
from jobsift.plans.learning.examples import (
    TEST,
    TRAIN,
    EvaluationResult,
    part,
    split_postings,
    with_phrases,
)
from jobsift.sources.dataset import read_tables
from jobsift.sources.workspace import materialise, new_scratch_path, write_parquet

log = logging.getLogger(__name__)


def tag_common_skills(
    staged: DataFrame, labels: DataFrame, model_dir: str, top_n: int = 20
) -> EvaluationResult:
    """Train a tagger for the `top_n` skills and return the labelled and predicted flags per posting and skill.

    The model is saved as the `cues` table in `model_dir`. The score is the F1 score over all held-out rows.
    """
    skills = join_skill_set(get_posting_ids(labels), labels, "left")
    skills = skills.withColumn("skills", coalesce("skills", array()))
    postings = with_phrases(get_latest_descriptions(staged), "job_description")
    examples = split_postings(
        postings.join(skills, "job_id", "left"), col("skills").isNotNull()
    )

    train = part(examples, TRAIN)
    skill_counts = count_postings_by(
        train.select(explode("skills").alias("skill")), "skill"
    )
    top_skills = [
        row.skill for row in skill_counts.orderBy(desc("postings"), "skill").take(top_n)
    ]
    targets = lit(top_skills).cast("array<string>")
    cues = learn_cues(train.withColumn("targets", array_intersect("skills", targets)))
    cues = write_parquet(cues, f"{model_dir}/cues")

    predicted_skills = (
        apply_cues(examples, cues)
        .groupBy("job_id")
        .agg(collect_list("target").alias("found"))
    )
    tagged = examples.drop("phrases").join(predicted_skills, "job_id", "left")
    tagged = materialise(
        tagged.withColumn("found", coalesce("found", array())), "tagged-postings"
    )
    (score,) = (
        part(tagged, TEST)
        .agg(f1_score(col("found"), array_intersect("skills", targets)))
        .first()
    )
    log.info("Held-out F1 score over %d skills: %s", len(top_skills), score)
    predictions = tagged.withColumn("skill", explode(targets)).select(
        "job_id",
        "skill",
        "split",
        array_contains("skills", col("skill")).alias("labelled"),
        array_contains("found", col("skill")).alias("predicted"),
    )
    return EvaluationResult(predictions, score)


def learned_skill_tagger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict which of the 20 most frequent skills apply to each posting, without further LLM calls."""
    tables = read_tables(spark, data_dir, "staged_postings", "posting_labels")
    return tag_common_skills(
        *tables, new_scratch_path(spark, "skill-tagger")
    ).predictions
