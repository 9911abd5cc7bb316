"""Build the instruction-tuning dataset for an extraction model: one ChatML example per description and label."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    concat,
    concat_ws,
    count_if,
    expr,
    from_json,
    inline,
    length,
    lit,
    struct,
)

from jobsift.functions.json import to_compact_json
from jobsift.functions.text import has_text
from jobsift.operators.parallel import lookup, disable_broadcast
from jobsift.operators.postings import get_latest_texts
from jobsift.plans.labelling.prompts import INSTRUCTION
from jobsift.schemas import LABEL_SECTIONS
from jobsift.sources.dataset import read_tables
from jobsift.sources.jsonlines import write_json_lines
from jobsift.sources.workspace import new_scratch_path

log = logging.getLogger(__name__)

# Context window of the fine-tuned model, and the heuristic used to estimate token counts.
TOKEN_LIMIT = 5120
CHARS_PER_TOKEN = 4
# Text that surrounds the job description in the user message.
USER_PROMPT_PREFIX = "Job Description:\n"
USER_PROMPT_SUFFIX = "\n\nExtract the structured data into the specified JSON format."


@dataclass(frozen=True)
class TrainingSet:
    """The written training examples and the number dropped for each reason."""

    examples: DataFrame
    dropped_empty: int
    dropped_too_long: int


def format_chatml(**turns: Column) -> Column:
    """Format `role=content` arguments as a ChatML conversation, in the order given."""
    messages = (
        concat(lit(f"<|im_start|>{role}\n"), text, lit("<|im_end|>"))
        for role, text in turns.items()
    )
    return concat_ws("\n", *messages)


def write_training_set(
    staged: DataFrame,
    labels: DataFrame,
    output_dir: str,
    system_prompt: str = INSTRUCTION,
    token_limit: int = TOKEN_LIMIT,
) -> TrainingSet:
    """Write training examples using the latest description of each staged posting."""
    return write_examples(
        get_latest_texts(staged, "job_description"),
        labels,
        output_dir,
        system_prompt,
        token_limit,
    )


def write_examples(
    postings: DataFrame,
    labels: DataFrame,
    output_dir: str,
    system_prompt: str = INSTRUCTION,
    token_limit: int = TOKEN_LIMIT,
) -> TrainingSet:
    """Write `examples.jsonl` to `output_dir`, with one example per distinct label of each job_id and job_description.

    Examples with no description, no label sections or more than `token_limit` estimated tokens are dropped,
    never truncated. Answers and descriptions use a shuffle join, so neither side passes through the driver.
    """
    has_section = expr(
        " OR ".join(f"{section} IS NOT NULL" for section in LABEL_SECTIONS)
    )
    answer = to_compact_json(struct(*LABEL_SECTIONS))
    answers = labels.select(
        "job_id", answer.alias("answer"), has_section.alias("has_section")
    ).distinct()
    user_prompt = concat(
        lit(USER_PROMPT_PREFIX), "job_description", lit(USER_PROMPT_SUFFIX)
    )
    example = format_chatml(
        system=lit(system_prompt), user=user_prompt, assistant=col("answer")
    )
    examples = (
        lookup(disable_broadcast(answers), postings, "job_id")
        .withColumn("example", example)
        .withColumn("approx_tokens", ceil(length("example") / CHARS_PER_TOKEN))
    )
    has_content = col("has_section") & has_text("job_description")
    within_limit = col("approx_tokens") <= token_limit
    drop_metrics = Observation()
    observed = examples.observe(
        drop_metrics,
        count_if(~has_content).alias("empty"),
        count_if(has_content & ~within_limit).alias("long"),
    )
    valid_examples = observed.filter(has_content & within_limit).select(
        "job_id", "example", "approx_tokens"
    )
    lines = write_json_lines(
        valid_examples, to_compact_json(struct("*")), f"{output_dir}/examples.jsonl"
    )

    num_empty = drop_metrics.get["empty"]
    num_too_long = drop_metrics.get["long"]
    log.info(
        "Dropped %d empty examples and %d above %d tokens",
        num_empty,
        num_too_long,
        token_limit,
    )
    return TrainingSet(
        lines.select(inline(array(from_json("document", valid_examples.schema)))),
        num_empty,
        num_too_long,
    )


def build_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dataset's training examples and read them back as a DataFrame."""
    staged, labels = read_tables(spark, data_dir, "staged_postings", "posting_labels")
    return write_training_set(
        staged, labels, new_scratch_path(spark, "training-set")
    ).examples
