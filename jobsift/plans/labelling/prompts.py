"""Build the model's prompts, response schema and request queue."""

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, col, collect_set, concat, length, lit
from pyspark.sql.types import DataType, StructType

from jobsift.functions.postings import LONG_DESCRIPTION_CHARS
from jobsift.functions.text import has_text
from jobsift.operators.postings import current_rows, last_seen, unlabelled
from jobsift.operators.ranking import add_row_numbers
from jobsift.plans.labelling.fields import FIELD_DESCRIPTIONS
from jobsift.schemas import (
    BIGINT,
    BOOLEAN,
    LABEL_TEMPLATE,
    LEAF_BY_NAME,
    LEAVES,
    STAGING_KEY,
    TEXT,
    TEXTS,
)
from jobsift.sources.dataset import read_tables
from jobsift.sources.workspace import materialise

INSTRUCTION = "Parse the job description into JSON."
PREAMBLE = INSTRUCTION + "\n"
# Minimum interval between calls allowed by the model's rate limit.
PAUSE_SECONDS = 5.1
MAX_PROMPT_NAMES = 300

_JSON_TYPES = {TEXT: "string", BIGINT: "integer", BOOLEAN: "boolean"}


def prompt(description: Column | str, preamble: str = PREAMBLE) -> Column:
    """Prepend the preamble to the full description."""
    return concat(lit(preamble), description)


def build_vocabulary_preamble(vocabulary: DataFrame) -> str:
    """Build a preamble that lists each field's canonical names and instructs the model to use them.

    Fields with more than `MAX_PROMPT_NAMES` names are left unconstrained; their values can be standardised later.
    """
    names = (
        vocabulary.filter(col("field").isin(*LEAF_BY_NAME))
        .select("field", "canonical")
        .distinct()
    )
    low_cardinality_fields = (
        names.groupBy("field").count().filter(col("count") <= MAX_PROMPT_NAMES)
    )
    prompt_names = sorted(
        names.join(low_cardinality_fields, "field", "left_semi").collect()
    )
    lines = [
        INSTRUCTION,
        "Give null or [] where the text says nothing. Where one of these names fits, use it:",
    ]
    for leaf in LEAVES:
        if allowed := [
            canonical for field, canonical in prompt_names if field == leaf.name
        ]:
            lines.append(f"{leaf.path}: {json.dumps(allowed, ensure_ascii=False)}")
    return "\n".join([*lines, "", "The description:", ""])


def build_response_schema(data_type: DataType = LABEL_TEMPLATE) -> dict:
    """Convert the label template to a JSON Schema with field descriptions, for models with structured output."""
    if isinstance(data_type, StructType):
        properties = {
            field.name: {
                "description": FIELD_DESCRIPTIONS[field.name],
                **build_response_schema(field.dataType),
            }
            for field in data_type
        }
        return {
            "type": "object",
            "properties": properties,
            "required": data_type.names,
            "additionalProperties": False,
        }
    if data_type == TEXTS:
        return {"type": "array", "items": {"type": "string"}}
    return {"type": [_JSON_TYPES[data_type], "null"]}


def get_unlabelled_rows(staged: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the key, source_file and job_description from each unlabelled posting's current row.

    These rows are a small fraction of a large table, so they are identified by ID and date alone. Descriptions
    are then read only for those dates and sorted only for those rows.
    """
    unlabelled_keys = materialise(
        unlabelled(last_seen(staged), labels), "unlabelled-postings"
    )
    date_filter = array_contains(
        unlabelled_keys.agg(collect_set("ingestion_date")).scalar(),
        col("ingestion_date"),
    )
    matching_rows = staged.filter(date_filter).join(
        unlabelled_keys, list(STAGING_KEY), "left_semi"
    )
    return current_rows(matching_rows, "job_description").drop("first_seen")


def build_request_queue(
    staged: DataFrame,
    labels: DataFrame,
    preamble: str = PREAMBLE,
    pause_seconds: float = PAUSE_SECONDS,
) -> DataFrame:
    """Queue pending prompts by job_id, each with a long-description flag and its earliest send time."""
    pending = (
        get_unlabelled_rows(staged, labels)
        .select("job_id", "job_description")
        .filter(has_text("job_description"))
    )
    char_count = length("job_description").cast("bigint")
    return add_row_numbers(pending, order=["job_id"]).select(
        "job_id",
        prompt("job_description", preamble).alias("prompt"),
        char_count.alias("description_chars"),
        (char_count > LONG_DESCRIPTION_CHARS).alias("too_long"),
        col("row_no").alias("queue_position"),
        F.round((col("row_no") - 1) * float(pause_seconds), 6).alias(
            "send_after_seconds"
        ),
    )


def label_request_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare the model requests for the dataset's unlabelled postings."""
    return build_request_queue(
        *read_tables(spark, data_dir, "staged_postings", "posting_labels")
    )
