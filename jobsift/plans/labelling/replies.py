"""Validate recorded replies, report their template violations, repair them and upsert them as labels."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    inline,
    lit,
    max_by,
    substring,
    when,
)

from jobsift.functions.json import to_compact_json, classify_json, with_parsed_json
from jobsift.functions.text import has_text
from jobsift.operators.parallel import lookup, repartition_if_small
from jobsift.operators.postings import get_posting_ids
from jobsift.operators.ranking import add_row_numbers
from jobsift.operators.skills import leaf
from jobsift.operators.template import find_template_violations, with_filled_label
from jobsift.schemas import (
    BIGINT,
    LABEL_SCHEMA,
    LABEL_SECTIONS,
    TEXT,
    merge_structs,
    struct,
)
from jobsift.sources.dataset import read_table
from jobsift.sources.table import TableLayout, Table
from jobsift.sources.warehouse import Warehouse
from jobsift.sources.workspace import materialise, new_scratch_path

# Number of leading characters of a rejected reply to keep for inspection.
HEAD_CHARS = 500

REJECTED_REPLIES = TableLayout(
    struct(reply_id=BIGINT, job_id=TEXT, reason=TEXT, raw_head=TEXT)
)
REPAIRED_LABELS = TableLayout(merge_structs(struct(reply_id=BIGINT), LABEL_SCHEMA))


def raw_head(reply: Column | str) -> Column:
    """Truncate a reply to its first `HEAD_CHARS` characters."""
    return substring(reply, 1, HEAD_CHARS)


def _read_recorded_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(
        read_table(spark, data_dir, "label_replies"), "reply_id"
    )


def parse_valid_replies(replies: DataFrame) -> DataFrame:
    """Return reply_id, job_id and the parsed `document` for replies that are exactly one strict JSON object."""
    return with_parsed_json(replies, "raw_json", objects_only=True).select(
        "reply_id", "job_id", "document"
    )


def validate_replies(replies: DataFrame, quarantine_path: str) -> DataFrame:
    """Quarantine invalid replies and return every reply's verdict, attempt number and retry flag."""
    has_reply = has_text("raw_json")
    classified = with_parsed_json(replies, "raw_json").select(
        "reply_id",
        "job_id",
        when(has_reply, classify_json("raw_json")).otherwise("empty").alias("reason"),
        when(has_reply, raw_head("raw_json")).alias("raw_head"),
    )
    quarantine = Table(replies.sparkSession, quarantine_path, REJECTED_REPLIES)
    rejected = quarantine.replace(classified.filter(col("reason") != "object")).drop(
        "job_id"
    )

    numbered = add_row_numbers(
        replies.select("reply_id", "job_id"), order=["reply_id"], groups=["job_id"]
    )
    return numbered.join(rejected, "reply_id", "left").select(
        "reply_id",
        "job_id",
        coalesce("reason", lit("object")).alias("verdict"),
        "raw_head",
        col("row_no").cast("int").alias("attempt"),
        ((col("row_no") == col("group_rows")) & col("reason").isNotNull()).alias(
            "needs_retry"
        ),
    )


def label_reply_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the dataset's replies as valid or rejected."""
    return validate_replies(
        _read_recorded_replies(spark, data_dir),
        new_scratch_path(spark, "rejected-replies"),
    )


def summarise_template_violations(replies: DataFrame) -> DataFrame:
    """Count parsed replies by key path and violation type, with the first reply_id as an example."""
    violations = parse_valid_replies(replies).select(
        "reply_id", inline(find_template_violations())
    )
    return violations.groupBy("key_path", "problem").agg(
        count("*").alias("replies"), F.min("reply_id").alias("first_reply_id")
    )


def label_template_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report label template violations in the dataset's replies."""
    return summarise_template_violations(_read_recorded_replies(spark, data_dir))


def repair_replies(replies: DataFrame, table_path: str) -> DataFrame:
    """Store every valid reply as a complete nested label, and return the stored rows."""
    table = Table(replies.sparkSession, table_path, REPAIRED_LABELS)
    return table.replace(with_filled_label(parse_valid_replies(replies)))


def label_template_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the dataset's replies, and return each repaired label as JSON."""
    repaired = repair_replies(
        _read_recorded_replies(spark, data_dir),
        new_scratch_path(spark, "repaired-labels"),
    )
    return repaired.select(
        "reply_id",
        "job_id",
        to_compact_json(F.struct(*LABEL_SECTIONS)).alias("label_json"),
    )


class MergeResult(NamedTuple):
    """The label table after a merge, and the job_id and `action` of each affected posting."""

    labels: DataFrame
    changes: DataFrame


def upsert_replies(labels: Table, replies: DataFrame) -> MergeResult:
    """Upsert each posting's latest valid reply as its only label. Readers see the old table until the commit."""
    existing = labels.open().read()
    latest_replies = (
        parse_valid_replies(replies)
        .groupBy("job_id")
        .agg(max_by("document", "reply_id").alias("document"))
    )
    updates = materialise(
        with_filled_label(repartition_if_small(latest_replies, "job_id")).drop(
            "document"
        ),
        "fresh-labels",
    )
    merged = labels.replace(
        existing.join(updates, "job_id", "left_anti").unionByName(updates)
    )
    existing_ids = get_posting_ids(existing).withColumn("action", lit("replaced"))
    return MergeResult(
        merged,
        updates.select("job_id")
        .join(existing_ids, "job_id", "left")
        .fillna({"action": "inserted"}),
    )


def relabel_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the dataset's replies into its labels and return every resulting label with its merge action."""
    warehouse = Warehouse.on_top_of(spark, data_dir, "posting_labels")
    labels, changes = upsert_replies(
        warehouse.labels, _read_recorded_replies(spark, data_dir)
    )
    output_columns = map(
        leaf, ("role_title", "role_seniority", "company_type", "remote_status")
    )
    action = coalesce("action", lit("kept")).alias("action")
    return lookup(labels, changes, "job_id", "left").select(
        "job_id", action, *output_columns
    )
