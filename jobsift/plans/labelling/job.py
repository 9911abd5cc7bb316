"""Labelling job: request a response for each unlabelled staged posting, validate it and fill the label template.

Results are persisted to the attempts table before anything else is written. Model calls cost money, so an
interrupted run recovers from that table without repeating them.
"""

import logging
import uuid
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, concat, size, when, zeroifnull

from jobsift.functions.json import classify_json, with_parsed_json
from jobsift.functions.text import has_text
from jobsift.operators.gate import exclude_quarantined
from jobsift.operators.parallel import repartition_if_small, run_concurrently
from jobsift.operators.postings import current_rows, find_unlabelled_in_batch
from jobsift.operators.ranking import add_row_numbers
from jobsift.operators.skills import leaf
from jobsift.operators.template import conforms_to_template, with_filled_label
from jobsift.plans.labelling.labellers import Labeller, ReplayLabeller
from jobsift.plans.labelling.prompts import get_unlabelled_rows
from jobsift.plans.labelling.replies import raw_head
from jobsift.schemas import SKILL_LISTS
from jobsift.sources.dataset import read_table
from jobsift.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

LOADED = "loaded"
SKIPPED = "blank_text"
FAILURE_STATUSES = ("no_reply", "bad_json", "schema_mismatch")


@dataclass(frozen=True)
class LabelReport:
    """Outcome counts for a run's new postings, and the run's rows in the attempts table."""

    new: int
    loaded: int
    skipped: int
    failed: int
    attempts: DataFrame


def validate_answers(answers: DataFrame) -> DataFrame:
    """Add a validation status and filled label to each answer, plus the truncated raw text for failures."""
    status = (
        when(col("job_description").isNull(), SKIPPED)
        .when(~has_text("raw_json"), "no_reply")
        .when(classify_json("raw_json") != "object", "bad_json")
        .when(conforms_to_template(), LOADED)
        .otherwise("schema_mismatch")
    )
    validated = with_parsed_json(answers, "raw_json").withColumn("status", status)
    failure_excerpt = when(col("status").isin(*FAILURE_STATUSES), raw_head("raw_json"))
    return with_filled_label(validated.withColumn("raw_head", failure_excerpt))


def recover_interrupted_runs(warehouse: Warehouse) -> None:
    """Open or create the label tables, and replay attempts that an interrupted run did not write downstream."""
    committed_tokens = (
        warehouse.labels.open().tokens() & warehouse.failed_labels.open().tokens()
    )
    for token in sorted(warehouse.label_attempts.open().tokens() - committed_tokens):
        _append_labels_and_failures(
            warehouse, warehouse.label_attempts.appended(token), token
        )


def store_outcomes(warehouse: Warehouse, outcomes: DataFrame, token: str) -> DataFrame:
    """Persist validated answers, then append labels to the label table and quarantine new failures."""
    attempts = warehouse.label_attempts.append(outcomes, token)
    _append_labels_and_failures(warehouse, attempts, token)
    return attempts


def _append_labels_and_failures(
    warehouse: Warehouse, attempts: DataFrame, token: str
) -> None:
    failures = attempts.filter(col("status").isin(*FAILURE_STATUSES)).withColumnRenamed(
        "status", "reason"
    )
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.labels.append(
            attempts.filter(col("status") == LOADED), token
        ),
        lambda: warehouse.failed_labels.append(
            exclude_quarantined(warehouse.failed_labels, failures, "job_id"), token
        ),
    )


def iter_request_batches(
    warehouse: Warehouse, labeller: Labeller, requests: DataFrame, token: str
) -> Iterator[tuple[str, DataFrame]]:
    """Yield (token, batch) pairs of up to `wave_size` requests, or a single batch if the labeller sets no size.

    A rate-limited backlog can take days. Persisting each batch before sending the next means an interruption
    or executor failure loses at most one batch of answers.
    """
    batch_size = getattr(labeller, "wave_size", None)
    if not batch_size:
        yield token, requests
        return
    numbered = add_row_numbers(requests, order=["job_id"]).withColumn(
        "wave", ceil(col("row_no") / batch_size)
    )
    # Persist the batch assignments under the token so they stay the same when an interrupted run is retried.
    backlog = warehouse.label_backlog.open().append(numbered, token)
    for batch_number in range(1, backlog.agg(zeroifnull(F.max("wave"))).first()[0] + 1):
        yield f"{token}-{batch_number}", backlog.filter(
            col("wave") == batch_number
        ).drop("wave")


def label_in_batches(
    warehouse: Warehouse,
    labeller: Labeller,
    postings: DataFrame,
    token: str | None = None,
) -> DataFrame:
    """Label (job_id, job_description) rows, persisting the results after each batch. Return the new attempts."""
    description = when(has_text("job_description"), col("job_description"))
    requests = postings.select("job_id", description.alias("job_description"))
    tokens = []
    for batch_token, batch in iter_request_batches(
        warehouse, labeller, requests, token or uuid.uuid4().hex
    ):
        tokens.append(batch_token)
        if not warehouse.label_attempts.has_appended(batch_token):
            store_outcomes(
                warehouse,
                validate_answers(repartition_if_small(labeller(batch), "job_id")),
                batch_token,
            )
    return warehouse.label_attempts.appended(*tokens)


def label_postings(
    warehouse: Warehouse,
    labeller: Labeller,
    token: str | None = None,
    among: DataFrame | None = None,
) -> LabelReport:
    """Label the staged postings missing from the label table. Blank descriptions are skipped, not sent.

    A missing label table is treated as empty; any other read error fails the job. Failed postings are
    retried on the next run. Reusing a `token` reports that run again and sends only the requests with no
    persisted result. Pass `among` to limit the search to a small set of staged rows containing all candidates.
    """
    recover_interrupted_runs(warehouse)
    if among is None:
        pending = get_unlabelled_rows(warehouse.staging.read(), warehouse.labels.read())
    else:
        pending = find_unlabelled_in_batch(
            current_rows(among, "job_description"), warehouse.labels.read()
        )
    attempts = label_in_batches(warehouse, labeller, pending, token)
    status_counts = Counter(dict(attempts.groupBy("status").count().collect()))
    counts = (
        status_counts.total(),
        status_counts[LOADED],
        status_counts[SKIPPED],
        sum(status_counts[status] for status in FAILURE_STATUSES),
    )
    log.info("%d new postings: %d loaded, %d skipped, %d failed", *counts)
    return LabelReport(*counts, attempts)


def label_new_postings(
    spark: SparkSession, data_dir: str, labeller: Labeller | None = None
) -> DataFrame:
    """Label the dataset's new postings and return each outcome. Uses the recorded replies by default."""
    warehouse = Warehouse.on_top_of(
        spark, data_dir, "staged_postings", "posting_labels"
    )
    labeller = labeller or ReplayLabeller(read_table(spark, data_dir, "label_replies"))
    output_columns = {
        name: leaf(name)
        for name in ("role_title", "role_seniority", "experience_years_min")
    }
    output_columns["skill_items"] = size(
        concat(*(field.path for field in SKILL_LISTS))
    ).cast("bigint")
    columns_if_loaded = (
        when(col("status") == LOADED, value).alias(name)
        for name, value in output_columns.items()
    )
    return label_postings(warehouse, labeller).attempts.select(
        "job_id", "status", *columns_if_loaded
    )
