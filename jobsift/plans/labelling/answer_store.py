"""Process the labelling backlog, caching model answers to avoid paying for duplicate requests.

Answers are keyed by the SHA-256 digest of the job description. Postings with the same description share one
request, within and across runs, and are joined on the digest rather than the full text.
"""

import logging
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, sha2

from jobsift.functions.text import has_text
from jobsift.operators.parallel import lookup, repartition_if_small
from jobsift.plans.labelling.job import (
    validate_answers,
    recover_interrupted_runs,
    store_outcomes,
    iter_request_batches,
)
from jobsift.plans.labelling.labellers import (
    Labeller,
    ReplayLabeller,
    as_successful_answers,
)
from jobsift.plans.labelling.prompts import get_unlabelled_rows
from jobsift.sources.dataset import read_table
from jobsift.sources.warehouse import Warehouse
from jobsift.sources.workspace import materialise

log = logging.getLogger(__name__)

DIGEST_COLUMN = "description_sha256"


@dataclass(frozen=True)
class BacklogReport:
    """Request counts for a run, plus job_id, asked_for, answer and status for each backlog posting."""

    calls_made: int
    calls_saved: int
    left_open: int
    postings: DataFrame


def _fetch_and_cache_answers(
    warehouse: Warehouse, labeller: Labeller, requests: DataFrame, token: str
) -> None:
    """Cache each batch's answers, valid or not, before sending the next batch. Unanswered requests stay pending."""
    for batch_token, batch in iter_request_batches(
        warehouse, labeller, requests, token
    ):
        keyed_replies = (
            labeller(batch)
            .withColumn(DIGEST_COLUMN, sha2("job_description", 256))
            .drop("job_description")
        )
        replies = materialise(
            keyed_replies.withColumnsRenamed(
                {"job_id": "asked_for", "raw_json": "answer"}
            ),
            "replies",
        )
        warehouse.model_answers.append(replies.filter(has_text("answer")), batch_token)
        if failure := replies.filter(col("error").isNotNull()).first():
            log.warning(
                "Some calls failed, such as that for posting %s: %s",
                failure.asked_for,
                failure.error,
            )


def process_backlog(warehouse: Warehouse, labeller: Labeller) -> BacklogReport:
    """Label staged postings that have a description but no label, calling the model only on cache misses.

    Each request uses the smallest job_id with that description. An answer that conforms to the template becomes
    the label of every posting with the same description. An interrupted run can safely be restarted: it loses at
    most the labeller's `wave_size` answers and produces the same cache and labels.
    """
    recover_interrupted_runs(warehouse)
    cache = warehouse.model_answers.open()
    token = uuid.uuid4().hex
    candidates = get_unlabelled_rows(
        warehouse.staging.read(), warehouse.labels.read()
    ).filter(has_text("job_description"))
    digest = sha2("job_description", 256).alias(DIGEST_COLUMN)
    backlog = materialise(
        candidates.select("job_id", "job_description", digest), "backlog"
    )
    requests = materialise(
        backlog.groupBy(DIGEST_COLUMN).agg(F.min("job_id").alias("job_id")), "requests"
    )

    def get_cache_misses() -> DataFrame:
        return requests.join(cache.read(), DIGEST_COLUMN, "left_anti")

    pending_requests = materialise(
        backlog.join(get_cache_misses(), "job_id", "left_semi").drop(DIGEST_COLUMN),
        "open-requests",
    )
    _fetch_and_cache_answers(warehouse, labeller, pending_requests, token)

    answers = requests.join(cache.read(), DIGEST_COLUMN, "left").withColumn(
        "asked_for", coalesce("asked_for", "job_id")
    )
    answers = materialise(answers.drop("job_id"), "answers")
    # Parse each answer once, however many postings share it. The digest is a placeholder for the description.
    replies = answers.select(
        DIGEST_COLUMN,
        col(DIGEST_COLUMN).alias("job_description"),
        col("answer").alias("raw_json"),
    )
    validated = validate_answers(
        as_successful_answers(repartition_if_small(replies, DIGEST_COLUMN))
    )
    posting_digests = backlog.select("job_id", DIGEST_COLUMN)
    statuses = store_outcomes(
        warehouse, lookup(posting_digests, validated, DIGEST_COLUMN), token
    ).select("job_id", "status")

    calls_made = pending_requests.count()
    counts = (calls_made, backlog.count() - calls_made, get_cache_misses().count())
    log.info("%d calls made, %d saved, %d requests left open", *counts)
    postings = lookup(posting_digests.join(statuses, "job_id"), answers, DIGEST_COLUMN)
    return BacklogReport(
        *counts, postings.select("job_id", "asked_for", "answer", "status")
    )


def model_answer_store(
    spark: SparkSession, data_dir: str, labeller: Labeller | None = None
) -> DataFrame:
    """Label the dataset's backlog with one request per description, replaying its recorded responses by default."""
    warehouse = Warehouse.on_top_of(
        spark, data_dir, "staged_postings", "posting_labels"
    )
    labeller = labeller or ReplayLabeller(read_table(spark, data_dir, "label_replies"))
    return process_backlog(warehouse, labeller).postings
