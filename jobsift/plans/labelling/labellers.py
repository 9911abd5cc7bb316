"""The labeller interface used by the labelling job, and an implementation that replays recorded replies."""

from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, max_by


class Labeller(Protocol):
    """Produces answers for job descriptions. See also `RemoteLabeller`, `DictionaryLabeller` and `LexiconExtractor`.

    Expensive labellers also define `wave_size`: the maximum number of requests to send before persisting results.
    """

    def __call__(self, requests: DataFrame) -> DataFrame:
        """Add raw_json and error columns to (job_id, job_description) rows, one per posting.

        raw_json is null when there is no answer, in which case error may give the reason. Rows with a null
        description pass through: no request is sent for them, and any answer is ignored.
        """


class ReplayLabeller:
    """Replays the latest recorded model reply for each posting, without rate limiting."""

    def __init__(self, replies: DataFrame):
        self._newest = replies.groupBy("job_id").agg(
            max_by("raw_json", "reply_id").alias("raw_json")
        )

    def __call__(self, requests: DataFrame) -> DataFrame:
        return as_successful_answers(requests.join(self._newest, "job_id", "left"))


def as_successful_answers(answers: DataFrame) -> DataFrame:
    """Add a null error column, for labellers that cannot fail."""
    return answers.withColumn("error", lit(None).cast("string"))
