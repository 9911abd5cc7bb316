"""Label postings with a hosted or self-hosted LLM under a cluster-wide rate limit."""

import json
import os
import sys
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import pandas as pd
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame

from jobsift.plans.labelling.prompts import (
    PAUSE_SECONDS,
    PREAMBLE,
    build_response_schema,
)
from jobsift.schemas import TEXT, merge_structs, struct

# Pickle this module by value so the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

REQUEST_BATCH_SIZE = 100

# A model takes a prompt and the response's JSON Schema, and returns the response text.
Model = Callable[[str, dict], str | None]


class RequestRefused(Exception):
    """The request was permanently rejected. Retrying would only consume rate limit quota."""


class AccessDenied(Exception):
    """The API key or URL is invalid. No request can succeed, so this fails the job rather than individual postings."""


@dataclass(frozen=True)
class ChatEndpoint:
    """HTTP client for a model served through a chat completions API.

    `key_variable` names the executor environment variable holding the API key, which keeps the key out of
    query plans and logs.
    """

    url: str
    model: str
    key_variable: str | None = None
    timeout_seconds: float = 120

    def __call__(self, text: str, schema: dict) -> str | None:
        body = {
            "model": self.model,
            "messages": [{"role": "user", "content": text}],
            "response_format": {
                "type": "json_schema",
                "json_schema": {"name": "label", "schema": schema},
            },
        }
        request = urllib.request.Request(
            self.url, json.dumps(body).encode(), {"Content-Type": "application/json"}
        )
        if self.key_variable:
            if not os.environ.get(self.key_variable):
                raise AccessDenied(
                    f"The executors have no environment variable {self.key_variable}"
                )
            request.add_unredirected_header(
                "Authorization", f"Bearer {os.environ[self.key_variable]}"
            )
        try:
            with urllib.request.urlopen(
                request, timeout=self.timeout_seconds
            ) as response:
                return json.load(response)["choices"][0]["message"]["content"]
        except urllib.error.HTTPError as error:
            if error.code in (401, 402, 403, 404):
                raise AccessDenied(f"HTTP {error.code}") from error
            if error.code < 500 and error.code not in (408, 429):
                raise RequestRefused(f"HTTP {error.code}") from error
            raise


@dataclass(frozen=True)
class CallPolicy:
    """Cluster-wide rate limit and retry policy for model calls."""

    pause_seconds: float = PAUSE_SECONDS
    attempts: int = 3
    backoff_seconds: float = 1.0

    def seconds_until_turn(self, now: float, lane: int, lanes: int) -> float:
        """Return the seconds until a lane's next wall-clock slot. Slots are round-robin, `pause_seconds` apart."""
        cycle_seconds = lanes * self.pause_seconds
        return (
            cycle_seconds - (now - lane * self.pause_seconds) % cycle_seconds
            if cycle_seconds
            else 0.0
        )

    def ask(
        self, call: Callable[[], str | None], lane: int, lanes: int
    ) -> tuple[str | None, str | None]:
        """Call the model, retrying with exponential backoff. Return (response, None) or (None, last error)."""
        last_error = None
        for attempt in range(self.attempts):
            if attempt:
                time.sleep(self.backoff_seconds * 2 ** (attempt - 1))
            time.sleep(self.seconds_until_turn(time.time(), lane, lanes))
            try:
                return call(), None
            except AccessDenied:
                raise
            except Exception as error:
                last_error = f"{type(error).__name__}: {error}"
                if isinstance(error, RequestRefused):
                    break
        return None, last_error


@dataclass(frozen=True)
class RemoteLabeller:
    """A labeller that calls a model from `lanes` concurrent tasks, by default one per core.

    Each task calls only in its own time slots, so tasks share the rate limit without coordination.
    If every attempt for a posting fails, it gets a null answer and the error; other postings continue. Jobs
    persist results every `wave_size` postings, or every eight to nine minutes at the default request interval.
    """

    model: Model
    policy: CallPolicy = CallPolicy()
    lanes: int | None = None
    preamble: str = PREAMBLE
    wave_size: int = REQUEST_BATCH_SIZE

    def __call__(self, requests: DataFrame) -> DataFrame:
        lanes = self.lanes or requests.sparkSession.sparkContext.defaultParallelism
        model = self.model
        policy = self.policy
        preamble = self.preamble
        schema = build_response_schema()

        def label_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            lane = TaskContext.get().partitionId() % lanes
            for batch in batches:
                outcomes = [
                    (
                        (None, None)
                        if pd.isna(text)
                        else policy.ask(
                            partial(model, preamble + text, schema), lane, lanes
                        )
                    )
                    for text in batch["job_description"]
                ]
                yield batch.join(
                    pd.DataFrame(outcomes, batch.index, ["raw_json", "error"])
                )

        output_schema = merge_structs(
            requests.schema, struct(raw_json=TEXT, error=TEXT)
        )
        return requests.repartition(lanes, "job_id").mapInPandas(
            label_partition, output_schema
        )
