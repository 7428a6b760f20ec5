"""A client for the collection API, and a drop-in replacement that replays recorded responses."""

from __future__ import annotations

import http.client
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.periods import now
from vitrine.operators.dedupe import keep_earliest
from vitrine.operators.joins import lookup_join
from vitrine.session import materialize
from vitrine.sources.responses import REQUEST_ORDER
from vitrine.sources.tables import read_table

TIMEOUT_SECONDS = 30

# Retryable failures say nothing about the object itself: no response, rate limiting and server errors.
TOO_MANY_REQUESTS = 429
MIN_SERVER_ERROR_STATUS = 500
IS_RETRYABLE = f"(status_code IS NULL OR status_code = {TOO_MANY_REQUESTS} OR status_code >= {MIN_SERVER_ERROR_STATUS})"

ServiceResponse = tuple[int | None, str | None]


class Service(Protocol):
    """Interface for collection API clients. A null ``status_code`` means no response was received."""

    def listing_responses(self, spark: SparkSession) -> DataFrame:
        """Return the response log for the object id listing, with a ``page_no`` for each response."""

    def department_responses(self, spark: SparkSession) -> DataFrame:
        """Return the response log for the departments endpoint."""

    def prepare(self, ids: DataFrame) -> DataFrame:
        """Build a request for each distinct ``object_id``, doing any work shared across batches up front."""

    def answer(self, requests: DataFrame) -> DataFrame:
        """Return the ``object_id``, final ``status_code``, ``body`` and ``attempts`` for each prepared request."""


def http_get(url: str) -> ServiceResponse:
    """GET a URL and return its status and body, or ``(None, None)`` if no complete response arrives in time."""
    try:
        try:
            response = urllib.request.urlopen(url, timeout=TIMEOUT_SECONDS)
        except urllib.error.HTTPError as http_error:
            response = http_error
        with response:
            return response.status, response.read().decode("utf-8", errors="replace")
    except (OSError, http.client.HTTPException):
        return None, None


@dataclass(frozen=True)
class LiveService:
    """Client that calls the API at ``base_url`` from the executors.

    Concurrency is capped at ``tasks * requests_per_task`` requests: size this to the API's capacity,
    not the cluster's. On retryable failures, a request is made up to ``attempts`` times with exponential
    backoff. Every evaluation of a result resends its requests, so materialize it before use.
    """

    base_url: str
    tasks: int = 8
    requests_per_task: int = 25
    attempts: int = 1
    first_pause_seconds: float = 1.0
    get: Callable[[str], ServiceResponse] = http_get

    def listing_responses(self, spark: SparkSession) -> DataFrame:
        """Fetch the list of object ids, which the API returns as a single page."""
        return self._document(spark, "objects").withColumn(
            "page_no", F.lit(1).cast("long")
        )

    def department_responses(self, spark: SparkSession) -> DataFrame:
        """Fetch the list of departments."""
        return self._document(spark, "departments")

    def prepare(self, ids: DataFrame) -> DataFrame:
        """Return ``ids`` unchanged, since a live request needs only the object id."""
        return ids

    def answer(self, requests: DataFrame) -> DataFrame:
        """Fetch each requested object."""
        return self._request(
            requests.select("object_id").repartition(self.tasks, "object_id"),
            "objects/{}",
        )

    def _document(self, spark: SparkSession, resource: str) -> DataFrame:
        request_df = spark.range(1, 2, numPartitions=1).toDF("response_id")
        return self._request(request_df, resource).withColumn(
            "requested_at", now("UTC")
        )

    def _request(self, keys: DataFrame, path_template: str) -> DataFrame:
        """Fetch ``path_template`` for each value in the single-column ``keys``, substituting it for ``{}``."""
        (key,) = keys.columns
        base_url = self.base_url.rstrip("/")
        get = self.get
        max_workers = self.requests_per_task
        backoff_delays = [
            0,
            *(
                self.first_pause_seconds * 2**retry
                for retry in range(self.attempts - 1)
            ),
        ]
        arrow_schema = pa.schema(
            {
                key: pa.int64(),
                "status_code": pa.int32(),
                "body": pa.string(),
                "attempts": pa.int64(),
            }
        )

        def fetch_with_retries(url: str) -> tuple[int | None, str | None, int]:
            for attempt, delay in enumerate(backoff_delays, 1):
                time.sleep(delay)
                status, body = get(url)
                if (
                    status is not None
                    and status != TOO_MANY_REQUESTS
                    and status < MIN_SERVER_ERROR_STATUS
                ):
                    return status, body, attempt
            return status, body, len(backoff_delays)

        def fetch_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            with ThreadPoolExecutor(max_workers) as pool:
                for batch in batches:
                    urls = [
                        f"{base_url}/{path_template.format(value)}"
                        for value in batch[key].to_pylist()
                    ]
                    yield pa.record_batch(
                        [batch[key], *zip(*pool.map(fetch_with_retries, urls))],
                        schema=arrow_schema,
                    )

        bigint_keys = keys.select(F.col(key).cast("bigint"))
        return bigint_keys.mapInArrow(
            fetch_batches,
            f"{key} BIGINT, status_code INT, body STRING, attempts BIGINT",
        )


@dataclass(frozen=True)
class RecordedService:
    """Client that replays the response logs in a data directory, in recorded order for each id.

    Each id gets its first response or, with ``retries`` enabled, its first non-retryable response.
    """

    data_dir: str
    retries: bool = False

    def listing_responses(self, spark: SparkSession) -> DataFrame:
        """Read the recorded object listing responses."""
        return read_table(spark, self.data_dir, "listing_responses")

    def department_responses(self, spark: SparkSession) -> DataFrame:
        """Read the recorded department responses."""
        return read_table(spark, self.data_dir, "department_responses")

    def prepare(self, ids: DataFrame) -> DataFrame:
        """Join each id to its recorded response up front to avoid rescanning the log for every batch."""
        responses = read_table(
            ids.sparkSession, self.data_dir, "object_responses"
        ).drop("elapsed_ms")
        should_retry = F.expr(IS_RETRYABLE) & self.retries
        final_responses = keep_earliest(
            responses.where(~should_retry), ["object_id"], REQUEST_ORDER
        )
        ids_with_retry_counts = ids.withColumn("waits", F.lit(0))
        if self.retries:
            # Count retries using only the key and ordering columns, so the bodies are read once
            # and aren't reshuffled for the final join.
            time_columns = ["object_id", *REQUEST_ORDER]
            final_times = keep_earliest(
                responses.where(~should_retry).select(time_columns),
                ["object_id"],
                REQUEST_ORDER,
            )
            cutoffs = final_times.select(
                "object_id", F.struct(*REQUEST_ORDER).alias("final")
            )
            retryable = lookup_join(
                materialize(responses.where(should_retry).select(time_columns)),
                cutoffs,
                "object_id",
            )
            failed_attempts = retryable.where(
                F.isnull("final") | (F.struct(*REQUEST_ORDER) < F.col("final"))
            )
            # Materialize the counts so the tasks that sort the bodies don't have to compute them too.
            retry_counts = materialize(
                failed_attempts.groupBy("object_id").agg(F.expr("count(*) AS waits"))
            )
            ids_with_retry_counts = ids.join(retry_counts, "object_id", "left")
        # Force a sort-merge join: bodies are far larger than their file sizes suggest and must not be broadcast.
        return ids_with_retry_counts.join(
            final_responses.hint("merge"), "object_id", "left"
        )

    def answer(self, requests: DataFrame) -> DataFrame:
        """Return the responses joined by `prepare`. The status is null if an id's recorded responses are exhausted."""
        attempts_expr = (
            "BIGINT(coalesce(waits, 0) + INT(response_id IS NOT NULL)) AS attempts"
        )
        return requests.selectExpr("object_id", "status_code", "body", attempts_expr)
