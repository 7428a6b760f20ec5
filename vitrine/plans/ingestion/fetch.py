"""Resumable fetching of all listed objects."""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions import json_sql
from vitrine.operators.dedupe import keep_latest
from vitrine.operators.joins import lookup_join
from vitrine.operators.values import create_literal_df
from vitrine.plans.ingestion.load import DEPARTMENTS, OBJECTS, limit_listing
from vitrine.session import materialize, materialize_in_parts
from vitrine.sources.responses import (
    parse_departments,
    parse_listing_pages,
    explode_listing_pages,
    parse_objects,
)
from vitrine.sources.service import IS_RETRYABLE, RecordedService, Service
from vitrine.sources.tables import read_table
from vitrine.sources.warehouse import AppendOnlyTable, Warehouse

OUTCOMES = "fetch_outcomes"
FAILURES = "fetch_failures"

BATCH_SIZE = 100_000

_STORED_COLUMNS = "object_id BIGINT, outcome STRING, status_code INT, attempts BIGINT, body STRING, batch INT"

log = logging.getLogger(__name__)


class IncompleteCrawlError(RuntimeError):
    """Raised when responses are missing. Existing tables are left unchanged; resume the crawl to retry."""


def resumable_object_fetch(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Fetch each listed object from the recorded responses, resuming where a previous run stopped."""
    listing = read_table(spark, data_dir, "object_listing")
    warehouse = warehouse or Warehouse.scratch(spark)
    return fetch_missing(
        listing, RecordedService(data_dir), warehouse, batch_size
    ).drop("attempts")


def replay_service_load(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    crawl: str = "replay",
    publish_incomplete: bool = True,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Replay a full load from recorded responses, starting with the listing request, and return each entry's outcome.

    Requests are retried on retryable errors. The outcome is "loaded", "failed" or "invalid", or "pending" if the id's
    recorded responses are exhausted. A recording can't be completed later, so incomplete loads publish by default.
    """
    service = RecordedService(data_dir, retries=True)
    warehouse = warehouse or Warehouse.scratch(spark)
    entries = load_from_service(
        service, warehouse, crawl, None, publish_incomplete, batch_size, show=["title"]
    )
    return entries.selectExpr(
        "list_position",
        "object_id",
        "attempts",
        "IF(outcome = 'fetched', 'loaded', outcome) AS outcome",
        "title",
    )


def load_from_service(
    service: Service,
    warehouse: Warehouse,
    crawl: str,
    sample_size: int | None = None,
    publish_incomplete: bool = False,
    batch_size: int = BATCH_SIZE,
    show: Sequence[str] = (),
) -> DataFrame:
    """Load the objects and departments tables from a service, and return each listing entry with its outcome.

    Responses are checkpointed under the name ``crawl``: reuse a name to resume, or pass a new one to start over.
    ``sample_size`` limits the number of listed objects loaded. If the response for a list, page or object is missing,
    both tables are left unchanged and `IncompleteCrawlError` is raised, unless ``publish_incomplete`` is set.
    If ``show`` lists columns of the objects table, they are returned with each entry instead of its ``body``.
    """

    def check_complete(is_complete: bool, resource: str) -> None:
        if not is_complete and not publish_incomplete:
            raise IncompleteCrawlError(
                f"the service gave no {resource}; resume the crawl {crawl!r} later"
            )
        if not is_complete:
            log.warning(
                "Publishing the crawl %r although the service gave no %s",
                crawl,
                resource,
            )

    spark = warehouse.spark
    pages = materialize(parse_listing_pages(service.listing_responses(spark)))
    departments = materialize(parse_departments(service.department_responses(spark)))
    check_complete(
        bool(pages.selectExpr("every(object_ids IS NOT NULL)").first()[0]),
        "complete list of objects",
    )
    check_complete(not departments.isEmpty(), "list of departments")

    listing = materialize(
        limit_listing(explode_listing_pages(pages), sample_size).select(
            "list_position", "object_id"
        )
    )
    checkpoint = Warehouse(spark, f"{warehouse.root}/_crawls/{crawl}")
    outcomes = fetch_missing(listing, service, checkpoint, batch_size, retry_busy=True)
    # Force a sort-merge join: bodies are many times larger in memory than on disk, so they must not be broadcast.
    entries = lookup_join(listing, outcomes.hint("merge"), "object_id", "inner")
    num_pending = (
        checkpoint.read(FAILURES)
        .where("outcome = 'pending'")
        .join(listing, "object_id", "left_semi")
        .count()
    )
    check_complete(num_pending == 0, f"final answer for {num_pending} objects")

    if show:
        # Joining and parsing the bodies dominates the load, so materialize once for both the table and the result.
        entry_cols = entries.drop("body").columns
        parsed = materialize(parse_objects(entries, keep=entry_cols))
        objects = parsed.where("outcome = 'fetched'").drop(*entry_cols)
        entries = parsed.select(*entry_cols, *show)
    else:
        objects = parse_objects(entries.where("outcome = 'fetched'"))
    warehouse.replace(OBJECTS, objects)
    warehouse.replace(DEPARTMENTS, departments)
    return entries


def fetch_missing(
    listing: DataFrame,
    service: Service,
    warehouse: Warehouse,
    batch_size: int = BATCH_SIZE,
    retry_busy: bool = False,
) -> DataFrame:
    """Fetch each listed ``object_id`` that has no final outcome yet, and return all outcomes.

    ``outcome`` is "fetched" (with a ``body``), "no_answer", "failed" or "invalid". With ``retry_busy``, an id that
    hit a retryable error is marked "pending" instead and retried on the next run. Outcomes are checkpointed in
    batches of about ``batch_size``, so an interruption loses at most one batch of requests. Ids that weren't fetched
    are also written, with their status, to the ``fetch_failures`` table.
    """
    outcome_log = AppendOnlyTable(warehouse, OUTCOMES)
    ids = listing.select("object_id").distinct()
    if existing_batches := outcome_log.batches():
        ids = ids.join(
            outcome_log.read().where("outcome <> 'pending'"), "object_id", "left_anti"
        )
    ids_to_fetch = materialize(ids)
    num_batches = math.ceil(ids_to_fetch.count() / batch_size)
    if num_batches:
        parts = materialize_in_parts(
            service.prepare(ids_to_fetch),
            F.pmod(F.xxhash64("object_id"), F.lit(num_batches)),
        )
        for index, requests in enumerate(parts):
            batch_id = max(existing_batches, default=-1) + 1 + index
            outcome_log.add(
                batch_id,
                _classify_responses(service.answer(requests), retry_busy).withColumn(
                    "batch", F.lit(batch_id)
                ),
            )
            log.info("Stored the outcomes of batch %d of %d", index + 1, num_batches)
    elif not existing_batches:
        outcome_log.add(0, create_literal_df(warehouse.spark, [], _STORED_COLUMNS))
    history = outcome_log.read()
    outcomes = (
        _current_outcomes(history.drop("body"))
        if retry_busy
        else history.where("outcome <> 'pending'")
    )
    failures = warehouse.replace(
        FAILURES, outcomes.where("outcome <> 'fetched'").drop("body", "batch")
    )
    if retry_busy:
        # A "fetched" outcome is never superseded, and the failures table now has the current outcome of all other ids.
        outcomes = history.where("outcome = 'fetched'").unionByName(
            failures, allowMissingColumns=True
        )
    return outcomes.drop("batch")


def _classify_responses(responses: DataFrame, retry_busy: bool) -> DataFrame:
    outcome_sql = f"""
        CASE
            WHEN {retry_busy} AND {IS_RETRYABLE} THEN 'pending'
            WHEN status_code IS NULL THEN 'no_answer'
            WHEN status_code <> 200 THEN 'failed'
            WHEN {json_sql.is_object("body")} THEN 'fetched'
            ELSE 'invalid'
        END"""
    classified = responses.selectExpr(
        "object_id", f"{outcome_sql} AS outcome", "status_code", "attempts", "body"
    )
    return classified.withColumn("body", F.expr("IF(outcome = 'fetched', body, NULL)"))


def _current_outcomes(outcomes: DataFrame) -> DataFrame:
    """Return each id's final outcome (there is at most one), falling back to its latest pending outcome."""
    return keep_latest(outcomes, ["object_id"], ["outcome <> 'pending'", "batch"])
