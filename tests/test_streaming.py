"""Streaming jobs match their reference SQL regardless of arrival order, batching and restarts."""

from __future__ import annotations

import datetime as dt
import os
import re

import pytest

from tests import odd_tables
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    stopped_before_commit,
    table,
    collect_values,
    write_rows,
)
from vitrine.jobs import get_reference_sql
from vitrine.sources import locations
from vitrine.sources.warehouse import AppendOnlyTable
from vitrine.streaming import hits, responses, sinks

# (job, source table, last table written in each micro-batch)
STREAMS = [
    (hits.stream_daily_hits, "page_hits", hits.DAILY_HITS),
    (responses.stream_measurements, "object_responses", responses.MEASUREMENTS),
    (responses.stream_object_upserts, "object_responses", responses.OBJECT_STATES),
    (responses.stream_response_checks, "object_responses", responses.DAILY_VERDICTS),
]


@pytest.mark.parametrize(("job", "source", "last_table"), STREAMS)
def test_backlog_is_processed_in_micro_batches(
    spark, odd_data, warehouse, tmp_path, job, source, last_table
):
    rows = odd_tables.build()[source]
    for part in range(4):
        write_rows(
            tmp_path / f"{source}.parquet" / f"{part}.parquet", source, rows[part::4]
        )
    assert_matches_sql(
        job(spark, str(tmp_path), warehouse, batch_bytes=1),
        odd_data,
        get_reference_sql(job),
    )
    assert (
        len(
            locations.glob_paths(
                spark, f"{warehouse.root}/_streams/{last_table}/commits/[0-9]*"
            )
        )
        == 4
    )


@pytest.mark.parametrize(("job", "source", "last_table"), STREAMS)
def test_handles_out_of_order_batches_and_restart(
    spark, odd_data, warehouse, tmp_path, job, source, last_table
):
    rows = odd_tables.build()[source]
    source_dir = tmp_path / f"{source}.parquet"
    source_dir.mkdir()
    assert job(spark, str(tmp_path), warehouse).isEmpty()

    write_rows(source_dir / "first.parquet", source, rows[0::3])
    job(spark, str(tmp_path), warehouse)
    write_rows(source_dir / "second.parquet", source, rows[1::3])
    with stopped_before_commit(last_table):
        job(spark, str(tmp_path), warehouse)
    write_rows(source_dir / "third.parquet", source, rows[2::3])
    # Simulate a file restored from an archive, which keeps its old modification time.
    os.utime(source_dir / "third.parquet", (1e9, 1e9))
    result_df = job(spark, str(tmp_path), warehouse)

    assert_matches_sql(result_df, odd_data, get_reference_sql(job))
    assert_rows_equal(job(spark, str(tmp_path), warehouse), result_df.collect())
    if job is responses.stream_response_checks:
        quarantined_ids = collect_values(
            AppendOnlyTable(warehouse, responses.FAILING_RESPONSES)
            .read()
            .select("response_id")
        )
        assert (
            len(quarantined_ids)
            == len(set(quarantined_ids))
            == sum(collect_values(result_df.select("failing")))
        )


def test_sinks_are_idempotent_on_batch_replay(spark, warehouse):
    batch_df = table(spark, "k INT, n BIGINT", [(1, 5)])
    dated_df = batch_df.selectExpr("k", "DATE '2024-01-01' AS day")
    for _ in range(2):
        sinks.merge_totals_idempotently(warehouse, "totals", batch_df, ["k"], 0)
        sinks.upsert_latest(warehouse, "merged", batch_df, "k", ["n"])
        assert_rows_equal(
            sinks.first_seen(warehouse, "seen", dated_df, "k", "day", 0),
            dated_df.collect(),
        )
    for name in ("totals", "merged"):
        assert_rows_equal(warehouse.read(name).select("k", "n"), [(1, 5)])
    assert_rows_equal(sinks.first_seen(warehouse, "seen", dated_df, "k", "day", 1), [])


def test_upsert_keeps_latest_row_per_key(spark, warehouse):
    for rows in [[(1, 9), (2, 1)], [(1, 3), (3, 1)], [(2, 2), (2, 4)]]:
        sinks.upsert_latest(
            warehouse,
            "merged",
            table(spark, "k INT, version INT", rows),
            "k",
            ["version"],
        )
    assert_rows_equal(warehouse.read("merged"), [(1, 9), (2, 4), (3, 1)])


@pytest.mark.usefixtures("full_plans")
def test_first_seen_reads_only_partitions_for_batch_dates(
    spark, warehouse, written_plans
):
    def deduplicate_batch(batch_id, day, keys):
        batch_df = table(
            spark, "k INT, day DATE", [(key, dt.date(2024, 1, day)) for key in keys]
        )
        return collect_values(
            sinks.first_seen(warehouse, "seen", batch_df, "k", "day", batch_id).select(
                "k"
            )
        )

    assert [deduplicate_batch(day, day, [day, day]) for day in (1, 2, 3)] == [
        [1],
        [2],
        [3],
    ]
    assert deduplicate_batch(4, 2, [2, 20]) == [20]
    assert re.findall(r"/seen\b[^],]*", "".join(written_plans)) == [
        "/seen/day=2024-01-02"
    ]
