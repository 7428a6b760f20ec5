"""Jobs that write tables recover from interruptions and are idempotent on rerun."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    stopped_before_commit,
    collect_values,
    write_tables,
)
from vitrine.jobs import get_reference_sql
from vitrine.plans.ingestion import audit, incremental, load
from vitrine.plans.ingestion.evolution import evolve_objects_table
from vitrine.plans.modelling import constituents, publish
from vitrine.plans.quality.crawler import check_listing_order
from vitrine.plans.reports import traffic
from vitrine.sources.tables import read_table


@pytest.mark.parametrize(
    ("job", "last_table", "commits_allowed"),
    [
        (load.full_refresh_load, load.DEPARTMENTS, 0),
        (audit.quarantine_failed_responses, audit.QUARANTINED, 0),
        (publish.validated_publish, publish.QUARANTINED, 0),
        (
            constituents.refresh_changed_constituents,
            constituents.CURRENT_CONSTITUENTS,
            1,
        ),
    ],
)
def test_reruns_after_interruption_match_reference_sql(
    spark, odd_data, warehouse, job, last_table, commits_allowed
):
    with stopped_before_commit(last_table, commits_allowed):
        job(spark, odd_data, warehouse)
    for _ in range(2):
        assert_matches_sql(
            job(spark, odd_data, warehouse), odd_data, get_reference_sql(job)
        )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "job", [check_listing_order, traffic.campaign_traffic, traffic.dwell_percentiles]
)
def test_salts_and_slices_are_recomputed_after_executor_loss(spark, odd_data, job):
    result_df = job(spark, odd_data)
    result_df.collect()
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_matches_sql(result_df, odd_data, get_reference_sql(job))


def test_upsert_is_atomic_and_idempotent(spark, odd_data, warehouse):
    with stopped_before_commit(load.OBJECTS, commits_allowed=1):
        incremental.upsert_objects(spark, odd_data, warehouse)
    assert_rows_equal(
        warehouse.read(load.OBJECTS),
        read_table(spark, odd_data, "raw_objects").collect(),
    )

    actions_df = incremental.upsert_objects(spark, odd_data, warehouse)
    assert_matches_sql(
        actions_df, odd_data, get_reference_sql(incremental.upsert_objects)
    )
    merged_rows = warehouse.read(load.OBJECTS).collect()

    assert set(
        collect_values(
            incremental.upsert_objects(spark, odd_data, warehouse).select("action")
        )
    ) == {"kept"}
    assert_rows_equal(warehouse.read(load.OBJECTS), merged_rows)


def test_upsert_skips_rewrite_without_new_responses(spark, odd_data, warehouse):
    incremental.upsert_objects(
        spark, odd_data, warehouse, since=dt.datetime(2030, 1, 1)
    )
    assert warehouse.unused_folders() == []


def get_downstream_operators(plan, scan_location):
    """Return the operator names of the scans that match ``scan_location`` and of everything downstream."""
    ancestors, names = [], []
    for line in plan.splitlines():
        operator = line.lstrip(" :+-")
        depth = len(line) - len(operator)
        ancestors = [
            *((level, name) for level, name in ancestors if level < depth),
            (depth, operator.split(" ")[0]),
        ]
        names += [name for _, name in ancestors] if scan_location in line else []
    return names


@pytest.mark.usefixtures("as_if_large", "full_plans")
@pytest.mark.parametrize(
    ("job", "table"),
    [
        (incremental.upsert_objects, load.OBJECTS),
        (constituents.refresh_changed_constituents, constituents.CURRENT_CONSTITUENTS),
    ],
)
def test_incremental_merge_does_not_shuffle_target_table(
    spark, odd_data, warehouse, written_plans, job, table
):
    job(spark, odd_data, warehouse, since=dt.datetime(2030, 1, 1))
    table_location = warehouse.location(table)
    assert_matches_sql(
        job(spark, odd_data, warehouse), odd_data, get_reference_sql(job)
    )
    operators = get_downstream_operators(written_plans[-1], table_location)
    assert "SortMergeJoin" in operators and "Exchange" not in operators


def test_schema_evolution_adds_typed_columns_that_survive_reruns_and_upserts(
    spark, warehouse, tmp_path
):
    # These response bodies are synthetic.
    bodies = [
        (1, '{"outdated": 1}'),
        (
            1,
            '{"onLoan": true, "n": "x", "N": 5, "size.cm": 2, "note": [1], "void": null, "TITLE": "new"}',
        ),
        (2, '{"onloan": null, "n": -7, "size.cm": 1e-1, "note": "07"}'),
        (9, '{"unstored": 1, "metadataDate": "2024-01-01T00:00:00Z"}'),
    ]
    defaults = {"requested_at": dt.datetime(2024, 5, 1), "status_code": 200}
    responses = [
        {**defaults, "response_id": i, "object_id": key, "body": body}
        for i, (key, body) in enumerate(bodies)
    ]
    raw_objects = [{"objectid": key, "title": "old"} for key in (1, 2, 2, None)]
    data_dir = write_tables(
        tmp_path, raw_objects=raw_objects, object_responses=responses
    )
    with stopped_before_commit(load.OBJECTS, commits_allowed=1):
        evolve_objects_table(spark, data_dir, warehouse)
    assert len(warehouse.read(load.OBJECTS).columns) == 57
    for _ in range(2):
        assert_matches_sql(
            evolve_objects_table(spark, data_dir, warehouse),
            data_dir,
            get_reference_sql(evolve_objects_table),
        )

    incremental.upsert_objects(spark, data_dir, warehouse)
    objects_df = warehouse.read(load.OBJECTS)
    added_dtypes = {
        "n": "bigint",
        "note": "string",
        "onloan": "boolean",
        "size.cm": "double",
        "void": "string",
    }
    assert dict(objects_df.dtypes[57:]) == added_dtypes
    object_2 = (2, "old", -7, "07", None, 0.1, None)
    nulls = [None] * 5
    expected = [
        (1, "old", 5, "[1]", True, 2.0, None),
        object_2,
        object_2,
        (None, "old", *nulls),
        (9, None, *nulls),
    ]
    assert_rows_equal(
        [(row.objectid, row.title, *row[57:]) for row in objects_df.collect()], expected
    )


@pytest.mark.parametrize(
    ("job", "source", "passed", "quarantined"),
    [
        (
            audit.quarantine_failed_responses,
            "object_responses",
            audit.ACCEPTED,
            audit.QUARANTINED,
        ),
        (
            publish.validated_publish,
            "raw_objects",
            publish.PUBLISHED,
            publish.QUARANTINED,
        ),
    ],
)
def test_quarantine_split_preserves_each_row_exactly_once(
    spark, odd_data, warehouse, job, source, passed, quarantined
):
    job(spark, odd_data, warehouse)
    df = read_table(spark, odd_data, source)
    assert_rows_equal(
        warehouse.read(passed).union(warehouse.read(quarantined).select(df.columns)),
        df.collect(),
    )
