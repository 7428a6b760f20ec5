"""Test that each job's output matches its reference SQL, where one is defined."""

from __future__ import annotations

import pytest

from tests.support import assert_matches_sql, get_physical_plan
from vitrine.jobs import discover_jobs, get_reference_sql

JOBS_WITH_REFERENCE_SQL = {
    name: job for name, job in discover_jobs().items() if get_reference_sql(job)
}

# Columns compared as JSON values because their escaping, key order and number formatting are not guaranteed.
JSON_COLUMNS_BY_JOB = {
    "ingest_objects": ("additionalimages", "constituents", "measurements", "tags"),
    "objects_base": ("tags",),
}

# Physical operators that process every pair of rows or run row-at-a-time Python UDFs.
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


def run_and_compare(spark, name, data_dir):
    job = JOBS_WITH_REFERENCE_SQL[name]
    result = job(spark, data_dir)
    assert_matches_sql(
        result, data_dir, get_reference_sql(job), JSON_COLUMNS_BY_JOB.get(name, ())
    )
    return result


@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE_SQL)
def test_result_and_plans_on_sample_tables(spark, sample_data, written_plans, name):
    result = run_and_compare(spark, name, sample_data)
    plans = "\n".join([*written_plans, get_physical_plan(result)])
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plans]


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE_SQL)
def test_result_on_edge_case_and_skewed_tables(spark, odd_data, name):
    run_and_compare(spark, name, odd_data)


@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE_SQL)
def test_result_on_empty_tables(spark, empty_data, name):
    run_and_compare(spark, name, empty_data)
