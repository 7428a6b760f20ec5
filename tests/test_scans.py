"""Tests for column pruning, predicate pushdown, and scan and shuffle counts in job plans."""

from __future__ import annotations

import re

import pytest

from tests.support import get_physical_plan
from vitrine.jobs import discover_jobs
from vitrine.session import temporary_settings


@pytest.fixture
def plan(spark, tiny_data):
    with temporary_settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        yield lambda job_name: get_physical_plan(
            discover_jobs()[job_name](spark, tiny_data)
        )


@pytest.mark.parametrize(
    ("name", "columns", "shuffles"),
    [
        (
            "check_value_lengths",
            {"objectid", "title", "accessionyear", "objectname"},
            0,
        ),
        ("check_values_in_set", {"hit_id", "platform"}, 0),
        ("check_aggregate_bounds", {"object_id", "elapsed_ms"}, 1),
        ("random_response_sample", {"response_id", "object_id", "status_code"}, 0),
        ("url_parts", {"hit_id", "url", "referrer"}, 1),
    ],
)
def test_plan_has_single_pruned_scan_and_expected_shuffles(
    plan, name, columns, shuffles
):
    plan_text = plan(name)
    (read_schema,) = re.findall("ReadSchema: struct<(.*)>", plan_text)
    assert set(re.findall(r"(\w+):", read_schema)) == columns
    assert plan_text.count("Exchange") == shuffles


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("hits_year_over_year", "GreaterThanOrEqual(hit_at,2023-01-01"),
        ("recent_hourly_requests", "GreaterThanOrEqual(requested_at,2024-06-16"),
        ("relative_period_hits", "GreaterThanOrEqual(hit_at,2023-01-22"),
        ("campaign_traffic", "StringContains(url,utm_source=)"),
    ],
)
def test_filters_are_pushed_down(plan, name, pushed):
    assert pushed in plan(name)


@pytest.mark.parametrize("name", ["check_relationships", "dwell_percentiles"])
def test_page_hits_are_scanned_once(plan, written_plans, name):
    assert "".join([plan(name), *written_plans]).count("page_hits.parquet") == 1
