"""Data quality checks on the crawler's id listing and response log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrine.checks import groups, ordering
from vitrine.checks.groups import failing_groups
from vitrine.checks.rows import find_failing_rows
from vitrine.operators.neighbours import with_neighbour
from vitrine.session import materialize
from vitrine.sources.responses import REQUEST_ORDER, with_edit_time
from vitrine.sources.tables import read_table


def check_aggregate_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the objects whose response time min, max, mean, sum or standard deviation is out of bounds."""
    checks = {
        "min": groups.min_between("elapsed_ms", min_value=30),
        "max": groups.max_between("elapsed_ms", max_value=10_000),
        "mean": groups.mean_between("elapsed_ms", 40, 1000),
        "sum": groups.sum_between("elapsed_ms", 50, 20_000),
        "stdev": groups.stdev_between("elapsed_ms", max_value=400.1),
    }
    return failing_groups(
        read_table(spark, data_dir, "object_responses"),
        checks,
        ["object_id"],
        report_as="double",
    )


def check_edit_times_increase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the responses with an older edit time than the object's previous response, a sign of stale caches."""
    responses = with_edit_time(read_table(spark, data_dir, "object_responses"))
    edits = materialize(responses.select("object_id", *REQUEST_ORDER, "edited_at"))
    non_decreasing_check = ordering.rises(
        "edited_at", "previous.edited_at", strictly=False
    )
    stale = non_decreasing_check(
        with_neighbour(edits, "previous", REQUEST_ORDER, ["object_id"])
    )
    return stale.selectExpr(
        "response_id",
        "object_id",
        "edited_at",
        "previous.edited_at AS previous_edited_at",
    )


def check_listing_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the listed ids that don't increase, don't increase by 1, or don't decrease in reverse order."""
    with_previous = with_neighbour(
        read_table(spark, data_dir, "object_listing"), "previous", ["list_position"]
    )
    forward_columns = ("list_position", "object_id", "previous.object_id")
    # The reverse check compares the same adjacent entries, but reports the earlier one.
    reverse_columns = ("previous.list_position", "previous.object_id", "object_id")
    checks = {
        "increasing": ordering.rises("object_id", "previous.object_id").showing(
            *forward_columns
        ),
        "step": ordering.rises("object_id", "previous.object_id", step=1).showing(
            *forward_columns
        ),
        "decreasing": ordering.rises("object_id", "previous.object_id").showing(
            *reverse_columns
        ),
    }
    return find_failing_rows(
        with_previous, checks, report=["list_position", "object_id", "previous_id"]
    )
