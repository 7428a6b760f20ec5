"""Data quality checks on the page hits. They run on the raw feed, so duplicates are included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.checks import distribution, groups, rows, timeliness
from vitrine.checks.groups import failing_groups
from vitrine.checks.rows import find_failing_rows
from vitrine.functions import periods
from vitrine.functions.expressions import literal
from vitrine.operators.union import union_all, union_with_source
from vitrine.plans.reports.traffic import PLATFORMS
from vitrine.session import materialize
from vitrine.sources.tables import read_table

FEED_START = dt.date(2023, 1, 1)

# The two-week window that covers the kiosk outage.
KIOSK_AUDIT = (dt.datetime(2024, 5, 1), dt.datetime(2024, 5, 15))


def check_value_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hits whose latitude, dwell time or image size is out of bounds."""
    checks = {
        "latitude": rows.between("latitude", -90, 90),
        "dwell": rows.between("dwell_seconds", 0, 3600, strictly=True),
        "image_size": rows.between("image_bytes", max_value=350_000),
        "kiosk_dwell": rows.between("dwell_seconds", min_value=5).where(
            "platform = 'kiosk'"
        ),
    }
    hits = read_table(spark, data_dir, "page_hits")
    return find_failing_rows(
        hits, checks, ["hit_id"], ["checked_value"], report_as="double"
    )


def check_values_in_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hits whose platform is unknown, missing, retired or misspelt."""
    checks = {
        "in_set": rows.in_set("platform", PLATFORMS),
        "accepted_values": rows.accepted_values("platform", PLATFORMS),
        "not_in_set": rows.not_in_set("platform", ["kiosk", "Web"]),
    }
    return find_failing_rows(
        read_table(spark, data_dir, "page_hits"), checks, ["hit_id", "platform"]
    )


def check_grouped_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the (day, platform) groups whose bytes don't sum to the total, or whose image-to-HTML ratio is too low."""
    image_bytes = F.sum("image_bytes")
    min_image_bytes = 7 * F.sum("html_bytes")
    checks = {
        "sums_equal": groups.sums_add_up(
            ["html_bytes", "image_bytes", "script_bytes"], "total_bytes"
        ),
        "images_dominate": groups.aggregate_is_true(
            image_bytes >= min_image_bytes, showing=[image_bytes, min_image_bytes]
        ),
    }
    received_on = periods.from_epoch("received_ms", "milliseconds").cast("date")
    hits = read_table(spark, data_dir, "page_hits").withColumn(
        "received_on", received_on
    )
    return failing_groups(
        hits, checks, ["received_on", "platform"], ["left_value", "right_value"]
    )


def check_freshness(
    spark: SparkSession, data_dir: str, as_of: dt.datetime = dt.datetime(2024, 7, 1, 12)
) -> DataFrame:
    """Find the objects with no hits in the last 90 days, and report if there were no kiosk hits in the last week."""
    hits = read_table(spark, data_dir, "page_hits")
    object_checks = {
        "recency": timeliness.recency("hit_at", 90, as_of=as_of),
        "recency_by_date": timeliness.recency("hit_at", 90, by_date=True, as_of=as_of),
        "grouped_recent": timeliness.recency(
            "hit_at", 90, ignore_future=True, as_of=as_of
        ),
    }
    kiosk_checks = {"kiosk_recent": timeliness.recent_data("hit_at", 7, as_of=as_of)}
    stale_objects = failing_groups(
        hits.where("object_id IS NOT NULL"),
        object_checks,
        ["object_id"],
        ["most_recent"],
    )
    stale_kiosks = failing_groups(
        hits.where("platform = 'kiosk'"), kiosk_checks, report=["most_recent"]
    )
    return union_all([stale_objects, stale_kiosks])


def check_data_in_every_period(
    spark: SparkSession, data_dir: str, today: dt.date = dt.date(2024, 7, 1)
) -> DataFrame:
    """Find the days, three-day periods and kiosk opening hours before ``today`` in which no hit was recorded."""
    hit_at = F.col("hit_at")
    hits = read_table(spark, data_dir, "page_hits").where(
        hit_at < periods.to_naive_timestamp(F.lit(today))
    )
    start, end = KIOSK_AUDIT
    kiosk_hits = hits.where("platform = 'kiosk'").where(
        hit_at.between(literal(start), literal(end))
    )
    hit_days = materialize(hits.selectExpr("DATE(hit_at) AS hit_day").distinct())
    gaps = {
        "day": timeliness.empty_periods(hit_days, "hit_day"),
        "three_days": timeliness.empty_periods(
            hit_days, "hit_day", every=3, start=FEED_START, end=today
        ),
        "kiosk_hour": timeliness.empty_periods(
            kiosk_hits,
            "hit_at",
            "hour",
            start=start,
            end=end,
            report_if="hour(period_start) BETWEEN 9 AND 17",
        ),
    }
    return union_with_source(gaps, "check_name")


def check_within_stdevs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the visitors, typically bots, whose total bytes are more than three standard deviations from the mean."""
    visitor_hits = read_table(spark, data_dir, "page_hits").where(
        "visitor_id IS NOT NULL"
    )
    outliers = distribution.outlying_groups(visitor_hits, "total_bytes", ["visitor_id"])
    return outliers.withColumnsRenamed(
        {"total": "visitor_bytes", "mean": "mean_bytes", "stdev": "stdev_bytes"}
    )


def check_within_moving_stdevs(
    spark: SparkSession, data_dir: str, today: dt.date = dt.date(2024, 7, 1)
) -> DataFrame:
    """Find the days in the last two weeks when a platform's change in bytes is an outlier against the prior week."""
    hits = read_table(spark, data_dir, "page_hits")
    outliers = distribution.outlying_periods(
        hits, "total_bytes", "hit_at", group_by=["platform"], as_of=today
    )
    return outliers.selectExpr(
        "platform",
        "DATE(period_start) AS metric_day",
        "total AS day_bytes",
        "* EXCEPT (platform, period_start, total)",
    )
