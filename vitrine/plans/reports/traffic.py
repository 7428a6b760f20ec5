"""Web traffic by object, platform and campaign."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions import dates, periods
from vitrine.functions.urls import url_parameter
from vitrine.operators.joins import lookup_join
from vitrine.operators.quantiles import approximate_quantiles, exact_quantiles
from vitrine.operators.reshape import pivot_columns
from vitrine.operators.union import union_all, union_relations
from vitrine.operators.values import create_literal_df
from vitrine.sources.catalog import tables_by_pattern, tables_by_prefix
from vitrine.sources.tables import read_table

PLATFORMS = ("web", "android", "ios", "kiosk")

# An HLL sketch with 2**14 buckets takes at most 16 KB and has a standard error of about 0.8 percent.
_SKETCH_BITS = 14


def pivot_hits_by_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the raw hits into one row per object, with counts, bytes and visitors by platform."""
    aggregations = [
        *pivot_columns("platform", PLATFORMS, prefix="hits_"),
        *pivot_columns("platform", ["web"], compare="!=", prefix="hits_not_"),
        *pivot_columns(
            "platform",
            ["web", "kiosk"],
            then="coalesce(total_bytes, 0)",
            suffix="_bytes",
        ),
        *pivot_columns(
            "platform",
            ["web"],
            "count",
            then="visitor_id",
            otherwise="NULL",
            distinct=True,
            suffix="_visitors",
        ),
    ]
    return (
        read_table(spark, data_dir, "page_hits").groupBy("object_id").agg(*aggregations)
    )


def dwell_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median and percentiles of dwell time per platform."""
    quantiles = {"p25": 0.25, "p50": 0.5, "p95": 0.95, "p99": 0.99}
    return exact_quantiles(
        read_table(spark, data_dir, "page_hits"),
        "dwell_seconds",
        quantiles,
        ["platform"],
    )


def approx_dwell_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate dwell-time quantiles per platform in a single pass."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    return approximate_quantiles(
        read_table(spark, data_dir, "page_hits"),
        "dwell_seconds",
        quantiles,
        ["platform"],
    )


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct visitors, objects and URLs per month, plus a grand total row with a null month.

    The totals merge the monthly HyperLogLog sketches, so each hit is added to a sketch only once.
    """
    metrics = {
        "visitors": "visitor_id",
        "objects_hit": "object_id",
        "urls": "nvl2(url, xxhash64(url), NULL)",
    }
    month = F.trunc(
        periods.from_epoch("received_ms", "milliseconds").cast("date"), "month"
    )
    monthly = (
        read_table(spark, data_dir, "page_hits")
        .groupBy(month.alias("received_month"))
        .agg(
            F.expr("count(*) AS row_count"),
            *(
                F.expr(f"hll_sketch_agg({expr}, {_SKETCH_BITS}) AS {name}")
                for name, expr in metrics.items()
            ),
        )
    )
    overall = monthly.selectExpr(
        "coalesce(sum(row_count), 0) AS row_count",
        *(f"hll_union_agg({name}) AS {name}" for name in metrics),
    )
    estimates = [f"hll_sketch_estimate({name}) AS {name}" for name in metrics]
    return union_all([monthly, overall]).selectExpr(
        "received_month", "row_count", *estimates
    )


def campaign_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weekly hits, visitors and mean dwell time by campaign source and by the department visited."""
    raw_hits = read_table(spark, data_dir, "page_hits").where(
        "hit_at IS NOT NULL AND contains(url, 'utm_source=')"
    )
    utm_hits = raw_hits.select(
        "hit_id",
        "object_id",
        "visitor_id",
        "dwell_seconds",
        dates.week_start("hit_at").alias("week_start"),
        url_parameter("url", "utm_source").alias("utm_source"),
    )
    departments = (
        read_table(spark, data_dir, "raw_objects")
        .groupBy(F.expr("objectid AS object_id"))
        .agg(F.expr("min(department) AS department"))
    )
    return (
        lookup_join(
            utm_hits.where("utm_source IS NOT NULL").distinct(),
            departments,
            "object_id",
            sample_from=raw_hits,
        )
        .groupBy("week_start", "utm_source", "department")
        .agg(
            F.expr("count(*) AS hits"),
            F.expr("count(DISTINCT visitor_id) AS visitors"),
            F.expr("avg(IF(dwell_seconds > 0, dwell_seconds, NULL)) AS mean_dwell"),
        )
    )


def describe_hit_archive(
    spark: SparkSession,
    schema: str,
    prefix: str = "hits",
    pattern: str | None = None,
    exclude: str = "%tmp",
) -> DataFrame:
    """Count rows and referrers per platform in each archived hits table of a catalog schema.

    Table names are matched by ``prefix``, or by the LIKE ``pattern`` if provided. There may be no matching
    tables, and older tables may lack the referrer column.
    """
    if pattern is None:
        matched_tables = tables_by_prefix(spark, schema, prefix, exclude)
    else:
        matched_tables = tables_by_pattern(spark, schema, pattern, exclude)
    empty_df = create_literal_df(spark, [], "platform STRING, referrer STRING")
    tables = {
        "": empty_df,
        **{name.rpartition(".")[2]: table for name, table in matched_tables.items()},
    }
    hits = union_relations(
        tables, include=empty_df.columns, source_column="source_table"
    )
    return hits.groupBy("source_table", "platform").agg(
        F.expr("count(*) AS row_count"), F.expr("count(referrer) AS referrer_count")
    )
