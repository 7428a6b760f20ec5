"""Derived columns for each page hit. Hits delivered more than once are deduplicated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions import periods
from vitrine.functions.arithmetic import log_natural, safe_add, safe_divide
from vitrine.functions.geo import haversine_distance, is_valid_coordinate
from vitrine.functions.urls import url_host, url_parameter, url_path
from vitrine.sources.tables import read_distinct_hits

BUILDING_LATITUDE = 45.0
BUILDING_LONGITUDE = -30.0


def safe_arithmetic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each hit's asset bytes, bytes per second and log dwell time, handling nulls and zeros safely."""
    asset_bytes = safe_add("image_bytes", "script_bytes")
    return read_distinct_hits(
        spark, data_dir, "image_bytes", "script_bytes", "dwell_seconds"
    ).select(
        "hit_id",
        asset_bytes.alias("asset_bytes"),
        safe_divide(asset_bytes, "dwell_seconds").alias("bytes_per_second"),
        log_natural("dwell_seconds").alias("log_dwell"),
    )


def visitor_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each hit's distance from the building in miles and kilometres, or null for invalid coordinates."""

    def distance_in(unit: str) -> Column:
        dist = haversine_distance(
            "latitude",
            "longitude",
            F.lit(BUILDING_LATITUDE),
            F.lit(BUILDING_LONGITUDE),
            unit,
        )
        return F.when(is_valid_coordinate("latitude", "longitude"), dist)

    hits = read_distinct_hits(spark, data_dir, "latitude", "longitude")
    return hits.select(
        "hit_id", distance_in("mi").alias("miles"), distance_in("km").alias("km")
    )


def url_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each hit's URL into host, path and UTM parameters, and extract the referrer host."""
    return read_distinct_hits(spark, data_dir, "url", "referrer").select(
        "hit_id",
        url_host("url").alias("url_host"),
        url_path("url").alias("url_path"),
        url_parameter("url", "utm_source").alias("utm_source"),
        url_parameter("url", "utm_medium").alias("utm_medium"),
        url_host("referrer").alias("referrer_host"),
    )


def local_hit_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each hit's timestamps to UTC, local time, Tokyo time, epoch seconds and the nearest day."""
    return read_distinct_hits(spark, data_dir, "hit_at", "received_ms").select(
        "hit_id",
        periods.from_epoch("received_ms", "milliseconds").alias("received_at"),
        periods.convert_timezone("hit_at").alias("local_at"),
        periods.convert_timezone("hit_at", "Asia/Tokyo").alias("tokyo_at"),
        periods.to_epoch_seconds("hit_at").alias("epoch_seconds"),
        periods.nearest_midnight("hit_at").alias("nearest_day"),
    )
