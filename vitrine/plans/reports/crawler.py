"""Operational reports on the crawler's response log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions import periods
from vitrine.operators.dedupe import keep_latest
from vitrine.operators.series import recent_periods
from vitrine.operators.values import deterministic_rand
from vitrine.sources.responses import REQUEST_ORDER
from vitrine.sources.tables import read_table


def latest_response_per_object(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest response for each object, regardless of status code."""
    return keep_latest(
        read_table(spark, data_dir, "object_responses"), ["object_id"], REQUEST_ORDER
    )


def random_response_sample(
    spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 42
) -> DataFrame:
    """Sample a random fraction of the responses for spot checks. The sample is deterministic for a given seed."""
    responses = read_table(spark, data_dir, "object_responses").select(
        "response_id", "object_id", "status_code"
    )
    return responses.withColumn(
        "draw", deterministic_rand("response_id", seed=seed)
    ).where(F.col("draw") < fraction)


def recent_hourly_requests(
    spark: SparkSession,
    data_dir: str,
    today: dt.date = dt.date(2024, 6, 30),
    hours: int = 336,
) -> DataFrame:
    """Count requests and failures per hour for ``today`` and the preceding ``hours``, including empty hours."""
    start = periods.add_periods(F.lit(today), -hours, "hour")
    end = periods.add_periods(F.lit(today), 1, "day")
    hourly = (
        read_table(spark, data_dir, "object_responses")
        .where(F.col("requested_at").between(start, end))
        .groupBy(periods.truncate("requested_at", "hour").alias("date_hour"))
        .agg(
            F.expr("count(*) AS requests"),
            F.expr("count_if(status_code IS DISTINCT FROM 200) AS failures"),
            F.expr("avg(elapsed_ms) AS mean_elapsed_ms"),
        )
    )
    # The filter limits the hourly counts to one row per hour of the report window, so they are safe to broadcast.
    all_hours = recent_periods(spark, hours, "hour", today).join(
        F.broadcast(hourly), "date_hour", "left"
    )
    return all_hours.fillna(0, ["requests", "failures"])
