"""Skew-handling operators match brute-force results and distribute hot keys across tasks."""

from __future__ import annotations

import itertools
from collections import Counter
from operator import itemgetter
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, table, collect_values
from vitrine.operators import joins
from vitrine.operators.components import connected_components
from vitrine.operators.coverage import count_covering_intervals
from vitrine.operators.history import build_version_history
from vitrine.operators.quantiles import exact_quantiles

pytestmark = pytest.mark.usefixtures("as_if_large")


def skewed_rows(seed, count, values):
    """Generate (group, unique position, value) rows, with about half of them in group 0."""
    rng = Random(seed)
    return [
        (rng.choice([0, rng.randint(-40, 40)]), n, rng.choice(values))
        for n in rng.sample(range(count), count)
    ]


def sort_and_group_rows(rows):
    return [
        list(group)
        for _, group in itertools.groupby(
            sorted(rows, key=itemgetter(0, 1)), itemgetter(0)
        )
    ]


def largest_task_share(df):
    partition_sizes = collect_values(
        df.groupBy(F.spark_partition_id()).count().select("count")
    )
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    skewed_key_expr = "INT(IF(id % 3 = 0, id, nullif(id % 4, 3))) AS k"
    df = spark.range(0, 600, numPartitions=8).selectExpr(skewed_key_expr, "id % 2 AS v")
    lookup_df = spark.range(1, 300).selectExpr("id AS k", "-id AS found")
    assert_rows_equal(
        joins.lookup_join(df, lookup_df, "k", how),
        df.join(lookup_df, "k", how).collect(),
    )


@pytest.mark.parametrize(
    ("hot_text", "rare_text", "lookup_key"),
    [
        ("01", "1", "id"),
        ("1", "+1", "INT(id)"),
        ("-0.0", "0", "DOUBLE(id)"),
        ("1.0", "1e0", "CAST(id AS DECIMAL(5, 2))"),
        ("1970-1-2", "1970-01-02", "date_from_unix_date(id)"),
    ],
)
def test_hot_string_keys_are_salted_and_match_after_type_coercion(
    spark, hot_text, rare_text, lookup_key
):
    df = spark.range(0, 8000, numPartitions=8).selectExpr(
        f"IF(id = 7999, '{rare_text}', '{hot_text}') AS k"
    )
    joined_df = joins.lookup_join(
        df, spark.range(3).selectExpr(f"{lookup_key} AS k"), "k", "inner"
    )
    assert joined_df.count() == 8000
    assert largest_task_share(joined_df) <= 0.5


@pytest.mark.parametrize("key", ["7L", "BIGINT(NULL)"])
def test_duplicate_hot_key_rows_are_distributed_across_tasks(spark, key):
    df = spark.range(0, 8000, numPartitions=8).selectExpr(f"IF(id < 0, id, {key}) AS k")
    assert (
        largest_task_share(
            joins.lookup_join(
                df, spark.range(100).selectExpr("id AS k", "id AS v"), "k"
            )
        )
        <= 0.5
    )


@pytest.mark.parametrize("values", [[None, "", "a"], [None] + ["rarely changes"] * 300])
def test_versions_are_merged_across_slice_boundaries(spark, values):
    rows = skewed_rows(3, 3000, values)
    expected = []
    for group in sort_and_group_rows(rows):
        runs = [list(run) for _, run in itertools.groupby(group, itemgetter(2))]
        starts = [run[0][1] // 5 for run in runs]
        for version, (run, start, end) in enumerate(
            zip(runs, starts, [*starts[1:], None]), 1
        ):
            expected.append((run[0][0], version, run[0][2], start, end, len(run)))
    observations_df = table(spark, "g INT, n INT, v STRING", rows).selectExpr(
        "*", "n DIV 5 AS seen_at"
    )
    assert_rows_equal(
        build_version_history(observations_df, "g", "seen_at", "n", ["v"]), expected
    )


@pytest.mark.parametrize("group_by", [[], ["g"]])
def test_exact_quantiles_match_numpy(spark, group_by):
    rows = [
        *skewed_rows(4, 3000, [None, 5.0] * 400 + [n / 7 for n in range(-900, 900)]),
        (99, 0, None),
        (98, 0, 1.5),
    ]
    quantiles = {
        "least": 0,
        "third": 1 / 3,
        "median": 0.5,
        "p999": 0.999,
        "greatest": 1,
    }
    expected = []
    for group in sort_and_group_rows(rows) if group_by else [rows]:
        values = [value for _, _, value in group if value is not None]
        group_quantiles = (
            np.quantile(values, list(quantiles.values())).tolist()
            if values
            else [None] * len(quantiles)
        )
        expected.append((*group[0][: len(group_by)], len(values), *group_quantiles))
    assert_rows_equal(
        exact_quantiles(
            table(spark, "g INT, n INT, v DOUBLE", rows), "v", quantiles, group_by
        ),
        expected,
    )


@pytest.mark.parametrize("distinct", [None, "owner"])
def test_covering_interval_counts_match_brute_force(spark, distinct):
    rng = Random(5)
    bounds = [None, -(2**63), 2**63 - 1, *range(-40, 170)]
    intervals = [
        (rng.choice([None, *range(60)]), rng.choice(bounds), rng.choice(bounds))
        for _ in range(300)
    ]
    covered_points = [
        (point, owner)
        for owner, low, high in intervals
        for point in range(-20, 151)
        if None not in (low, high) and low <= point <= high
    ]
    points_to_count = (
        {pair for pair in covered_points if pair[1] is not None}
        if distinct
        else covered_points
    )
    intervals_df = table(spark, "owner INT, low BIGINT, high BIGINT", intervals)
    result_df = count_covering_intervals(
        intervals_df, "low", "high", -20, 150, distinct
    )
    assert_rows_equal(result_df, Counter(point for point, _ in points_to_count).items())


def test_connected_components_labels_chain_star_and_cycle_by_min_node(spark):
    chain = Random(6).sample(range(60), 60)
    edges = [
        *itertools.pairwise(chain),
        *((500, n) for n in range(100, 300)),
        (-1, -2),
        (-2, -3),
        (-3, -1),
        (900, 900),
    ]
    expected = [
        *((n, 0) for n in range(1, 60)),
        *((n, 100) for n in [*range(101, 300), 500]),
        (-1, -3),
        (-2, -3),
    ]
    assert_rows_equal(
        connected_components(table(spark, "a BIGINT, b BIGINT", edges)), expected
    )
