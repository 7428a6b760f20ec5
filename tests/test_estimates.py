"""Test that jobs with approximate results stay within their error bounds."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest

from tests.support import (
    assert_rows_equal,
    collect_rows,
    run_sql,
    collect_values,
    write_tables,
)
from vitrine.plans.modelling import classification
from vitrine.plans.reports.crawler import random_response_sample
from vitrine.plans.reports.traffic import approx_distinct_counts, approx_dwell_quantiles


@pytest.fixture(params=["large_data", "odd_data", "empty_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    query = """
        SELECT month, count(*), count(DISTINCT visitor_id), count(DISTINCT object_id), count(DISTINCT url)
        FROM (SELECT *, CAST(date_trunc('month', epoch_ms(received_ms)) AS DATE) AS month FROM page_hits)
        GROUP BY ROLLUP (month)
    """
    exact = {
        (month, row_count): counts
        for month, row_count, *counts in collect_rows(run_sql(data_dir, query))
    }
    estimated = collect_rows(approx_distinct_counts(spark, data_dir))
    assert_rows_equal([row[:2] for row in estimated], exact)
    for month, row_count, *estimates in estimated:
        assert estimates == pytest.approx(exact[month, row_count], rel=0.05)


def test_approx_quantiles_are_within_rank_tolerance(spark, data_dir):
    dwell_times = defaultdict(list)
    for platform, seconds in collect_rows(
        run_sql(data_dir, "SELECT platform, dwell_seconds FROM page_hits")
    ):
        dwell_times[platform] += [] if seconds is None else [seconds]
    estimated = collect_rows(approx_dwell_quantiles(spark, data_dir))
    assert_rows_equal(
        [row[:2] for row in estimated],
        [(platform, len(times)) for platform, times in dwell_times.items()],
    )
    for platform, n, *estimates in estimated:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert (
                sum(time < estimate for time in dwell_times[platform])
                <= (quantile + 0.002) * n + 1
            )
            assert (
                sum(time <= estimate for time in dwell_times[platform])
                >= (quantile - 0.002) * n - 1
            )


def test_sample_is_reproducible_and_selects_ten_percent_uniformly(spark, large_data):
    responses = collect_rows(
        run_sql(
            large_data, "SELECT response_id, object_id FROM object_responses ORDER BY 1"
        )
    )
    sample = random_response_sample(spark, large_data).collect()
    sampled_ids = {row.response_id for row in sample}
    assert len(sampled_ids) == len(sample) and all(
        0 <= row.draw < 0.1 for row in sample
    )

    ((hot_key, _),) = Counter(object_id for _, object_id in responses).most_common(1)
    for subset in (
        responses,
        responses[:1000],
        responses[::10],
        [row for row in responses if row[1] == hot_key],
    ):
        sampled_count = sum(response_id in sampled_ids for response_id, _ in subset)
        assert abs(sampled_count - len(subset) / 10) <= 1.5 * math.sqrt(len(subset)) + 3

    assert_rows_equal(random_response_sample(spark, large_data), sample)
    other_seed_ids = set(
        collect_values(
            random_response_sample(spark, large_data, seed=1).select("response_id")
        )
    )
    assert len(sampled_ids & other_seed_ids) < len(sampled_ids) / 5


@pytest.mark.usefixtures("as_if_large")
def test_predictions_are_complete_and_meet_majority_label_baseline(
    spark, data_dir, warehouse
):
    query = "SELECT objectid, objectname, medium, department, lower(nullif(classification, '')) FROM raw_objects"
    label_counts_by_name = defaultdict(Counter)
    label_counts = Counter()
    rows_to_predict = set()
    for row in collect_rows(run_sql(data_dir, f"{query} WHERE objectid IS NOT NULL")):
        objectid, name, *_, label = row
        if label is None or objectid % 5 == 0:
            rows_to_predict.add(row)
        else:
            label_counts_by_name[name][label] += 1
            label_counts[label] += 1

    def predict_baseline(name):
        counts = label_counts_by_name.get(name, label_counts)
        return min(counts, key=lambda label: (-counts[label], label))

    predictions = classification.suggest_classification(
        spark, data_dir, warehouse
    ).collect()
    assert_rows_equal([row[:-1] for row in predictions], rows_to_predict)
    assert all(row.suggested in label_counts for row in predictions)
    assert len({(*row[1:4], row.suggested) for row in predictions}) == len(
        {row[1:4] for row in predictions}
    )

    holdout = [row for row in predictions if row.label is not None]
    correct = sum(row.suggested == row.label for row in holdout)
    assert_rows_equal(
        warehouse.read(classification.ACCURACY),
        [(len(holdout), correct / len(holdout) if holdout else None)],
    )
    if len(holdout) >= 200:
        assert correct >= sum(
            predict_baseline(row.objectname) == row.label for row in holdout
        ) - 0.03 * len(holdout)


def test_classifier_disambiguates_by_medium_without_leaking_holdout_labels(
    spark, tmp_path
):
    def make_objects(ids, name, medium, label):
        return [
            {
                "objectid": n,
                "objectname": name,
                "medium": medium,
                "classification": label,
            }
            for n in ids
        ]

    train_rows = make_objects([1] * 30, "Bowl", "Clay", "Ceramics") + make_objects(
        [2] * 20, "Bowl", "Silver", "Metalwork"
    )
    test_rows = make_objects([5] * 99, "Bowl", "Silver", "Secret")
    test_rows += make_objects([6], "New", "Silver", "") + make_objects([7], *[None] * 3)
    predictions = classification.suggest_classification(
        spark, write_tables(tmp_path, raw_objects=train_rows + test_rows)
    )
    assert_rows_equal(
        predictions.select("objectid", "suggested"),
        [(5, "metalwork"), (6, "metalwork"), (7, "ceramics")],
    )
