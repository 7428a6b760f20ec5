"""Tests for fetching from the API and resuming after an interruption. All API responses are synthetic."""

from __future__ import annotations

import datetime as dt
import http.client
import io
import re
import urllib.error
import urllib.response
from collections import Counter
from unittest import mock

import pytest

from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    get_physical_plan,
    stopped_before_commit,
    table,
    collect_values,
    write_tables,
)
from vitrine.jobs import get_reference_sql
from vitrine.plans.ingestion import fetch, load
from vitrine.sources.service import LiveService, RecordedService, http_get
from vitrine.sources.tables import read_table
from vitrine.sources.warehouse import AppendOnlyTable

BASE_URL = "https://api.collection.example/v1"
LISTING_RESPONSES = {
    "objects": (200, '{"total": 6, "objectIDs": [5, 1, 5, 2, 3, 4]}'),
    "departments": (
        200,
        '{"departments": [{"departmentId": 1, "displayName": "Glass"}]}',
    ),
}


def make_stub_service(responses):
    by_url = {f"{BASE_URL}/{path}": response for path, response in responses.items()}
    return LiveService(
        f"{BASE_URL}/", tasks=2, get=lambda url: by_url.get(url, (None, None))
    )


@pytest.mark.parametrize(
    ("outcome", "answer"),
    [
        (
            urllib.response.addinfourl(io.BytesIO("é".encode()), {}, BASE_URL, 200),
            (200, "é"),
        ),
        (
            urllib.error.HTTPError(BASE_URL, 404, "Not Found", {}, io.BytesIO(b"gone")),
            (404, "gone"),
        ),
        (TimeoutError(), (None, None)),
        (http.client.IncompleteRead(b"{"), (None, None)),
    ],
)
def test_http_get_returns_status_and_body_without_raising(outcome, answer):
    with mock.patch("urllib.request.urlopen", side_effect=[outcome]):
        assert http_get(BASE_URL) == answer


def test_retries_only_transient_errors(spark):
    statuses = {"1": [429, None, 200], "2": [404, 200], "3": [500, 500, 503, 200]}
    request_counts = Counter()

    def stub_get(url):
        request_counts[url] += 1
        return (
            statuses[url[-1]][request_counts[url] - 1],
            f"attempt {request_counts[url]}",
        )

    service = LiveService(
        BASE_URL, tasks=2, attempts=3, first_pause_seconds=0, get=stub_get
    )
    responses = service.answer(table(spark, "object_id BIGINT", [(1,), (2,), (3,)]))
    assert_rows_equal(
        responses,
        [(1, 200, "attempt 3", 3), (2, 404, "attempt 1", 1), (3, 503, "attempt 3", 3)],
    )


def loaded_ids(warehouse):
    return sorted(collect_values(warehouse.read(load.OBJECTS).select("objectid")))


def requested_ids(service_spy):
    return [
        sorted(collect_values(call.args[0].select("object_id")))
        for call in service_spy.answer.call_args_list
    ]


def test_live_load_skips_failed_objects_and_aborts_on_missing_listing(warehouse):
    objects = {
        "objects/1": (404, '{"objectID": 1}'),
        "objects/2": (200, '{"objectID": 2'),
        "objects/4": (200, '{"objectID": 4}'),
        "objects/5": (200, '{"objectID": 5}'),
    }
    fetch.load_from_service(
        make_stub_service({**LISTING_RESPONSES, **objects}),
        warehouse,
        "trial",
        5,
        publish_incomplete=True,
    )
    assert_rows_equal(
        load.describe_load(warehouse), [("objects", 2, 1, 57), ("departments", 1, 1, 2)]
    )
    for endpoint in LISTING_RESPONSES:
        with pytest.raises(fetch.IncompleteCrawlError, match=endpoint):
            fetch.load_from_service(
                make_stub_service(
                    {**LISTING_RESPONSES, **objects, endpoint: (503, "")}
                ),
                warehouse,
                endpoint,
            )
    assert loaded_ids(warehouse) == [5, 5]


def test_crawl_preserves_table_during_outage_and_completes_on_resume(spark, warehouse):
    warehouse.replace(load.OBJECTS, table(spark, "objectid BIGINT", [(9,)]))
    healthy = {
        **LISTING_RESPONSES,
        **{f"objects/{n}": (200, f'{{"objectID": {n}}}') for n in range(1, 6)},
    }
    outage = {
        **healthy,
        "objects/1": (503, ""),
        "objects/2": (429, ""),
        "objects/3": (None, None),
    }
    with pytest.raises(fetch.IncompleteCrawlError, match="3 objects"):
        fetch.load_from_service(make_stub_service(outage), warehouse, "july")
    assert loaded_ids(warehouse) == [9]

    service_spy = mock.Mock(wraps=make_stub_service(healthy))
    entries = fetch.load_from_service(service_spy, warehouse, "july")
    assert requested_ids(service_spy) == [[1, 2, 3]]
    assert (
        loaded_ids(warehouse)
        == sorted(collect_values(entries.select("object_id")))
        == [1, 2, 3, 4, 5, 5]
    )


def test_resumed_fetch_requests_only_ids_without_stored_outcome(
    spark, odd_data, warehouse
):
    listing = read_table(spark, odd_data, "object_listing")
    recorded_service = RecordedService(odd_data)
    with stopped_before_commit(fetch.OUTCOMES, commits_allowed=1):
        fetch.fetch_missing(listing, recorded_service, warehouse, batch_size=15)
    committed_ids = set(
        collect_values(
            AppendOnlyTable(warehouse, fetch.OUTCOMES).read().select("object_id")
        )
    )

    service_spy = mock.Mock(wraps=recorded_service)
    outcomes = fetch.fetch_missing(listing, service_spy, warehouse, batch_size=15)
    requested = sum(requested_ids(service_spy), [])
    assert committed_ids and requested
    assert sorted(requested) == sorted(
        set(collect_values(listing.select("object_id"))) - committed_ids
    )
    assert_matches_sql(
        outcomes.drop("attempts"),
        odd_data,
        get_reference_sql(fetch.resumable_object_fetch),
    )
    assert_rows_equal(
        warehouse.read(fetch.FAILURES),
        outcomes.where("body IS NULL").drop("body").collect(),
    )

    service_spy.reset_mock()
    fetch.fetch_missing(listing, service_spy, warehouse)
    service_spy.answer.assert_not_called()


@pytest.mark.usefixtures("full_plans")
def test_fetch_bounds_batch_size_and_scans_response_log_once(
    spark, odd_data, warehouse, written_plans
):
    service_spy = mock.Mock(wraps=RecordedService(odd_data))
    fetch.fetch_missing(
        spark.range(600).toDF("object_id"), service_spy, warehouse, batch_size=100
    )
    batch_sizes = list(map(len, requested_ids(service_spy)))
    assert (len(batch_sizes), sum(batch_sizes)) == (6, 600) and max(batch_sizes) < 130
    assert "".join(written_plans).count("object_responses.parquet") == 1


def test_replay_counts_attempts_and_recovers_from_interruption(
    spark, warehouse, tmp_path
):
    def make_log_rows(key_column, responses):
        rows = [
            dict(zip((key_column, "status_code", "body"), response))
            for response in responses
        ]
        return [
            {**row, "response_id": n, "requested_at": dt.datetime(2024, 1, 1)}
            for n, row in enumerate(rows)
        ]

    pages = [
        (9, 200, '{"objectIDs": [4, "5", 1, 6]}'),
        (2, 200, "{"),
        (2, 200, '{"objectIDs": [1, 2.0, 2, 3]}'),
    ]
    objects = [
        (1, 429, ""),
        (1, None, None),
        (1, 200, '{"Title": "Cup"}'),
        (1, 500, ""),
        (2, 404, ""),
        (3, 599, ""),
    ]
    data_dir = write_tables(
        tmp_path,
        listing_responses=make_log_rows(
            "page_no", [*pages, (9, 200, '{"objectIDs": [8]}'), (5, 500, "")]
        ),
        object_responses=make_log_rows("object_id", [*objects, (4, 200, "[]")]),
    )
    with pytest.raises(fetch.IncompleteCrawlError, match="list of objects"):
        fetch.replay_service_load(spark, data_dir, warehouse, publish_incomplete=False)
    with stopped_before_commit(load.OBJECTS):
        fetch.replay_service_load(spark, data_dir, warehouse)
    loaded_entry = (1, 3, "loaded", "Cup")
    entries = [
        loaded_entry,
        (2, 1, "failed", None),
        (3, 1, "pending", None),
        (4, 1, "invalid", None),
        loaded_entry,
    ]
    expected = [
        (position, *entry)
        for position, entry in enumerate([*entries, (6, 0, "pending", None)], 1)
    ]
    assert_rows_equal(fetch.replay_service_load(spark, data_dir, warehouse), expected)
    assert collect_values(warehouse.read(load.OBJECTS).select("title")) == [
        "Cup",
        "Cup",
    ]


@pytest.mark.usefixtures("full_plans", "as_if_large")
def test_replay_scans_bodies_once_per_step_and_parses_once(
    spark, odd_data, warehouse, written_plans
):
    entries = fetch.replay_service_load(spark, odd_data, warehouse)
    plans = [*written_plans, get_physical_plan(entries)]
    scans = re.findall("FileScan .*", "".join(plans))
    # Expect one scan of the body column each for the response log, the prepared requests and the stored outcomes.
    assert (
        sum(bool(re.search("ReadSchema.*object_id:.*body:", scan)) for scan in scans)
        == 3
    )
    assert sum(fetch.OUTCOMES in scan for scan in scans) == 2
    assert sum("from_json(StructField(objectID," in plan for plan in plans) == 1
    assert "Exchange" not in get_physical_plan(entries)
    assert_matches_sql(entries, odd_data, get_reference_sql(fetch.replay_service_load))
    assert (
        warehouse.read(load.OBJECTS).dtypes
        == read_table(spark, odd_data, "raw_objects").dtypes
    )


def test_fetch_returns_latest_outcome_per_id_across_runs(spark, warehouse):
    listing = table(spark, "object_id BIGINT", [(1,), (1,), (2,), (3,), (4,), (5,)])
    runs = [
        {1: (503, ""), 2: (503, ""), 3: (503, ""), 4: (200, None)},
        {1: (200, "{}"), 2: (404, "gone"), 3: (429, "later"), 4: (200, "{}")},
    ]
    for responses in runs:
        service = make_stub_service(
            {
                f"objects/{object_id}": response
                for object_id, response in responses.items()
            }
        )
        outcomes = fetch.fetch_missing(listing, service, warehouse, retry_busy=True)
    failures = [
        (2, "failed", 404, 1),
        (3, "pending", 429, 1),
        (4, "invalid", 200, 1),
        (5, "pending", None, 1),
    ]
    assert_rows_equal(warehouse.read(fetch.FAILURES), failures)
    assert_rows_equal(
        outcomes,
        [(1, "fetched", 200, 1, "{}"), *((*failure, None) for failure in failures)],
    )


@pytest.mark.usefixtures("as_if_large")
def test_multi_task_sample_matches_single_task_sample(spark, odd_data, monkeypatch):
    single_task_df = load.sample_object_ids(spark, odd_data, 70)
    monkeypatch.setattr(load, "ENTRIES_PER_TASK", 10)
    multi_task_df = load.sample_object_ids(spark, odd_data, 70)
    assert multi_task_df.dtypes == single_task_df.dtypes
    assert_rows_equal(multi_task_df, single_task_df.collect())
