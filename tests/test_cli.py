"""Tests for the command-line interface."""

from __future__ import annotations

from functools import partial

import pytest

from vitrine import cli
from vitrine.jobs import discover_jobs
from vitrine.sources.service import LiveService
from vitrine.sources.warehouse import Warehouse


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_list_shows_all_jobs_with_options(capsys):
    assert cli.main(["list"]) == 0
    output = capsys.readouterr().out
    assert all(name in output for name in discover_jobs())
    assert "sample_object_ids [size=5000]" in output


def test_run_passes_typed_options_to_job(spark, tiny_data, tmp_path):
    options = [
        "--set",
        "today=2024-01-10",
        "--set",
        "hours=2",
        "--output",
        str(tmp_path / "report"),
    ]
    assert (
        cli.main(["run", "recent_hourly_requests", "--data-dir", tiny_data, *options])
        == 0
    )
    report = spark.read.parquet(str(tmp_path / "report"))
    assert report.selectExpr("count(*)", "STRING(min(date_hour))").first() == (
        26,
        "2024-01-09 22:00:00",
    )


def test_run_writes_tables_to_specified_warehouse(spark, tiny_data, tmp_path):
    assert (
        cli.main(
            [
                "run",
                "ingest_departments",
                "--data-dir",
                tiny_data,
                "--warehouse",
                str(tmp_path),
            ]
        )
        == 0
    )
    assert Warehouse(spark, str(tmp_path)).tables() == ["departments"]


@pytest.mark.parametrize(("severity", "status"), [("warn", 0), ("error", 1)])
def test_check_fails_only_on_error_severity(tiny_data, tmp_path, severity, status):
    suite = tmp_path / "suite.toml"
    suite.write_text(
        f"[page_hits.none]\ntype = 'row_count_equals'\nvalue = -1\nseverity = '{severity}'"
    )
    assert cli.main(["check", "--data-dir", tiny_data, "--suite", str(suite)]) == status


@pytest.mark.parametrize(
    "arguments",
    [["absent"], ["url_parts", "--set", "size=1"], ["url_parts", "--set", "size"]],
)
def test_invalid_arguments_exit_with_status_two(tiny_data, arguments):
    with pytest.raises(SystemExit, match="2"):
        cli.main(["run", *arguments, "--data-dir", tiny_data])


@pytest.mark.parametrize(
    ("condition", "status"), [("sample_no = 1", 1), ("sample_no = 0", 0)]
)
def test_fail_if_condition_sets_exit_status(tiny_data, condition, status):
    assert (
        cli.main(
            [
                "run",
                "sample_object_ids",
                "--data-dir",
                tiny_data,
                "--fail-if",
                condition,
            ]
        )
        == status
    )


def test_crawl_loads_departments_and_objects(spark, tmp_path, monkeypatch):
    # These API responses are synthetic.
    bodies = {
        "objects": '{"objectIDs": [3]}',
        "departments": '{"departments": [{}]}',
        "3": '{"objectID": 3}',
    }
    stub_service = partial(
        LiveService, get=lambda url: (200, bodies[url.rpartition("/")[2]])
    )
    monkeypatch.setattr(cli, "LiveService", stub_service)
    options = ["--warehouse", str(tmp_path), "--tasks", "1", "--requests-per-task", "2"]
    assert cli.main(["crawl", "https://api.collection.example", *options]) == 0
    assert Warehouse(spark, str(tmp_path)).tables() == ["departments", "objects"]
