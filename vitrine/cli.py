"""Command-line interface for listing and running jobs, running check suites and ingesting from the live service."""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import logging
import tomllib
from collections.abc import Sequence
from typing import Any

from pyspark.sql import SparkSession

from vitrine.checks.suite import overall_verdict
from vitrine.jobs import Job, discover_jobs
from vitrine.plans.ingestion.fetch import (
    BATCH_SIZE,
    IncompleteCrawlError,
    load_from_service,
)
from vitrine.plans.ingestion.load import describe_load
from vitrine.plans.quality.suites import configured_check_suite
from vitrine.session import build_session
from vitrine.sources.service import LiveService
from vitrine.sources.warehouse import Warehouse

_SHOW_MAX_ROWS = 20
_SHOW_TRUNCATE_WIDTH = 40


class UsageError(Exception):
    """Raised for invalid command-line arguments detected before Spark starts."""


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 1 for failed checks or an incomplete crawl, 2 for invalid arguments."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("vitrine").setLevel(logging.INFO)
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    try:
        return arguments.command(arguments)
    except UsageError as exc:
        parser.error(str(exc))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="vitrine", description="Load, model and check an art collection's data."
    )
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="list the jobs and their options").set_defaults(
        command=_list_command
    )

    run = subparsers.add_parser("run", help="run a job")
    run.set_defaults(command=_run_command)
    run.add_argument("job")
    run.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="set an option of the job",
    )
    run.add_argument(
        "--output",
        help="a new folder for the result as Parquet; by default its first rows are shown",
    )
    run.add_argument(
        "--fail-if",
        metavar="CONDITION",
        help="exit with status 1 if any result row meets this SQL",
    )

    check = subparsers.add_parser("check", help="run a suite of checks")
    check.set_defaults(command=_check_command)
    check.add_argument(
        "--suite", help="a TOML file of checks; by default the nightly ones"
    )
    check.add_argument(
        "--store-failures",
        action="store_true",
        help="keep each failed check's violations as a table",
    )

    for subparser in (run, check):
        subparser.add_argument(
            "--data-dir", required=True, help="the folder of the input tables"
        )
        subparser.add_argument(
            "--warehouse",
            help="the folder of the stored tables; by default a new scratch folder",
        )

    crawl = subparsers.add_parser(
        "crawl", help="load objects and departments from the web service"
    )
    crawl.set_defaults(command=_crawl_command)
    crawl.add_argument("base_url")
    crawl.add_argument(
        "--warehouse", required=True, help="the folder of the stored tables"
    )
    crawl.add_argument(
        "--name",
        default=dt.date.today().isoformat(),
        help="repeat a crawl's name to resume it",
    )
    crawl.add_argument(
        "--sample-size", type=int, help="load only this many of the listed objects"
    )
    crawl.add_argument(
        "--attempts",
        type=int,
        default=3,
        help="how often to try a request while the service is busy",
    )
    crawl.add_argument(
        "--tasks", type=int, default=8, help="how many tasks send requests"
    )
    crawl.add_argument(
        "--requests-per-task",
        type=int,
        default=25,
        help="how many requests each has open at once",
    )
    crawl.add_argument(
        "--batch-size",
        type=int,
        default=BATCH_SIZE,
        help="how many answers are stored at a time",
    )
    crawl.add_argument(
        "--publish-incomplete",
        action="store_true",
        help="replace the tables despite missing answers",
    )
    return parser


def _list_command(arguments: argparse.Namespace) -> int:
    for name, job in sorted(discover_jobs().items()):
        options = "".join(
            f" [{option}={default}]"
            for option, default in _get_job_options(job).items()
        )
        print(f"{name}{options}\n    {inspect.getdoc(job).splitlines()[0]}")
    return 0


def _run_command(arguments: argparse.Namespace) -> int:
    job = discover_jobs().get(arguments.job)
    if job is None:
        raise UsageError(
            f"there is no job {arguments.job}; 'vitrine list' shows them all"
        )
    options = dict(map(_parse_option, arguments.set))
    if unknown_options := sorted(set(options) - set(_get_job_options(job))):
        raise UsageError(f"{arguments.job} has no option {', '.join(unknown_options)}")
    spark = build_session()
    if "warehouse" in inspect.signature(job).parameters:
        options["warehouse"] = _open_warehouse(spark, arguments.warehouse)
    result_df = job(spark, arguments.data_dir, **options)
    if arguments.output:
        result_df.write.parquet(arguments.output)
        result_df = spark.read.parquet(arguments.output)
    else:
        result_df.show(_SHOW_MAX_ROWS, _SHOW_TRUNCATE_WIDTH)
    return int(
        arguments.fail_if is not None
        and not result_df.where(arguments.fail_if).isEmpty()
    )


def _check_command(arguments: argparse.Namespace) -> int:
    spark = build_session()
    warehouse = _open_warehouse(spark, arguments.warehouse)
    results_df = configured_check_suite(
        spark, arguments.data_dir, warehouse, arguments.suite, arguments.store_failures
    )
    results_df.orderBy("table_name", "check_name").show(
        results_df.count(), truncate=False
    )
    return int(overall_verdict(results_df).first().verdict == "failed")


def _crawl_command(arguments: argparse.Namespace) -> int:
    def select_args(*names: str) -> dict[str, Any]:
        return {name: getattr(arguments, name) for name in names}

    service = LiveService(
        arguments.base_url, **select_args("tasks", "requests_per_task", "attempts")
    )
    warehouse = Warehouse(build_session(), arguments.warehouse)
    options = select_args("sample_size", "publish_incomplete", "batch_size")
    try:
        load_from_service(service, warehouse, arguments.name, **options)
    except IncompleteCrawlError as exc:
        logging.getLogger(__name__).error("The tables were kept: %s", exc)
        return 1
    describe_load(warehouse).show()
    return 0


def _open_warehouse(spark: SparkSession, root: str | None) -> Warehouse:
    return Warehouse(spark, root) if root else Warehouse.scratch(spark)


def _get_job_options(job: Job) -> dict[str, Any]:
    """Return the job parameters configurable with ``--set``, mapped to their defaults."""
    parameters = inspect.signature(job).parameters.values()
    return {
        p.name: p.default
        for p in parameters
        if p.name not in ("spark", "data_dir", "warehouse")
    }


def _parse_option(assignment: str) -> tuple[str, Any]:
    """Parse ``NAME=VALUE``, reading the value as a TOML number, date, time, boolean or array, or else as a string."""
    name, separator, raw_value = assignment.partition("=")
    if not separator:
        raise UsageError(f"--set takes NAME=VALUE, not {assignment}")
    try:
        return name, tomllib.loads(f"value = {raw_value}")["value"]
    except tomllib.TOMLDecodeError:
        return name, raw_value
