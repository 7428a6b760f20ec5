"""Discovery of batch and streaming jobs."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

from vitrine import plans, streaming

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Find public functions under ``plans`` and ``streaming`` whose first parameters are ``(spark, data_dir)``."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                is_job = list(inspect.signature(function).parameters)[:2] == [
                    "spark",
                    "data_dir",
                ]
                if (
                    is_job
                    and function.__module__ == module_info.name
                    and not name.startswith("_")
                ):
                    jobs[name] = function
    return jobs


def get_reference_sql(job: Job) -> str | None:
    """Return the DuckDB reference query stored next to the job's module, or None if its result is unspecified."""
    sql_path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return sql_path.read_text("utf-8") if sql_path.is_file() else None
