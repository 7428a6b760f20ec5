"""Test that the pages under docs/ cover exactly the available jobs and check types."""

from __future__ import annotations

import re
from pathlib import Path

from vitrine.checks.config import CHECK_TYPES
from vitrine.jobs import discover_jobs

DOCS_DIR = Path(__file__).parents[1] / "docs"


def test_all_jobs_are_documented():
    assert set(
        re.findall(r"(?m)^### (\w+)$", (DOCS_DIR / "jobs.md").read_text("utf-8"))
    ) == set(discover_jobs())


def test_all_check_types_are_documented():
    _, _, type_sections = (DOCS_DIR / "checks.md").read_text("utf-8").partition("\n## ")
    assert set(re.findall(r"(?m)^\| `(\w+)` \|", type_sections)) == set(CHECK_TYPES)
