"""Tests for evaluating check suites and loading them from files and tables."""

from __future__ import annotations

import json

import pytest

from tests.support import table
from vitrine.checks import rows
from vitrine.checks.config import parse_suites
from vitrine.checks.value_sets import UniqueKey
from vitrine.sources.tables import read_table


@pytest.mark.parametrize(
    "entry",
    [
        "type = 'is_pretty'",
        "type = 'between', column = 'id'",
        "type = 'not_null', colum = 'id'",
        "type = 'not_null', column = 'id', severity = 'fatal'",
        "type = 'like', column = 'id', patterns = []",
        "type = 'pair_in_set', column_a = 'id', column_b = 'id', pairs = [[1, 2], [3]]",
        "type = 'unique'",
    ],
)
def test_invalid_config_raises_with_table_and_check_name(spark, entry):
    with pytest.raises(ValueError, match="check visits.flawed"):
        parse_suites(f"[visits]\nflawed = {{ {entry} }}", lambda name: spark.range(1))


def make_check_declarations(suite, expectations):
    fields = ("table_name", "column_name", "check_type")
    return [
        {
            "check_id": check_id,
            "suite": suite,
            **dict(zip(fields, field_values)),
            **parameters,
        }
        for check_id, (*field_values, parameters, _) in enumerate(expectations)
    ]
