"""Edge-case values must not abort a job or let a check pass incorrectly. The malformed file is synthetic test data."""

from __future__ import annotations

from decimal import Decimal

import pytest

from tests.support import (
    assert_rows_equal,
    evaluate,
    table,
    collect_values,
    write_tables,
)
from vitrine.checks import rows, value_sets
from vitrine.functions.arithmetic import safe_add
from vitrine.plans.ingestion.valuations import load_csv_files


def test_rejects_only_the_record_with_too_many_fields(spark, tmp_path):
    records = [
        "header",
        "1,100,2024-01-01,5.00,true,a",
        "2" + ",x" * 30_000,
        "3,100,2024-01-01,5.00,true,b",
    ]
    files = [{"file_id": 1, "file_name": "wide.csv", "content": "\n".join(records)}]
    assert_rows_equal(
        load_csv_files(spark, write_tables(tmp_path, valuation_files=files)).select(
            "object_id"
        ),
        [(1,), (3,)],
    )


def test_safe_add_returns_null_on_overflow(spark):
    assert evaluate(
        spark, "a BIGINT, b BIGINT", [(2**63 - 1, 1), (2, None)], safe_add("a", "b")
    ) == [None, 2]


def test_numbers_are_cast_to_string_when_compared_with_string_column(spark):
    galleries_df = table(spark, "gallery STRING", [("100",), ("",), ("0100",)])
    assert collect_values(rows.in_set("gallery", [100, 101])(galleries_df)) == [
        "",
        "0100",
    ]
    differences_df = value_sets.value_set_differences(
        galleries_df, "gallery", [100, 101]
    )
    assert_rows_equal(differences_df, [("", True), ("0100", True), ("101", False)])


@pytest.mark.parametrize(
    ("listed", "quote_values", "failing"),
    [
        ([1, 2.0, 5.5], None, [5]),
        ([1, 2.0], True, [2, 5]),
        (["1", "x"], None, [2, 5]),
        (["2.0", "5.5"], False, [1, 5]),
    ],
)
def test_quote_values_controls_numeric_column_comparison(
    spark, listed, quote_values, failing
):
    numbers_df = table(spark, "n INT", [(1,), (2,), (5,)])
    assert collect_values(rows.in_set("n", listed, quote_values)(numbers_df)) == failing


@pytest.mark.parametrize("absent", [1.5, Decimal("1.5"), 2**40])
def test_expected_value_not_representable_in_column_type_is_reported_missing(
    spark, absent
):
    assert collect_values(
        value_sets.missing_values(table(spark, "n INT", [(1,)]), "n", [1, absent])
    ) == [absent]
