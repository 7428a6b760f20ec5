"""Tests for column selection, deduplication, unions, reshaping and value lookups."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.support import assert_rows_equal, collect_rows, table
from vitrine.operators import columns, dedupe, reshape, values
from vitrine.operators.union import union_relations
from vitrine.session import temporary_settings


@pytest.fixture(scope="module")
def loans(spark):
    rows = [
        ("Oslo", "Oil paint", 3),
        ("Oslo", "Ink", 1),
        ("Oslo", "Ink", 2),
        ("", None, 9),
        (None, "Ink", None),
    ]
    return table(spark, "City STRING, medium STRING, works INT", rows)


def test_select_except_is_case_insensitive(loans):
    assert columns.select_except(loans, ["CITY", "absent"], "a.", "_z").columns == [
        "a.medium_z",
        "a.works_z",
    ]


def test_empty_to_null_affects_only_specified_columns(loans):
    assert collect_rows(columns.empty_to_null(loans, ["city"]))[3] == (None, None, 9)
    assert collect_rows(columns.empty_to_null(loans, ["medium"])) == collect_rows(loans)


def test_nested_columns_are_serialized_to_json(spark):
    schema = "tags ARRAY<STRUCT<term: STRING>>, ids ARRAY<INT>, note STRING"
    df = table(spark, schema, [([{"term": None}], [1], "x")])
    assert collect_rows(columns.nested_to_json(df, ["TAGS", "note", "absent"])) == [
        ('[{"term":null}]', [1], "x")
    ]


def test_grouping_by_position(loans):
    assert_rows_equal(
        columns.group_by_first(loans, 1).count(), [("Oslo", 3), ("", 1), (None, 1)]
    )


def test_deduplication_keeps_rows_with_nulls(loans):
    unique_rows = [("", None, 9), (None, "Ink", None)]
    assert_rows_equal(
        dedupe.deduplicate(loans, ["City"], ["medium", "works DESC"]),
        [("Oslo", "Ink", 2), *unique_rows],
    )
    assert_rows_equal(
        dedupe.keep_latest(loans, ["City"], ["works"]),
        [("Oslo", "Oil paint", 3), *unique_rows],
    )
    assert_rows_equal(
        dedupe.keep_earliest(loans, ["City"], ["works"]),
        [("Oslo", "Ink", 1), *unique_rows],
    )


def test_union_aligns_drifted_schemas_by_column_name(spark):
    tables = {
        "old": table(
            spark,
            "id INT, Year STRING, note STRING",
            [(1, "1900", "x"), (0, None, None)],
        ),
        "new": table(spark, "year INT, seen BOOLEAN, ID BIGINT", [(2000, True, 2)]),
    }
    union_df = union_relations(
        tables, exclude=["NOTE"], column_types={"SEEN": "string"}, where="id > 0"
    )
    assert union_df.dtypes == [
        ("source_relation", "string"),
        ("id", "int"),
        ("Year", "string"),
        ("seen", "string"),
    ]
    assert_rows_equal(union_df, [("old", 1, "1900", None), ("new", 2, "2000", "true")])
    assert union_relations(tables, include=["year"], source_column=None).columns == [
        "Year"
    ]


@pytest.mark.parametrize(
    "choice", [{"include": ["works"], "exclude": ["medium"]}, {"include": ["absent"]}]
)
def test_union_rejects_invalid_column_selection(loans, choice):
    with pytest.raises(ValueError):
        union_relations({"loans": loans}, **choice)


def test_multiple_pivots_share_one_aggregation(loans):
    pivoted_df = loans.groupBy("City").agg(
        *reshape.pivot_columns("medium", ["Ink", "Oil paint"], slug_names=True),
        *reshape.pivot_columns(
            "works", [1], "max", ">", then="works", otherwise="NULL", prefix="over "
        ),
        *reshape.pivot_columns(
            "medium", ["%i%"], "count", "ilike", "medium", "NULL", distinct=True
        ),
    )
    assert pivoted_df.columns == ["City", "ink", "oil_paint", "over 1", "%i%"]
    assert_rows_equal(
        pivoted_df, [("Oslo", 2, 1, 3, 2), ("", 0, 0, 9, 0), (None, 1, 0, None, 1)]
    )


def test_crosstab_infers_columns_and_orders_by_total(loans):
    (wide_df,) = reshape.Crosstab(loans, ["City"], "medium").wide_tables()
    assert wide_df.columns == ["City", "Ink", "Oil paint"]
    assert_rows_equal(wide_df, [("Oslo", 2, 1), ("", 0, 0), (None, 1, 0)])


def test_crosstab_is_not_limited_by_pivot_max_values(spark, loans):
    with temporary_settings(spark, {"spark.sql.pivotMaxValues": "1"}):
        crosstab = reshape.Crosstab(loans, ["City"], "medium")
        ink_df, oil_df = crosstab.wide_tables(columns_per_table=1)
        assert (ink_df.columns, oil_df.columns) == (
            ["City", "Ink"],
            ["City", "Oil paint"],
        )
        assert_rows_equal(oil_df, [("Oslo", 1), ("", 0), (None, 0)])
        ink_cells = [
            (city, "Ink", 1, n) for city, n in [("Oslo", 2), ("", 0), (None, 1)]
        ]
        assert_rows_equal(
            crosstab.cells(),
            [*ink_cells, *((city, "Oil paint", 2, n) for city, n in oil_df.collect())],
        )
        assert len(values.column_values(loans, "medium")) == 3


def test_unpivot_keeps_null_values(spark):
    df = table(
        spark,
        "id INT, `is.lent` BOOLEAN, year INT, note STRING",
        [(1, True, None, "x")],
    )
    assert_rows_equal(
        reshape.unpivot(df, keep=["id"], remove=["NOTE"]),
        [(1, "is.lent", "true"), (1, "year", None)],
    )


def test_column_values_supports_ordering_limit_and_default(loans):
    assert values.column_values(loans, "medium") == ["Ink", "Oil paint", None]
    assert values.column_values(
        loans, "City", "max(works)", ascending=True, count=2
    ) == ["Oslo", ""]
    assert values.column_values(
        loans.where("works > 99"), "medium", default=["none"]
    ) == ["none"]


def test_most_frequent_returns_default_only_for_empty_input(loans):
    assert_rows_equal(
        values.most_frequent(loans, "City", 9, "?"),
        [(1, "Oslo", 3), (2, "", 1), (3, None, 1)],
    )
    assert_rows_equal(
        values.most_frequent(loans.where("works > 99"), "City", 9, "?"), [(1, "?", 0)]
    )


def test_scalar_subquery_falls_back_to_default(loans):
    matched, unmatched = (
        values.scalar_subquery(loans.where(f"works = {n}").select("City"), "?")
        for n in (3, 4)
    )
    assert loans.select(matched, unmatched).first() == ("Oslo", "?")
