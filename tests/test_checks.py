"""Test every check type with one passing and one failing configuration."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.support import assert_rows_equal, table
from vitrine.checks import rows
from vitrine.checks.config import CHECK_TYPES, parse_suites, run_suites

AS_OF = "as_of = 2024-01-08T06:00:00"

# Check type -> (passing arguments, failing arguments, expected failure count), evaluated on the visits table.
CASES = {
    "is_true": ("expression = 'score > 0'", "expression = 'id > 2'", 2),
    "between": (
        "column = 'score', min_value = 1",
        "column = 'score', min_value = 1, strictly = true",
        1,
    ),
    "not_null": ("column = 'id'", "column = 'score'", 1),
    "is_null": ("column = 'unused'", "column = 'score'", 4),
    "not_empty": ("column = 'name', trim_spaces = false", "column = 'name'", 1),
    "length_between": (
        "column = 'name', max_value = 3",
        "column = 'name', min_value = 2",
        1,
    ),
    "length_equals": ("column = 'room', value = 1", "column = 'name', value = 3", 2),
    "like": (
        "column = 'room', patterns = ['a', 'b']",
        "column = 'name', patterns = ['A%', '%n'], match_on = 'all'",
        3,
    ),
    "not_like": (
        "column = 'room', patterns = ['a', 'b']",
        "column = 'name', patterns = 'A__'",
        2,
    ),
    "matches": (
        "column = 'room', patterns = '^[AB]$', flags = 'i'",
        "column = 'name', patterns = ['^A', 'o']",
        2,
    ),
    "not_matches": (
        "column = 'name', patterns = '[0-9]'",
        "column = 'name', patterns = 'n$'",
        1,
    ),
    "accepted_values": (
        "column = 'score', values = [1, 2, 50]",
        "column = 'score', values = [1, 50]",
        2,
    ),
    "in_set": (
        "column = 'room', values = ['a', 'b']",
        "column = 'score', values = [1, 2, 50]",
        1,
    ),
    "not_in_set": (
        "column = 'score', values = []",
        "column = 'day', values = [2024-01-01, 2024-01-01]",
        1,
    ),
    "pair_greater": (
        "column_a = 'id', column_b = '1', or_equal = true",
        "column_a = 'id', column_b = 'score'",
        3,
    ),
    "pair_equal": (
        "column_a = 'name', column_b = 'unused'",
        "column_a = 'id', column_b = 'score'",
        2,
    ),
    "pair_in_set": (
        "column_a = 'room', column_b = 'score', pairs = [['a', 1], ['a', 2], ['b', 50]]",
        "column_a = 'room', column_b = 'score', pairs = [['a', 1], ['b', 2]]",
        3,
    ),
    "unique_within_record": (
        "columns = ['id', 'room']",
        "columns = ['id', 'score']",
        3,
    ),
    "aggregate_is_true": (
        "expression = 'sum(id) = 15'",
        "expression = 'sum(id) = 6', group_by = ['room']",
        1,
    ),
    "aggregate_between": (
        "aggregate = 'sum(id)', max_value = 15",
        "aggregate = 'sum(id)', max_value = 14",
        1,
    ),
    "min_between": (
        "column = 'id', max_value = 1",
        "column = 'id', max_value = 1, group_by = ['room']",
        1,
    ),
    "max_between": (
        "column = 'id', min_value = 5",
        "column = 'id', min_value = 6, group_by = ['room']",
        2,
    ),
    "mean_between": (
        "column = 'id', min_value = 3, max_value = 3",
        "column = 'score', max_value = 13.7",
        1,
    ),
    "sum_between": (
        "column = 'score', min_value = 55",
        "column = 'score', min_value = 55, strictly = true",
        1,
    ),
    "stdev_between": (
        "column = 'score', max_value = 1, group_by = ['room']",
        "column = 'id', max_value = 1.5",
        1,
    ),
    "row_count_between": (
        "min_value = 2, group_by = ['room']",
        "min_value = 1, where = 'id > 9'",
        1,
    ),
    "row_count_equals": ("value = 5", "value = 3, group_by = ['room']", 1),
    "distinct_count_between": (
        "column = 'score', max_value = 3",
        "column = 'score', min_value = 4",
        1,
    ),
    "distinct_count_equals": (
        "column = 'score', value = 3",
        "column = 'score', value = 4",
        1,
    ),
    "distinct_count_above": (
        "column = 'score', value = 2",
        "column = 'score', value = 3",
        1,
    ),
    "distinct_count_below": (
        "column = 'score', value = 4",
        "column = 'score', value = 3",
        1,
    ),
    "unique_proportion_between": (
        "column = 'score', min_value = 0.75",
        "column = 'score', min_value = 0.76",
        1,
    ),
    "not_null_proportion": (
        "column = 'score', at_least = 0.8",
        "column = 'score', at_least = 0.81",
        1,
    ),
    "at_least_one": ("column = 'score', group_by = ['room']", "column = 'unused'", 1),
    "not_constant": ("column = 'unused'", "column = 'score', group_by = ['room']", 1),
    "sums_add_up": (
        "columns = ['id', 'score'], total = 70",
        "columns = ['id'], total = 'score'",
        1,
    ),
    "recency": (
        f"column = 'day', max_age = 2, by_date = true, {AS_OF}",
        f"column = 'day', max_age = 2, {AS_OF}",
        1,
    ),
    "recent_data": (
        f"column = 'day', max_age = 3, {AS_OF}",
        "column = 'day', max_age = 3, as_of = 2023-12-31",
        1,
    ),
    "unique": ("columns = ['unused']", "columns = ['score', 'unused']", 1),
    "unique_combination": ("columns = ['id', 'room']", "columns = ['unused']", 1),
    "distinct_values_in_set": (
        "column = 'room', values = ['a', 'b', 'c']",
        "column = 'score', values = [1, 50]",
        2,
    ),
    "distinct_values_not_in_set": (
        "column = 'room', values = ['c']",
        "column = 'room', values = ['a', 'c']",
        1,
    ),
    "distinct_values_contain_set": (
        "column = 'room', values = ['a']",
        "column = 'score', values = [1, 3, 4]",
        2,
    ),
    "distinct_values_equal_set": (
        "column = 'room', values = ['b', 'a']",
        "column = 'room', values = ['a', 'c']",
        2,
    ),
    "most_common_value_in_set": (
        "column = 'room', values = ['a']",
        "column = 'room', values = ['a'], rank = 2",
        1,
    ),
    "consistent_casing": ("columns = ['room']", "columns = ['room', 'name']", 1),
    "equal_rows": (
        "other = 'tickets', columns = ['room']",
        "other = 'tickets', columns = ['id', 'room']",
        4,
    ),
    "equal_row_count": (
        "other = 'visits'",
        "other = 'tickets', other_where = 'id > 1'",
        3,
    ),
    "fewer_rows": (
        "other = 'tickets', where = 'id < 4'",
        "other = 'visits', group_by = ['room']",
        2,
    ),
    "equal_cardinality": (
        "column = 'score', other = 'visits', other_column = 'score'",
        "column = 'room', other = 'tickets', other_column = 'room'",
        2,
    ),
    "equal_aggregate": (
        "aggregate = 'count(*)', other = 'tickets', factor = 1.25",
        "aggregate = 'sum(id)', other_aggregate = 'sum(score)', group_by = ['room'], tolerance_share = 0.2",
        1,
    ),
    "relationship": (
        "column = 'score', other = 'tickets', other_column = 'id', where = 'id < 5'",
        "column = 'id', other = 'tickets', other_column = 'id'",
        2,
    ),
    "increasing": (
        "column = 'score', sort_by = 'id', strictly = false",
        "column = 'score', sort_by = 'id'",
        1,
    ),
    "decreasing": (
        "column = '-2 * id', sort_by = 'day', step = 2",
        "column = 'id', sort_by = 'day'",
        4,
    ),
    "sequential": (
        "column = 'day', unit = 'day', group_by = ['room']",
        "column = 'day', unit = 'day'",
        1,
    ),
    "exclusive_ranges": (
        "lower = 'id', upper = 'id + 1', gaps = 'not_allowed'",
        "lower = 'id', upper = 'id + 1', gaps = 'required', group_by = ['room']",
        3,
    ),
    "data_in_every_period": (
        "column = 'day', every = 2",
        "column = 'day', end = 2024-01-08",
        2,
    ),
    "quantile_between": (
        "column = 'score', max_value = 2",
        "column = 'score', quantile = 0.75, max_value = 13.9",
        1,
    ),
    "within_stdevs": (
        "column = 'score', group_by = ['id']",
        "column = 'score', group_by = ['id'], sigmas = 1",
        1,
    ),
    "within_moving_stdevs": (
        f"column = 'id', time_column = 'day', take_diffs = false, take_logs = false, {AS_OF}",
        f"column = 'score', time_column = 'day', {AS_OF}",
        1,
    ),
    "column_exists": (
        "column = 'ROOM', position = 2",
        "column = 'room', position = 1",
        1,
    ),
    "columns_contain": ("columns = ['id', 'DAY']", "columns = ['id', 'absent']", 1),
    "columns_not_contain": ("columns = ['absent']", "columns = ['id', 'absent']", 1),
    "columns_match_set": (
        "columns = ['day', 'id', 'name', 'room', 'score', 'unused']",
        "columns = ['id', 'absent']",
        6,
    ),
    "columns_match_order": (
        "columns = ['id', 'room', 'name', 'score', 'day', 'unused']",
        "columns = ['room', 'id', 'name', 'score', 'day', 'unused']",
        2,
    ),
    "column_types": (
        "columns = ['id', 'day'], types = ['integer', 'DATE']",
        "columns = ['id'], types = ['bigint']",
        1,
    ),
    "column_count_between": ("min_value = 6", "min_value = 0, max_value = 5", 1),
    "equal_column_count": ("other = 'visits'", "other = 'tickets'", 1),
}


@pytest.fixture(scope="module")
def tables(spark):
    visits = [
        (1, "a", "Ann", 1, 1),
        (2, "a", "ANN", 2, 2),
        (3, "a", "Bo", 2, 3),
        (4, "b", " ", None, 5),
        (5, "b", None, 50, 6),
    ]
    return {
        "visits": table(
            spark,
            "id INT, room STRING, name STRING, score INT, day DATE, unused STRING",
            [(*visit, dt.date(2024, 1, day), None) for *visit, day in visits],
        ),
        "tickets": table(
            spark, "id INT, room STRING", [(1, "a"), (1, "a"), (2, "a"), (4, "b")]
        ),
    }


def test_cases_cover_all_check_types():
    assert set(CASES) == set(CHECK_TYPES)


@pytest.mark.parametrize("kind", CASES)
def test_check_reports_expected_status_and_failure_count(tables, kind):
    passing_args, failing_args, failures = CASES[kind]
    suite = f"[visits]\nsound = {{ type = '{kind}', {passing_args} }}\nbroken = {{ type = '{kind}', {failing_args} }}"
    results = run_suites(parse_suites(suite, tables.get), tables.get)
    assert_rows_equal(
        results,
        [("visits", "sound", 0, "pass"), ("visits", "broken", failures, "error")],
    )


@pytest.mark.parametrize(
    ("entry", "failures"),
    [
        (
            "type = 'row_count_equals', value = 3, derive = { odd = 'id % 2' }, group_by = ['odd']",
            1,
        ),
        ("type = 'is_true', expression = 'odd = 1', derive = { odd = 'id % 2' }", 2),
        (
            "type = 'equal_aggregate', aggregate = 'sum(n)', other = 'tickets', derive = {n = '1'}, where = 'id = 2'",
            0,
        ),
        (
            "type = 'equal_aggregate', aggregate = 'count(*)', other = 'tickets', group_by = ['room']",
            1,
        ),
        (
            "type = 'pair_in_set', column_a = 'id / 2', column_b = 'score', pairs = [[0.5, 1], [1, 2.0]]",
            2,
        ),
        ("type = 'within_stdevs', column = 'score', sigmas = 0", 0),
        ("type = 'unique', columns = ['id'], failures = 'INT(count(*) = 0)'", 1),
        ("type = 'sequential', column = '2 * id', step = 2", 0),
    ],
)
def test_less_common_options(tables, entry, failures):
    results = run_suites(
        parse_suites(f"[visits]\nonly = {{ {entry} }}", tables.get), tables.get
    )
    assert results.first().failures == failures


def test_row_check_applies_filter_and_returns_all_columns(tables):
    failing_df = rows.between("id", max_value=2).where("score < 10")(tables["visits"])
    assert_rows_equal(failing_df, [(3, "a", "Bo", 2, dt.date(2024, 1, 3), None)])
