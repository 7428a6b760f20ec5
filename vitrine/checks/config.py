"""Load check suites from TOML, so that checks can be maintained without writing Python.

Each ``[<table>.<check name>]`` section specifies a ``type`` from `CHECK_TYPES` and the arguments for that
type's function. It may also set `Check` fields, such as ``where``, ``severity`` and ``error_if``.
Cross-table checks specify the second table as ``other`` and can filter it with ``other_where``::

    [page_hits.known_object]
    type = "relationship"
    column = "object_id"
    other = "raw_objects"
    other_column = "objectid"
    severity = "warn"

For "equal_aggregate", ``other_where`` defaults to ``where`` and ``derive`` applies to both tables, so that
the two aggregates are comparable.
"""

from __future__ import annotations

import inspect
import logging
import tomllib
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from vitrine.checks import (
    cross_table,
    distribution,
    groups,
    layout,
    ordering,
    rows,
    timeliness,
    value_sets,
)
from vitrine.checks.suite import (
    FAULTS_OF_A_CHECK,
    VERDICT_COLUMNS,
    Check,
    prepared,
    verdicts_despite_faults,
)
from vitrine.functions.expressions import require_choice
from vitrine.operators.values import create_literal_df

TableReader = Callable[[str], DataFrame]

_COMMON_KEYS = ("where", "derive", "failures", "severity", "error_if", "warn_if")

log = logging.getLogger(__name__)


def _find_aggregate_mismatches(
    df: DataFrame,
    aggregate: str,
    other: DataFrame | None = None,
    other_aggregate: str | None = None,
    group_by: Sequence[str] = (),
    other_group_by: Sequence[str] | None = None,
    factor: float = 1,
    tolerance: float = 0,
    tolerance_share: float | None = None,
) -> DataFrame:
    """Return the mismatches for a single `Comparison` against ``other``, or against ``df`` itself if omitted."""
    comparison = {
        aggregate: cross_table.Comparison(
            aggregate, other_aggregate, factor, tolerance, tolerance_share
        )
    }
    return cross_table.differing_aggregates(
        df, df if other is None else other, comparison, group_by, other_group_by
    )


_ROW_CHECKS = {
    "is_true": rows.is_true,
    "between": rows.between,
    "not_null": rows.not_null,
    "is_null": rows.is_null,
    "not_empty": rows.not_empty,
    "length_between": rows.length_between,
    "length_equals": rows.length_equals,
    "like": rows.like,
    "not_like": rows.not_like,
    "matches": rows.matches,
    "not_matches": rows.not_matches,
    "accepted_values": rows.accepted_values,
    "in_set": rows.in_set,
    "not_in_set": rows.not_in_set,
    "pair_greater": rows.pair_greater,
    "pair_equal": rows.pair_equal,
    "pair_in_set": rows.pair_in_set,
    "unique_within_record": rows.unique_within_record,
}

_GROUP_CHECKS = {
    "aggregate_is_true": groups.aggregate_is_true,
    "aggregate_between": groups.aggregate_between,
    "min_between": groups.min_between,
    "max_between": groups.max_between,
    "mean_between": groups.mean_between,
    "sum_between": groups.sum_between,
    "stdev_between": groups.stdev_between,
    "row_count_between": groups.row_count_between,
    "row_count_equals": groups.row_count_equals,
    "distinct_count_between": groups.distinct_count_between,
    "distinct_count_equals": groups.distinct_count_equals,
    "distinct_count_above": groups.distinct_count_above,
    "distinct_count_below": groups.distinct_count_below,
    "unique_proportion_between": groups.unique_proportion_between,
    "not_null_proportion": groups.not_null_proportion,
    "at_least_one": groups.at_least_one,
    "not_constant": groups.not_constant,
    "sums_add_up": groups.sums_add_up,
    "recency": timeliness.recency,
    "recent_data": timeliness.recent_data,
}

_KEY_CHECKS = {
    "unique": value_sets.UniqueKey,
    "unique_combination": partial(value_sets.UniqueKey, ignore_row_if=None),
}

_TABLE_CHECKS = {
    "distinct_values_in_set": value_sets.unexpected_values,
    "distinct_values_not_in_set": value_sets.forbidden_values,
    "distinct_values_contain_set": value_sets.missing_values,
    "distinct_values_equal_set": value_sets.value_set_differences,
    "most_common_value_in_set": value_sets.unexpected_common_value,
    "consistent_casing": value_sets.inconsistent_casing,
    "equal_rows": cross_table.row_differences,
    "equal_row_count": cross_table.unequal_row_counts,
    "fewer_rows": cross_table.not_fewer_rows,
    "equal_cardinality": cross_table.cardinality_differences,
    "equal_aggregate": _find_aggregate_mismatches,
    "relationship": cross_table.orphans,
    "increasing": ordering.not_increasing,
    "decreasing": ordering.not_decreasing,
    "sequential": ordering.out_of_sequence,
    "exclusive_ranges": ordering.overlapping_ranges,
    "data_in_every_period": timeliness.empty_periods,
    "quantile_between": distribution.quantile_out_of_bounds,
    "within_stdevs": distribution.outlying_groups,
    "within_moving_stdevs": distribution.outlying_periods,
    "column_exists": layout.misplaced_column,
    "columns_contain": layout.missing_columns,
    "columns_not_contain": layout.forbidden_columns,
    "columns_match_set": layout.column_set_differences,
    "columns_match_order": layout.column_order_differences,
    "column_types": layout.mistyped_columns,
    "column_count_between": layout.wrong_column_count,
    "equal_column_count": layout.unequal_column_counts,
}

_DEFAULT_FAILURES = {
    "equal_rows": cross_table.DIFFERENCE_FAILURES,
    "equal_row_count": cross_table.UNEQUAL_ROW_COUNT_FAILURES,
    "fewer_rows": cross_table.NOT_FEWER_ROWS_FAILURES,
}

CHECK_TYPES: Mapping[str, Callable[..., Any]] = {
    **_ROW_CHECKS,
    **_GROUP_CHECKS,
    **_KEY_CHECKS,
    **_TABLE_CHECKS,
}


def parse_suites(toml_text: str, read_table: TableReader) -> dict[str, list[Check]]:
    """Parse TOML into a list of checks per table. ``read_table`` loads a table by name.

    Unknown check types and missing or unknown arguments raise ValueError. Other errors surface when a check runs.
    """
    suites: dict[str, list[Check]] = {}
    for table, entries in tomllib.loads(toml_text).items():
        for name, entry in entries.items():
            try:
                suites.setdefault(table, []).append(
                    _build_check(name, dict(entry), read_table)
                )
            except (TypeError, ValueError) as exc:
                raise ValueError(f"check {table}.{name}: {exc}") from exc
    if not suites:
        raise ValueError("no checks are configured")
    return suites


def run_suites(
    suites: Mapping[str, Sequence[Check]], read_table: TableReader
) -> DataFrame:
    """Run each suite and return the results with their ``table_name``. Checks that can't run are marked "invalid"."""
    results = []
    for table, checks in suites.items():
        try:
            table_results = verdicts_despite_faults(read_table(table), checks)
        except FAULTS_OF_A_CHECK as exc:
            log.warning("The checks of %s are invalid: %s", table, exc)
            table_results = [(check.name, None, "invalid") for check in checks]
        results += [(table, *result) for result in table_results]
    return create_literal_df(
        SparkSession.active(), results, f"table_name STRING, {VERDICT_COLUMNS}"
    )


def _build_check(
    name: str, arguments: dict[str, Any], read_table: TableReader
) -> Check:
    check_type = arguments.pop("type", None)
    require_choice("type", check_type, CHECK_TYPES)
    check_options = {
        key: arguments.pop(key) for key in _COMMON_KEYS if key in arguments
    }
    if check_type in _ROW_CHECKS or check_type in _KEY_CHECKS:
        return Check(name, CHECK_TYPES[check_type](**arguments), **check_options)
    if check_type in _GROUP_CHECKS:
        group_by = arguments.pop("group_by", ())
        return Check(
            name, _GROUP_CHECKS[check_type](**arguments), group_by, **check_options
        )
    other_options = check_options if check_type == "equal_aggregate" else {}
    other_where = (
        arguments.pop("other_where", other_options.get("where"))
        if "other" in arguments
        else None
    )
    inspect.signature(_TABLE_CHECKS[check_type]).bind(None, **arguments)

    def find_violations(df: DataFrame) -> DataFrame:
        if "other" not in arguments:
            return _TABLE_CHECKS[check_type](df, **arguments)
        other_df = prepared(
            read_table(arguments["other"]), other_options.get("derive", {}), other_where
        )
        return _TABLE_CHECKS[check_type](df, **{**arguments, "other": other_df})

    check_options.setdefault("failures", _DEFAULT_FAILURES.get(check_type))
    return Check(name, find_violations, **check_options)
