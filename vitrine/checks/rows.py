"""Row-level data quality checks. They require no shuffle and also work on streaming DataFrames.

Call a check on a DataFrame to get the rows that fail it::

    rows.between("latitude", -90, 90).where("platform = 'web'")(hits)

Use `find_failing_rows` to run multiple checks in a single scan.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.checks.rules import (
    Rule,
    is_in_values,
    evaluate_rules,
    explode_violations,
    is_within_bounds,
)
from vitrine.functions.expressions import (
    Expr,
    all_of,
    any_of,
    literal,
    require_choice,
    to_column,
)
from vitrine.functions.text import matches_regex, matches_wildcards

_MATCH_COMBINERS = {"any": any_of, "all": all_of}
IGNORE_RULES = {"all_values_are_missing": any_of, "any_value_is_missing": all_of}


@dataclass(frozen=True, eq=False)
class RowCheck(Rule):
    """A rule evaluated independently for each row."""

    def __call__(self, df: DataFrame) -> DataFrame:
        """Return the rows that violate the rule."""
        return df.where(self.violated)

    def where(self, condition: Expr) -> RowCheck:
        """Return a copy of this check that applies only to rows matching ``condition``."""
        return replace(self, holds=~to_column(condition) | self.holds)

    def showing(self, *values: Expr) -> RowCheck:
        """Return a copy of this check that reports ``values`` as its observed values."""
        return replace(self, observed=tuple(map(to_column, values)))


def find_failing_rows(
    df: DataFrame,
    checks: Mapping[str, RowCheck],
    keep: Sequence[str] = (),
    report: Sequence[str] = (),
    report_as: str | None = None,
) -> DataFrame:
    """Run the named checks in a single scan and return one row per check and failing row.

    The output contains ``check_name``, the ``keep`` columns and the check's observed values.
    ``report`` names the observed value columns, and ``report_as`` casts them to a common type.
    """
    failing_df = df.where(any_of(check.violated for check in checks.values()))
    return explode_violations(
        failing_df, evaluate_rules(checks, report, report_as), keep, report
    )


def is_true(expression: Expr) -> RowCheck:
    """Check that each row satisfies a boolean expression."""
    return RowCheck(to_column(expression))


def between(
    column: Expr, min_value: Any = None, max_value: Any = None, strictly: bool = False
) -> RowCheck:
    """Check that the value is within the bounds, which are inclusive unless ``strictly`` is set."""
    value = to_column(column)
    return RowCheck(is_within_bounds(value, min_value, max_value, strictly), (value,))


def not_null(column: Expr) -> RowCheck:
    """Check that the value is not null."""
    value = to_column(column)
    return RowCheck(value.isNotNull(), (value,))


def is_null(column: Expr) -> RowCheck:
    """Check that the value is null."""
    value = to_column(column)
    return RowCheck(value.isNull(), (value,))


def not_empty(column: Expr, trim_spaces: bool = True) -> RowCheck:
    """Check that the string is not empty. By default, spaces (U+0020) are trimmed first."""
    text = to_column(column)
    return RowCheck((F.trim(text) if trim_spaces else text) != "", (text,))


def length_between(
    column: Expr,
    min_value: int | None = None,
    max_value: int | None = None,
    strictly: bool = False,
) -> RowCheck:
    """Check that the string length, in code points, is within the bounds."""
    return between(F.length(to_column(column)), min_value, max_value, strictly)


def length_equals(column: Expr, value: int) -> RowCheck:
    """Check that the string length, in code points, equals ``value``."""
    return length_between(column, value, value)


def like(
    column: Expr,
    patterns: str | Sequence[str],
    match_on: str = "any",
    escapes: bool = True,
) -> RowCheck:
    """Check that the string matches "any" or "all" of the LIKE patterns."""
    text = to_column(column)
    return _combine_conditions(
        text,
        (
            matches_wildcards(text, pattern, escapes)
            for pattern in _validate_patterns(patterns)
        ),
        match_on,
    )


def not_like(
    column: Expr,
    patterns: str | Sequence[str],
    match_on: str = "any",
    escapes: bool = True,
) -> RowCheck:
    """Check that the string satisfies NOT LIKE for "any" (at least one) or "all" of the patterns."""
    text = to_column(column)
    return _combine_conditions(
        text,
        (
            ~matches_wildcards(text, pattern, escapes)
            for pattern in _validate_patterns(patterns)
        ),
        match_on,
    )


def matches(
    column: Expr, patterns: str | Sequence[str], match_on: str = "any", flags: str = ""
) -> RowCheck:
    """Check that the string matches "any" or "all" of the regexes. Nulls never match, so they fail."""
    text = to_column(column)
    return _combine_conditions(
        text,
        (
            matches_regex(text, pattern, flags)
            for pattern in _validate_patterns(patterns)
        ),
        match_on,
    )


def not_matches(
    column: Expr, patterns: str | Sequence[str], match_on: str = "any", flags: str = ""
) -> RowCheck:
    """Check that "any" (at least one) or "all" of the regexes fail to match the string."""
    text = to_column(column)
    return _combine_conditions(
        text,
        (
            ~matches_regex(text, pattern, flags)
            for pattern in _validate_patterns(patterns)
        ),
        match_on,
    )


def accepted_values(
    column: Expr, values: Sequence[Any], quote_values: bool | None = None
) -> RowCheck:
    """Check that the value is in ``values``. Nulls pass. See `is_in_values` for the comparison rules."""
    value = to_column(column)
    return RowCheck(is_in_values(value, values, quote_values), (value,))


def in_set(
    column: Expr, values: Sequence[Any], quote_values: bool | None = None
) -> RowCheck:
    """Check that the value is in ``values``. Nulls fail."""
    value = to_column(column)
    return RowCheck(
        value.isNotNull() & is_in_values(value, values, quote_values), (value,)
    )


def not_in_set(
    column: Expr, values: Sequence[Any], quote_values: bool | None = None
) -> RowCheck:
    """Check that the value is not in ``values``."""
    value = to_column(column)
    return RowCheck(~is_in_values(value, values, quote_values), (value,))


def pair_greater(column_a: Expr, column_b: Expr, or_equal: bool = False) -> RowCheck:
    """Check that ``column_a`` is greater than ``column_b``, allowing equality if ``or_equal`` is set."""
    a, b = to_column(column_a), to_column(column_b)
    return RowCheck(a >= b if or_equal else a > b, (a, b))


def pair_equal(column_a: Expr, column_b: Expr) -> RowCheck:
    """Check that ``column_a`` equals ``column_b``."""
    a, b = to_column(column_a), to_column(column_b)
    return RowCheck(a == b, (a, b))


def pair_in_set(
    column_a: Expr, column_b: Expr, pairs: Sequence[Sequence[Any]]
) -> RowCheck:
    """Check that ``(column_a, column_b)`` is in ``pairs``. Rows with a null in either column pass."""
    if not pairs or not all(
        isinstance(pair, (tuple, list)) and len(pair) == 2 for pair in pairs
    ):
        raise ValueError(f"pairs must be a list of pairs, not {pairs!r}")
    a, b = to_column(column_a), to_column(column_b)
    is_allowed = _pair_struct(a, b).isin(
        [_pair_struct(literal(first), literal(second)) for first, second in pairs]
    )
    return RowCheck(a.isNull() | b.isNull() | is_allowed, (a, b))


def unique_within_record(
    columns: Sequence[Expr], ignore_row_if: str | None = "all_values_are_missing"
) -> RowCheck:
    """Check that ``columns`` have distinct values within each row. A null fails the row unless it is ignored."""
    n_distinct = F.size(
        F.array_compact(
            F.array_distinct(F.array(*(to_column(c).cast("string") for c in columns)))
        )
    )
    return RowCheck(n_distinct == len(columns), (n_distinct,)).where(
        should_check_row(columns, ignore_row_if)
    )


def should_check_row(columns: Sequence[Expr], ignore_row_if: str | None) -> Column:
    """Return a predicate for the rows to check, skipping on "all_values_are_missing" or "any_value_is_missing"."""
    if ignore_row_if is None:
        return F.lit(True)
    require_choice("ignore_row_if", ignore_row_if, IGNORE_RULES)
    return IGNORE_RULES[ignore_row_if](
        to_column(column).isNotNull() for column in columns
    )


def _pair_struct(a: Column, b: Column) -> Column:
    return F.struct(a.alias("a"), b.alias("b"))


def _validate_patterns(patterns: str | Sequence[str]) -> Sequence[str]:
    if isinstance(patterns, str):
        return [patterns]
    if not patterns:
        raise ValueError("give at least one pattern")
    return patterns


def _combine_conditions(
    text: Column, conditions: Iterable[Column], match_on: str
) -> RowCheck:
    require_choice("match_on", match_on, _MATCH_COMBINERS)
    return RowCheck(_MATCH_COMBINERS[match_on](conditions), (text,))
