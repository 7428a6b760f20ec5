"""Base rule class and helpers shared by row-level and group-level checks."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions.expressions import all_of, literal

_NUMBER_PATTERN = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]{1,4})?")


@dataclass(frozen=True, eq=False)
class Rule:
    """A predicate that passes when true or null, with the observed values to report on failure."""

    holds: Column
    observed: tuple[Column, ...] = ()

    @property
    def violated(self) -> Column:
        """True where the rule is violated, otherwise false or null."""
        return ~self.holds


def is_within_bounds(
    value: Column, min_value: Any = None, max_value: Any = None, strictly: bool = False
) -> Column:
    """Return whether ``value`` is within the bounds. At least one bound is required."""
    if min_value is None and max_value is None:
        raise ValueError("give min_value, max_value or both")
    conditions = []
    if min_value is not None:
        conditions.append(
            value > literal(min_value) if strictly else value >= literal(min_value)
        )
    if max_value is not None:
        conditions.append(
            value < literal(max_value) if strictly else value <= literal(max_value)
        )
    return all_of(conditions)


def is_in_values(
    value: Column, values: Sequence[Any], quote_values: bool | None = None
) -> Column:
    """Return whether ``value`` is in the non-null ``values``, or null if ``value`` is null.

    If either side is a string, both are compared as strings to avoid cast errors. ``quote_values`` first
    converts all ``values`` to strings if true, or to numbers if false.
    """
    non_null = [
        _parse_number(item) if quote_values is False else item
        for item in values
        if item is not None
    ]
    if not non_null:
        return F.when(value.isNotNull(), False)
    string_values = [
        item if isinstance(item, str) else literal(item).cast("string")
        for item in non_null
    ]
    string_match = value.cast("string").isin(string_values)
    if quote_values or any(isinstance(item, str) for item in non_null):
        return string_match
    # typeof is constant-folded, so Spark prunes the unused branch.
    return F.when(F.typeof(value) == "string", string_match).otherwise(
        value.isin([literal(item) for item in non_null])
    )


def evaluate_rules(
    rules: Mapping[str, Rule], report: Sequence[str], report_as: str | None
) -> Column:
    """Return an array of structs with each rule's name, violation flag and observed values aliased per ``report``."""

    def build_result_struct(name: str, rule: Rule) -> Column:
        if len(rule.observed) < len(report):
            raise ValueError(f"check {name} has no values to report as {list(report)}")
        values = [
            value.cast(report_as) if report_as else value for value in rule.observed
        ]
        report_cols = [value.alias(label) for label, value in zip(report, values)]
        return F.struct(
            F.lit(name).alias("check_name"),
            rule.violated.alias("_violated"),
            *report_cols,
        )

    return F.array(*(build_result_struct(name, rule) for name, rule in rules.items()))


def explode_violations(
    df: DataFrame, rule_results: Column, keep: Sequence[str], report: Sequence[str]
) -> DataFrame:
    """Explode the output of `evaluate_rules` into one row per violated rule."""
    exploded_df = df.select(*keep, F.inline(rule_results))
    return exploded_df.where("_violated").select("check_name", *keep, *report)


def _parse_number(value: Any) -> int | float | Decimal:
    """Parse a number or numeric string as a 64-bit int if exact, else a Decimal if it fits, else a float."""
    if not _NUMBER_PATTERN.fullmatch(str(value)):
        raise ValueError(f"{value!r} is no number")
    number = Decimal(str(value))
    if -(2**63) <= number < 2**63 and number == number.to_integral_value():
        return int(number)
    return (
        number
        if abs(number) < 2**64 and -18 <= number.as_tuple().exponent <= 0
        else float(number)
    )
