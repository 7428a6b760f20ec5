"""Helpers for document DataFrames, using only built-in Spark functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions.expressions import quote_name

# Words are delimited by ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def column(name: str) -> Column:
    """Reference a column by its literal name, even if the name contains dots."""
    return F.col(quote_name(name))


def sanitize_text(name: str) -> Column:
    """Return a text column with nulls replaced by empty strings and invalid UTF-8 by the replacement character."""
    return F.make_valid_utf8(F.coalesce(column(name).cast("string"), F.lit("")))


def null_safe_join_key(label: Column) -> Column:
    """Build a null-safe join key, so that a null label matches only other null labels."""
    return F.coalesce(F.concat(F.lit("="), label.cast("string")), F.lit(""))


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct into top-level columns, replacing existing columns with the same names.

    The struct is evaluated once per row. With a plain projection, Spark would inline it into every downstream filter.
    """
    fields = F.inline(F.array(struct_col))
    field_names = {name.lower() for name in df.select(fields).columns}
    return df.select(
        *(column(name) for name in df.columns if name.lower() not in field_names),
        fields,
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it for each element of an array."""
    return F.transform(F.array(value), body)[0]
