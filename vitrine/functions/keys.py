"""Deterministic surrogate keys hashed from multiple columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vitrine.functions.expressions import quote_text

# Null placeholder and field separator for the hash input. Changing either invalidates existing keys.
NULL_MARKER = "_dbt_utils_surrogate_key_null_"
SEPARATOR = "-"


def surrogate_key(*fields: str, nulls_as_empty: bool = False) -> Column:
    """Return the MD5 hex digest of ``fields``, given as column names or SQL expressions. The key is never null.

    ``nulls_as_empty`` produces the legacy key, which doesn't distinguish null from an empty string.
    """
    return F.expr(surrogate_key_sql(*fields, nulls_as_empty=nulls_as_empty))


def surrogate_key_sql(*fields: str, nulls_as_empty: bool = False) -> str:
    """Return the `surrogate_key` expression as a SQL string for use in view definitions."""
    if not fields:
        raise ValueError("a surrogate key needs at least one field")
    null_marker = quote_text("" if nulls_as_empty else NULL_MARKER)
    fields_sql = ", ".join(
        f"coalesce(CAST({field} AS STRING), {null_marker})" for field in fields
    )
    return f"md5(concat_ws({quote_text(SEPARATOR)}, {fields_sql}))"
