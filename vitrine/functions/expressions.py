"""Helpers for building Column and SQL expressions."""

from __future__ import annotations

import datetime as dt
import operator
from collections.abc import Iterable
from functools import reduce
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

Expr = Column | str


def to_column(expression: Expr) -> Column:
    """Parse a column name or SQL expression string into a Column. A Column is returned unchanged."""
    return F.expr(expression) if isinstance(expression, str) else expression


def literal(value: Any) -> Column:
    """Create a literal like ``lit``, but preserve naive datetimes as TIMESTAMP_NTZ."""
    if isinstance(value, dt.datetime) and value.tzinfo is None:
        return F.expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")
    return F.lit(value)


def quote_name(name: str) -> str:
    """Quote a SQL identifier so that it can safely contain dots, spaces and keywords."""
    return "`" + name.replace("`", "``") + "`"


def quote_text(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with SQL AND."""
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with SQL OR."""
    return reduce(operator.or_, conditions)


def require_choice(name: str, value: Any, choices: Iterable[Any]) -> None:
    """Raise ``ValueError`` if ``value`` is not one of ``choices``."""
    allowed = list(choices)
    if value not in allowed:
        raise ValueError(f"{name} must be one of {allowed}, not {value!r}")
