"""Timestamp, time zone and calendar period functions.

Timestamps are timezone-naive (TIMESTAMP_NTZ) and represent UTC unless converted. Spark's ``date_trunc``,
``unix_timestamp`` and ``timestampdiff`` depend on the session time zone, so they are avoided here.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vitrine.functions.expressions import Expr, require_choice, to_column

DEFAULT_TIMEZONE = "America/Los_Angeles"

_SECONDS_PER_UNIT = {"second": 1, "minute": 60, "hour": 3600}
_MONTHS_PER_UNIT = {"month": 1, "quarter": 3, "year": 12}
_EPOCH_UNITS = {
    "seconds": "INTERVAL '1' SECOND",
    "milliseconds": "INTERVAL '0.001' SECOND",
    "microseconds": "INTERVAL '0.000001' SECOND",
}
_ISO_TIMESTAMP_PATTERN = (
    r"\A([0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-5][0-9](?:\.[0-9]+)?)Z\z"
)

UNITS = (*_SECONDS_PER_UNIT, "day", "week", *_MONTHS_PER_UNIT)


def to_naive_timestamp(value: Expr) -> Column:
    """Cast a date or timestamp to TIMESTAMP_NTZ."""
    return to_column(value).cast("timestamp_ntz")


def parse_utc_timestamp(text: Expr) -> Column:
    """Parse a ``YYYY-MM-DDThh:mm:ss[.fraction]Z`` timestamp. Return null for other formats or invalid values."""
    return F.nullif(
        F.regexp_extract(to_column(text), _ISO_TIMESTAMP_PATTERN, 1), F.lit("")
    ).try_cast("timestamp_ntz")


def convert_timezone(
    timestamp: Expr, target_tz: str = DEFAULT_TIMEZONE, source_tz: str = "UTC"
) -> Column:
    """Convert a naive timestamp from ``source_tz`` to ``target_tz``."""
    # Avoid Spark's built-in convert_timezone, which resolves both time zones for every row.
    wall_clock = F.timestamp_micros(_epoch_microseconds(timestamp))
    utc_timestamp = (
        wall_clock if source_tz == "UTC" else F.to_utc_timestamp(wall_clock, source_tz)
    )
    return from_epoch(
        F.unix_micros(F.from_utc_timestamp(utc_timestamp, target_tz)), "microseconds"
    )


def now(timezone: str = DEFAULT_TIMEZONE) -> Column:
    """Return the query start time as a naive timestamp in ``timezone``."""
    return convert_timezone(
        from_epoch(F.unix_micros(F.current_timestamp()), "microseconds"), timezone
    )


def from_epoch(epoch_time: Expr, unit: str = "seconds") -> Column:
    """Convert Unix epoch seconds, milliseconds, microseconds or nanoseconds to a UTC timestamp."""
    require_choice("unit", unit, [*_EPOCH_UNITS, "nanoseconds"])
    if unit == "nanoseconds":
        return from_epoch(_floor_divide(to_column(epoch_time), 1000), "microseconds")
    return _origin("second") + to_column(epoch_time) * F.expr(_EPOCH_UNITS[unit])


def to_epoch_seconds(timestamp: Expr) -> Column:
    """Convert a UTC timestamp to Unix epoch seconds, rounding down."""
    return _floor_divide(_epoch_microseconds(timestamp), 1_000_000)


def period_number(value: Expr, unit: str) -> Column:
    """Return the index of the period containing ``value``. Period 0 contains 1970-01-01; weeks start on Monday."""
    require_choice("unit", unit, UNITS)
    if unit in _SECONDS_PER_UNIT:
        return F.floor(to_epoch_seconds(value) / _SECONDS_PER_UNIT[unit])
    date = to_column(value).cast("date")
    if unit in _MONTHS_PER_UNIT:
        return F.floor(
            ((F.year(date) - 1970) * 12 + F.month(date) - 1) / _MONTHS_PER_UNIT[unit]
        )
    epoch_days = F.unix_date(date)
    return (
        F.floor((epoch_days + 3) / 7) if unit == "week" else epoch_days.cast("bigint")
    )


def period_start(number: Expr, unit: str) -> Column:
    """Return the start timestamp of the period with the given `period_number`."""
    require_choice("unit", unit, UNITS)
    return F.timestamp_add(unit, to_column(number), _origin(unit))


def truncate(value: Expr, unit: str) -> Column:
    """Truncate ``value`` to the start of its period."""
    return period_start(period_number(value, unit), unit)


def add_periods(value: Expr, count: int | Column, unit: str) -> Column:
    """Add ``count`` periods to ``value``, clamping to month end if the target month is too short."""
    require_choice("unit", unit, UNITS)
    return F.timestamp_add(unit, F.lit(count), to_naive_timestamp(value))


def periods_between(start: Expr, end: Expr, unit: str) -> Column:
    """Count the period boundaries from ``start`` to ``end``: 29 February to 1 March is one month."""
    return period_number(end, unit) - period_number(start, unit)


def periods_since(value: Expr, unit: str = "day", as_of: Expr | None = None) -> Column:
    """Count the period boundaries from ``value`` to ``as_of``, which defaults to `now`."""
    return periods_between(value, now() if as_of is None else as_of, unit)


def nearest_midnight(timestamp: Expr) -> Column:
    """Round ``timestamp`` to the nearest midnight. Noon rounds up to the next day."""
    return to_naive_timestamp(add_periods(timestamp, 12, "hour").cast("date"))


def _origin(unit: str) -> Column:
    """Return the start of period 0: the Unix epoch, or the preceding Monday for weeks."""
    return F.expr(
        "TIMESTAMP_NTZ '1969-12-29'" if unit == "week" else "TIMESTAMP_NTZ '1970-01-01'"
    )


def _epoch_microseconds(value: Expr) -> Column:
    return F.call_function(
        "div",
        to_naive_timestamp(value) - _origin("second"),
        F.expr(_EPOCH_UNITS["microseconds"]),
    )


def _floor_divide(dividend: Column, divisor: int) -> Column:
    """Floor-divide using integer arithmetic, since casting to double would lose precision."""
    return F.call_function("div", dividend - F.pmod(dividend, divisor), F.lit(divisor))
