"""Arithmetic on ``timestamp_ntz`` columns, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, lit, pmod

# Durations in microseconds, the unit returned by :func:`to_epoch_micros`.
MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE

EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
MICROSECOND = "INTERVAL '0.000001' SECOND"


def to_epoch_micros(timestamp_col: str) -> Column:
    """Convert a ``timestamp_ntz`` column to microseconds since the epoch."""
    return expr(f"(`{timestamp_col}` - {EPOCH}) DIV {MICROSECOND}")


def from_epoch_micros(micros: Column) -> Column:
    """Convert epoch microseconds to ``timestamp_ntz``. Inverse of :func:`to_epoch_micros`."""
    return expr(EPOCH) + expr(MICROSECOND) * micros


def truncate_to_period(micros: Column, period_micros: int) -> Column:
    """Round epoch microseconds down to a multiple of ``period_micros``, such as the start of the hour or day."""
    return micros - pmod(micros, lit(period_micros))


def is_before_year(column: str, data_type: str, year: int) -> Column:
    """Check whether a numeric year, date or timestamp column is earlier than ``year``.

    Unlike ``year(column) < year``, a direct comparison is pushed down to the Parquet scan.
    """
    if data_type in ("date", "timestamp", "timestamp_ntz"):
        return col(column) < lit(f"{year:04d}-01-01").cast(data_type)
    return col(column) < year
