"""Exact decimal means and zone-free time conversions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sensorflow.schemas import MEAN


def widened(tmp: Column | str, scale: int) -> Column:
    """Cast a decimal up front so that a sum over billions of rows cannot overflow."""
    c = F.col(tmp) if isinstance(tmp, str) else tmp
    return c.cast(f"decimal(28,{scale})")


def rounded_mean(total: str, cnt: str, scale: int) -> Column:
    """``total / cnt`` rounded once, half-up (ties away from zero), to 2 places.

    ``total`` names an exact decimal sum with ``scale`` fractional digits and
    ``cnt`` the number of values in it.  The division is an integer division on
    whole units, so nothing is rounded on the way: with ``S = |total| * 10**scale``
    the result in cents is ``(200*S + 10**scale*cnt) div (2*10**scale*cnt)``.
    Spark's ``avg`` would first round to a few extra places, and a second
    rounding can then move a value across a half-cent boundary.
    Null when ``cnt`` is zero or null.
    """
    unit = 10**scale
    return F.expr(
        f"""CASE WHEN {cnt} > 0 THEN CAST(
              CAST(CASE WHEN {total} < 0 THEN -1 ELSE 1 END
                   * ((CAST(abs({total}) * {unit} AS DECIMAL(38,0)) * 200
                       + CAST({cnt} AS DECIMAL(20,0)) * {unit})
                      div (CAST({cnt} AS DECIMAL(20,0)) * {2 * unit})) AS DECIMAL(38,0))
              / 100 AS {MEAN.simpleString()}) END"""
    )


def in_calendar(millis: Column) -> Column:
    """Whether epoch milliseconds lie in the years 1 to 9999."""
    return millis.between(-62_135_596_800_000, 253_402_300_799_999)


def ntz_from_millis(millis: Column) -> Column:
    """Epoch milliseconds as a TIMESTAMP_NTZ wall-clock time in UTC, whatever the session zone; null outside the calendar."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.when(in_calendar(millis), F.timestamp_add("MILLISECOND", millis, epoch))


def instant_from_millis(millis: Column) -> Column:
    """Epoch milliseconds as a TIMESTAMP instant; null outside the years 1 to 9999."""
    return F.when(in_calendar(millis), F.timestamp_millis(millis))


def floor_to(millis: Column, size_ms: int | Column) -> Column:
    """Start of the half-open window of ``size_ms`` aligned to the epoch that holds ``millis``; null if no BIGINT."""
    return F.try_subtract(millis, F.pmod(millis, size_ms if isinstance(size_ms, Column) else F.lit(size_ms)))


def window_end(millis: Column, size_ms: int | Column) -> Column:
    """End of the window that ``floor_to`` starts; null if no BIGINT."""
    return F.try_add(floor_to(millis, size_ms), size_ms if isinstance(size_ms, Column) else F.lit(size_ms))


def utc_day(millis: Column) -> Column:
    """The UTC calendar day of epoch milliseconds, independent of the session zone; null outside the calendar."""
    return F.when(in_calendar(millis), F.date_from_unix_date(F.floor(millis / F.lit(86_400_000)).try_cast("int")))
