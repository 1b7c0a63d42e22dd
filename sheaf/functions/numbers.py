"""Exact rounding of quotients and calendar days that do not depend on the session."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def quotient(numerator: Column, denominator: Column | int, places: int, half_even: bool = False) -> Column:
    """``numerator / denominator`` of whole numbers, rounded once to ``places`` decimals.

    Decimal division rounds its own result first, which can turn a value just below a tie into
    a tie; here the remainder decides.  Ties go away from zero, or to even with ``half_even``.
    """
    wide = "decimal(38,0)"
    n = numerator.cast(wide) * F.lit(10**places).cast("decimal(7,0)")
    d = (F.lit(denominator) if isinstance(denominator, int) else denominator).cast(wide)
    rest = F.abs(n) % F.abs(d)
    whole = ((F.abs(n) - rest) / F.abs(d)).cast(wide)
    twice = rest * 2
    up = (twice > F.abs(d)) | ((twice == F.abs(d)) & (F.lit(not half_even) | (whole % 2 == 1)))
    size = (whole + F.when(up, 1).otherwise(0)) / F.lit(10**places).cast("decimal(7,0)")
    return F.when((n < 0) != (d < 0), -size).otherwise(size).cast(f"decimal(38,{places})")


def utc_date(moment: Column) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(moment) / 86_400_000_000).cast("int"))
