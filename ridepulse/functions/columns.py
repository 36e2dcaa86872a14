"""Column expressions shared by the jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation. Money is decimal throughout: literals are ``Decimal`` and
rounding is half-up (Spark's ``round``), never float arithmetic.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# The metered tariff: a flag fall, a rate per kilometre and a rate per whole minute.
FLAG_FALL = Decimal("5.00")
PER_KM = Decimal("1.50")
PER_MINUTE = Decimal("0.20")

EPOCH = "1970-01-01"


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def dec(value, precision: int, scale: int) -> Column:
    """A decimal literal of an exact type."""
    return F.lit(Decimal(str(value))).cast(f"decimal({precision},{scale})")


def full_name(first="first_name", last="last_name") -> Column:
    """``first last``; null when either part is null."""
    return F.concat(col(first), F.lit(" "), col(last))


def month_label(ts="start_ts") -> Column:
    """Calendar month of a timestamp as ``yyyy-MM``."""
    return F.date_format(col(ts), "yyyy-MM")


def month_index(ts="start_ts") -> Column:
    """Months since year 0, so consecutive calendar months differ by one."""
    return F.year(col(ts)) * 12 + F.month(col(ts)) - 1


def hour_index(day, hour) -> Column:
    """Clock hours since the epoch for a (date, hour) pair."""
    return F.date_diff(col(day), F.lit(EPOCH).cast("date")).cast("long") * 24 + col(hour)


def whole_minutes(start="start_ts", end="end_ts") -> Column:
    """Whole minutes elapsed, truncated toward zero (119 seconds is 1)."""
    return F.timestamp_diff("MINUTE", col(start), col(end))


def metered_fare(km="distance_km", minutes=None) -> Column:
    """Base tariff rounded half-up to cents; null when either input is null."""
    minutes = whole_minutes() if minutes is None else col(minutes)
    raw = dec(FLAG_FALL, 3, 2) + dec(PER_KM, 3, 2) * col(km) + dec(PER_MINUTE, 3, 2) * minutes
    return F.round(raw, 2).cast("decimal(10,2)")


def dynamic_fare(km="distance_km", minutes=None, factor=Decimal("1.50")) -> Column:
    """Metered fare rounded to cents, times a surge factor, rounded again.

    The factor is a ``decimal(3,2)``; both roundings are half-up.
    """
    factor_col = col(factor) if isinstance(factor, (str, Column)) else dec(factor, 3, 2)
    return F.round(metered_fare(km, minutes) * factor_col.cast("decimal(3,2)"), 2).cast(
        "decimal(10,2)"
    )


def ratio_half_up(num, den, scale: int) -> Column:
    """``num / den`` of two integer columns, rounded half-up to ``scale`` decimals.

    The quotient is taken at 18 decimals before the final rounding, which is
    exact for any denominator below 10^17. Null when ``den`` is 0 or null.
    """
    q = col(num).cast("decimal(20,0)") / F.nullif(col(den), F.lit(0)).cast("decimal(20,0)")
    return F.round(q, scale)
