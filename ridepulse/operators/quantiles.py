"""Exact interpolated quantiles without gathering the values in one task.

The values are numbered 1..n with the distributed global row number; only the
order statistics next to each requested position (two per quantile) reach the
driver, and the interpolation is done there in exact decimal arithmetic.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridepulse.operators.ranking import global_row_number


def interpolated_quantiles(df: DataFrame, value: str, probs: list[float]) -> list[Decimal | None]:
    """Edges at ``probs`` by linear interpolation at position (n - 1) p, like
    ``numpy.quantile``'s default. Nulls are ignored; all edges are None when
    there is no value."""
    values = df.select(F.col(value).alias("v")).filter(F.col("v").isNotNull())
    numbered = global_row_number(values, [F.col("v").asc()], "pos")
    n = numbered.agg(F.max("pos")).first()[0] or 0
    if n == 0:
        return [None for _ in probs]
    wanted: dict[float, tuple[int, int, Decimal]] = {}
    positions: set[int] = set()
    for p in probs:
        exact = (Decimal(n) - 1) * Decimal(str(p))
        lo = int(exact)  # floor: position is non-negative
        frac = exact - lo
        hi = min(lo + 1, n - 1)
        wanted[p] = (lo + 1, hi + 1, frac)
        positions.update((lo + 1, hi + 1))
    picked = {
        r["pos"]: Decimal(r["v"]) if r["v"] is not None else None
        for r in numbered.filter(F.col("pos").isin(sorted(positions))).collect()
    }
    out = []
    for p in probs:
        lo, hi, frac = wanted[p]
        a, b = picked[lo], picked[hi]
        out.append(a + (b - a) * frac)
    return out
