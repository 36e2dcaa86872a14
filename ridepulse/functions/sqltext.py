"""Pieces of DuckDB SQL text used by the reference queries that test the jobs.

DuckDB turns decimal ``avg`` and ``/`` into doubles, so exact half-up means
are spelled out in integer arithmetic on the unscaled values.
"""

from __future__ import annotations

from decimal import Decimal


def duck_mean(total: str, count: str, scale: int, in_scale: int = 2) -> str:
    """Exact ``round_half_up(total / count, scale)`` as DuckDB text (DECIMAL(38,scale))."""
    unscaled = f"(({total}) * {10 ** in_scale})::HUGEINT"
    if scale >= in_scale:
        num = f"abs({unscaled}) * {10 ** (scale - in_scale)}"
        den = f"({count})::HUGEINT"
    else:
        num = f"abs({unscaled})"
        den = f"({count})::HUGEINT * {10 ** (in_scale - scale)}"
    q = f"((2 * {num} + {den}) // (2 * {den}))"
    unit = Decimal(1).scaleb(-scale)
    return (
        f"(CASE WHEN ({count}) = 0 OR ({total}) IS NULL THEN NULL ELSE "
        f"(sign({unscaled}) * {q})::DECIMAL(38,0) * CAST('{unit}' AS DECIMAL({scale + 1},{scale})) END)"
    )


def duck_ratio(num: str, den: str, scale: int) -> str:
    """Exact ``round_half_up(num / den, scale)`` of integers as DuckDB text."""
    return duck_mean(num, den, scale, in_scale=0)
