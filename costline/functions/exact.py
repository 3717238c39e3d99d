"""Exact decimal ratios rounded half away from zero.

Spark's decimal division keeps a limited number of fractional digits and rounds
once there; rounding that result again to one or two places can round twice
(1,249,996 / 100,000,000 as a percentage becomes 1.3 instead of 1.2). These
helpers instead compute the rounded quotient with an exact integral division:

    round_half_away(m * a / b, s) = sign(a) * sign(b) * floor((2 * |a| * m * 10^s + |b|) / (2 * |b|)) / 10^s

The floor is taken as ``(n - n % d) / d``, which stays in decimal arithmetic
(Spark's ``div`` returns a long and would wrap on overflow). Everything stays a
built-in expression, so it is code-generated on the executors.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(a: Column | str, b: Column | str, scale: int, multiplier: int = 1,
          precision: int = 20) -> Column:
    """``multiplier * a / b`` rounded half away from zero to ``scale`` places.

    NULL when ``b`` is 0 or NULL or ``a`` is NULL. The result is
    ``decimal(precision, scale)``.
    """
    a, b = _col(a), _col(b)
    factor = multiplier * 10 ** scale
    abs_a, abs_b = F.abs(a), F.abs(b)
    num = abs_a * F.lit(Decimal(2 * factor)) + abs_b
    den = abs_b * F.lit(Decimal(2))
    steps = (num - num % den) / den
    signed = F.when((a < 0) != (b < 0), -steps).otherwise(steps)
    unit = F.lit(Decimal(1).scaleb(-scale)) if scale else F.lit(Decimal(1))
    value = (signed * unit).cast(f"decimal({precision},{scale})")
    return F.when(b != 0, value)


def pct(a: Column | str, b: Column | str) -> Column:
    """Percentage ``100 * a / b`` to one decimal, exact; ``decimal(20,1)``."""
    return ratio(a, b, scale=1, multiplier=100, precision=20)


def per(a: Column | str, b: Column | str) -> Column:
    """Ratio ``a / b`` to two decimals, exact; ``decimal(16,2)``."""
    return ratio(a, b, scale=2, multiplier=1, precision=16)


def exact_mean(total: Column | str, count: Column | str, scale: int,
               precision: int) -> Column:
    """Mean as ``total / count`` rounded half away from zero, NULL on no rows."""
    return ratio(total, count, scale=scale, multiplier=1, precision=precision)


def ratio_sql(a: str, b: str, scale: int, multiplier: int = 1, precision: int = 20) -> str:
    """The same rounded ratio as a DuckDB SQL expression over two SQL expressions.

    Inputs are scaled to integers (exact for up to six decimals) so the
    quotient is an integral division, never a floating-point one.
    """
    big_a = f"CAST(({a}) * 1000000 AS HUGEINT)"
    big_b = f"CAST(({b}) * 1000000 AS HUGEINT)"
    steps = (f"((2 * abs({big_a}) * {multiplier * 10 ** scale} + abs({big_b}))"
             f" // (2 * abs({big_b})))")
    sign = f"(CASE WHEN (({a}) < 0) <> (({b}) < 0) THEN -1 ELSE 1 END)"
    unit = f"CAST({Decimal(1).scaleb(-scale)} AS DECIMAL({scale + 1},{scale}))" if scale else "1"
    value = f"CAST({sign} * {steps} AS DECIMAL(37,0)) * {unit}"
    return (f"CAST(CASE WHEN ({b}) = 0 OR ({b}) IS NULL OR ({a}) IS NULL THEN NULL "
            f"ELSE {value} END AS DECIMAL({precision},{scale}))")


def pct_sql(a: str, b: str) -> str:
    return ratio_sql(a, b, 1, 100, 20)


def per_sql(a: str, b: str) -> str:
    return ratio_sql(a, b, 2, 1, 16)
