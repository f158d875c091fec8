"""Exact money arithmetic for reports.

Amounts are doubles that carry two decimals.  Summing doubles depends on the
order of addition, which changes with partitioning; summing them as
``DECIMAL(18,2)`` is exact and gives the same answer on any cluster.  Averages
and shares are rounded half away from zero with exact integer division, so no
double rounding can creep in however large a group is.

Use :func:`money_parts` inside ``agg`` and :func:`finish_money` in the
``select`` that follows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_DECIMAL = "decimal(18,2)"
WIDE = "decimal(38,0)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money_parts(amount="amount", prefix: str = "_m") -> list[Column]:
    """Partial aggregates for money: exact sum and count of non-NULL amounts."""
    a = _col(amount)
    return [
        F.sum(a.cast(MONEY_DECIMAL)).alias(f"{prefix}_sum"),
        F.count(a).alias(f"{prefix}_n"),
    ]


def integer_half_up(numerator: Column, denominator: Column) -> Column:
    """round(numerator / denominator) half away from zero, for integer inputs.

    Exact for any magnitude up to 38 digits: the quotient is formed as
    ``(x - x mod y) / y``, a division that leaves no remainder.
    """
    num = F.abs(numerator).cast(WIDE)
    den = F.abs(denominator).cast(WIDE)
    x = num * 2 + den
    y = den * 2
    whole = ((x - F.pmod(x, y)) / y).cast(WIDE)
    return (F.signum(numerator) * F.signum(denominator)).cast(WIDE) * whole


def half_up_ratio(numerator: Column, denominator: Column, scale: int) -> Column:
    """``numerator / denominator`` rounded half away from zero to ``scale`` decimals.

    Both inputs are integers; NULL when the denominator is 0 or NULL.
    """
    factor = 10 ** scale
    rounded = integer_half_up(numerator.cast(WIDE) * F.lit(factor), denominator)
    return F.when(denominator != 0, rounded.cast("double") / float(factor))


def finish_money(prefix: str = "_m", total: str | None = "total",
                 mean: str | None = "mean") -> list[Column]:
    """Final money columns from :func:`money_parts`: total and mean, 2 decimals.

    ``total`` is the exact sum as a double (NULL when there is no amount);
    ``mean`` is the average rounded half away from zero to the cent.
    """
    s, n = F.col(f"{prefix}_sum"), F.col(f"{prefix}_n")
    out = []
    if total:
        out.append(s.cast("double").alias(total))
    if mean:
        cents = (s * 100).cast(WIDE)
        out.append((half_up_ratio(cents, n, 0) / 100.0).alias(mean))
    return out
