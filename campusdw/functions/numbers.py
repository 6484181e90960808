"""Exact decimal parsing, rounding and bands.

Money, scores and times arrive as text.  They are read as plain decimal
numbers and rounded half away from zero; anything else becomes NULL.
Means and shares are rounded with integer arithmetic on exact sums, so no
intermediate binary or fixed-scale rounding can move a result across a
rounding edge.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, digits, optional point followed by digits.
DECIMAL_TEXT = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"

_INT = "decimal(30,0)"


def parse_decimal(c: Column, precision: int, scale: int) -> Column:
    """Text to ``decimal(precision, scale)``, rounded half away from zero.

    Empty, non-numeric and NULL text give NULL, and so does a value too large
    for the type after rounding.
    """
    return F.when(c.rlike(DECIMAL_TEXT), c.try_cast(f"decimal({precision},{scale})"))


def _div_round(num: Column, den: Column) -> Column:
    """Integer ``num / den`` rounded half away from zero, for integral ``den > 0``.

    Uses ``(t - t mod d) / d`` so the division is exact and never rounds.
    """
    twice = (F.abs(num) * 2 + den).cast(_INT)
    den2 = (den * 2).cast(_INT)
    quotient = ((twice - F.pmod(twice, den2)) / den2).cast(_INT)
    return F.when(num < 0, -quotient).otherwise(quotient)


def _to_decimal(q: Column, precision: int, scale: int) -> Column:
    """An integer count of ``10**-scale`` units as ``decimal(precision, scale)``."""
    unit = Decimal(1).scaleb(-scale)
    return (q * F.lit(unit)).try_cast(f"decimal({precision},{scale})")


def rounded_share(part: Column, whole: Column, precision: int = 4, scale: int = 2) -> Column:
    """``part / whole`` rounded half away from zero; NULL when ``whole`` is 0 or NULL."""
    num = part.cast(_INT) * (10 ** scale)
    q = _div_round(num, whole.cast(_INT))
    return F.when(whole > 0, _to_decimal(q, precision, scale))


def rounded_mean(total: Column, count: Column, in_scale: int, precision: int, scale: int) -> Column:
    """Mean of values with ``in_scale`` decimals from their exact sum and count.

    ``total`` is the exact decimal sum, ``count`` the number of summed values.
    The mean is rounded half away from zero to ``scale`` places; NULL when
    ``count`` is 0.
    """
    unscaled = (total * (10 ** in_scale)).cast(_INT)
    shift = in_scale - scale
    if shift >= 0:
        num, den = unscaled, count.cast(_INT) * (10 ** shift)
    else:
        num, den = unscaled * (10 ** -shift), count.cast(_INT)
    q = _div_round(num, den)
    return F.when(count > 0, _to_decimal(q, precision, scale))


# Score bands: label, exclusive lower bound (None: inclusive 0), inclusive upper bound.
SCORE_BANDS = [("0-20", None, 20), ("20-40", 20, 40), ("40-60", 40, 60), ("60-80", 60, 80), ("80-100", 80, 100)]


def score_band(score: Column) -> Column:
    """'0-20' for 0 to 20 inclusive, then '20-40' ... '80-100' for (lo, hi]; NULL otherwise."""
    expr = None
    for label, lo, hi in SCORE_BANDS:
        cond = (score >= 0) & (score <= hi) if lo is None else (score > lo) & (score <= hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def day_to_date(c: Column) -> Column:
    """A load day ``yyyyMMdd`` as a date."""
    return F.to_date(c, "yyyyMMdd")
