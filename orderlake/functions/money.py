"""Exact money arithmetic: decimal sums, ratios rounded half away from zero, safe division.

Money stays decimal end to end. Rounded ratios are computed in integer cents with an
integral division, so no intermediate rounding can move a half the wrong way.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlake.schema import RATIO, TOTAL

_WIDE_INT = "decimal(38,0)"


def total(c: str | Column) -> Column:
    """Exact sum of a money column as DECIMAL(22,2)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.sum(col).cast(TOTAL)


def total_or_zero(c: str | Column) -> Column:
    """Exact sum, or 0.00 when there are no rows."""
    return F.coalesce(total(c), F.lit(0).cast(TOTAL))


def _cents(x: Column) -> Column:
    return (x * F.lit(100)).cast(_WIDE_INT)


def _round_quotient(n: Column, d: Column) -> Column:
    """n ÷ d rounded to a whole number, halves away from zero; null when d is zero or null."""
    q = (F.lit(2) * F.abs(n) + F.abs(d)).cast(_WIDE_INT)
    den = (F.lit(2) * F.abs(d)).cast(_WIDE_INT)
    # floor(q / den), exactly: subtract the remainder so the division has no fraction.
    safe_den = F.when(den != 0, den)
    magnitude = ((q - q % safe_den) / safe_den).cast(_WIDE_INT)
    sign = (F.signum(n) * F.signum(d)).cast(_WIDE_INT)
    return sign * magnitude


def rounded_ratio(numerator: Column, denominator: Column, factor: int = 1) -> Column:
    """factor × numerator ÷ denominator rounded to 2 places, halves away from zero.

    Both inputs are decimals with at most two places. The result is DECIMAL(22,2), or null
    when the denominator is zero.
    """
    n = _cents(numerator) * F.lit(factor * 100)
    d = _cents(denominator)
    return (_round_quotient(n, d) / F.lit(100)).cast(TOTAL)


def average_per(amount: Column, count: Column) -> Column:
    """amount ÷ count rounded to cents, halves away from zero; null when count is zero."""
    n = _cents(amount)
    d = count.cast(_WIDE_INT)
    return (_round_quotient(n, d) / F.lit(100)).cast(TOTAL)


def in_proportion(amount: Column, share: Column, whole: Column) -> Column:
    """amount × share ÷ whole rounded to cents, halves away from zero; null when whole is zero.

    All three are decimals with at most two places, and the sum of their digits is at most 38.
    """
    n = (_cents(amount) * _cents(share)).cast(_WIDE_INT)
    return (_round_quotient(n, _cents(whole)) / F.lit(100)).cast(TOTAL)


def margin_pct(profit: Column, revenue: Column) -> Column:
    """100 × profit ÷ revenue rounded to 2 places; null when revenue is zero."""
    return rounded_ratio(profit, revenue, factor=100).cast(RATIO)


def round_money(amount: Column) -> Column:
    """Round a decimal amount to cents, halves away from zero."""
    return F.round(amount, 2).cast(TOTAL)


def derive_financials(units: Column, price: Column, discount: Column, cost: Column) -> dict[str, Column]:
    """Measures derived from an order's inputs, each rounded to cents before the next uses it.

    gross = units × price; net = gross × (1 − discount), halves away from zero; profit =
    net − cost. Cost is taken as given, because its ratio to gross is not stored.
    """
    gross = F.round(units * price, 2)
    net = F.round(gross * (F.lit(1) - discount), 2)
    return {"gross_revenue": gross, "net_revenue": net, "profit": net - cost}


def ratio_or_zero(numerator: Column, denominator: Column, factor: float = 1.0) -> Column:
    """Unrounded factor × numerator ÷ denominator as a double; 0.0 when the denominator is 0."""
    num = numerator.cast("double") * F.lit(factor)
    den = denominator.cast("double")
    return F.coalesce(F.when(den != 0, num / den), F.lit(0.0))
