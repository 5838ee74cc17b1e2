"""Money columns: exact decimal arithmetic and spending tiers."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, functions as F


def decimal_lit(value) -> Column:
    """An exact decimal literal; floats go through their shortest text form."""
    d = Decimal(str(value))
    if d.as_tuple().exponent > 0:
        d = d.quantize(Decimal(1))          # 1E+16 -> 10000000000000000
    exponent = d.as_tuple().exponent
    scale = max(0, -exponent) if isinstance(exponent, int) else 0
    digits = len(d.as_tuple().digits)
    precision = max(digits, scale + 1, 1)
    return F.lit(d).cast(f"decimal({min(38, precision)},{scale})")


def round_cents(c: Column) -> Column:
    """Round half away from zero to cents, as decimal(18,2)."""
    return F.round(c, 2).cast("decimal(18,2)")


def discounted_price(amount: Column, rate) -> Column:
    """``amount * (1 - rate)`` in exact decimals, rounded to cents."""
    return round_cents(amount * (F.lit(1) - decimal_lit(rate)))


# Spending tiers: upper bounds are inclusive, the last label takes the rest.
DEFAULT_TIER_BOUNDS = (500, 1000)
DEFAULT_TIER_LABELS = ("Bronze", "Silver", "Gold")


def tier_label(total: Column, bounds=DEFAULT_TIER_BOUNDS, labels=DEFAULT_TIER_LABELS,
               label_nulls: bool = True) -> Column:
    """Label a total by the first bound it does not exceed.

    A NULL total falls through every comparison and takes the last label,
    unless ``label_nulls`` is false, in which case it stays NULL.
    """
    if len(labels) != len(bounds) + 1:
        raise ValueError("need one more label than bounds")
    expr = None
    for bound, label in zip(bounds, labels):
        cond = total <= decimal_lit(bound)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    last = F.lit(labels[-1])
    if not label_nulls:
        last = F.when(total.isNotNull(), last)
    return expr.otherwise(last)


def money_mean(total: Column, count: Column) -> Column:
    """Mean of money as ``double(sum) / count``; NULL for no values."""
    return F.when(count > 0, total.cast("double") / count)
