"""Line amounts with per-line rounding, in exact decimal arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cuadra.policy import POLICY


def line_untaxed(qty: Column, price: Column, discount: Column | None = None) -> Column:
    """round(qty * price * (1 - discount/100), 2), half up.

    Computed as round(qty * price * (100 - discount), 0) / 100 so that no
    intermediate result loses digits to decimal precision limits.
    """
    base = (qty.cast("decimal(18,4)") * price.cast("decimal(18,6)")).cast("decimal(31,10)")
    if discount is None:
        return F.round(base, 2).cast("decimal(18,2)")
    pct = (F.lit(100).cast("decimal(5,2)") - F.coalesce(discount, F.lit(0)).cast("decimal(5,2)")).cast("decimal(5,2)")
    cents = F.round(base * pct, 0)
    return (cents / F.lit(100)).cast("decimal(18,2)")


def line_tax(untaxed: Column, taxed: Column, rate=POLICY.vat_rate) -> Column:
    """round(untaxed * rate, 2) on lines that carry a tax, else 0."""
    return F.when(taxed, F.round(untaxed * F.lit(rate), 2)).otherwise(F.lit(0)).cast("decimal(18,2)")


def gross_line(qty: Column, price: Column, factor=POLICY.vat_factor) -> Column:
    """round(qty * price * 1.16, 2), the gross amount of a credit-note line.

    The factors are narrow enough for their exact product to be rounded just once.
    """
    exact = qty.cast("decimal(10,2)") * price.cast("decimal(18,6)") * F.lit(factor).cast("decimal(3,2)")
    return F.round(exact, 2).cast("decimal(18,2)")
