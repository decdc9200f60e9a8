"""Exact currency conversion to cents, and number formatting for reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def cents(reais: Column) -> Column:
    """Convert an amount to integer cents, rounding half away from zero. Return null on bigint overflow.

    Sums of cents are exact, so ties and tier thresholds do not depend on summation order.
    """
    scaled = reais * 100
    # Near half a cent, round the decimal value to avoid floating-point error. Decimals are slow, so use them only there.
    decimal_cents = (reais.try_cast("decimal(20, 2)") * 100).try_cast("long")
    return F.when(
        F.abs(scaled - F.rint(scaled)) < 0.4, F.rint(scaled).try_cast("long")
    ).otherwise(decimal_cents)


def format_reais(amount: Column) -> Column:
    """Format an amount as a string such as "R$1234.50", preserving nulls."""
    return F.when(amount.isNotNull(), F.format_string("R$%.2f", amount))


def format_percent(fraction: Column) -> Column:
    """Format a fraction as a string such as "87.50%", preserving nulls."""
    return F.when(fraction.isNotNull(), F.format_string("%.2f%%", fraction * 100))
