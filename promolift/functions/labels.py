"""Column expressions that classify customers and orders by experiment arm or segment."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from promolift.campaign import ACTIVE, BRONZE, GOLD, INACTIVE, SILVER, Campaign


def is_in_arms(*arms: str) -> Column:
    """Check whether ``is_target`` exactly matches one of ``arms``."""
    return F.expr(f"is_target IN ({', '.join(map(repr, arms))})")


def when_arm(arm: str, value: Column | str) -> Column:
    """Return ``value`` for rows in ``arm`` and null otherwise, so both arms can be aggregated in one pass."""
    return F.when(is_in_arms(arm), F.col(value) if isinstance(value, str) else value)


def activity_label(is_active: Column) -> Column:
    """Map a boolean flag to its activity segment. Null is treated as inactive."""
    return F.when(is_active, ACTIVE).otherwise(INACTIVE)


def tier_for_amount(amount: Column, campaign: Campaign) -> Column:
    """Return the tier for an order amount. A null amount gets the lowest tier."""
    is_gold = amount >= campaign.gold_from
    is_silver = amount >= campaign.silver_from
    return F.when(is_gold, GOLD).when(is_silver, SILVER).otherwise(BRONZE)


def tier_for_mean_ticket(total_cents: str, count: str, campaign: Campaign) -> Column:
    """Return the tier for a customer's average order value, or null if there are no amounts.

    The comparison uses integers, so a mean exactly on a threshold always gets the higher tier.
    """
    gold_min_cents = round(campaign.gold_from * 100)
    silver_min_cents = round(campaign.silver_from * 100)
    return F.expr(f"""CASE WHEN {count} = 0 THEN NULL
                 WHEN {total_cents} >= {gold_min_cents} * {count} THEN '{GOLD}'
                 WHEN {total_cents} >= {silver_min_cents} * {count} THEN '{SILVER}'
                 WHEN {count} > 0 THEN '{BRONZE}' END""")
