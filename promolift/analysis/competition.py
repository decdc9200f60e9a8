"""Coupon lift by local competition, measured as the number of merchants near each customer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promolift.analysis import profiles
from promolift.campaign import DEFAULT_CAMPAIGN, Campaign
from promolift.operators.inference import SIZE_COLUMNS, arm_moments
from promolift.operators.joins import lookup
from promolift.operators.proximity import COORDINATE_COLUMNS, count_within
from promolift.operators.running import with_running_aggregates, total
from promolift.sources.storage import materialize


def member_competition(
    orders: DataFrame,
    assignments: DataFrame,
    campaign: Campaign = DEFAULT_CAMPAIGN,
    radius_km: float = 3.0,
    num_bands: int = 4,
) -> DataFrame:
    """Count the merchants ``nearby`` each member and assign a quantile ``band``; equal counts share a band.

    All locations come from pre-campaign orders. A member's home is their latest delivery location, and members
    without one are excluded. A merchant is counted if any of its locations is within ``radius_km``.
    """
    prior_orders = orders.filter(campaign.before.holds())
    latest_location = F.min(
        F.struct(-F.unix_micros("order_created_at"), *COORDINATE_COLUMNS)
    )
    home_locations = (
        _filter_valid_coordinates(prior_orders, "delivery_address")
        .groupBy("customer_id")
        .agg(*(latest_location[c].alias(c) for c in COORDINATE_COLUMNS))
    )
    members = materialize(
        home_locations.join(profiles.members(assignments), "customer_id")
    )
    nearby_counts = count_within(
        members,
        _filter_valid_coordinates(prior_orders, "merchant").dropna(
            subset="merchant_id"
        ),
        "merchant_id",
        radius_km,
    )
    members_with_counts = materialize(
        lookup(members, nearby_counts, *COORDINATE_COLUMNS)
    )

    cumulative_counts = with_running_aggregates(
        members_with_counts.groupBy("nearby").count(),
        ["nearby"],
        {"reached": total("count")},
        overall=True,
    )
    band_lookup = cumulative_counts.selectExpr(
        "nearby",
        f"int(1 + {num_bands} * (reached - count) div reached_overall) AS band",
    )
    return lookup(members_with_counts, materialize(band_lookup), "nearby").select(
        "customer_id", "is_target", "nearby", "band"
    )


def compute_lift_by_competition_band(
    competition: DataFrame, orders: DataFrame, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Compute the lift in campaign spend per member, and its standard error, for each ``member_competition`` band."""
    return (
        profiles.with_order_totals(competition, orders, campaign=campaign.during)
        .groupBy("band")
        .agg(F.avg("nearby").alias("mean_nearby"), *arm_moments("campaign_spend"))
        .selectExpr(
            "band",
            "mean_nearby",
            *SIZE_COLUMNS,
            "target_mean - control_mean AS lift",
            "sqrt(try_divide(target_var, target_n) + try_divide(control_var, control_n)) AS std_error",
        )
    )


def _filter_valid_coordinates(orders: DataFrame, prefix: str) -> DataFrame:
    """Keep orders whose ``prefix`` coordinates are non-null and in range, exposed as ``latitude`` and ``longitude``."""
    with_coordinates = orders.withColumns(
        {name: F.col(f"{prefix}_{name}") for name in COORDINATE_COLUMNS}
    )
    return with_coordinates.filter("abs(latitude) <= 90 AND abs(longitude) <= 180")
