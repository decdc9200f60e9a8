"""Targeting scores: churn risk, coupon redemption propensity and uplift."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promolift.analysis import coupons, profiles
from promolift.analysis.profiles import AMOUNT_COL
from promolift.campaign import DEFAULT_CAMPAIGN, TARGET, Campaign
from promolift.functions.dates import (
    MICROS_PER_HOUR,
    Period,
    days_before,
    micros_between,
)
from promolift.functions.hashing import is_held_out
from promolift.functions.labels import is_in_arms
from promolift.functions.money import cents
from promolift.operators.regression import fit_logistic
from promolift.operators.running import as_of, greatest, total
from promolift.operators.shaping import named, union_all
from promolift.sources.storage import materialize

# Coupon delivery channels.
CHANNELS = ("push", "email", "sms", "in_app")
# Lookback windows for order counts, used to detect declining order frequency.
LOOKBACK_DAYS = (14, 30, 60)


def score_churn_risk(
    orders: DataFrame, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Predict each buyer's ``risk`` of not ordering again before ``as_of``, using data up to the campaign's end.

    ``churned`` is the observed label.
    """
    cutoff = campaign.end
    history_period = Period(end=campaign.end)
    lookbacks = {
        f"last{days}": Period(cutoff - timedelta(days=days), cutoff)
        for days in LOOKBACK_DAYS
    }
    tenure = F.max(F.when(history_period.holds(), days_before(cutoff))).alias(
        "tenure_days"
    )
    buyers = profiles.aggregate_order_totals(
        orders, tenure, earlier=history_period, later=campaign.after, **lookbacks
    )
    feature_exprs = _history_features(cutoff) | {"log_tenure": F.log1p("tenure_days")}
    feature_exprs |= {f"log_{name}": F.log1p(f"{name}_orders") for name in lookbacks}
    examples = materialize(
        buyers.filter("earlier_orders > 0").select(
            "customer_id",
            *named(
                held_out=is_held_out(),
                churned=F.col("later_orders") == 0,
                **feature_exprs,
            ),
        )
    )
    features = {name: F.col(name) for name in feature_exprs}
    model = fit_logistic(examples.filter("NOT held_out"), F.col("churned"), features)
    return examples.select(
        "customer_id", "held_out", "churned", model.probability(features).alias("risk")
    )


def uplift(
    orders: DataFrame, assignments: DataFrame, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Estimate each member's ``uplift``: conversion probability with the coupon minus that without it.

    Fits a single model (S-learner) on order history features and their interactions with the treatment,
    then scores every member under both arms.
    """
    feature_exprs = _history_features(campaign.start)
    examples = materialize(
        profiles.build_member_profiles(orders, assignments, campaign).select(
            "customer_id",
            "is_target",
            *named(
                held_out=is_held_out(),
                converted=F.col("campaign_orders") > 0,
                **feature_exprs,
            ),
        )
    )

    def build_features(treated: Column) -> dict[str, Column]:
        interactions = {
            f"treated_{name}": F.when(treated, F.col(name)) for name in feature_exprs
        }
        return (
            {name: F.col(name) for name in feature_exprs}
            | {"treated": treated}
            | interactions
        )

    model = fit_logistic(
        examples.filter("NOT held_out"),
        F.col("converted"),
        build_features(is_in_arms(TARGET)),
    )
    uplift_score = model.probability(build_features(F.lit(True))) - model.probability(
        build_features(F.lit(False))
    )
    return examples.select(
        "customer_id",
        "is_target",
        "held_out",
        "converted",
        uplift_score.alias("uplift"),
    )


def score_redemption_propensity(
    sends: DataFrame, redemptions: DataFrame, offers: DataFrame, orders: DataFrame
) -> DataFrame:
    """Predict each coupon's redemption ``propensity`` from its terms and its recipient's history at send time.

    Coupons with no recipient or send time are excluded.
    """
    valid_sends = coupons.deduplicate_coupons(
        sends.dropna(subset=["customer_id", "sent_at"])
    )
    redeemed = (
        redemptions.select("coupon_id").distinct().withColumn("redeemed", F.lit(True))
    )
    labelled = coupons.with_offer_terms(
        valid_sends.join(redeemed, "coupon_id", "left"), offers
    ).fillna(False, "redeemed")

    avg_order_value = F.expr("try_divide(past_cents, 100 * past_priced)")
    feature_exprs = {
        "new_customer": F.isnull("past_orders"),
        "log_orders": F.log1p("past_orders"),
        "log_idle_days": F.log1p(
            micros_between("last_order_at", "sent_at") / (24 * MICROS_PER_HOUR)
        ),
        "log_ticket": _log_amount(avg_order_value),
        "usually_qualifies": avg_order_value >= F.col("min_order_amount"),
        "log_coupons": F.log1p("past_coupons"),
        "log_redemptions": F.log1p("past_redemptions"),
    }
    feature_exprs |= {
        f"by_{channel}": F.lower(F.trim("channel")) == channel for channel in CHANNELS
    }
    feature_exprs |= {
        f"offer{i}": F.col("offer_id") == offer.offer_id
        for i, offer in enumerate(coupons.collect_offers(offers))
    }
    examples = materialize(
        _with_recipient_history(labelled, orders, valid_sends, redemptions).select(
            "coupon_id",
            is_held_out().alias("held_out"),
            "redeemed",
            *named(**feature_exprs),
        )
    )
    features = {name: F.col(name) for name in feature_exprs}
    model = fit_logistic(examples.filter("NOT held_out"), F.col("redeemed"), features)
    return examples.select(
        "coupon_id",
        "held_out",
        "redeemed",
        model.probability(features).alias("propensity"),
    )


def _with_recipient_history(
    coupons_df: DataFrame, orders: DataFrame, sends: DataFrame, redemptions: DataFrame
) -> DataFrame:
    """As-of join each coupon to its recipient's order, coupon and redemption history strictly before ``sent_at``."""
    valid_redemptions = redemptions.dropna(subset="used_at").select(
        "redemption_id", "customer_id", "used_at", "logged_at"
    )
    events = union_all(
        [
            orders.select(
                "customer_id",
                *named(
                    known_at=F.col("order_created_at"),
                    ordered_at=F.col("order_created_at"),
                    orders=F.lit(1),
                ),
                *named(
                    priced=F.isnotnull(AMOUNT_COL).cast("int"),
                    cents=cents(F.col(AMOUNT_COL)),
                ),
            ),
            sends.selectExpr("customer_id", "sent_at AS known_at", "1 AS coupons"),
            # Avoid leakage: a redemption is not available as a feature until it has been logged.
            valid_redemptions.distinct().selectExpr(
                "customer_id",
                "greatest(used_at, logged_at) AS known_at",
                "1 AS redemptions",
            ),
        ]
    )
    aggregates = {
        f"past_{name}": total(name)
        for name in ("orders", "priced", "cents", "coupons", "redemptions")
    }
    aggregates["last_order_at"] = greatest("ordered_at")
    return as_of(
        coupons_df,
        events,
        "customer_id",
        ("sent_at", "known_at"),
        aggregates,
        strict=True,
    )


def _history_features(cutoff: date) -> dict[str, Column]:
    """Build features from the ``earlier_*`` order totals. Log transforms keep outliers (office accounts) from dominating the fit."""
    return {
        "has_history": F.col("earlier_orders") > 0,
        "log_orders": F.log1p("earlier_orders"),
        "log_idle_days": F.log1p(days_before(cutoff, "earlier_last_at")),
        "idle_months": days_before(cutoff, "earlier_last_at") / 30,
        "log_ticket": _log_amount(
            F.expr("try_divide(earlier_cents, 100 * earlier_priced)")
        ),
    }


def _log_amount(amount_brl: Column) -> Column:
    return F.log1p(F.greatest(amount_brl, F.lit(0.0)))
