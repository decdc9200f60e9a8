"""Coupon lifecycle analyses: usage, response time and compliance with offer terms.

The send and redemption logs may both deliver a row more than once. Rows that share an id are duplicates and are
counted once. A coupon is valid in the half-open interval [sent_at, expires_at).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from promolift.analysis import profiles
from promolift.analysis.profiles import AMOUNT_COL
from promolift.functions.dates import MICROS_PER_HOUR, add_hours, micros_between
from promolift.functions.money import cents
from promolift.operators.joins import HotKeys, fits_broadcast, lookup, prefilter_by_keys
from promolift.operators.quantiles import percentile, compute_cumulative_counts
from promolift.operators.running import as_of, greatest, least, total
from promolift.operators.shaping import explode_literals, named, sum_or_zero, union_all
from promolift.sources.storage import materialize

# Some analyses create a column or comparison group per offer, so the number of offers must stay small.
MAX_OFFERS = 1_000

SEND_AND_ORDER_TIME_COLUMNS = ("sent_at", "order_created_at")


def collect_offers(offers: DataFrame) -> list[Row]:
    """Collect the offers to the driver, sorted by id. Raises ValueError if there are more than ``MAX_OFFERS``."""
    rows = offers.take(MAX_OFFERS + 1)
    if len(rows) > MAX_OFFERS:
        raise ValueError(f"expected at most {MAX_OFFERS} offers")
    return sorted(rows, key=lambda offer: offer.offer_id)


def deduplicate_coupons(sends: DataFrame) -> DataFrame:
    """Deduplicate the send log to one row per coupon."""
    return sends.select(
        "coupon_id", "customer_id", "offer_id", "channel", "sent_at"
    ).distinct()


def with_offer_terms(coupons: DataFrame, offers: DataFrame) -> DataFrame:
    """Add ``min_order_amount`` and ``expires_at``.

    Both are null for an unknown offer, and ``expires_at`` is also null if the send time is missing.
    """
    terms = offers.select("offer_id", "min_order_amount", "validity_hours")
    return lookup(coupons, terms, "offer_id").withColumn(
        "expires_at", add_hours("sent_at", F.col("validity_hours"))
    )


def compute_coupon_usage(
    sends: DataFrame, redemptions: DataFrame, offers: DataFrame
) -> DataFrame:
    """Return each coupon with its terms, its number of ``uses`` by any customer while valid, and ``first_used_at``."""
    coupons = with_offer_terms(deduplicate_coupons(sends), offers)
    unique_redemptions = (
        redemptions.select("redemption_id", "coupon_id", "used_at").dropna().distinct()
    )
    validity_windows = coupons.select("coupon_id", "sent_at", "expires_at")
    usage_stats = (
        lookup(
            unique_redemptions,
            validity_windows,
            "coupon_id",
            how="inner",
            hot=HotKeys(redemptions, "coupon_id"),
        )
        .filter("used_at >= sent_at AND used_at < expires_at")
        .groupBy("coupon_id")
        .agg(*named(uses=F.count("*"), first_used_at=F.min("used_at")))
    )
    return (
        coupons.join(usage_stats, "coupon_id", "left")
        .fillna(0, "uses")
        .withColumn("used", F.col("uses") > 0)
    )


def compute_coupon_funnel(usage: DataFrame) -> DataFrame:
    """Aggregate coupons sent and used, recipient counts and ``engagement_rate`` per offer and channel."""
    per_recipient = usage.groupBy("offer_id", "channel", "customer_id").agg(
        *named(sent=F.count("*"), used=F.count_if("used"))
    )
    sent, used = F.sum("sent"), F.sum("used")
    return per_recipient.groupBy("offer_id", "channel").agg(
        *named(
            sent=sent, used=used, unused=sent - used, recipients=F.count("customer_id")
        ),
        F.count(F.when(F.col("used") > 0, F.col("customer_id"))).alias(
            "engaged_recipients"
        ),
        (used / sent).alias("engagement_rate"),
    )


def compute_coupon_fatigue(usage: DataFrame, max_earlier_coupons: int = 4) -> DataFrame:
    """Compute ``engagement_rate`` by the recipient's number of earlier coupons and whether they had used one.

    A rate that declines with ``earlier_coupons`` indicates when to stop sending. That count is capped at
    ``max_earlier_coupons``. Coupons without a recipient, a send time or a known offer are excluded.
    """
    coupons = materialize(usage.dropna(subset=["customer_id", "expires_at"]))
    events = union_all(
        [
            coupons.selectExpr("customer_id", "sent_at AS at", "1 AS sends"),
            coupons.selectExpr("customer_id", "first_used_at AS at", "1 AS uses"),
        ]
    )
    aggregates = {"sent_before": total("sends"), "uses_before": total("uses")}
    sends = coupons.select("customer_id", "sent_at", "used")
    return (
        as_of(sends, events, "customer_id", ("sent_at", "at"), aggregates, strict=True)
        .groupBy(
            F.least(F.coalesce("sent_before", F.lit(0)), F.lit(max_earlier_coupons))
            .cast("int")
            .alias("earlier_coupons"),
            F.isnotnull("uses_before").alias("used_one_before"),
        )
        .agg(*named(sent=F.count("*"), used=F.count_if("used")))
        .withColumn("engagement_rate", F.col("used") / F.col("sent"))
    )


def responses(
    sends: DataFrame, orders: DataFrame, horizon_hours: int = 336
) -> DataFrame:
    """Match each coupon to its recipient's first order within ``horizon_hours`` of sending, redeemed or not.

    ``order_id``, ``responded_at`` and ``response_seconds`` are null if there is no such order. Ties on order time
    resolve to the lowest id, nulls last. One order may match several coupons.
    """
    order_events = orders.withColumn(
        "order", F.struct("order_created_at", F.isnull("order_id"), "order_id")
    )
    aggregates = {"next": least("order")}
    with_next_order = as_of(
        deduplicate_coupons(sends),
        order_events,
        "customer_id",
        SEND_AND_ORDER_TIME_COLUMNS,
        aggregates,
        forward=True,
    )
    response = F.when(
        F.col("next.order_created_at") < add_hours("sent_at", horizon_hours),
        F.col("next"),
    )
    return with_next_order.withColumns(
        {
            "order_id": response["order_id"],
            "responded_at": response["order_created_at"],
            "response_seconds": F.floor(
                micros_between("sent_at", response["order_created_at"]) / 1_000_000
            ),
        }
    ).drop("next")


def compute_validity_curve(
    sends: DataFrame, orders: DataFrame, max_validity_days: int = 14
) -> DataFrame:
    """Count, per offer, the responses that would fall within each validity period of 1 to ``max_validity_days`` days.

    ``captured_share`` is their share of the responses in the longest period, and ``median_hours`` is their exact
    median delay. Each period's responses are a prefix of the sorted delays, so one sort covers all periods.
    """
    valid_sends = sends.dropna(subset=["customer_id", "offer_id", "sent_at"])
    delay_hours = micros_between("sent_at", "responded_at") / MICROS_PER_HOUR
    delays = responses(valid_sends, orders, 24 * max_validity_days).select(
        "offer_id", F.coalesce(delay_hours, F.lit(float("inf"))).alias("hours")
    )
    cumulative_counts = compute_cumulative_counts(delays, "hours", by=["offer_id"])
    group_cols = ["offer_id", "validity_days"]
    # Materialize to get an accurate size estimate: with only a few rows per offer, the result can be broadcast.
    response_counts = materialize(
        cumulative_counts.withColumn(
            "validity_days", explode_literals(range(1, max_validity_days + 1))
        )
        .groupBy(*group_cols)
        .agg(
            F.sum("copies").alias("coupons"),
            F.expr("sum(if(hours < 24 * validity_days, copies, 0)) AS responses"),
            F.expr(
                f"sum(if(hours < {24 * max_validity_days}, copies, 0)) AS all_responses"
            ),
        )
    )
    return (
        lookup(cumulative_counts, response_counts, "offer_id", how="inner")
        .groupBy(*response_counts.columns)
        .agg(percentile("hours", 50, count="responses").alias("median_hours"))
        .selectExpr(
            *group_cols,
            "coupons",
            "responses",
            "responses / coupons AS response_rate",
            "try_divide(responses, all_responses) AS captured_share",
            "median_hours",
        )
    )


def classify_redemption_outcomes(
    sends: DataFrame,
    redemptions: DataFrame,
    offers: DataFrame,
    orders: DataFrame,
    grace_hours: int = 168,
) -> DataFrame:
    """Count coupons per offer, channel and ``outcome``. Each coupon gets the first outcome that applies.

    - "used": the coupon was redeemed while valid.
    - "passed_over": the recipient placed a qualifying order without redeeming it.
    - "below_minimum": the recipient ordered before expiry, but below the minimum amount.
    - "too_late": the recipient ordered within ``grace_hours`` after expiry.
    - "no_order": none of the above.
    """
    coupons = materialize(
        compute_coupon_usage(sends, redemptions, offers).dropna(
            subset=["customer_id", "expires_at"]
        )
    )
    min_amounts = sorted({offer.min_order_amount for offer in collect_offers(offers)})
    min_amount_by_col = {
        f"next_from_{index}": minimum for index, minimum in enumerate(min_amounts)
    }
    order_events = orders.withColumns(
        {
            name: F.when(F.col(AMOUNT_COL) >= minimum, F.col("order_created_at"))
            for name, minimum in min_amount_by_col.items()
        }
    )
    aggregates = {"next_order": least("order_created_at")} | {
        name: least(name) for name in min_amount_by_col
    }
    with_next_orders = as_of(
        coupons,
        order_events,
        "customer_id",
        SEND_AND_ORDER_TIME_COLUMNS,
        aggregates,
        forward=True,
    )

    qualifying_times = (
        F.when(F.col("min_order_amount") == minimum, F.col(name))
        for name, minimum in min_amount_by_col.items()
    )
    next_qualifying_at = F.coalesce(*qualifying_times, F.lit(None))
    outcome = (
        F.when(F.col("used"), "used")
        .when(next_qualifying_at < F.col("expires_at"), "passed_over")
        .when(F.col("next_order") < F.col("expires_at"), "below_minimum")
        .when(F.col("next_order") < add_hours("expires_at", grace_hours), "too_late")
        .otherwise("no_order")
    )
    counts = with_next_orders.groupBy(
        "offer_id", "channel", outcome.alias("outcome")
    ).agg(F.count("*").alias("coupons"))
    total_sent = F.sum("coupons").over(Window.partitionBy("offer_id", "channel"))
    return counts.withColumn("coupon_share", F.col("coupons") / total_sent)


def attribute_orders(
    orders: DataFrame, sends: DataFrame, redemptions: DataFrame, offers: DataFrame
) -> DataFrame:
    """Attribute each order to its customer's latest valid coupon and flag whether it was ``redeemed`` on that order.

    Among coupons with the same validity duration, the latest sent is also the last to expire. Each order therefore
    has one candidate per duration, so a newer, expired coupon cannot mask an older one that is still valid.
    Ties on send time resolve to the highest coupon id.
    """
    coupon_struct = F.struct("sent_at", "coupon_id", "offer_id", "expires_at")
    durations = sorted({offer.validity_hours for offer in collect_offers(offers)}) or [
        0
    ]
    candidates = {
        f"candidate_{index}": F.when(F.col("validity_hours") == hours, coupon_struct)
        for index, hours in enumerate(durations)
    }
    order_events = orders.select("order_id", "customer_id", "order_created_at")
    with_candidates = as_of(
        order_events,
        with_offer_terms(sends, offers).withColumns(candidates),
        "customer_id",
        ("order_created_at", "sent_at"),
        {name: greatest(name) for name in candidates},
    )
    valid_candidates = (
        F.when(F.col(f"{name}.expires_at") > F.col("order_created_at"), F.col(name))
        for name in candidates
    )
    attributed = with_candidates.withColumn(
        "best", F.array_max(F.array(*valid_candidates))
    ).select(*order_events.columns, "best.coupon_id", "best.offer_id")
    redeemed_pairs = (
        redemptions.select("coupon_id", "order_id")
        .dropna()
        .distinct()
        .withColumn("redeemed", F.lit(True))
    )
    if not fits_broadcast(redeemed_pairs):
        # Materialize so that hot key detection does not recompute the as-of join.
        attributed = materialize(attributed)
    return lookup(attributed, redeemed_pairs, "coupon_id", "order_id").select(
        *attributed.columns, F.col("redeemed").isNotNull().alias("redeemed")
    )


def audit_redemptions(
    redemptions: DataFrame, sends: DataFrame, offers: DataFrame, orders: DataFrame
) -> DataFrame:
    """Return each redemption with seven rule violation flags. A rule that evaluates to null is not a violation."""
    unique_redemptions = redemptions.select(
        "redemption_id", "coupon_id", "customer_id", "order_id", "used_at"
    ).distinct()
    coupons = with_offer_terms(deduplicate_coupons(sends), offers).withColumnRenamed(
        "customer_id", "recipient"
    )
    first_uses = (
        redemptions.dropna(subset=["coupon_id", "used_at"])
        .groupBy("coupon_id")
        .agg(F.min(F.struct("used_at", "redemption_id")).alias("first_use"))
    )
    order_amounts = (
        prefilter_by_keys(orders, redemptions, "order_id")
        .groupBy("order_id")
        .agg(*named(order_amount=F.max(AMOUNT_COL), order_found=F.lit(True)))
    )

    hot_coupon_keys = HotKeys(redemptions, "coupon_id")
    enriched = lookup(
        unique_redemptions,
        coupons.withColumn("coupon_found", F.lit(True)),
        "coupon_id",
        hot=hot_coupon_keys,
    )
    enriched = lookup(enriched, first_uses, "coupon_id", hot=hot_coupon_keys)
    enriched = lookup(
        enriched, order_amounts, "order_id", hot=HotKeys(redemptions, "order_id")
    )
    rules = {
        "unknown_coupon": "coupon_found IS NULL",
        "unknown_order": "order_found IS NULL",
        "wrong_customer": "customer_id <> recipient",
        "too_early": "used_at < sent_at",
        "expired": "used_at >= expires_at",
        "below_minimum": "order_amount < min_order_amount",
        "reused": "struct(used_at, redemption_id) > first_use",
    }
    flags = (f"coalesce({rule}, false) AS {flag}" for flag, rule in rules.items())
    return enriched.selectExpr("redemption_id", "coupon_id", *flags)


def rank_merchants_by_coupon_spend(
    redemptions: DataFrame, orders: DataFrame, merchants: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each state's ``top_n`` merchants by total coupon discount, with their share of the state total.

    A redemption is attributed to the lowest ``merchant_id`` among its order's rows, and excluded if there is none.
    """
    unique_redemptions = redemptions.select(
        "redemption_id", "order_id", "customer_id", "discount_amount"
    ).distinct()
    order_merchants = (
        prefilter_by_keys(
            orders.dropna(subset=["order_id", "merchant_id"]), redemptions, "order_id"
        )
        .groupBy("order_id")
        .agg(F.min("merchant_id").alias("merchant_id"))
    )
    merchant_totals = (
        lookup(
            unique_redemptions,
            order_merchants,
            "order_id",
            how="inner",
            hot=HotKeys(redemptions, "order_id"),
        )
        .groupBy("merchant_id")
        .agg(
            F.count("*").alias("redemptions"),
            F.count_distinct("customer_id").alias("redeemers"),
            sum_or_zero(cents(F.col("discount_amount"))).alias("discount_cents"),
        )
    )
    with_location = materialize(
        merchant_totals.join(
            profiles.get_merchant_locations(merchants), "merchant_id", "left"
        )
    )
    # Spark applies the top-N limit per task before this window's shuffle; a windowed sum would prevent that.
    rank_window = Window.partitionBy("location").orderBy(
        F.desc("discount_cents"), "merchant_id"
    )
    top_merchants = with_location.withColumn(
        "place", F.row_number().over(rank_window)
    ).filter(F.col("place") <= top_n)
    state_totals = with_location.groupBy(F.col("location").alias("state")).agg(
        F.sum("discount_cents").alias("state_cents")
    )
    return top_merchants.join(state_totals, F.expr("location <=> state")).selectExpr(
        "merchant_id",
        "location",
        "place",
        "redemptions",
        "redeemers",
        "discount_cents",
        "try_divide(discount_cents, state_cents) AS location_share",
    )
