"""Test boundary conditions of coupon response and validity windows."""

from __future__ import annotations

from datetime import timedelta

import pytest

from promolift.analysis import coupons
from tests.frames import at, collect_multiset, collect_by_key, table

# Offer 1 is valid for a week with a minimum order of 25 reais; offer 2 is valid for a day with no minimum.
OFFERS = ("offer_id min_order_amount validity_hours", [(1, 25.0, 168), (2, 0.0, 24)])


def hour(offset_hours):
    return (
        None
        if offset_hours is None
        else at("2018-12-03") + timedelta(hours=offset_hours)
    )


def sends(spark, *rows):
    timestamped_rows = [
        (coupon_id, customer_id, offer_id, hour(sent_hour), customer_id)
        for coupon_id, customer_id, offer_id, sent_hour in rows
    ]
    return table(
        spark,
        "coupon_sends",
        "coupon_id customer_id offer_id sent_at channel",
        timestamped_rows * 2,
    )


def orders(spark, *rows):
    timestamped_rows = [
        (order_id, customer_id, hour(order_hour), amount)
        for order_id, customer_id, order_hour, amount in rows
    ]
    return table(
        spark,
        "food_orders",
        "order_id customer_id order_created_at order_total_amount",
        timestamped_rows,
    )


def redemptions(spark, *rows):
    timestamped_rows = [
        (redemption_id, *row[:-1], hour(row[-1]))
        for redemption_id, row in enumerate(rows)
    ]
    return table(
        spark,
        "coupon_redemptions",
        "redemption_id coupon_id customer_id order_id used_at",
        timestamped_rows * 2,
    )


def test_response_is_first_order_in_half_open_window(spark):
    sends_df = sends(
        spark,
        (1, "a", 1, 0),
        (2, "b", 1, 0),
        (3, "b", 1, 1),
        (4, "a", 1, None),
        (5, None, 1, 0),
    )
    order_rows = [
        ("early", "a", -1),
        (None, "a", 0),
        ("z", "a", 0),
        ("edge", "b", 336),
        ("anonymous", None, 1),
    ]
    orders_df = orders(spark, *((*order, 9.0) for order in order_rows))
    actual = collect_multiset(
        coupons.responses(sends_df, orders_df),
        "coupon_id",
        "order_id",
        "response_seconds",
    )
    expected = [
        (1, "z", 0),
        (2, None, None),
        (3, "edge", 335 * 3600),
        (4, None, None),
        (5, None, None),
    ]
    assert sorted(actual.elements()) == expected


def test_attribution_falls_back_to_earlier_valid_coupon_when_later_one_expires(spark):
    sends_df = sends(
        spark, (1, "a", 1, 0), (2, "a", 2, 10), (3, "a", 2, 10), (4, "a", 99, 20)
    )
    orders_df = orders(
        spark,
        *(
            (str(order_hour), "a", order_hour, 30.0)
            for order_hour in (-1, 0, 10, 33, 34, 168, None)
        ),
    )
    redemptions_df = redemptions(spark, (3, "a", "10", 10), (2, "a", "33", 33))
    attributed_df = coupons.attribute_orders(
        orders_df, sends_df, redemptions_df, table(spark, "coupon_offers", *OFFERS)
    )
    assert {
        order_id: (row["coupon_id"], row["redeemed"])
        for order_id, row in collect_by_key(attributed_df, "order_id").items()
    } == {
        "-1": (None, False),
        "0": (1, False),
        "10": (3, True),
        "33": (3, False),
        "34": (1, False),
        "168": (None, False),
        "None": (None, False),
    }


def test_each_coupon_is_classified_by_first_matching_outcome(spark):
    outcomes = ["used", "passed_over", "below_minimum", "too_late", "no_order"]
    sends_df = sends(
        spark,
        *((coupon_id, outcome, 1, 0) for coupon_id, outcome in enumerate(outcomes)),
        (9, "used", 99, 0),
    )
    orders_df = orders(
        spark,
        ("o1", "passed_over", 1, 10.0),
        ("o2", "passed_over", 167, 25.0),
        ("o3", "below_minimum", 0, None),
        ("o4", "below_minimum", 168, 99.0),
        ("o5", "too_late", 168, 99.0),
        ("o6", "no_order", 336, 99.0),
    )
    redemptions_df = redemptions(
        spark, (0, "someone else", None, 0), (3, "too_late", "o5", 168)
    )
    outcomes_df = coupons.classify_redemption_outcomes(
        sends_df, redemptions_df, table(spark, "coupon_offers", *OFFERS), orders_df
    )
    assert set(collect_multiset(outcomes_df, "channel", "outcome", "coupons")) == {
        (outcome, outcome, 1) for outcome in outcomes
    }


def test_audit_flags_invalid_redemptions(spark):
    sends_df = sends(spark, *((coupon_id, "a", 1, 0) for coupon_id in range(1, 5)))
    orders_df = orders(
        spark, ("fine", "a", 1, 10.0), ("fine", "a", 1, 25.0), ("small", "a", 1, 24.99)
    )
    cases = {
        (1, "a", "fine", 0): set(),
        (1, "b", "fine", 0): {"wrong_customer", "reused"},
        (1, None, "fine", None): set(),
        (2, "a", "small", -1): {"too_early", "below_minimum"},
        (3, "a", None, 168): {"expired", "unknown_order"},
        (77, "a", "fine", 1): {"unknown_coupon"},
        (77, "a", "fine", 2): {"unknown_coupon", "reused"},
        (None, "a", "fine", 3): {"unknown_coupon"},
    }
    audit_df = coupons.audit_redemptions(
        redemptions(spark, *cases),
        sends_df,
        table(spark, "coupon_offers", *OFFERS),
        orders_df,
    )
    rows = collect_by_key(audit_df, "redemption_id")
    actual_flags = [
        {flag for flag, value in rows[redemption_id].items() if value is True}
        for redemption_id in range(len(cases))
    ]
    assert actual_flags == list(cases.values())


def test_collect_offers_raises_instead_of_truncating_when_over_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(coupons, "MAX_OFFERS", 1)
    with pytest.raises(ValueError):
        coupons.collect_offers(table(spark, "coupon_offers", *OFFERS))
