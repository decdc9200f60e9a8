"""Test column expressions against closed-form results and plain Python equivalents."""

from __future__ import annotations

import hashlib
import math
from datetime import date

import pytest
from pyspark.sql import functions as F

from promolift import Campaign
from promolift.functions import dates, distributions, hashing, labels, money
from tests.frames import at, create_df, collect_records


def evaluate_expression(spark, ddl, rows, expression):
    return [
        row["out"]
        for row in collect_records(
            create_df(spark, ddl, rows).select(expression.alias("out"))
        )
    ]


def test_student_t_p_value_matches_closed_forms(spark):
    t_stats = [0.0, 1e-7, 0.5, -1.0, 2.0, 40.0, 1e6]
    expected = [2 / math.pi * math.atan2(1, abs(t)) for t in t_stats]
    expected += [
        2 / (math.sqrt(t * t + 2) * (math.sqrt(t * t + 2) + abs(t))) for t in t_stats
    ]
    rows = [(t, dof) for dof in (1.0, 2.0) for t in t_stats]
    p_values = evaluate_expression(
        spark, "t double, dof double", rows, distributions.student_t_p_value("t", "dof")
    )
    assert p_values == pytest.approx(expected, rel=1e-10, abs=0)


def test_student_t_p_value_converges_smoothly_to_normal(spark):
    dofs = [
        float(distributions.NORMAL_APPROX_DOF),
        distributions.NORMAL_APPROX_DOF + 1e-6,
        1e25,
    ]
    for t in (0.001, 1.5, 30.0):
        rows = [(t, dof) for dof in dofs]
        below, above, limit = evaluate_expression(
            spark,
            "t double, dof double",
            rows,
            distributions.student_t_p_value("t", "dof"),
        )
        assert above == pytest.approx(below, rel=1e-8, abs=0)
        assert limit == pytest.approx(math.erfc(t / math.sqrt(2)), rel=1e-10, abs=0)


def test_normal_p_value_preserves_tiny_values_and_nulls(spark):
    p_values = evaluate_expression(
        spark,
        "z double",
        [(0.0,), (-1.96,), (35.0,), (None,)],
        distributions.normal_p_value("z"),
    )
    assert p_values[:3] == pytest.approx(
        [math.erfc(z / math.sqrt(2)) for z in (0, 1.96, 35)], rel=1e-10, abs=0
    )
    assert p_values[3] is None


def test_chi_square_p_value_matches_closed_forms(spark):
    rows = [(0.0, 1), (3.0, 1), (900.0, 2), (None, 2), (1.0, 0)]
    p_values = evaluate_expression(
        spark, "x double, dof int", rows, distributions.chi_square_p_value("x", "dof")
    )
    assert p_values[:3] == pytest.approx(
        [1, math.erfc(math.sqrt(1.5)), math.exp(-450)], rel=1e-10, abs=0
    )
    assert p_values[3:] == [None, None]


def test_cents_are_exact_and_round_half_away_from_zero(spark):
    amounts = [(0.29,), (1.15,), (0.125,), (-0.125,), (-19.99,), (0.0,), (None,)]
    assert evaluate_expression(spark, "x double", amounts, money.cents(F.col("x"))) == [
        29,
        115,
        13,
        -13,
        -1999,
        0,
        None,
    ]
    edge_cases = [(39.995,), (69.995,), (-1.005,), (1e17,)]
    assert evaluate_expression(
        spark, "x double", edge_cases, money.cents(F.col("x"))
    ) == [4000, 7000, -101, None]


def test_percent_and_currency_formatting(spark):
    values = [(0.875,), (1234.5,), (None,)]
    assert evaluate_expression(
        spark, "x double", values, money.format_percent(F.col("x"))
    ) == ["87.50%", "123450.00%", None]
    assert evaluate_expression(
        spark, "x double", values, money.format_reais(F.col("x"))
    ) == ["R$0.88", "R$1234.50", None]


def test_value_at_threshold_gets_higher_tier(spark):
    amounts = [(39.99,), (40.0,), (69.99,), (70.0,), (None,)]
    tiers_by_amount = evaluate_expression(
        spark, "x double", amounts, labels.tier_for_amount(F.col("x"), Campaign())
    )
    assert tiers_by_amount == ["Bronze", "Prata", "Prata", "Ouro", "Bronze"]
    totals = [(11999, 3), (12000, 3), (21000, 3), (-500, 1), (0, 0)]
    tiers_by_mean = evaluate_expression(
        spark,
        "cents long, n long",
        totals,
        labels.tier_for_mean_ticket("cents", "n", Campaign()),
    )
    assert tiers_by_mean == ["Bronze", "Prata", "Ouro", "Bronze", None]


def test_dates_are_utc_in_any_session_time_zone(any_size):
    timestamps = [
        (at(text),)
        for text in (
            "2018-11-30T23:59:59.999999",
            "2018-12-01",
            "2019-02-01",
            "1969-12-31T23:00",
        )
    ]
    assert evaluate_expression(
        any_size, "t timestamp", timestamps, Campaign().during.holds("t")
    ) == [False, True, False, False]
    assert evaluate_expression(
        any_size, "t timestamp", timestamps, dates.utc_date("t")
    ) == [ts.date() for (ts,) in timestamps]
    assert evaluate_expression(
        any_size, "t timestamp", timestamps, dates.utc_hour("t")
    ) == [23, 0, 0, 23]


def test_local_time_applies_dst_and_accepts_only_iana_zones(spark):
    summer = at("2018-12-15T12:00")
    winter = at("2018-10-15T12:00")
    invalid_rows = [
        (summer, zone)
        for zone in ("america/sao_paulo", "America/Manaus ", "-03:00", "PST", "", None)
    ]
    rows = [
        (summer, "America/Sao_Paulo"),
        (winter, "America/Sao_Paulo"),
        (summer, "EST"),
        *invalid_rows,
    ]
    local_times = evaluate_expression(
        spark, "t timestamp, zone string", rows, dates.to_local_time(spark, "t", "zone")
    )
    assert [ts and ts.hour for ts in local_times] == [10, 9, 7] + [None] * len(
        invalid_rows
    )


def test_get_full_months_excludes_partial_months():
    months = dates.get_full_months(date(2018, 10, 2), date(2019, 2, 15))
    assert [month.start for month in months] == [
        date(2018, 11, 1),
        date(2018, 12, 1),
        date(2019, 1, 1),
    ]
    assert months[1].end == date(2019, 1, 1)


def test_hashes_are_reproducible_outside_spark(spark):
    ids = ["a", "A ", "ação", "", *map(str, range(20))]
    rows = [(customer_id,) for customer_id in ids]
    expected_buckets = [
        int(hashlib.md5(f"salt:{customer_id}".encode()).hexdigest()[:8], 16) % 100
        for customer_id in ids
    ]
    assert (
        evaluate_expression(
            spark, "customer_id string", rows, hashing.hash_bucket("salt", 100)
        )
        == expected_buckets
    )
    expected_held_out = [
        hashlib.md5(customer_id.encode()).hexdigest()[0] in "0123"
        for customer_id in ids
    ]
    assert (
        evaluate_expression(spark, "customer_id string", rows, hashing.is_held_out())
        == expected_held_out
    )
