"""Test the two-sample hypothesis tests and the summary statistics they use."""

from __future__ import annotations

import math
import statistics
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from promolift.operators.inference import compare_means, proportion_test
from promolift.operators.summaries import (
    pooled_arm_moments,
    replicate_summaries,
    summarize,
)
from tests.frames import create_df, collect_by_key, collect_single_row

SAMPLES = st.lists(
    st.integers(-2_000, 50_000).map(lambda cents: cents / 100),
    min_size=2,
    max_size=12,
    unique=True,
)


def run_welch_cases(spark, **cases):
    rows = [
        (name, arm, float(value))
        for name, samples in cases.items()
        for arm, sample in zip(("target", "control"), samples)
        for value in sample
    ]
    return collect_by_key(
        compare_means(
            create_df(spark, "name string, is_target string, v double", rows),
            "v",
            ["name"],
        ),
        "name",
    )


@settings(max_examples=12, deadline=None, database=None, derandomize=True)
@given(target=SAMPLES, control=SAMPLES)
def test_welch_test_matches_formula_and_is_symmetric_and_scale_invariant(
    spark, target, control
):
    scaled = [[value * 1e3 for value in sample] for sample in (target, control)]
    results = run_welch_cases(
        spark, plain=(target, control), swapped=(control, target), scaled=scaled
    )
    a, b = (statistics.variance(sample) / len(sample) for sample in (target, control))
    t_stat = (statistics.mean(target) - statistics.mean(control)) / math.sqrt(a + b)
    dof = (a + b) ** 2 / (a**2 / (len(target) - 1) + b**2 / (len(control) - 1))
    for name, sign in (("plain", 1), ("swapped", -1), ("scaled", 1)):
        assert results[name]["t_stat"] == pytest.approx(sign * t_stat, abs=1e-9)
        assert results[name]["dof"] == pytest.approx(dof)
        assert results[name]["p_value"] == pytest.approx(results["plain"]["p_value"])


def test_welch_test_returns_null_only_when_undefined(spark):
    results = run_welch_cases(
        spark,
        absent=([1, 2], []),
        single=([1, 2], [3]),
        flat=([0.1] * 49, [0.7] * 23),
        one_flat=([5, 5], [1, 2, 3]),
    )
    for name in ("absent", "single", "flat"):
        assert [results[name][column] for column in ("t_stat", "dof", "p_value")] == [
            None
        ] * 3
    assert results["absent"]["control_n"] == 0
    assert results["one_flat"]["dof"] == pytest.approx(2)


def test_proportion_test(spark):
    rows = [
        ("mixed", 3, 4, 2, 4),
        ("everyone", 4, 4, 2, 2),
        ("no one", 0, 4, 0, 4),
        ("empty arm", 1, 4, 0, 0),
    ]
    counts_df = create_df(
        spark,
        "name string, target_hits long, target_n long, control_hits long, control_n long",
        rows,
    )
    results = {
        name: (row["z_stat"], row["p_value"])
        for name, row in collect_by_key(proportion_test(counts_df), "name").items()
    }
    assert results.pop("mixed") == pytest.approx((0.730297, 0.465209), abs=1e-6)
    assert set(results.values()) == {(None, None)}


def test_pooled_variance_is_numerically_stable_with_skewed_weights_and_large_mean(
    spark,
):
    values_by_weight = {
        10**12: [1e6 + 0.25] * 2,
        3: [1e6 - 2, 1e6 + 1.5, None],
        2: [1e6, 1e6 + 4, 1e6 + 5],
        7: [None],
    }
    df = create_df(
        spark,
        "times long, v double",
        [
            (weight, value)
            for weight, values in values_by_weight.items()
            for value in values
        ],
    )
    summaries = replicate_summaries(
        df.groupBy("times").agg(*summarize("v")), F.col("times")
    )
    pooled = collect_single_row(
        pooled_arm_moments(summaries.withColumn("is_target", F.lit("target")))
    )

    weighted = [
        (weight, Fraction(value))
        for weight, values in values_by_weight.items()
        for value in values
        if value is not None
    ]
    sample_size = sum(weight for weight, _ in weighted)
    mean = sum(weight * value for weight, value in weighted) / sample_size
    variance = sum(weight * (value - mean) ** 2 for weight, value in weighted) / (
        sample_size - 1
    )
    assert (pooled["target_n"], pooled["control_n"]) == (sample_size, 0)
    assert pooled["target_var"] == pytest.approx(float(variance), rel=1e-8, abs=0)
