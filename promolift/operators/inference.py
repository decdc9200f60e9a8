"""Two-sample tests between experiment arms, evaluated on each row of an aggregated DataFrame.

Observations are never collected to the driver: a test needs only each arm's count, mean and variance.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promolift.campaign import ARMS
from promolift.functions.distributions import normal_p_value, student_t_p_value
from promolift.functions.labels import is_in_arms, when_arm
from promolift.operators.shaping import pad_groups, stack_cases

MOMENT_COLUMNS = [f"{arm}_{moment}" for arm in ARMS for moment in ("n", "mean", "var")]
SIZE_COLUMNS = ["target_n", "control_n"]
MEAN_COLUMNS = ["target_mean", "control_mean"]
RATE_COLUMNS = ["target_rate", "control_rate"]

# A difference of variances this small relative to its terms is treated as floating-point noise.
CANCELLATION_TOLERANCE = 1e-13


def sample_variance(value: Column) -> Column:
    """Return a sample variance aggregate: null below two values, exactly 0 for equal values in any merge order."""
    return F.var_samp(value) * (F.min(value) < F.max(value)).cast("int")


def _moments(value: Column, prefix: str) -> list[Column]:
    return [
        F.count(value).alias(f"{prefix}_n"),
        F.avg(value).alias(f"{prefix}_mean"),
        sample_variance(value).alias(f"{prefix}_var"),
    ]


def arm_moments(value: Column | str) -> list[Column]:
    """Return the aggregates ``<arm>_n``, ``<arm>_mean`` and ``<arm>_var`` over each arm's non-null values."""
    return [moment for arm in ARMS for moment in _moments(when_arm(arm, value), arm)]


def arm_counts(suffix: str = "n", where: Column | None = None) -> list[Column]:
    """Return ``<arm>_<suffix>`` aggregates that count each arm's rows, optionally filtered by a condition."""
    return [
        F.count_if(is_in_arms(arm) if where is None else is_in_arms(arm) & where).alias(
            f"{arm}_{suffix}"
        )
        for arm in ARMS
    ]


def paired_moments(value: Column, covariate: Column, prefix: str) -> list[Column]:
    """Return aggregates for the moments of ``value`` and ``covariate`` (``<prefix>_x_*``) and their covariance."""
    covariance = F.covar_samp(value, covariate).alias(f"{prefix}_cov")
    return [*_moments(value, prefix), *_moments(covariate, f"{prefix}_x"), covariance]


def arm_paired_moments(value: Column | str, covariate: Column | str) -> list[Column]:
    """Return the ``paired_moments`` aggregates for each arm, prefixed with the arm name."""
    moments_by_arm = (
        paired_moments(when_arm(arm, value), when_arm(arm, covariate), arm)
        for arm in ARMS
    )
    return [moment for moments in moments_by_arm for moment in moments]


def residual_variance(prefix: str, slope: str) -> Column:
    """Compute the sample variance of value - slope * covariate from ``paired_moments``, without a second pass."""
    variance_sum = f"({prefix}_var + {slope} * {slope} * {prefix}_x_var)"
    residual = f"({variance_sum} - 2 * {slope} * {prefix}_cov)"
    return F.expr(
        f"if({variance_sum} = 0 OR {residual} <= {CANCELLATION_TOLERANCE} * {variance_sum}, 0D, {residual})"
    )


def welch_test(moments_df: DataFrame) -> DataFrame:
    """Add ``t_stat``, ``dof`` and the two-sided ``p_value`` of Welch's test, target minus control.

    ``moments_df`` must have the columns from ``arm_moments``. The results are null if an arm has fewer than
    two values or both arms have zero variance.
    """
    target_se_sq, control_se_sq = (
        f"try_divide({arm}_var, double({arm}_n))" for arm in ARMS
    )
    variance = f"({target_se_sq} + {control_se_sq})"
    inverse_dof = (
        f"try_divide(pow(try_divide({target_se_sq}, {variance}), 2), double(target_n) - 1)"
        f" + try_divide(pow(try_divide({control_se_sq}, {variance}), 2), double(control_n) - 1)"
    )
    stats_df = moments_df.selectExpr(
        "*",
        f"try_divide(target_mean - control_mean, sqrt({variance})) AS t_stat",
        f"try_divide(1, {inverse_dof}) AS dof",
    )
    return stats_df.withColumn("p_value", student_t_p_value("t_stat", "dof"))


def proportion_test(
    counts_df: DataFrame, hits: str = "hits", size: str = "n"
) -> DataFrame:
    """Add each ``<arm>_rate``, plus the ``z_stat`` and ``p_value`` of a pooled two-sided z-test between them.

    ``counts_df`` must have the columns ``<arm>_<hits>`` and ``<arm>_<size>``. No continuity correction is applied.
    The test results are null if an arm is empty or the pooled rate is 0 or 1.
    """
    pooled_rate = (
        f"try_divide(target_{hits} + control_{hits}, target_{size} + control_{size})"
    )
    variance = f"{pooled_rate} * (1 - {pooled_rate}) * (try_divide(1, target_{size}) + try_divide(1, control_{size}))"
    return (
        counts_df.selectExpr(
            "*",
            *(f"try_divide({arm}_{hits}, {arm}_{size}) AS {arm}_rate" for arm in ARMS),
        )
        .selectExpr(
            "*", f"try_divide(target_rate - control_rate, sqrt({variance})) AS z_stat"
        )
        .withColumn("p_value", normal_p_value("z_stat"))
    )


def compare_means(
    df: DataFrame, value: Column | str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the ``arm_moments`` of a value per group and compare the arms with Welch's test."""
    return welch_test(df.groupBy(*by).agg(*arm_moments(value)))


def compare_rates(
    df: DataFrame, condition: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Compute each arm's proportion of rows matching ``condition`` per group and compare them with a z-test."""
    return proportion_test(
        df.groupBy(*by).agg(*arm_counts(), *arm_counts("hits", condition))
    )


def compare_ratios(
    units_df: DataFrame, numerator: str, denominator: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the ratio of sums ``<arm>_ratio`` per group, with ``std_error``, ``z_stat`` and ``p_value``.

    Use this to test a per-order metric when customers, not orders, were randomised: given one row per customer,
    the delta method yields standard errors that account for correlation between a customer's orders.
    """
    target_variance, control_variance = (
        F.try_divide(
            residual_variance(arm, f"{arm}_ratio"),
            F.expr(f"{arm}_n * pow({arm}_x_mean, 2)"),
        )
        for arm in ARMS
    )
    return (
        units_df.groupBy(*by)
        .agg(*arm_paired_moments(numerator, denominator))
        .selectExpr(
            "*",
            *(f"try_divide({arm}_mean, {arm}_x_mean) AS {arm}_ratio" for arm in ARMS),
        )
        .withColumn("std_error", F.sqrt(target_variance + control_variance))
        .selectExpr(
            "*", "try_divide(target_ratio - control_ratio, std_error) AS z_stat"
        )
        .withColumn("p_value", normal_p_value("z_stat"))
    )


def compare_metrics(
    df: DataFrame, key: str, metrics: Mapping[object, Column]
) -> DataFrame:
    """Run ``compare_means`` on several metrics in one pass. Always returns one row per metric, labelled in ``key``."""
    cases = {
        label: {"value": metric.cast("double")} for label, metric in metrics.items()
    }
    unpivoted_df = df.select("is_target", stack_cases(key, cases))
    return compare_means(pad_groups(unpivoted_df, **{key: metrics}), "value", [key])
