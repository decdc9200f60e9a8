"""Tail probabilities, evaluated in the JVM.

Spark SQL has no beta, gamma or error function, but Spark ships Apache Commons Math and ``try_reflect`` can call
it. Spark does not allow that call inside an aggregate or push filters through it, so compute p-values in the
final projection. Tails are computed directly rather than as 1 - CDF, which preserves the relative
accuracy of very small p-values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Above this many degrees of freedom, dof / (dof + t^2) is too close to 1 for the beta function.
NORMAL_APPROX_DOF = 100_000


def _special_function_sql(class_name: str, method: str, *args: str) -> str:
    args_sql = ", ".join(f"double({arg})" for arg in args)
    return f"double(try_reflect('org.apache.commons.math3.special.{class_name}', '{method}', {args_sql}))"


def _normal_p_value_sql(z: str) -> str:
    return _special_function_sql("Erf", "erfc", f"abs({z}) / sqrt(2)")


def normal_p_value(z: str) -> Column:
    """Return P(|Z| >= |z|) for a standard normal Z. ``z`` is a column name or SQL expression; nulls propagate."""
    return F.expr(f"CASE WHEN {z} IS NOT NULL THEN {_normal_p_value_sql(z)} END")


def chi_square_p_value(statistic: str, dof: str) -> Column:
    """Return P(X >= statistic) for a chi-square X, given column names or SQL expressions; null unless dof > 0."""
    tail_prob = _special_function_sql(
        "Gamma", "regularizedGammaQ", f"({dof}) / 2", f"({statistic}) / 2"
    )
    return F.expr(f"CASE WHEN {statistic} >= 0 AND {dof} > 0 THEN {tail_prob} END")


def student_t_p_value(t: str, dof: str) -> Column:
    """Return P(|T| >= |t|) for Student's T, given two column names. ``dof`` may be fractional.

    Small statistics use the complementary beta function, whose argument is more accurate in that range.
    Very large samples use the normalising transformation of Hill (1970), Algorithm 395.
    """
    t_squared = f"({t} * {t})"
    deviance = f"(({dof} - 0.5D) * log1p({t_squared} / {dof}))"
    z_approx = (
        f"sqrt({deviance}) * (1 + ({deviance} + 3) / (48 * pow({dof} - 0.5D, 2)))"
    )
    central_prob = _special_function_sql(
        "Beta",
        "regularizedBeta",
        f"{t_squared} / ({dof} + {t_squared})",
        "0.5",
        f"{dof} / 2",
    )
    tail_prob = _special_function_sql(
        "Beta", "regularizedBeta", f"{dof} / ({dof} + {t_squared})", f"{dof} / 2", "0.5"
    )
    return F.expr(f"""CASE WHEN {t} IS NULL OR {dof} IS NULL THEN NULL
                 WHEN {dof} > {NORMAL_APPROX_DOF} THEN {_normal_p_value_sql(z_approx)}
                 WHEN {t_squared} < 1 THEN 1 - {central_prob}
                 ELSE {tail_prob} END""")
