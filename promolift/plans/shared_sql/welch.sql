-- Welch's test on each row of "moments". The density is integrated over the tail by exp-sinh quadrature.
welch_errors AS (SELECT *, target_var / target_n AS a, control_var / control_n AS b FROM moments),
welch_statistics AS (
    SELECT *, (target_mean - control_mean) / sqrt(nullif(a + b, 0)) AS t_stat,
        nullif(a + b, 0) ** 2 / (a ** 2 / (target_n - 1) + b ** 2 / (control_n - 1)) AS dof
    FROM welch_errors
),
welch AS (
    SELECT * EXCLUDE (a, b),
        2 * if(dof > 1e4, exp(-0.25 / dof) / sqrt(2 * pi()),
               exp(lgamma((dof + 1) / 2) - lgamma(dof / 2)) / sqrt(dof * pi()))
        * list_sum(list_transform(
            list_transform({{quadrature}}, lambda node: {'y': (abs(t_stat) + node.x) ** 2 / dof, 'w': node.w}),
            lambda p: p.w * exp(-(dof + 1) / 2 * if(p.y < 1e-5, p.y - p.y ** 2 / 2 + p.y ** 3 / 3, ln(1 + p.y)))
        )) AS p_value
    FROM welch_statistics
)
