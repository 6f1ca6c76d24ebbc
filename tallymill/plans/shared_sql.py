"""DuckDB SQL for the CTEs, expressions and statistical tests shared across reports."""

CURRENT_ORDERS_CTE = """
current_orders AS (
    SELECT * FROM web_orders
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY revision DESC) = 1
)"""

PAID = f"""{CURRENT_ORDERS_CTE},
paid AS (
    SELECT *, date_trunc('month', ordered_at)::DATE AS order_month
    FROM current_orders WHERE order_status = 'paid' AND revenue IS NOT NULL
)"""

USERS_CTE = """
users AS (
    SELECT user_id, visit_id, landing_url, started_at AS first_visit_at,
           date_trunc('month', started_at)::DATE AS cohort_month,
           coalesce(channel, 'unknown') AS channel, coalesce(device, 'unknown') AS device
    FROM visits WHERE user_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY started_at, visit_id) = 1
)"""

ATTRIBUTED_ORDERS_CTE = f"""{USERS_CTE}, {PAID},
counted AS (
    SELECT *, date_diff('month', cohort_month, order_month) AS lag_months
    FROM paid JOIN users USING (user_id) WHERE ordered_at >= first_visit_at
)"""

LAST_MONTH = "(SELECT date_trunc('month', max(started_at))::DATE FROM visits)"

_INTEGRATION_STEPS = 5000


def money(amount: str) -> str:
    return f"coalesce({amount}, 0)::DECIMAL(22, 2)"


def ratio(numerator: str, denominator: str) -> str:
    return f"(({numerator})::DOUBLE / nullif(({denominator})::DOUBLE, 0))"


def variance(value: str, condition: str = "true") -> str:
    """Build SQL for the sample variance of ``value`` over the rows matching ``condition``."""
    return f"var_samp(({value})::DOUBLE) FILTER ({condition})"


def _quadrature_mean(integrand: str) -> str:
    """Build SQL that averages ``integrand`` over angles in [0, pi/2], substituting each sine for ``{sine}``.

    The quadrature nodes are denser near 0, where the integrand changes rapidly for small test statistics.
    """
    midpoints = f"list_transform(range({_INTEGRATION_STEPS}), lambda i: (i + 0.5) * pi() / {_INTEGRATION_STEPS})"
    weighted = (
        f"(1 - cos(step)) * {integrand.format(sine='sin((step - sin(step)) / 2)')}"
    )
    return f"list_avg(list_transform({midpoints}, lambda step: {weighted}))"


def normal_p_value(z: str) -> str:
    return _quadrature_mean(f"exp(-pow(({z}) / {{sine}}, 2) / 2)")


def student_t_p_value(t: str, dof: str) -> str:
    return _quadrature_mean(f"pow(1 + pow({t} / {{sine}}, 2) / {dof}, -{dof} / 2)")


def pooled_z(successes_a: str, n_a: str, successes_b: str, n_b: str) -> str:
    pooled_rate = ratio(f"{successes_a} + {successes_b}", f"{n_a} + {n_b}")
    standard_error = f"sqrt({pooled_rate} * (1 - {pooled_rate}) * ({ratio('1', n_a)} + {ratio('1', n_b)}))"
    return ratio(
        f"{ratio(successes_b, n_b)} - {ratio(successes_a, n_a)}", standard_error
    )


def welch_test_sql(observations: str, group_by: str) -> str:
    """Build a Welch's t-test query for a table with ``treated``, ``x`` and the ``group_by`` columns."""
    dof = ratio(
        "pow(v_a + v_b, 2)", "pow(v_a, 2) / (n_a - 1) + pow(v_b, 2) / (n_b - 1)"
    )
    return f"""
    SELECT *, {student_t_p_value("t", "dof")} AS p_value FROM (
        SELECT *, mean_b - mean_a AS difference, nullif(sqrt(v_a + v_b), 0) AS error,
               difference / error AS t, {dof} AS dof
        FROM (
            SELECT {group_by}, count(x) FILTER (NOT treated) AS n_a, count(x) FILTER (treated) AS n_b,
                   avg(x) FILTER (NOT treated) AS mean_a, avg(x) FILTER (treated) AS mean_b,
                   {variance("x", "NOT treated")} / n_a AS v_a,
                   {variance("x", "treated")} / n_b AS v_b
            FROM {observations} GROUP BY {group_by}))"""


def mann_whitney_test_sql(observations: str, group_by: str) -> str:
    """Build a Mann-Whitney U test query for a table with ``treated``, ``x`` and the ``group_by`` columns."""
    u_variance = f"n_a * n_b / 12 * (n + 1 - {ratio('ties', 'n * (n - 1)')})"
    return f"""
    SELECT *, rank_sum - n_b * (n_b + 1) / 2 AS u,
           {ratio("u - n_a * n_b / 2", f"sqrt({u_variance})")} AS z
    FROM (
        SELECT {group_by}, count(*) AS n, sum(tied * tied - 1) AS ties,
               count(*) FILTER (NOT treated) AS n_a, count(*) FILTER (treated) AS n_b,
               avg(x) FILTER (NOT treated) AS mean_a, avg(x) FILTER (treated) AS mean_b,
               coalesce(sum(lowest + (tied - 1) / 2) FILTER (treated), 0) AS rank_sum
        FROM (SELECT *, rank() OVER (PARTITION BY {group_by} ORDER BY x) AS lowest,
                     count(*) OVER (PARTITION BY {group_by}, x) AS tied FROM {observations})
        GROUP BY {group_by})"""
