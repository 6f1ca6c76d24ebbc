"""DuckDB SQL implementations of the cohort reports."""

from tallymill.plans.shared_sql import (
    ATTRIBUTED_ORDERS_CTE,
    LAST_MONTH,
    USERS_CTE,
    money,
    normal_p_value,
    pooled_z,
    ratio,
)

RETURN_VISITS_CTE = """
returns AS (
    SELECT DISTINCT user_id, users.device, cohort_month,
           date_diff('month', cohort_month, started_at)::INT AS lag_months
    FROM visits JOIN users USING (user_id)
)"""

USER_COHORTS = f"""
WITH {USERS_CTE}
SELECT user_id, visit_id AS first_visit_id, first_visit_at, cohort_month,
       date_trunc('week', first_visit_at)::DATE AS cohort_week, channel, device
FROM users
"""

COHORT_RETENTION = f"""
WITH {USERS_CTE}, {RETURN_VISITS_CTE},
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM users GROUP BY 1)
SELECT cohort_month, lag_months, cohort_size, count(*) AS active_users,
       count(*) / cohort_size AS retention
FROM returns JOIN sizes USING (cohort_month) GROUP BY 1, 2, 3
"""

COHORT_CHURN_RATE = f"""
WITH {USERS_CTE}, {RETURN_VISITS_CTE},
cells AS (SELECT device, cohort_month, lag_months, count(*) AS active_users FROM returns GROUP BY ALL),
earlier AS (
    SELECT device, cohort_month, lag_months + 1 AS lag_months, active_users AS previous_users FROM cells
)
SELECT cells.*, previous_users, 1 - active_users / previous_users AS churn_rate
FROM cells LEFT JOIN earlier USING (device, cohort_month, lag_months)
"""

COHORT_LTV = f"""
WITH {ATTRIBUTED_ORDERS_CTE},
lags AS (
    SELECT cohort_month, count(*) AS cohort_size,
           unnest(generate_series(0, date_diff('month', cohort_month, {LAST_MONTH})))::INT AS lag
    FROM users GROUP BY 1
)
SELECT lags.cohort_month, lag AS lag_months, cohort_size,
       {money("sum(counted.revenue) FILTER (counted.lag_months = lag)")} AS revenue,
       {money("sum(counted.revenue)")} AS cumulative_revenue,
       {ratio("cumulative_revenue", "cohort_size")} AS ltv
FROM lags LEFT JOIN counted ON counted.cohort_month = lags.cohort_month AND counted.lag_months <= lag
GROUP BY 1, 2, 3
"""

DEVICE_RETENTION_TEST = f"""
WITH {USERS_CTE}, {RETURN_VISITS_CTE},
counts AS (
    SELECT cohort_month,
           count(*) FILTER (device = 'desktop' AND lag_months = 0) AS desktop_users,
           count(*) FILTER (device = 'mobile' AND lag_months = 0) AS mobile_users,
           count(*) FILTER (device = 'desktop' AND lag_months = 1) AS desktop_retained,
           count(*) FILTER (device = 'mobile' AND lag_months = 1) AS mobile_retained,
           {pooled_z("mobile_retained", "mobile_users", "desktop_retained", "desktop_users")} AS z
    FROM returns WHERE device IN ('desktop', 'mobile') AND cohort_month < {LAST_MONTH} GROUP BY 1
)
SELECT *, {normal_p_value("z")} AS p_value FROM counts
"""
