"""DuckDB SQL implementations of the audience reports."""

from tallymill.plans.shared_sql import (
    USERS_CTE,
    mann_whitney_test_sql,
    normal_p_value,
    ratio,
)

_DAYS_CTE = """
days AS (
    SELECT unnest(generate_series(min(started_at)::DATE, max(started_at)::DATE, INTERVAL 1 DAY))
           ::DATE AS day
    FROM visits
),
user_days AS (SELECT DISTINCT user_id, started_at::DATE AS day FROM visits)"""

_SESSIONS_CTE = """
sessions AS (
    SELECT DISTINCT visit_id, coalesce(device, 'unknown') AS device,
           date_trunc('month', started_at)::DATE AS visit_month,
           (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS seconds
    FROM visits WHERE ended_at IS NOT NULL
)"""

MONTHLY_ACTIVE_USERS = f"""
WITH {USERS_CTE}
SELECT date_trunc('month', started_at)::DATE AS activity_month,
       count(DISTINCT user_id) AS mau,
       count(DISTINCT user_id) FILTER (started_at = first_visit_at) AS new_users,
       count(DISTINCT visits.visit_id) AS sessions,
       sessions / mau AS sessions_per_user
FROM visits JOIN users USING (user_id) GROUP BY 1
"""

DAILY_WEEKLY_ACTIVE_USERS = f"""
WITH {_DAYS_CTE}
SELECT 'day' AS grain, day AS period_start, count(user_id) AS active_users
FROM days LEFT JOIN user_days USING (day) GROUP BY 2
UNION ALL
SELECT 'week', date_trunc('week', day)::DATE, count(DISTINCT user_id)
FROM days LEFT JOIN user_days USING (day) GROUP BY 2
"""

AUDIENCE_STICKINESS = f"""
WITH {_DAYS_CTE}
SELECT date_trunc('month', day)::DATE AS activity_month,
       count(DISTINCT day)::INT AS observed_days,
       count(DISTINCT user_id) AS mau,
       count(user_id) / observed_days AS mean_dau,
       {ratio("mean_dau", "mau")} AS stickiness
FROM days LEFT JOIN user_days USING (day) GROUP BY 1
"""

ROLLING_ACTIVE_USERS = f"""
WITH {_DAYS_CTE}
SELECT days.day AS activity_date,
       count(DISTINCT user_id) FILTER (seen.day > days.day - 7) AS users_7d,
       count(DISTINCT user_id) AS users_30d
FROM days LEFT JOIN user_days seen ON seen.day BETWEEN days.day - 29 AND days.day GROUP BY 1
"""

SESSION_LENGTH_SUMMARY = f"""
WITH {_SESSIONS_CTE}
SELECT visit_month, device, count(*) AS sessions, avg(seconds) AS mean_seconds,
       stddev_samp(seconds) AS stddev_seconds, min(seconds) AS min_seconds,
       quantile_cont(seconds, 0.25) AS q1, quantile_cont(seconds, 0.5) AS median,
       quantile_cont(seconds, 0.75) AS q3, max(seconds) AS max_seconds
FROM sessions WHERE seconds >= 0 GROUP BY ALL
"""

SESSION_LENGTH_HISTOGRAM = f"""
WITH {_SESSIONS_CTE},
bins AS (SELECT device, count(*) AS total, unnest(range(62))::INT AS bin_no FROM sessions GROUP BY 1),
binned AS (SELECT *, least(greatest(floor(seconds / 60) + 1, 0), 61)::INT AS bin_no FROM sessions)
SELECT device, bin_no,
       CASE WHEN bin_no > 0 THEN 60 * (bin_no - 1) END AS from_seconds,
       CASE WHEN bin_no < 61 THEN 60 * bin_no END AS to_seconds,
       count(visit_id) AS sessions, count(visit_id) / total AS share
FROM bins LEFT JOIN binned USING (device, bin_no) GROUP BY device, bin_no, total
"""

DEVICE_SESSION_RANK_TEST = f"""
WITH {_SESSIONS_CTE},
compared AS (
    SELECT 1 AS everyone, device = 'desktop' AS treated, seconds AS x
    FROM sessions WHERE seconds >= 0 AND device IN ('desktop', 'mobile')
),
test AS (
    SELECT coalesce(max(n_b), 0) AS n_desktop, coalesce(max(n_a), 0) AS n_mobile,
           coalesce(max(u), 0) AS u, max({ratio("u", "n_a * n_b")}) AS superiority, max(z) AS z
    FROM ({mann_whitney_test_sql("compared", "everyone")})
)
SELECT *, {normal_p_value("z")} AS p_value FROM test
"""
