"""DuckDB SQL for the segment profile."""

from tallymill.plans.subscribers import MEASURES
from tallymill.plans.subscribers_sql import standardised

SEGMENT_PROFILE_SILHOUETTE = f"""
WITH points AS (
    SELECT *, coalesce(tariff, 'unknown') AS segment,
           [{", ".join(map(standardised, MEASURES))}] AS point
    FROM subscribers
),
coordinates AS (
    SELECT subscriber_id, segment, unnest(point) AS x, generate_subscripts(point, 1) AS axis FROM points
),
moments AS (
    SELECT segment AS target, axis, count(*) AS n, avg(x) AS mean, var_pop(x) AS spread
    FROM coordinates GROUP BY 1, 2
),
distances AS (
    SELECT subscriber_id, segment = target AS is_own, n, n * sum(pow(x - mean, 2) + spread) AS total
    FROM coordinates JOIN moments USING (axis) GROUP BY subscriber_id, segment, target, n
),
scores AS (
    SELECT subscriber_id, max(total / nullif(n - 1, 0)) FILTER (is_own) AS a,
           min(total / n) FILTER (NOT is_own) AS b,
           CASE WHEN b IS NULL THEN NULL WHEN a IS NULL OR greatest(a, b) < 1e-20 THEN 0
                ELSE (b - a) / greatest(a, b) END AS score
    FROM distances GROUP BY 1
)
SELECT segment, count(*) AS members, avg(churned::INT) AS churn_rate, avg(age) AS mean_age,
       avg(tenure_months) AS mean_tenure, avg(recent_visits) AS mean_recent_visits,
       avg(extra_spend) AS mean_extra_spend, avg(score) AS silhouette
FROM points JOIN scores USING (subscriber_id) GROUP BY 1
"""
