"""DuckDB SQL for web user churn labels and features, using the default cutoff."""

from tallymill.plans.shared_sql import PAID, money

USER_CHURN_LABELS = f"""
WITH {PAID},
activity AS (
    SELECT user_id, started_at AS moment FROM visits UNION ALL SELECT user_id, ordered_at FROM paid
)
SELECT user_id, max(moment) FILTER (moment < '2024-04-01') AS last_active_at,
       min(moment) FILTER (moment >= '2024-04-01') AS next_active_at, next_active_at IS NULL AS churned
FROM activity WHERE user_id IS NOT NULL GROUP BY 1 HAVING last_active_at IS NOT NULL
"""

USER_CHURN_FEATURES = f"""
WITH known_orders AS (
    SELECT * FROM web_orders WHERE loaded_at < '2024-04-01'
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY revision DESC) = 1
),
buying AS (
    SELECT user_id, count(revenue) AS orders, sum(revenue) AS spent
    FROM known_orders WHERE order_status = 'paid' AND ordered_at < '2024-04-01' GROUP BY 1
),
browsing AS (
    SELECT user_id, coalesce(first(channel ORDER BY started_at, visit_id), 'unknown') AS channel,
           (DATE '2024-04-01' - min(started_at)::DATE)::INT AS tenure_days,
           (DATE '2024-04-01' - max(started_at)::DATE)::INT AS recency_days,
           count(DISTINCT visit_id) AS sessions,
           count(DISTINCT visit_id) FILTER (started_at >= DATE '2024-04-01' - 30) AS sessions_30d,
           count(DISTINCT started_at::DATE) AS active_days
    FROM visits WHERE user_id IS NOT NULL AND greatest(started_at, loaded_at) < '2024-04-01' GROUP BY 1
)
SELECT browsing.*, coalesce(orders, 0) AS order_count, {money("spent")} AS revenue
FROM browsing LEFT JOIN buying USING (user_id)
"""
