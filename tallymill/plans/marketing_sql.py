"""DuckDB SQL implementations of the marketing reports."""

from tallymill.plans.cohorts_sql import RETURN_VISITS_CTE
from tallymill.plans.shared_sql import (
    ATTRIBUTED_ORDERS_CTE,
    LAST_MONTH,
    PAID,
    USERS_CTE,
    money,
    normal_p_value,
    ratio,
)

_SPEND_CTE = """
costs AS (
    SELECT coalesce(channel, 'unknown') AS channel,
           date_trunc('month', cost_date)::DATE AS cohort_month, sum(spend) AS spent
    FROM (SELECT DISTINCT * FROM ad_costs) GROUP BY 1, 2
)"""

_USER_PURCHASES_CTE = f"""{ATTRIBUTED_ORDERS_CTE},
buying AS (
    SELECT users.*, earned, (epoch_us(first_order_at) - epoch_us(first_visit_at)) / 3.6e9 AS hours
    FROM users LEFT JOIN (
        SELECT user_id, sum(revenue) AS earned, min(ordered_at) AS first_order_at
        FROM counted GROUP BY 1
    ) USING (user_id)
)"""

MONTHLY_UNIT_METRICS = f"""
WITH {PAID},
activity AS (
    SELECT user_id, order_month AS activity_month, revenue AS amount FROM paid
    UNION ALL SELECT user_id, date_trunc('month', started_at)::DATE, NULL FROM visits
)
SELECT activity_month, count(DISTINCT user_id) AS active_users,
       count(DISTINCT user_id) FILTER (amount IS NOT NULL) AS buyers,
       count(amount) AS order_count, {money("sum(amount)")} AS revenue,
       {ratio("revenue", "active_users")} AS arpu, {ratio("revenue", "buyers")} AS arppu,
       {ratio("revenue", "order_count")} AS mean_order,
       order_count / active_users AS orders_per_user, buyers / active_users AS conversion
FROM activity WHERE user_id IS NOT NULL GROUP BY 1
"""

TIME_TO_FIRST_ORDER = f"""
WITH {_USER_PURCHASES_CTE}
SELECT channel, count(*) AS users, count(hours) AS buyers, count(hours) / count(*) AS conversion,
       count(*) FILTER (hours < 24) AS first_day_buyers,
       quantile_cont(hours, 0.5) AS median_hours, quantile_cont(hours, 0.9) AS p90_hours
FROM buying GROUP BY 1
"""

CHANNEL_CONVERSION_CHI_SQUARE = f"""
WITH {_USER_PURCHASES_CTE},
by_channel AS (
    SELECT count(*) AS n, count(earned) AS hits, sum(hits) OVER () / sum(n) OVER () AS rate
    FROM buying GROUP BY channel
),
test AS (
    SELECT coalesce(sum(n), 0)::BIGINT AS users, coalesce(sum(hits), 0)::BIGINT AS buyers,
           count(*)::INT AS channels, channels - 1 AS dof,
           CASE WHEN dof > 0
                THEN sum({ratio("pow(hits - n * rate, 2)", "n * rate * (1 - rate)")}) END AS chi_square
    FROM by_channel
)
SELECT *,
       dof % 2 * {normal_p_value("sqrt(chi_square)")} + coalesce(list_sum(list_transform(
           range(dof % 2, dof, 2),
           lambda j: exp(-chi_square / 2 - lgamma(j / 2 + 1)) * pow(chi_square / 2, j / 2))), 0)
           AS p_value,
       sqrt(chi_square / users) AS cramers_v
FROM test
"""

CHANNEL_ROMI_CURVE = f"""
WITH {ATTRIBUTED_ORDERS_CTE}, {_SPEND_CTE},
lags AS (
    SELECT channel, cohort_month, count(*) AS joined,
           unnest(generate_series(0, date_diff('month', cohort_month, {LAST_MONTH})))::INT AS lag
    FROM users GROUP BY 1, 2
)
SELECT channel, cohort_month, lag AS lag_months, joined AS users, {money("max(spent)")} AS spend,
       {money("sum(revenue) FILTER (counted.lag_months <= lag)")} AS cumulative_revenue,
       {ratio("spend", "joined")} AS cac, {ratio("cumulative_revenue", "joined")} AS ltv,
       {ratio("cumulative_revenue - spend", "spend")} AS romi
FROM lags LEFT JOIN costs USING (channel, cohort_month) LEFT JOIN counted USING (channel, cohort_month)
GROUP BY 1, 2, 3, 4
"""

CHANNEL_PAYBACK = f"""
WITH {ATTRIBUTED_ORDERS_CTE}, {_SPEND_CTE},
horizon AS (SELECT {LAST_MONTH} - INTERVAL 5 MONTH),
lags AS (
    SELECT channel, {money("sum(spent)")} AS spend, unnest(range(6))::INT AS lag
    FROM costs WHERE cohort_month <= (FROM horizon) GROUP BY 1 HAVING sum(spent) > 0
),
curve AS (
    SELECT channel, spend, lag, {money("sum(revenue) FILTER (lag_months <= lag)")} AS earned
    FROM lags LEFT JOIN (FROM counted WHERE cohort_month <= (FROM horizon)) USING (channel)
    GROUP BY 1, 2, 3
),
sizes AS (SELECT channel, count(*) AS n FROM users WHERE cohort_month <= (FROM horizon) GROUP BY 1),
channels AS (
    SELECT channel, coalesce(max(n), 0) AS users, spend, max(earned) FILTER (lag = 5) AS revenue,
           {ratio("spend", "max(n)")} AS cac, {ratio("revenue - spend", "spend")} AS romi,
           min(lag) FILTER (earned >= spend) AS payback_lag
    FROM curve LEFT JOIN sizes USING (channel) GROUP BY channel, spend
)
SELECT *, row_number() OVER (ORDER BY romi DESC, channel)::INT AS place FROM channels
"""

CAMPAIGN_ROMI = f"""
WITH {_USER_PURCHASES_CTE},
brought AS (
    SELECT regexp_extract(landing_url, '[?&]utm_campaign=([^&#]*)', 1) AS campaign,
           count(*) AS n, sum(earned) AS earned
    FROM buying WHERE campaign <> '' GROUP BY 1
),
costs AS (SELECT campaign, sum(spend) AS spent FROM (SELECT DISTINCT * FROM ad_costs) GROUP BY 1)
SELECT campaign, coalesce(n, 0) AS users, {money("earned")} AS revenue, {money("spent")} AS spend,
       {ratio("spend", "n")} AS cac, {ratio("revenue - spend", "spend")} AS romi
FROM brought FULL JOIN costs USING (campaign)
"""

MARKETING_COST_ANALYSIS = f"""
WITH {_USER_PURCHASES_CTE}, {_SPEND_CTE}, {RETURN_VISITS_CTE},
brought AS (
    SELECT channel, cohort_month, count(*) AS n, count(earned) AS paying, sum(earned) AS earned,
           count(*) FILTER (user_id IN (SELECT user_id FROM returns WHERE lag_months = 1)) AS kept
    FROM buying GROUP BY 1, 2
)
SELECT channel, cohort_month, coalesce(n, 0) AS users, coalesce(paying, 0) AS buyers,
       {money("earned")} AS revenue, {money("spent")} AS spend,
       {ratio("spend", "n")} AS cac, {ratio("revenue", "n")} AS ltv,
       {ratio("revenue - spend", "spend")} AS romi,
       CASE WHEN cohort_month < {LAST_MONTH} THEN kept / n END AS retention
FROM brought FULL JOIN costs USING (channel, cohort_month)
"""

MULTI_TOUCH_ATTRIBUTION = f"""
WITH {PAID}, {_SPEND_CTE},
touches AS (
    SELECT order_month, revenue, if(visit_id IS NULL, 'unattributed', coalesce(channel, 'unknown')) AS channel,
           row_number() OVER (PARTITION BY order_id ORDER BY started_at, visit_id) AS place,
           count(*) OVER (PARTITION BY order_id) AS n
    FROM paid LEFT JOIN (SELECT DISTINCT * FROM visits) AS visit
      ON visit.user_id = paid.user_id AND started_at BETWEEN ordered_at - INTERVAL 720 HOURS AND ordered_at
),
entries AS (
    SELECT unnest(['first', 'last', 'linear']) AS model, order_month AS report_month, channel,
           unnest([(place = 1)::DOUBLE, (place = n)::DOUBLE, 1 / n]) AS part, revenue AS amount
    FROM touches
    UNION ALL BY NAME
    SELECT unnest(['first', 'last', 'linear']) AS model, cohort_month AS report_month, channel, spent FROM costs
)
SELECT model, report_month, channel, coalesce(sum(part), 0) AS credited_orders,
       coalesce(sum(part * amount), 0) AS revenue, {money("sum(spent)")} AS spend,
       {ratio("revenue - spend", "spend")} AS romi
FROM entries WHERE part IS DISTINCT FROM 0 GROUP BY 1, 2, 3
"""

_VISITS_AS_OF_CUTOFF = (
    "FROM (FROM visits WHERE greatest(loaded_at, started_at) < '2024-02-01')"
)
_ORDERS_AS_OF_CUTOFF = (
    "FROM (FROM web_orders WHERE greatest(loaded_at, ordered_at) < '2024-02-01')"
)
_SIX_MONTH_REVENUE_SUBQUERY = f"""(
    WITH {PAID}
    SELECT user_id, sum(revenue) AS revenue FROM paid JOIN users USING (user_id)
    WHERE ordered_at >= first_visit_at AND ordered_at < cohort_month + INTERVAL 6 MONTHS GROUP BY 1
)"""

# Covers only the columns of young_cohort_ltv_forecast that are independent of the forecasting method.
YOUNG_COHORT_REVENUE = f"""
WITH {USERS_CTE.replace("FROM visits", _VISITS_AS_OF_CUTOFF)},
known AS {_SIX_MONTH_REVENUE_SUBQUERY.replace("FROM web_orders", _ORDERS_AS_OF_CUTOFF)},
actual AS {_SIX_MONTH_REVENUE_SUBQUERY}
SELECT channel, cohort_month, count(*) AS users, {money("sum(known.revenue)")} AS known_revenue,
       {money("sum(actual.revenue)")} AS actual_revenue
FROM users LEFT JOIN known USING (user_id) LEFT JOIN actual USING (user_id)
WHERE cohort_month >= '2023-09-01' GROUP BY 1, 2
"""
