"""DuckDB SQL for the sales reports, using their default months and cutoff."""

from tallymill.plans.shared_sql import CURRENT_ORDERS_CTE, PAID, money, ratio

ORDERS_MONTH_EXTRACT = f"""
WITH {CURRENT_ORDERS_CTE}
SELECT * EXCLUDE (loaded_at) FROM current_orders WHERE strftime(ordered_at, '%Y-%m') = '2024-02'
"""

ORDER_VALUE_NORMALITY = f"""
WITH {PAID},
ranked AS (
    SELECT kind, count(*) OVER alike AS n, avg(x) OVER alike AS mean,
           stddev_samp(x) OVER alike AS deviation, {ratio("x - mean", "deviation")} AS z,
           row_number() OVER (alike ORDER BY x) AS i
    FROM (SELECT coalesce(category, 'unknown') AS kind, revenue::DOUBLE AS x FROM paid)
    WINDOW alike AS (PARTITION BY kind)
),
fitted AS (
    SELECT *, 0.5 + sign(z) / 2 * CASE WHEN abs(z) > 9 THEN 1 ELSE list_sum(list_transform(
               range(150), lambda k: exp(-z * z / 2 - lgamma(k + 1.5)) * pow(z * z / 2, k + 0.5)))
           END AS normal
    FROM ranked
),
distances AS (
    SELECT kind AS category, max(n) AS order_count, max(mean) AS mean_revenue,
           max(deviation) AS stddev_revenue,
           max(greatest(i / n - normal, normal - (i - 1) / n)) AS ks_distance
    FROM fitted GROUP BY 1
)
SELECT *, list_sum(list_transform(range(1, 200),
           lambda k: 2 * pow(-1, k - 1) * exp(-2 * order_count * pow(k * ks_distance, 2)))) AS p_value
FROM distances
"""

SHEET_PLAN_AGAINST_ACTUAL = f"""
WITH {PAID},
typed AS (
    SELECT *, translate(plan_text, ' ₽' || chr(160), '') AS bare,
           regexp_full_match(bare, '[0-9]{{1,12}}([.,][0-9][0-9]?)?') AS is_readable
    FROM report_sheet WHERE seller_id IS NOT NULL AND report_month IS NOT NULL
),
plans AS (
    SELECT seller_id, date_trunc('month', report_month)::DATE AS report_month,
           max(CASE WHEN is_readable THEN replace(bare, ',', '.')::DECIMAL(22, 2) END) AS planned,
           bool_or(is_readable IS false) AS has_unreadable
    FROM typed GROUP BY 1, 2
),
sales AS (SELECT seller_id, order_month AS report_month, sum(revenue) AS sold FROM paid GROUP BY 1, 2)
SELECT plans.*, {money("sold")} AS actual, {ratio("actual", "planned")} AS attainment
FROM plans LEFT JOIN sales USING (seller_id, report_month)
"""

MONTHLY_SHEET_REFRESH = f"""
WITH {PAID},
sales AS (
    SELECT seller_id, order_month, count(*) AS orders, {money("sum(revenue)")} AS sold
    FROM paid WHERE order_month = '2024-03-01' GROUP BY 1, 2
),
sheet AS (
    SELECT *, seller_id IS NOT NULL AND strftime(report_month, '%Y-%m') = '2024-03' AS is_due
    FROM report_sheet
)
SELECT seller_id, report_month, if(is_due, coalesce(orders, 0), order_count) AS order_count,
       if(is_due, coalesce(sold, 0), revenue)::DECIMAL(22, 2) AS revenue, plan_text, remark
FROM sheet LEFT JOIN sales USING (seller_id)
UNION ALL
SELECT *, NULL, NULL FROM sales ANTI JOIN (FROM sheet WHERE is_due) USING (seller_id)
"""

MONTHLY_REPORT_BACKFILL = f"""
WITH {PAID}
SELECT order_month AS report_month, coalesce(category, 'unknown') AS category, count(*) AS order_count,
       count(DISTINCT user_id) AS buyers, count(DISTINCT seller_id) AS sellers,
       {money("sum(revenue)")} AS revenue, {ratio("sum(revenue)", "count(*)")} AS mean_order
FROM paid GROUP BY 1, 2
"""

LATE_CHANGE_MONTH_REFRESH = f"""
WITH states AS (
    SELECT * FROM (SELECT *, unnest([true, false]) AS is_old FROM web_orders)
    WHERE NOT is_old OR loaded_at < '2024-04-01'
    QUALIFY row_number() OVER (PARTITION BY is_old, order_id ORDER BY revision DESC) = 1
)
SELECT date_trunc('month', ordered_at)::DATE AS report_month,
       count(revenue) FILTER (is_old) AS old_orders, count(revenue) FILTER (NOT is_old) AS new_orders,
       {money("sum(revenue) FILTER (is_old)")} AS old_revenue,
       {money("sum(revenue) FILTER (NOT is_old)")} AS new_revenue
FROM states WHERE order_status = 'paid' GROUP BY 1
HAVING old_orders <> new_orders OR old_revenue <> new_revenue
"""
