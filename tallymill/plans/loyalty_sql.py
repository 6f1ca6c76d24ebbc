"""DuckDB SQL implementations of the loyalty reports."""

from tallymill.plans.shared_sql import money, ratio, student_t_p_value, welch_test_sql

RECEIPTS_CTE = """
sales AS (
    SELECT receipt_id, sold_at, shop, customer_id, is_member,
           sum(quantity::DECIMAL(20, 0) * unit_price) AS amount, sum(quantity) AS items
    FROM (SELECT DISTINCT * FROM receipt_lines WHERE quantity > 0 AND unit_price > 0) GROUP BY ALL
)"""

RECEIPT_DUPLICATE_KEYS = """
SELECT receipt_id, line_no, count(*) AS row_count, count(DISTINCT line) AS distinct_rows,
       row_count - distinct_rows AS extra_copies, distinct_rows > 1 AS is_conflict
FROM receipt_lines line GROUP BY 1, 2 HAVING count(*) > 1
"""

RECEIPT_HOUR_WEEKDAY_MATRIX = f"""
WITH {RECEIPTS_CTE}
SELECT shop, hour(sold_at)::INT AS hour_of_day,
       count(*) FILTER (isodow(sold_at) = 1) AS mon, count(*) FILTER (isodow(sold_at) = 2) AS tue,
       count(*) FILTER (isodow(sold_at) = 3) AS wed, count(*) FILTER (isodow(sold_at) = 4) AS thu,
       count(*) FILTER (isodow(sold_at) = 5) AS fri, count(*) FILTER (isodow(sold_at) = 6) AS sat,
       count(*) FILTER (isodow(sold_at) = 7) AS sun
FROM sales GROUP BY 1, 2
"""

LOYALTY_MONTHLY_COMPARISON = f"""
WITH {RECEIPTS_CTE}
SELECT date_trunc('month', sold_at)::DATE AS sale_month,
       count(*) FILTER (is_member) AS member_receipts,
       count(*) FILTER (NOT is_member) AS other_receipts,
       {money("sum(amount) FILTER (is_member)")} AS member_revenue,
       {money("sum(amount) FILTER (NOT is_member)")} AS other_revenue,
       {ratio("member_revenue", "member_receipts")} AS member_mean,
       {ratio("other_revenue", "other_receipts")} AS other_mean,
       member_mean - other_mean AS difference, member_mean / other_mean AS ratio,
       {ratio("member_revenue", "sum(amount)")} AS member_share
FROM sales GROUP BY 1
"""

LOYALTY_SHOP_TESTS = f"""
WITH {RECEIPTS_CTE},
observed AS (SELECT shop, is_member AS treated, amount AS x FROM sales),
ranked AS (
    SELECT *, count(p_value) OVER () AS m, row_number() OVER (ORDER BY p_value) AS j
    FROM ({welch_test_sql("observed", "shop")})
)
SELECT shop, n_b AS n_member, n_a AS n_other, difference, t, p_value,
       CASE WHEN j <= m THEN least(max((m - j + 1) * p_value) OVER (ORDER BY j), 1) END AS p_holm,
       p_holm < 0.05 AS significant
FROM ranked
"""

LOYALTY_JOINING_EFFECT = f"""
WITH {RECEIPTS_CTE},
cards AS (SELECT customer_id, min(sold_at)::DATE AS joined FROM sales WHERE is_member GROUP BY 1),
means AS (
    SELECT avg(amount) FILTER (sold_at::DATE < joined) AS a, avg(amount) FILTER (sold_at::DATE > joined) AS b
    FROM sales JOIN cards USING (customer_id) GROUP BY customer_id
),
test AS (
    SELECT count(*) AS customers, avg(a) AS mean_before, avg(b) AS mean_after, avg(b - a) AS difference,
           {ratio("difference * sqrt(customers)", "stddev_samp(b - a)")} AS t
    FROM means WHERE a + b IS NOT NULL
)
SELECT *, {student_t_p_value("t", "(customers - 1)")} AS p_value FROM test
"""

LOYALTY_COHORT_RETENTION = f"""
WITH {RECEIPTS_CTE},
starts AS (
    SELECT customer_id, date_trunc('month', min(sold_at))::DATE AS cohort_month,
           first(is_member ORDER BY sold_at, receipt_id, is_member) AS had_card
    FROM sales WHERE customer_id IS NOT NULL GROUP BY 1
),
sized AS (SELECT *, count(*) OVER (PARTITION BY had_card, cohort_month) AS cohort_size FROM starts)
SELECT had_card AS is_member, cohort_month, date_diff('month', cohort_month, sold_at)::INT AS lag_months,
       cohort_size, count(DISTINCT customer_id) AS active_users, active_users / cohort_size AS retention
FROM sales JOIN sized USING (customer_id) GROUP BY 1, 2, 3, 4
"""

LOYALTY_PROGRAMME_ANALYSIS = f"""
WITH {RECEIPTS_CTE},
customers AS (
    SELECT is_member, sum(amount) AS spent, count(*) AS receipts
    FROM sales WHERE customer_id IS NOT NULL GROUP BY customer_id, is_member
),
observed AS (
    SELECT 'receipt_amount' AS metric, is_member AS treated, amount::DOUBLE AS x FROM sales
    UNION ALL SELECT 'receipt_units', is_member, items FROM sales
    UNION ALL SELECT 'customer_spend', is_member, spent FROM customers
    UNION ALL SELECT 'customer_receipts', is_member, receipts FROM customers
    UNION ALL SELECT unnest(['receipt_amount', 'receipt_units', 'customer_spend', 'customer_receipts']),
                     NULL, NULL
)
SELECT metric, n_b AS n_member, n_a AS n_other, mean_b AS mean_member, mean_a AS mean_other,
       difference, mean_b / mean_a AS ratio, t, dof, p_value, p_value < 0.05 AS significant
FROM ({welch_test_sql("observed", "metric")})
"""

LOYALTY_DASHBOARD_EXTRACT = f"""
WITH {RECEIPTS_CTE},
labelled AS (
    SELECT *, strftime(sold_at, '%Y-%m') AS period, shop AS place,
           CASE WHEN is_member THEN 'member' ELSE 'other' END AS side
    FROM sales
)
SELECT grouping(period, place, side)::INT AS total_level, coalesce(period, 'ALL') AS sale_month,
       coalesce(place, 'ALL') AS shop, coalesce(side, 'ALL') AS segment, count(*) AS receipts,
       count(DISTINCT customer_id) AS customers, sum(items)::BIGINT AS units,
       {money("sum(amount)")} AS revenue, {ratio("revenue", "receipts")} AS mean_receipt
FROM labelled GROUP BY CUBE (period, place, side) HAVING count(*) > 0
"""

CUSTOMER_RFM_SCORES = f"""
WITH {RECEIPTS_CTE},
customers AS (
    SELECT customer_id,
           ((SELECT max(sold_at)::DATE FROM sales) - max(sold_at)::DATE)::INT AS recency_days,
           count(*) AS frequency, {money("sum(amount)")} AS monetary
    FROM sales WHERE customer_id IS NOT NULL GROUP BY 1
)
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INT AS m_score
FROM customers
"""
