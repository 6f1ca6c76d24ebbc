"""DuckDB SQL implementations of the experiment reports."""

from tallymill.plans.shared_sql import (
    mann_whitney_test_sql,
    money,
    normal_p_value,
    pooled_z,
    ratio,
    welch_test_sql,
)

VISITORS_CTE = """
remaining AS (
    SELECT *, CASE WHEN kind = 'order' THEN revenue END AS amount
    FROM (SELECT DISTINCT * FROM ab_events WHERE arm IN ('A', 'B'))
    QUALIFY count(DISTINCT arm) OVER (PARTITION BY test_id, visitor_id) = 1
),
people AS (
    SELECT test_id, visitor_id, arm, count(amount) AS orders, coalesce(sum(amount), 0) AS spent,
           max(amount) AS largest_order, bool_or(kind = 'cart') AS has_cart,
           coalesce(first(device ORDER BY event_at, event_id), 'unknown') AS device,
           max(event_at) AS last_seen_at
    FROM remaining GROUP BY 1, 2, 3
)"""

_OUTLIERS_CTE = f"""{VISITORS_CTE},
outliers AS (
    SELECT test_id, visitor_id, arm, orders AS order_count, largest_order, count_limit, revenue_limit,
           CASE WHEN orders > round(count_limit, 6) AND largest_order > round(revenue_limit, 6)
                THEN 'both'
                WHEN orders > round(count_limit, 6) THEN 'count'
                WHEN largest_order > round(revenue_limit, 6) THEN 'revenue' END AS reason
    FROM people
    JOIN (SELECT test_id, quantile_cont(orders, 0.95) AS count_limit
          FROM people WHERE orders > 0 GROUP BY 1) USING (test_id)
    JOIN (SELECT test_id, quantile_cont(amount::DOUBLE, 0.99) AS revenue_limit
          FROM remaining GROUP BY 1) USING (test_id)
    WHERE reason IS NOT NULL
)"""

HYPOTHESIS_PRIORITISATION = """
WITH scored AS (
    SELECT hypothesis_id,
           coalesce(reach BETWEEN 1 AND 10 AND impact BETWEEN 1 AND 10
                    AND confidence BETWEEN 1 AND 10 AND effort BETWEEN 1 AND 10, false) AS is_valid,
           CASE WHEN is_valid THEN impact * confidence / effort END AS ice,
           CASE WHEN is_valid THEN reach * impact * confidence / effort END AS rice
    FROM hypotheses
)
SELECT *,
       CASE WHEN is_valid THEN row_number() OVER (ORDER BY ice DESC, hypothesis_id) END::INT
           AS ice_place,
       CASE WHEN is_valid THEN row_number() OVER (ORDER BY rice DESC, hypothesis_id) END::INT
           AS rice_place
FROM scored
"""

AB_ASSIGNMENT_CHECK = f"""
WITH shown AS (
    SELECT test_id, string_agg(DISTINCT arm, '' ORDER BY arm) FILTER (arm IN ('A', 'B')) AS arms
    FROM ab_events GROUP BY test_id, visitor_id
),
counts AS (
    SELECT test_id, count(*) FILTER (arms = 'A') AS visitors_a,
           count(*) FILTER (arms = 'B') AS visitors_b, count(*) FILTER (arms = 'AB') AS visitors_both,
           count(*) FILTER (arms IS NULL) AS visitors_neither,
           {ratio("pow(visitors_a - visitors_b, 2)", "visitors_a + visitors_b")} AS chi_square
    FROM shown GROUP BY 1
)
SELECT *, {normal_p_value("sqrt(chi_square)")} AS p_value, p_value < 0.05 AS is_unbalanced FROM counts
"""

AB_GROUP_METRICS = f"""
WITH {VISITORS_CTE}
SELECT test_id, arm, summary, count(*) AS visitors, count(*) FILTER (orders > 0) AS buyers,
       sum(orders)::BIGINT AS order_count, {money("sum(spent)")} AS revenue,
       buyers / visitors AS conversion, {ratio("revenue", "visitors")} AS revenue_per_visitor,
       {ratio("revenue", "order_count")} AS mean_order
FROM people LEFT JOIN hypotheses ON hypothesis_id = test_id GROUP BY 1, 2, 3
"""

AB_CUMULATIVE_METRICS = f"""
WITH {VISITORS_CTE},
days AS (
    SELECT test_id, unnest(generate_series(min(event_at)::DATE, max(event_at)::DATE, INTERVAL 1 DAY))
           ::DATE AS event_date
    FROM remaining GROUP BY 1
),
totals AS (
    SELECT d.test_id, d.arm, event_date, count(DISTINCT visitor_id) AS visitors,
           count(DISTINCT visitor_id) FILTER (amount IS NOT NULL) AS buyers,
           count(amount) AS order_count, {money("sum(amount)")} AS revenue,
           {ratio("buyers", "visitors")} AS conversion,
           {ratio("sum(amount)", "order_count")} AS mean_order
    FROM (SELECT *, unnest(['A', 'B']) AS arm FROM days) d
    LEFT JOIN remaining e ON e.test_id = d.test_id AND e.arm = d.arm AND event_at::DATE <= event_date
    GROUP BY 1, 2, 3
)
SELECT own.*, {ratio("own.conversion", "control.conversion")} - 1 AS conversion_lift,
       {ratio("own.mean_order", "control.mean_order")} - 1 AS order_lift
FROM totals own LEFT JOIN totals control
    ON control.test_id = own.test_id AND control.event_date = own.event_date AND control.arm < own.arm
"""

AB_CONVERSION_TEST = f"""
WITH {VISITORS_CTE},
goals AS (
    SELECT test_id, arm, unnest(['cart', 'order']) AS goal, unnest([has_cart, orders > 0]) AS reached
    FROM people
),
counts AS (
    SELECT test_id, goal,
           count(*) FILTER (arm = 'A') AS visitors_a, count(*) FILTER (arm = 'B') AS visitors_b,
           count(*) FILTER (arm = 'A' AND reached) AS converted_a,
           count(*) FILTER (arm = 'B' AND reached) AS converted_b,
           {ratio("converted_a", "visitors_a")} AS a, {ratio("converted_b", "visitors_b")} AS b,
           1.959964 * sqrt(a * (1 - a) / visitors_a + b * (1 - b) / visitors_b) AS margin,
           b - a AS difference,
           {pooled_z("converted_a", "visitors_a", "converted_b", "visitors_b")} AS z
    FROM goals GROUP BY 1, 2
)
SELECT * EXCLUDE (a, b, margin), {normal_p_value("z")} AS p_value,
       difference - margin AS ci_low, difference + margin AS ci_high
FROM counts
"""

AB_TEST_SENSITIVITY = f"""
WITH {VISITORS_CTE},
counts AS (
    SELECT test_id, count(*) FILTER (arm = 'A') AS a, count(*) FILTER (arm = 'B') AS b,
           avg((orders > 0)::INT) FILTER (arm = 'A') AS rate
    FROM people GROUP BY 1
)
SELECT test_id, a + b AS visitors, rate AS control_conversion,
       CASE WHEN b > 0 AND rate NOT IN (0, 1)
            THEN (1.959964 + 0.841621) * sqrt((1 - rate) / rate * (1 / a + 1 / b)) END AS detectable_lift,
       ceil(visitors * pow(detectable_lift / 0.1, 2))::BIGINT AS visitors_needed
FROM counts
"""

AB_REVENUE_WELCH_TEST = f"""
WITH {VISITORS_CTE},
observed AS (SELECT test_id, arm = 'B' AS treated, spent AS x FROM people)
SELECT test_id, n_a AS visitors_a, n_b AS visitors_b, mean_a, mean_b, difference, t, dof, p_value,
       difference - 1.959964 * error AS ci_low, difference + 1.959964 * error AS ci_high
FROM ({welch_test_sql("observed", "test_id")})
"""

AB_DEVICE_TESTS_ADJUSTED = f"""
WITH {VISITORS_CTE},
counts AS (
    SELECT test_id, device,
           count(*) FILTER (arm = 'A') AS visitors_a, count(*) FILTER (arm = 'B') AS visitors_b,
           count(*) FILTER (arm = 'A' AND orders > 0) AS buyers_a,
           count(*) FILTER (arm = 'B' AND orders > 0) AS buyers_b,
           {pooled_z("buyers_a", "visitors_a", "buyers_b", "visitors_b")} AS z
    FROM people GROUP BY 1, 2
),
ranked AS (
    SELECT *, count(p_value) OVER (PARTITION BY test_id) AS m,
           row_number() OVER (PARTITION BY test_id ORDER BY p_value) AS j
    FROM (SELECT *, {normal_p_value("z")} AS p_value FROM counts)
)
SELECT * EXCLUDE (z, m, j),
       CASE WHEN j <= m THEN least(m * p_value, 1) END AS p_bonferroni,
       CASE WHEN j <= m
            THEN least(max((m - j + 1) * p_value) OVER (PARTITION BY test_id ORDER BY j), 1)
       END AS p_holm
FROM ranked
"""

AB_OUTLIER_VISITORS = f"WITH {_OUTLIERS_CTE} SELECT * FROM outliers"

AB_TEST_ANALYSIS = f"""
WITH {_OUTLIERS_CTE},
staged AS (
    SELECT *, 'raw' AS stage FROM people
    UNION ALL SELECT *, 'cleaned' FROM people ANTI JOIN outliers USING (test_id, visitor_id)
),
sales AS (
    SELECT test_id, stage, arm = 'B' AS treated, amount AS x
    FROM remaining JOIN staged USING (test_id, visitor_id, arm) WHERE amount IS NOT NULL
),
conversions AS (
    SELECT test_id, stage, count(*) FILTER (arm = 'A') AS n_a, count(*) FILTER (arm = 'B') AS n_b,
           count(*) FILTER (arm = 'A' AND orders > 0) AS a,
           count(*) FILTER (arm = 'B' AND orders > 0) AS b
    FROM staged GROUP BY 1, 2
),
measured AS (
    SELECT test_id, stage, 'conversion' AS metric, n_a, n_b, {ratio("a", "n_a")} AS value_a,
           {ratio("b", "n_b")} AS value_b, {pooled_z("a", "n_a", "b", "n_b")} AS z
    FROM conversions
    UNION ALL
    SELECT test_id, stage, 'order_value', n_a, n_b, mean_a, mean_b, z
    FROM ({mann_whitney_test_sql("sales", "test_id, stage")})
),
questions AS (
    SELECT DISTINCT test_id, unnest(['raw', 'raw', 'cleaned', 'cleaned']) AS stage,
           unnest(['conversion', 'order_value', 'conversion', 'order_value']) AS metric
    FROM people
)
SELECT test_id, stage, metric, coalesce(n_a, 0) AS n_a, coalesce(n_b, 0) AS n_b, value_a, value_b,
       {ratio("value_b", "value_a")} - 1 AS lift, z, {normal_p_value("z")} AS p_value,
       p_value < 0.05 AS significant
FROM questions LEFT JOIN measured USING (test_id, stage, metric)
"""
