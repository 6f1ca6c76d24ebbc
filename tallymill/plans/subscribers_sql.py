"""DuckDB SQL for the subscriber reports."""

from tallymill.plans.shared_sql import mann_whitney_test_sql, ratio
from tallymill.plans.subscribers import FLAGS, MEASURES


def _unpivot_features_sql(feature_names: tuple[str, ...]) -> str:
    values = ", ".join(f"{name}::DOUBLE" for name in feature_names)
    return f"""
    names AS (SELECT unnest({list(feature_names)}) AS feature),
    cells AS (
        SELECT subscriber_id, churned, unnest({list(feature_names)}) AS feature, unnest([{values}]) AS x
        FROM subscribers
    )"""


def standardised(name: str, learned_from: str = "true") -> str:
    mean, stddev = (
        f"{agg_func}({name}::DOUBLE) FILTER ({learned_from}) OVER ()"
        for agg_func in ("avg", "stddev_samp")
    )
    return f"coalesce({ratio(f'{name}::DOUBLE - {mean}', stddev)}, 0)"


SUBSCRIBER_CORRELATIONS = f"""
WITH {_unpivot_features_sql((*MEASURES, *FLAGS, "churned"))},
measured AS (
    SELECT a.feature AS column_a, b.feature AS column_b, count(*) AS n,
           CASE WHEN min(a.x) < max(a.x) AND min(b.x) < max(b.x) THEN corr(a.x, b.x) END AS correlation
    FROM cells a JOIN cells b USING (subscriber_id) WHERE a.x + b.x IS NOT NULL GROUP BY 1, 2
)
SELECT a.feature AS column_a, b.feature AS column_b, coalesce(n, 0) AS pair_rows, correlation
FROM names a JOIN names b ON a.feature < b.feature
LEFT JOIN measured ON measured.column_a = a.feature AND measured.column_b = b.feature
"""

CHURN_CLASS_PROFILE = f"""
WITH {_unpivot_features_sql(MEASURES + FLAGS)}
SELECT churned, feature, count(x) AS value_count, count(*) - count(x) AS null_count,
       avg(x) AS mean_value, stddev_samp(x) AS stddev_value, min(x) AS min_value, max(x) AS max_value
FROM cells WHERE churned IS NOT NULL GROUP BY 1, 2
"""

CHURN_FEATURE_AUC = f"""
WITH {_unpivot_features_sql(MEASURES)},
observed AS (
    SELECT feature, churned AS treated, x FROM cells WHERE churned IS NOT NULL AND x IS NOT NULL
)
SELECT feature, coalesce(n_b, 0) AS positives, coalesce(n_a, 0) AS negatives,
       {ratio("u", "n_a * n_b")} AS roc_auc
FROM names LEFT JOIN ({mann_whitney_test_sql("observed", "feature")}) USING (feature)
"""

CHURN_THRESHOLD_QUALITY = f"""
WITH predictions AS (
    SELECT percent, churned, 100 * recent_visits <= percent * usual_visits AS predicted
    FROM generate_series(0, 100, 10) thresholds(percent) LEFT JOIN subscribers ON usual_visits > 0
)
SELECT percent::INT AS threshold_percent,
       count(*) FILTER (predicted AND churned) AS tp,
       count(*) FILTER (predicted AND NOT churned) AS fp,
       count(*) FILTER (NOT predicted AND churned) AS fn,
       count(*) FILTER (NOT predicted AND NOT churned) AS tn,
       {ratio("tp + tn", "tp + fp + fn + tn")} AS accuracy, {ratio("tp", "tp + fp")} AS precision,
       {ratio("tp", "tp + fn")} AS recall, {ratio("2 * tp", "2 * tp + fp + fn")} AS f1
FROM predictions GROUP BY 1
"""

_SCALED_COLUMNS = ", ".join(
    f"{standardised(name, 'is_training')} AS {name}" for name in MEASURES
)

SUBSCRIBER_FEATURE_PREPARATION = f"""
WITH sides AS (
    SELECT *, churned IS NOT NULL AND (subscriber_id % 10 + 10) % 10 < 8 AS is_training FROM subscribers
),
known AS (
    SELECT coalesce(list(DISTINCT tariff ORDER BY tariff), []) AS tariffs
    FROM sides WHERE is_training AND tariff IS NOT NULL
)
SELECT subscriber_id, is_training, {_SCALED_COLUMNS},
       (lives_near IS true)::INT AS lives_near, (referred IS true)::INT AS referred,
       list_transform(tariffs, lambda one: (one IS NOT DISTINCT FROM tariff)::INT) AS tariff_flags
FROM (SELECT *, (FROM known) AS tariffs FROM sides)
"""
