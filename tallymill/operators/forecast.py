"""Forecast cohort revenue up to a given age from older cohorts' revenue at each age."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, when

from tallymill.functions.values import coalesce_zero, ratio, sum_money
from tallymill.operators.joins import LookupTable
from tallymill.operators.reshape import unpivot_cases
from tallymill.sources.scratch import pin

# Prior weight, in users, for shrinking a channel's revenue per user towards the all-channel mean.
PRIOR_USERS = 200


def projected_revenue(curve_df: DataFrame, months: int) -> DataFrame:
    """Return ``users``, ``known_revenue`` and ``forecast_revenue`` per channel and cohort for its first ``months``.

    ``curve_df`` is the output of ``build_revenue_curve`` by channel. Each unobserved month uses the
    revenue per user of the channel's older cohorts at that age. The forecast is additive, so an early
    outlier order is not scaled up. Ages that no cohort has reached contribute zero. ``is_matured``
    marks cohorts whose months have all been observed.
    """
    keys = ["channel", "cohort_month", "users"]
    lag = col("lag_months")
    wide_df = curve_df.groupBy(*keys).agg(
        *[
            F.sum(when(lag == n, col("revenue"))).alias(f"revenue_{n}")
            for n in range(months)
        ]
    )
    long_df = pin(
        unpivot_cases(
            wide_df,
            keys,
            "lag_months",
            {n: {"revenue": f"revenue_{n}"} for n in range(months)},
        )
    )

    revenue = F.sum(col("revenue").cast("double"))
    users = F.sum(when(isnotnull("revenue"), col("users")))
    prior = LookupTable(
        long_df.groupBy(lag).agg(coalesce_zero(ratio(revenue, users)).alias("overall")),
        ["lag_months"],
    )
    channel_lag_window = Window.partitionBy("channel", lag)
    revenue_per_user = (
        coalesce_zero(revenue.over(channel_lag_window)) + PRIOR_USERS * col("overall")
    ) / (coalesce_zero(users.over(channel_lag_window)) + PRIOR_USERS)
    return (
        prior.join(long_df)
        .withColumn(
            "forecast",
            coalesce(col("revenue").cast("double"), revenue_per_user * col("users")),
        )
        .groupBy(*keys)
        .agg(
            sum_money("revenue").alias("known_revenue"),
            F.sum("forecast").alias("forecast_revenue"),
            (count("revenue") == months).alias("is_matured"),
        )
    )
