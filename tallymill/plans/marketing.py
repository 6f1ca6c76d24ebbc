"""Marketing performance reports. Users and their orders are attributed to their first-touch source."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    datediff,
    desc,
    explode,
    isnotnull,
    isnull,
    lit,
    when,
)

from tallymill.functions.html import extract_query_parameter
from tallymill.functions.periods import (
    moment,
    truncate_to_month,
    periods_between,
    seconds_between,
)
from tallymill.functions.values import (
    UNKNOWN,
    to_money,
    coalesce_zero,
    ratio,
    sum_money,
)
from tallymill.operators.activity import monthly_audience
from tallymill.operators.attribution import MODELS, order_shares
from tallymill.operators.budget import allocate_spend, fit_response_curves
from tallymill.operators.cohorts import (
    assign_cohorts,
    fill_unknown_sources,
    last_observed_month,
    retention,
)
from tallymill.operators.forecast import projected_revenue
from tallymill.operators.joins import union_all
from tallymill.operators.ordering import (
    compute_distribution,
    distribution_percentile,
    add_row_numbers,
)
from tallymill.operators.orders import get_paid_orders
from tallymill.operators.reshape import unpivot_cases
from tallymill.operators.significance import independence_test
from tallymill.operators.unit_economics import (
    build_acquisition_report,
    prepare_ad_spend,
    attribute_orders,
    counted_orders,
    summarise_mature_cohorts,
    build_revenue_curve,
    compute_unit_metrics,
    unit_ratios,
)
from tallymill.operators.user_history import filter_as_of
from tallymill.sources.outputs import Outputs
from tallymill.sources.scratch import pin
from tallymill.sources.tables import AD_COSTS, VISITS, WEB_ORDERS


def monthly_unit_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly ARPU, ARPPU, average order value, orders per user and conversion rate.

    A user counts as active in any month in which they have a visit or a paid order.
    """
    visits = VISITS.read(spark, data_dir)
    paid_orders = get_paid_orders(WEB_ORDERS.read(spark, data_dir))
    activity = union_all(
        visits.select(
            "user_id", truncate_to_month("started_at").alias("activity_month")
        ),
        paid_orders.select(
            "user_id",
            truncate_to_month("ordered_at").alias("activity_month"),
            "revenue",
        ),
    )
    return compute_unit_metrics(activity, ["activity_month"])


def _read_channel_users_and_orders(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    users = assign_cohorts(
        fill_unknown_sources(VISITS.read(spark, data_dir)), ["channel"]
    )
    return users, counted_orders(users, WEB_ORDERS.read(spark, data_dir))


def time_to_first_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each channel's conversion rate and hours from first visit to first order."""
    users, orders = _read_channel_users_and_orders(spark, data_dir)
    seconds_to_first_order = F.min(seconds_between("first_visit_at", "ordered_at"))
    buyers = orders.groupBy("user_id", "channel").agg(
        seconds_to_first_order.alias("wait")
    )
    conversion_stats = (
        compute_distribution(buyers, "wait", ["channel"])
        .groupBy("channel")
        .agg(
            F.sum("n").alias("buyers"),
            F.sum(when(col("value") < 24 * 3600, col("n"))).alias("first_day_buyers"),
            (distribution_percentile(50) / 3600).alias("median_hours"),
            (distribution_percentile(90) / 3600).alias("p90_hours"),
        )
    )
    return (
        users.groupBy("channel")
        .agg(count("*").alias("users"))
        .join(conversion_stats, "channel", "left")
        .fillna(0, ["buyers", "first_day_buyers"])
        .withColumn("conversion", ratio("buyers", "users"))
        .select(
            "channel",
            "users",
            "buyers",
            "conversion",
            "first_day_buyers",
            "median_hours",
            "p90_hours",
        )
    )


def _channel_conversion_test(report: DataFrame) -> DataFrame:
    """Test independence of channel and conversion, given ``users`` and ``buyers`` counts."""
    outcomes = {"buyer": {"n": "buyers"}, "other": {"n": col("users") - col("buyers")}}
    observed_counts = unpivot_cases(report, ["channel"], "outcome", outcomes)
    channel_count = col("first_levels").cast("int")
    return independence_test(observed_counts, "channel", "outcome", "n").select(
        col("n").alias("users"),
        report.agg(coalesce_zero(F.sum("buyers"))).scalar().alias("buyers"),
        channel_count.alias("channels"),
        (channel_count - 1).alias("dof"),
        "chi_square",
        "p_value",
        "cramers_v",
    )


def channel_conversion_chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a chi-square test of independence between acquisition channel and conversion."""
    users, orders = _read_channel_users_and_orders(spark, data_dir)
    return _channel_conversion_test(
        pin(build_acquisition_report(users, orders, ["channel"]))
    )


def channel_romi_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute CAC, LTV and ROMI for each channel and cohort by months since acquisition."""
    users, orders = _read_channel_users_and_orders(spark, data_dir)
    last_month = last_observed_month(VISITS.read(spark, data_dir))
    cohort_keys = ["channel", "cohort_month"]
    spend = (
        prepare_ad_spend(AD_COSTS.read(spark, data_dir))
        .groupBy(*cohort_keys)
        .agg(F.sum("spend").alias("spend"))
    )
    return (
        build_revenue_curve(users, orders, last_month, ["channel"])
        .join(spend, cohort_keys, "left")
        .select(
            *cohort_keys,
            "lag_months",
            "users",
            to_money("spend").alias("spend"),
            "cumulative_revenue",
        )
        .withColumns(unit_ratios("cumulative_revenue"))
    )


def _read_mature_cohorts(spark: SparkSession, data_dir: str, months: int) -> DataFrame:
    users, orders = _read_channel_users_and_orders(spark, data_dir)
    last_month = last_observed_month(VISITS.read(spark, data_dir))
    curve = build_revenue_curve(users, orders, last_month, ["channel"])
    return summarise_mature_cohorts(
        curve, prepare_ad_spend(AD_COSTS.read(spark, data_dir)), last_month, months
    )


def channel_payback(spark: SparkSession, data_dir: str, months: int = 6) -> DataFrame:
    """Rank paid channels by ROMI over each cohort's first ``months`` and report their payback period.

    Only cohorts observed for the full horizon are included, so immature ones don't understate ROMI.
    """
    revenue_by_lag = [sum_money(f"revenue_{lag}") for lag in range(months)]
    payback_lags = [
        when(revenue >= F.sum("spend"), lag)
        for lag, revenue in enumerate(revenue_by_lag)
    ]
    channels = (
        _read_mature_cohorts(spark, data_dir, months)
        .groupBy("channel")
        .agg(
            F.sum("users").alias("users"),
            sum_money("spend").alias("spend"),
            revenue_by_lag[-1].alias("revenue"),
            coalesce(*payback_lags).alias("payback_lag"),
        )
        .filter(col("spend") > 0)
        .withColumns(unit_ratios())
        .select("channel", "users", "spend", "revenue", "cac", "romi", "payback_lag")
    )
    ranked = add_row_numbers(channels, [desc("romi"), "channel"])
    return ranked.withColumn("place", col("place").cast("int"))


def budget_reallocation(
    spark: SparkSession,
    data_dir: str,
    budget: float | None = None,
    months: int = 6,
    max_change: float = 2.0,
    recent_days: int = 30,
) -> DataFrame:
    """Allocate next month's advertising budget across channels to maximise expected revenue.

    The channels, default budget and spend limits come from the last ``recent_days`` of costs, so
    new channels are included and discontinued ones are not. Each channel's response curve is fitted
    on its cohorts' revenue in their first ``months``, and ``basis`` indicates how well the data
    support the fit. The data are observational, so treat the allocation as a starting point for an
    experiment. Spend without a channel cannot be reallocated and is excluded.
    """
    users, orders = _read_channel_users_and_orders(spark, data_dir)
    last_month = last_observed_month(VISITS.read(spark, data_dir))
    cohort_keys = ["channel", "cohort_month"]
    costs = AD_COSTS.read(spark, data_dir)
    channel_costs = costs.filter(col("channel") != UNKNOWN)
    cohort_age = periods_between("cohort_month", last_month)
    history = (
        prepare_ad_spend(channel_costs)
        .groupBy(*cohort_keys)
        .agg(F.sum("spend").alias("spend"))
        .filter(cohort_age >= 0)
        .join(
            projected_revenue(
                build_revenue_curve(users, orders, last_month, ["channel"]), months
            ),
            cohort_keys,
            "left",
        )
        .withColumns(
            {
                "revenue": coalesce_zero("forecast_revenue"),
                "is_matured": cohort_age >= months - 1,
            }
        )
    )
    recent_costs = channel_costs.filter(
        datediff(costs.agg(F.max("cost_date")).scalar(), "cost_date") < recent_days
    )
    current_spend = (
        prepare_ad_spend(recent_costs)
        .groupBy("channel")
        .agg(F.sum("spend").alias("current_spend"))
    )
    return allocate_spend(
        fit_response_curves(history, current_spend.filter("current_spend > 0")),
        budget,
        max_change,
    )


def young_cohort_ltv_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: str = "2024-02-01",
    months: int = 6,
) -> DataFrame:
    """Forecast LTV over ``months`` for cohorts still immature at ``cutoff`` and compare with actuals.

    Forecasts use only rows dated and loaded before ``cutoff``, which must be the first day of a
    month. Writes the returned ``forecasts``, and ``forecast_errors`` by channel with a grand total
    row (null channel).
    """
    if date.fromisoformat(cutoff).day != 1:
        raise ValueError(f"the cut-off must be the first day of a month, not {cutoff}")
    visits = VISITS.read_checked(spark, data_dir)
    revisions = WEB_ORDERS.read_checked(spark, data_dir)
    cutoff_ts = moment(cutoff)
    cohort_keys = ["channel", "cohort_month"]
    visits_at_cutoff = fill_unknown_sources(
        filter_as_of(visits, "started_at", cutoff_ts)
    )
    users = pin(assign_cohorts(visits_at_cutoff, ["channel"]).drop("active_lags"))
    orders_at_cutoff = counted_orders(
        users, filter_as_of(revisions, "ordered_at", cutoff_ts)
    )
    curve = build_revenue_curve(
        users,
        orders_at_cutoff,
        add_months(truncate_to_month(cutoff_ts), -1),
        ["channel"],
    )
    orders_in_horizon = counted_orders(users, revisions).filter(
        col("lag_months") < months
    )

    writer = Outputs(spark, out_dir)
    forecasts = writer.table(
        "forecasts",
        projected_revenue(curve, months)
        .filter(~col("is_matured"))
        .join(
            orders_in_horizon.groupBy(*cohort_keys).agg(
                F.sum("revenue").alias("actual")
            ),
            cohort_keys,
            "left",
        )
        .select(
            *cohort_keys,
            "users",
            "known_revenue",
            to_money("actual").alias("actual_revenue"),
            "forecast_revenue",
        )
        .withColumn("forecast_ltv", ratio("forecast_revenue", "users")),
    )
    error = col("forecast_revenue") - col("actual_revenue")
    forecast_errors = forecasts.rollup("channel").agg(
        F.sum("forecast_revenue").alias("forecast_revenue"),
        sum_money("actual_revenue").alias("actual_revenue"),
        ratio(F.sum(error), F.sum("actual_revenue")).alias("relative_error"),
        F.sum(F.abs(error)).alias("absolute_error"),
    )
    writer.table("forecast_errors", forecast_errors)
    return forecasts


def multi_touch_attribution(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    lookback_hours: int = 720,
) -> DataFrame:
    """Compute monthly orders, revenue and ROMI per channel under each attribution model.

    Comparing the first-touch, last-touch and linear models shows which channels initiate, assist
    and close sales. Writes ``order_shares`` and the returned ``channel_report``.
    """
    visits, revisions, costs = (
        table.read_checked(spark, data_dir) for table in (VISITS, WEB_ORDERS, AD_COSTS)
    )
    paid_orders = pin(
        get_paid_orders(revisions).select(
            "order_id", "user_id", "ordered_at", "revenue"
        )
    )
    writer = Outputs(spark, out_dir)
    shares = writer.table(
        "order_shares", order_shares(paid_orders, visits, lookback_hours)
    )
    spend = (
        prepare_ad_spend(costs)
        .groupBy("channel", "cohort_month")
        .agg(F.sum("spend").alias("spend"))
    )
    report = (
        union_all(
            shares.withColumn("cohort_month", truncate_to_month("ordered_at")),
            spend.withColumn("model", explode(lit(list(MODELS)))),
        )
        .groupBy("model", col("cohort_month").alias("report_month"), "channel")
        .agg(
            coalesce_zero(F.sum("share")).alias("credited_orders"),
            coalesce_zero(F.sum(col("share") * col("revenue"))).alias("revenue"),
            sum_money("spend").alias("spend"),
        )
        .withColumn("romi", unit_ratios()["romi"])
    )
    return writer.table("channel_report", report)


def campaign_romi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute CAC and ROMI per campaign, using ``utm_campaign`` from each user's first landing URL."""
    users = assign_cohorts(
        VISITS.read(spark, data_dir).withColumn(
            "campaign", extract_query_parameter("landing_url", "utm_campaign")
        ),
        ["campaign"],
    ).filter(isnotnull("campaign"))
    orders = counted_orders(users, WEB_ORDERS.read(spark, data_dir))
    spend = prepare_ad_spend(AD_COSTS.read(spark, data_dir))
    return build_acquisition_report(users, orders, ["campaign"], spend).drop(
        "buyers", "ltv"
    )


def _build_cohort_curves(
    users: DataFrame, orders: DataFrame, last_month: Column
) -> DataFrame:
    join_keys = ["cohort_month", "lag_months"]
    return (
        build_revenue_curve(users, orders, last_month)
        .join(retention(users), join_keys, "left")
        .fillna(0, ["active_users", "retention"])
        .select(*join_keys, "users", "active_users", "retention", "cumulative_revenue")
        .withColumn("ltv", ratio("cumulative_revenue", "users"))
    )


def _build_channel_report(
    users: DataFrame, orders: DataFrame, spend: DataFrame, last_month: Column
) -> DataFrame:
    cohort_keys = ["channel", "cohort_month"]
    month_one_retention = retention(users, ["channel"]).filter(col("lag_months") == 1)
    is_observed = (col("cohort_month") < last_month) & (col("users") > 0)
    return (
        build_acquisition_report(users, orders, cohort_keys, spend)
        .join(
            month_one_retention.select(*cohort_keys, "retention"), cohort_keys, "left"
        )
        .withColumn("retention", when(is_observed, coalesce_zero("retention")))
    )


def marketing_cost_analysis(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute retention, LTV, CAC and ROMI for each channel and monthly cohort from raw logs.

    Writes ``uncounted_orders``, ``monthly_active_users``, ``cohort_curves``, ``channel_test`` and
    the returned ``channel_report``.
    """
    visits, revisions, costs = (
        table.read_checked(spark, data_dir) for table in (VISITS, WEB_ORDERS, AD_COSTS)
    )
    last_month = last_observed_month(visits)
    users = pin(assign_cohorts(fill_unknown_sources(visits), ["channel"]))
    attributed = pin(attribute_orders(users.drop("active_lags"), revisions))
    orders = attributed.filter(isnull("reason"))
    excluded_orders = attributed.filter(isnotnull("reason"))

    writer = Outputs(spark, out_dir)
    report = writer.tables(
        uncounted_orders=excluded_orders.select(
            "order_id", "user_id", "ordered_at", "revenue", "reason"
        ),
        monthly_active_users=monthly_audience(visits),
        cohort_curves=_build_cohort_curves(users, orders, last_month),
        channel_report=_build_channel_report(
            users, orders, prepare_ad_spend(costs), last_month
        ),
    )["channel_report"]
    writer.table("channel_test", _channel_conversion_test(report))
    return report
