"""Per-tenant and per-product forecasts. Models are fitted from aggregates, so no task collects a full time series."""

import math
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    date_from_unix_date,
    exp,
    explode,
    floor,
    greatest,
    lit,
    map_from_entries,
    pmod,
    sequence,
    struct,
    unix_seconds,
    when,
    zeroifnull,
)

from tillhouse.functions.items import is_present
from tillhouse.functions.times import SECONDS_PER_DAY, utc_start_of_day, period_index
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.unnest import explode_product_ids
from tillhouse.schemas import PRODUCT_KEY

DAYS_PER_WEEK = 7


def forecast_weekly_sales(reports: DataFrame, min_days: int = 28) -> DataFrame:
    """Forecast sales for the seven days after each tenant's last report.

    Fits one intercept per weekday and a shared linear trend by least squares, treating days without a report as 0.
    The trend is the within-weekday regression slope of sales on time. Days without sales add nothing to its
    numerator, and its denominator depends only on how often each weekday occurs, so no gap filling is needed.
    """
    day = period_index(col("created_at"), SECONDS_PER_DAY)
    sales = col("total_sales")
    weekday_sums = (
        reports.select("tenant_id", "data.total_sales", day.alias("day"))
        .dropna()
        .groupBy("tenant_id", pmod("day", DAYS_PER_WEEK).alias("weekday"))
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.sum(sales).alias("sales"),
            F.sum(sales * col("day").cast("int")).alias("moment"),
        )
    )
    tenant_stats = (
        weekday_sums.groupBy("tenant_id")
        .agg(
            F.min("first_day").alias("first_day"),
            F.max("last_day").alias("last_day"),
            map_from_entries(
                collect_list(struct("weekday", struct("sales", "moment")))
            ).alias("by_weekday"),
        )
        .filter(
            col("last_day") - col("first_day") + 1 >= max(min_days, DAYS_PER_WEEK + 1)
        )
    )

    # One row per forecast day. Its weekday has `num_weeks` earlier dates, centred `twice_lead / 2` days before it.
    target_day = col("target")
    num_weeks = floor((target_day - col("first_day")) / DAYS_PER_WEEK)
    twice_lead = DAYS_PER_WEEK * (num_weeks + 1)
    sums = col("by_weekday")[pmod(target_day, DAYS_PER_WEEK)]
    total = zeroifnull(sums["sales"])
    moment = zeroifnull(sums["moment"])
    twice_ss_xy = 2 * moment - (2 * target_day - twice_lead).cast("int") * total
    ss_xx = (
        DAYS_PER_WEEK**2 * num_weeks.cast("double") * (num_weeks * num_weeks - 1) / 12
    )

    tenant_window = Window.partitionBy("tenant_id")
    trend = (
        F.sum(twice_ss_xy).over(tenant_window).cast("double")
        / 2
        / F.sum(ss_xx).over(tenant_window)
    )
    return (
        tenant_stats.withColumn(
            "target",
            explode(sequence(col("last_day") + 1, col("last_day") + DAYS_PER_WEEK)),
        )
        .withColumn("daily_trend", trend)
        .select(
            "tenant_id",
            date_from_unix_date(target_day.cast("int")).alias("forecast_day"),
            (
                total.cast("double") / num_weeks + col("daily_trend") * twice_lead / 2
            ).alias("forecast"),
            "daily_trend",
        )
    )


def forecast_demand(
    orders: DataFrame, start: date, days: int = 28, half_life_days: float = 84
) -> DataFrame:
    """Forecast each product's unit sales for the `days` days from `start`, training only on earlier orders.

    Most products sell a few units a month, so the last month alone is mostly noise. The daily rate is instead an
    exponentially weighted average over the tenant's full history, with a half-life of `half_life_days`. The forecast
    is the Poisson median at that rate, which minimises the expected absolute error. For backtesting, `recent_units`
    and `actual_units` hold the units sold in the preceding period and the forecast period.
    """
    created_at = col("created_at")
    horizon = timedelta(days=days)
    eligible_orders = orders.dropna(subset=["tenant_id"]).filter(
        created_at < utc_start_of_day(start + horizon)
    )
    in_training = created_at < utc_start_of_day(start)
    age_days = (
        unix_seconds(utc_start_of_day(start)) - unix_seconds(created_at)
    ) / SECONDS_PER_DAY
    decay_rate = math.log(2) / half_life_days

    product_units = (
        explode_product_ids(eligible_orders, "tenant_id", "created_at")
        .filter(is_present(col("product_id")))
        .groupBy(*PRODUCT_KEY)
        .agg(
            F.sum(when(in_training, exp(-decay_rate * age_days))).alias(
                "weighted_units"
            ),
            count_if(
                in_training & (created_at >= utc_start_of_day(start - horizon))
            ).alias("recent_units"),
            count_if(~in_training).alias("actual_units"),
        )
        .dropna(subset=["weighted_units"])
    )
    # Clamp the history to at least one forecast period to avoid over-extrapolating from a tenant's first few days.
    history_days = greatest(F.max(age_days), lit(days))
    exposures = (
        eligible_orders.filter(in_training)
        .groupBy("tenant_id")
        .agg(
            ((1 - exp(-decay_rate * history_days)) / decay_rate).alias("weighted_days")
        )
    )
    expected_units = col("weighted_units") / col("weighted_days") * days
    poisson_median = floor(expected_units + 1 / 3).cast("double")
    return lookup_join(product_units, exposures, ["tenant_id"]).select(
        *PRODUCT_KEY,
        "recent_units",
        "actual_units",
        poisson_median.alias("forecast_units")
    )
