"""Run the models on a data directory. Default training cutoffs are in 2024, leaving later data as a holdout set."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics.queries import REPORTING_DAY
from tillhouse.models import (
    anomalies,
    forecasts,
    payment_risk,
    recommendations,
    segments,
)
from tillhouse.operators.frames import cast_decimals_to_double
from tillhouse.sources.tables import read_source, read_sources


def product_recommendations(
    spark: SparkSession, data_dir: str, train_before: date = date(2024, 11, 1)
) -> DataFrame:
    """Return the top five product recommendations for each customer."""
    return recommendations.recommend(
        read_source(spark, data_dir, "orders"), train_before
    )


def invoice_failure_scores(
    spark: SparkSession, data_dir: str, train_before: date = date(2024, 10, 1)
) -> DataFrame:
    """Return the predicted failure probability and actual outcome of each holdout invoice."""
    return payment_risk.backtest(read_source(spark, data_dir, "billing"), train_before)


def customer_segments(
    spark: SparkSession, data_dir: str, today: date = REPORTING_DAY
) -> DataFrame:
    """Assign each customer to one of five segments."""
    return cast_decimals_to_double(
        segments.segment_customers(read_source(spark, data_dir, "orders"), today)
    )


def tenant_sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each tenant's reported sales for the week after its last report."""
    return forecasts.forecast_weekly_sales(read_source(spark, data_dir, "reports"))


def product_demand_forecast(
    spark: SparkSession, data_dir: str, start: date = date(2024, 12, 1)
) -> DataFrame:
    """Forecast each product's unit demand for the four weeks from `start`."""
    return forecasts.forecast_demand(read_source(spark, data_dir, "orders"), start)


def invoice_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all invoices by priority for manual review."""
    return cast_decimals_to_double(
        anomalies.rank_invoices(**read_sources(spark, data_dir, "billing", "orders"))
    )
