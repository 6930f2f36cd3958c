"""Customer reports. A customer is a user within a single tenant.

Orders are first aggregated to one row per customer and day or month, so window partitions do not grow with a
customer's order count.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_format,
    datediff,
    first,
    lag,
    months_between,
    struct,
    trunc,
)

from tillhouse.functions.items import is_present, items_total
from tillhouse.functions.times import utc_date
from tillhouse.operators.unnest import explode_product_ids
from tillhouse.schemas import CUSTOMER_KEY


def summary(orders: DataFrame) -> DataFrame:
    """Return each customer's order count, spend, first and last order dates, longest gap and most purchased product."""
    valid_orders = orders.dropna(subset=CUSTOMER_KEY)
    previous_day = lag("day").over(Window.partitionBy(*CUSTOMER_KEY).orderBy("day"))
    activity = (
        valid_orders.groupBy(*CUSTOMER_KEY, utc_date(col("created_at")).alias("day"))
        .agg(
            count("*").alias("orders"), F.sum(items_total(col("items"))).alias("spend")
        )
        .withColumn("gap", datediff("day", previous_day))
        .groupBy(*CUSTOMER_KEY)
        .agg(
            F.sum("orders").alias("order_count"),
            F.sum("spend").alias("spend"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.max("gap").alias("longest_gap_days"),
        )
    )
    top_products = (
        explode_product_ids(valid_orders, *CUSTOMER_KEY)
        .filter(is_present(col("product_id")))
        .groupBy(*CUSTOMER_KEY, "product_id")
        .count()
        .groupBy(*CUSTOMER_KEY)
        .agg(
            F.min(struct(-col("count"), "product_id"))["product_id"].alias(
                "top_product"
            )
        )
    )
    return activity.join(top_products, CUSTOMER_KEY, "left")


def compute_cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute monthly customer retention per tenant, with cohorts defined by the month of the first order."""
    cohort_window = Window.partitionBy("tenant_id", "cohort_month").orderBy(
        "months_since"
    )
    return (
        orders.dropna(subset=[*CUSTOMER_KEY, "created_at"])
        .select(
            *CUSTOMER_KEY, trunc(utc_date(col("created_at")), "month").alias("month")
        )
        .distinct()
        .withColumn(
            "first_month", F.min("month").over(Window.partitionBy(*CUSTOMER_KEY))
        )
        .groupBy("tenant_id", "first_month", "month")
        .agg(count("*").alias("active_users"))
        .select(
            "tenant_id",
            date_format("first_month", "yyyy-MM").alias("cohort_month"),
            months_between("month", "first_month").cast("int").alias("months_since"),
            "active_users",
        )
        .withColumn("cohort_size", first("active_users").over(cohort_window))
        .withColumn("retention", col("active_users") / col("cohort_size"))
    )
