"""Detect invoices that deviate from their tenant's billing baseline.

Each aspect of an invoice gets a surprisal: the negative log probability of the tenant producing a value that
unusual. The anomaly score is the sum of the surprisals.

- `amount`: the distance from the tenant's median, on a log scale.
- `delay`: the same for the order-to-invoice delay, plus the rarity of an invoice preceding its order.
- `method`: the rarity of the payment method for the tenant.
- `order_total`: the rarity of a mismatched total or missing order for the tenant, plus the size of the mismatch.

Baselines use medians and deciles, because outliers would distort a mean.
"""

import math

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asinh,
    coalesce,
    col,
    count,
    desc,
    greatest,
    lit,
    log,
    percentile_approx,
    struct,
    unix_seconds,
    when,
    zeroifnull,
)

from tillhouse.analytics.billing import compute_order_totals
from tillhouse.models.payment_risk import payment_method
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ordering import RunningSum, with_running_sums
from tillhouse.schemas import ORDER_KEY
from tillhouse.workspace import checkpointed

# A typical invoice scores about 4.
ALERT_SCORE = 14.0
# Weight of the platform-wide prior, in invoices. Shrinking towards it stabilizes the baselines of small tenants.
PRIOR_INVOICES = 10
# Lower bound on the log-scale spread, for tenants whose invoices barely vary.
MIN_SPREAD = 0.1
# The surprisal grows by 1 each time the ratio between amount and order total grows by this factor.
MISMATCH_FACTOR = 1.5

ASPECTS = ("amount", "delay", "method", "order_total")

_CATEGORICAL_FEATURES = ("method", "order_fit", "before_order")
_NUMERIC_FEATURES = ("log_amount", "log_delay")


def rank_invoices(
    billing: DataFrame, orders: DataFrame, alert_score: float = ALERT_SCORE
) -> DataFrame:
    """Rank distinct invoice rows by descending anomaly score, reporting the score and its top contributing aspect."""
    invoices = checkpointed(_with_order_features(billing, orders))
    global_stats = invoices.select(
        *_decile_aggregates(), count("*").alias("invoices")
    ).first()
    mismatch = F.abs(col("log_amount") - _signed_log(col("order_total"))) / math.log(
        MISMATCH_FACTOR
    )
    surprisals = {
        "amount": _laplace_surprisal("log_amount", global_stats),
        "delay": _laplace_surprisal("log_delay", global_stats)
        + col("before_order_rarity"),
        "method": col("method_rarity"),
        "order_total": col("order_fit_rarity") + zeroifnull(mismatch),
    }
    top_contributor = greatest(
        *[
            struct(surprisals[name].alias("surprise"), lit(name).alias("aspect"))
            for name in ASPECTS
        ]
    )

    output_cols = [
        "tenant_id",
        "invoice_id",
        "order_id",
        "method",
        "amount",
        "order_total",
        "delay_hours",
    ]
    scored = lookup_join(
        invoices,
        _build_peer_baselines(invoices, global_stats),
        ["peer_group", *_CATEGORICAL_FEATURES],
    ).select(
        *output_cols,
        F.round(sum(surprisals.values()), 4).alias("score"),
        top_contributor["aspect"].alias("main_reason"),
    )
    ranked = with_running_sums(
        scored, [desc("score"), *map(asc, output_cols)], anomaly_rank=RunningSum()
    )
    return ranked.select(
        "anomaly_rank",
        *scored.columns,
        (col("score") >= alert_score).alias("needs_attention"),
    )


def _with_order_features(billing: DataFrame, orders: DataFrame) -> DataFrame:
    invoices = billing.select(
        *ORDER_KEY,
        "invoice_id",
        payment_method().alias("method"),
        "payment_details.amount",
        "created_at",
    ).distinct()
    amount = col("amount")
    total = col("order_total")
    delay_minutes = (unix_seconds("created_at") - unix_seconds("ordered_at")) / 60
    order_fit = (
        when(total.isNull(), "no_order")
        .when(amount.isNull(), "no_amount")
        .when(amount < total, "under")
        .when(amount > total, "over")
        .otherwise("equal")
    )
    return lookup_join(invoices, compute_order_totals(orders), ORDER_KEY).withColumns(
        {
            # Invoices with a null tenant form their own peer group.
            "peer_group": coalesce("tenant_id", lit("")),
            "delay_hours": delay_minutes / 60,
            "order_fit": order_fit,
            "before_order": (delay_minutes < 0).eqNullSafe(True),
            "log_amount": _signed_log(amount),
            "log_delay": _signed_log(delay_minutes),
        }
    )


def _signed_log(value: Column) -> Column:
    """Apply asinh, a log-like transform that is also defined for zero and negative values."""
    return asinh(value.cast("double"))


def _decile_aggregates() -> list[Column]:
    return [
        percentile_approx(name, [0.1, 0.5, 0.9]).alias(f"{name}_deciles")
        for name in _NUMERIC_FEATURES
    ]


def _build_peer_baselines(invoices: DataFrame, global_stats: Row) -> DataFrame:
    """Return category rarities, group size and group deciles for each peer group and category combination."""
    combinations = checkpointed(
        invoices.groupBy("peer_group", *_CATEGORICAL_FEATURES).count()
    )
    group_stats = invoices.groupBy("peer_group").agg(
        count("*").alias("peers"), *_decile_aggregates()
    )
    baselines = lookup_join(combinations, group_stats, ["peer_group"])
    for name in _CATEGORICAL_FEATURES:
        group_counts = combinations.groupBy("peer_group", name).agg(
            F.sum("count").alias("own_uses")
        )
        global_shares = combinations.groupBy(name).agg(
            (F.sum("count") / global_stats.invoices).alias("overall_share")
        )
        # Use leave-one-out counts so an invoice cannot mask its own anomaly in a small group.
        smoothed_count = col("own_uses") - 1 + PRIOR_INVOICES * col("overall_share")
        probability = smoothed_count / (col("peers") - 1 + PRIOR_INVOICES)
        baselines = lookup_join(
            lookup_join(baselines, group_counts, ["peer_group", name]),
            global_shares,
            [name],
        )
        baselines = baselines.withColumn(f"{name}_rarity", -log(probability)).drop(
            "own_uses", "overall_share"
        )
    return baselines


def _laplace_surprisal(feature: str, global_stats: Row) -> Column:
    """Return a feature's surprisal under a Laplace distribution. Nulls get the expected surprisal of 1."""
    group_deciles = col(f"{feature}_deciles")
    global_deciles = global_stats[f"{feature}_deciles"] or [0.0] * 3
    group_weight = col("peers") / (col("peers") + PRIOR_INVOICES)
    p10, median, p90 = (
        group_weight * group_deciles[index] + (1 - group_weight) * global_deciles[index]
        for index in range(3)
    )
    # The 10th and 90th percentiles of a Laplace distribution are ln(5) * scale from its median.
    scale = greatest((p90 - p10) / (2 * math.log(5)), lit(MIN_SPREAD))
    return coalesce(F.abs(col(feature) - median) / scale, lit(1.0))
