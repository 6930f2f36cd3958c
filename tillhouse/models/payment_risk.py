"""Predict payment failure probability from settled invoices.

A logistic regression learns the platform-wide effects of payment method and amount. Each tenant then gets its
own log-odds offset. Method and tenant effects are stored as lookup tables rather than coefficients, so their
cardinality is not limited.
"""

import math
from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    exp,
    greatest,
    lit,
    log,
    log1p,
    lower,
    trim,
    zeroifnull,
)

from tillhouse.functions.times import utc_start_of_day
from tillhouse.operators.joins import lookup_join
from tillhouse.workspace import checkpointed

# Prior weight, in invoices, used to smooth each method's failure rate towards the overall rate.
METHOD_PRIOR_INVOICES = 20
# Prior standard deviation of tenant log-odds offsets. Tenants with few invoices shrink towards the platform average.
TENANT_SPREAD = 0.4
REGULARIZATION = 1e-4


@dataclass(frozen=True)
class FailureModel:
    intercept: float
    weights: list[float]
    method_effects: DataFrame
    tenant_effects: DataFrame

    def score(self, billing: DataFrame) -> DataFrame:
        """Add a failure `probability` to each invoice. Unseen methods and tenants have zero effect."""
        invoices = lookup_join(
            _with_payment_columns(billing), self.method_effects, ["method"]
        )
        invoices = lookup_join(invoices, self.tenant_effects, ["tenant_id"])
        log_odds = _log_odds(self.intercept, self.weights) + zeroifnull("tenant_effect")
        return invoices.select(
            *billing.columns, _sigmoid(log_odds).alias("probability")
        )


def get_settled_invoices(billing: DataFrame) -> DataFrame:
    """Return paid and failed invoices, with the outcome in a boolean `failed` column."""
    status = col("status")
    return billing.filter(status.isin("PAID", "FAILED")).withColumn(
        "failed", status == "FAILED"
    )


def train(billing: DataFrame) -> FailureModel:
    """Fit the model to the settled invoices in `billing`."""
    label = col("failed").cast("double").alias("label")
    examples = checkpointed(
        _with_payment_columns(get_settled_invoices(billing)).select(
            "tenant_id", "method", "amount", label
        )
    )
    invoice_count, failure_count = examples.select(
        count("*"), count_if(col("label") == 1)
    ).first()
    overall_rate = (failure_count + 0.5) / (invoice_count + 1)
    overall_log_odds = math.log(overall_rate / (1 - overall_rate))

    smoothed_rate = (F.sum("label") + METHOD_PRIOR_INVOICES * overall_rate) / (
        count("*") + METHOD_PRIOR_INVOICES
    )
    method_effect = (log(smoothed_rate / (1 - smoothed_rate)) - overall_log_odds).alias(
        "method_effect"
    )
    method_effects = checkpointed(examples.groupBy("method").agg(method_effect))
    examples = lookup_join(examples, method_effects, ["method"])

    intercept = overall_log_odds
    weights = [0.0] * len(_features())
    if 0 < failure_count < invoice_count:
        vectors = examples.select(
            "label", array_to_vector(array(*_features())).alias("features")
        )
        model = LogisticRegression(regParam=REGULARIZATION, family="binomial").fit(
            vectors
        )
        intercept = model.intercept
        weights = model.coefficients.toArray().tolist()

    # Approximate each tenant's maximum a posteriori (MAP) offset with one Newton step from 0.
    predicted = _sigmoid(_log_odds(intercept, weights))
    offset = F.sum(col("label") - predicted) / (
        F.sum(predicted * (1 - predicted)) + TENANT_SPREAD**-2
    )
    tenant_effects = checkpointed(
        examples.groupBy("tenant_id").agg(offset.alias("tenant_effect"))
    )
    return FailureModel(intercept, weights, method_effects, tenant_effects)


def backtest(billing: DataFrame, train_before: date) -> DataFrame:
    """Train on invoices before `train_before`; return predictions and outcomes for settled ones from that date on."""
    is_training = col("created_at") < utc_start_of_day(train_before)
    scored = train(billing.filter(is_training)).score(
        get_settled_invoices(billing.filter(~is_training))
    )
    return scored.select("tenant_id", "invoice_id", "failed", "probability")


def payment_method() -> Column:
    """Return the trimmed, lowercase payment method, or an empty string if it is null."""
    return lower(trim(coalesce("payment_details.method", lit(""))))


def _with_payment_columns(billing: DataFrame) -> DataFrame:
    return billing.withColumns(
        {
            "method": payment_method(),
            "amount": col("payment_details.amount").cast("double"),
        }
    )


def _features() -> list[Column]:
    return [
        zeroifnull("method_effect"),
        log1p(greatest("amount", lit(0.0))),
        col("amount").isNull().cast("double"),
    ]


def _log_odds(intercept: float, weights: list[float]) -> Column:
    return sum(
        (
            feature * weight
            for feature, weight in zip(_features(), weights, strict=True)
        ),
        lit(intercept),
    )


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))
