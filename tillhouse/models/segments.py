"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    datediff,
    greatest,
    lit,
    log1p,
    stddev_pop,
)

from tillhouse.functions.items import items_total
from tillhouse.functions.times import utc_date
from tillhouse.schemas import CUSTOMER_KEY
from tillhouse.session import run_concurrently
from tillhouse.workspace import checkpointed

# K-means can converge to a poor local optimum, so fit it with this many seeds and keep the lowest-cost model.
NUM_INITS = 3
MAX_ITERATIONS = 30
# Training stops once no centroid moves by more than this many standard deviations.
TOLERANCE = 0.02


def segment_customers(
    orders: DataFrame, today: date, num_segments: int = 5
) -> DataFrame:
    """Return each customer's recency, order count and spend, with a k-means `segment` fitted on their z-scores."""
    customers = checkpointed(
        orders.dropna(subset=[*CUSTOMER_KEY, "created_at"])
        .groupBy(*CUSTOMER_KEY)
        .agg(
            datediff(lit(today), utc_date(F.max("created_at"))).alias("recency_days"),
            count("*").alias("order_count"),
            F.sum(items_total(col("items"))).alias("spend"),
        )
    )
    # Order count and spend are long-tailed; log-transform them so that outliers do not get their own clusters.
    features = [
        col("recency_days"),
        log1p("order_count"),
        log1p(greatest("spend", lit(0))),
    ]
    feature_stats = customers.select(
        *[array(avg(feature), stddev_pop(feature)) for feature in features]
    ).first()
    scaled_features = [
        (feature - mean) / stddev
        for feature, (mean, stddev) in zip(features, feature_stats, strict=True)
        if (stddev or 0) > 1e-9
    ]
    if not scaled_features:
        return customers.withColumn("segment", lit(0))
    vectors = customers.withColumn("features", array_to_vector(array(*scaled_features)))

    def fit_kmeans(seed: int):
        return KMeans(
            k=num_segments,
            seed=seed,
            maxIter=MAX_ITERATIONS,
            tol=TOLERANCE,
            predictionCol="segment",
        ).fit(vectors)

    best_model = min(
        run_concurrently(orders.sparkSession, fit_kmeans, range(NUM_INITS)),
        key=lambda model: model.summary.trainingCost,
    )
    return best_model.transform(vectors).drop("features")
