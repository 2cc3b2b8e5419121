"""Cluster accounts into four segments by share of billed amount paid and payment regularity in a calendar year."""

from datetime import date

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    bit_count,
    bit_or,
    call_function,
    col,
    count,
    greatest,
    hypot,
    isnotnull,
    least,
    lit,
    month,
    stddev_pop,
    when,
)

from fiberbooks.concurrency import run_concurrently
from fiberbooks.functions.billing import (
    billed_amount,
    is_bill,
    is_payment,
    money_sum,
    paid_amount,
)
from fiberbooks.sources.scratch import materialize
from fiberbooks.sources.tables import ACCOUNT_KEY

NUM_SEGMENTS = 4
FEATURES = ["paid_share", "regularity"]
# K-means converges once no centroid moves by more than this fraction of the spread of the points.
_TOLERANCE = 0.005
# K-means can converge to a poor local optimum, so fit with several seeds and keep the lowest-cost model.
_SEEDS = (1, 2, 3)


def payment_behaviour(ledger: DataFrame, year: int) -> DataFrame:
    """Return each billed account's paid share and its ratio of months with a payment to months with a bill."""
    in_year = col("entry_date").between(date(year, 1, 1), date(year, 12, 31))
    entries = ledger.filter(in_year & isnotnull("customer_id") & isnotnull("amount"))
    totals = entries.groupBy(*ACCOUNT_KEY).agg(
        money_sum(billed_amount()).cast("double").alias("billed"),
        money_sum(paid_amount()).cast("double").alias("paid"),
        _count_distinct_months(is_bill()).alias("billed_months"),
        _count_distinct_months(is_payment()).alias("paid_months"),
    )
    return totals.filter(col("billed") > 0).select(
        *ACCOUNT_KEY,
        _clip_to_unit_interval(col("paid") / col("billed")).alias("paid_share"),
        _clip_to_unit_interval(col("paid_months") / col("billed_months")).alias(
            "regularity"
        ),
    )


def segment_accounts(ledger: DataFrame, year: int) -> DataFrame:
    """Return `payment_behaviour` with the `segment` of the nearest k-means centroid, numbered by ascending paid share.

    Centroids are fitted on all distinct points, each weighted by its account count.
    """
    points = materialize(payment_behaviour(ledger, year))
    weighted_points = materialize(
        points.groupBy(*FEATURES).agg(count("*").alias("accounts"))
    )
    (spread,) = weighted_points.agg(hypot(*map(stddev_pop, FEATURES))).first()
    if not spread:
        return points.withColumn("segment", lit(0))
    features = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        weighted_points
    )

    def fit(seed: int) -> KMeansModel:
        return KMeans(
            k=NUM_SEGMENTS, seed=seed, weightCol="accounts", tol=_TOLERANCE * spread
        ).fit(features)

    best_model = min(
        run_concurrently(ledger.sparkSession, fit, _SEEDS),
        key=lambda model: model.summary.trainingCost,
    )
    centroids = sorted(centroid.tolist() for centroid in best_model.clusterCenters())
    distances = array(
        *(hypot(col("paid_share") - x, col("regularity") - y) for x, y in centroids)
    )
    return points.withColumn(
        "segment", (array_position(distances, array_min(distances)) - 1).cast("int")
    )


def profile(segmented: DataFrame) -> DataFrame:
    """Return each segment's account count and centroid."""
    feature_means = (avg(feature).alias(feature) for feature in FEATURES)
    return segmented.groupBy("segment").agg(
        count("*").alias("accounts"), *feature_means
    )


def _count_distinct_months(condition: Column) -> Column:
    """Count distinct months with a bitmask to avoid the extra shuffle of a distinct aggregate."""
    month_bit = call_function("shiftleft", lit(1), month("entry_date"))
    return bit_count(bit_or(when(condition, month_bit).otherwise(0)))


def _clip_to_unit_interval(value: Column) -> Column:
    return least(greatest(value, lit(0.0)), lit(1.0))
