"""Predict a work order's budget from its type and number of access points.

The model regresses log budget on log size. A global regression is fitted to all work orders, and per-type regressions
are shrunk towards it, so rare and unseen types fall back to the global fit. Least squares needs only five sufficient
statistics. Subtracting a work order's own terms from them gives a leave-one-out fit with no target leakage.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    log,
    log1p,
    percentile_approx,
    struct,
    try_divide,
    when,
)

from fiberbooks.functions.billing import MONEY, zero_if_null
from fiberbooks.functions.ports import nap_labels
from fiberbooks.operators.joins import lookup_join
from fiberbooks.sources.scratch import materialize

# Strength of the shrinkage towards the prior, as an equivalent number of work orders.
_OVERALL_PULL, _TYPE_PULL = 0.001, 0.5
_LOG_BUDGET_RANGE = (math.log(0.01), math.log(1e16))
# Fixed-point logarithms keep the sums exact, so the leave-one-out subtraction has no rounding error.
_LOG_DECIMAL_TYPE = "decimal(8,6)"


def predict_budgets(descriptions: DataFrame) -> DataFrame:
    """Return each work order's `budget_usd` and `predicted_usd`, which is null only if no other order has a budget."""
    work_orders = materialize(
        descriptions.select(
            "card_id",
            "tipo_obra",
            zero_if_null(array_size(nap_labels())).cast("bigint").alias("nap_count"),
            col("valor_presupuesto").try_cast(MONEY).alias("budget_usd"),
        )
    )
    # Assume at least one access point was built, even if the work order lists none.
    x = log1p(greatest("nap_count", lit(1))).cast(_LOG_DECIMAL_TYPE)
    y = log("budget_usd").cast(_LOG_DECIMAL_TYPE)
    products = {"n": lit(1), "x": x, "y": y, "xx": x * x, "xy": x * y}
    terms = work_orders.withColumns(
        {
            name: when(col("budget_usd") > 0, product).otherwise(0)
            for name, product in products.items()
        }
    ).withColumn("type", struct("tipo_obra"))
    sums = struct(*(F.sum(name).alias(name) for name in products))
    with_type_sums = lookup_join(
        terms, terms.groupBy("type").agg(sums.alias("of_type")), ["type"]
    )
    fitted = (
        with_type_sums.withColumn("of_all", terms.agg(sums).scalar())
        .withColumn("others", col("of_all.n") - col("n"))
        .withColumn(
            "flat",
            _coefficients_struct(
                try_divide(_leave_one_out_sum("of_all", "y"), "others"), lit(0.0)
            ),
        )
        .withColumn("overall", _fit_ridge("of_all", "flat", _OVERALL_PULL))
        .withColumn("line", _fit_ridge("of_type", "overall", _TYPE_PULL))
    )
    low, high = map(lit, _LOG_BUDGET_RANGE)
    estimate = exp(
        least(greatest(col("line.intercept") + col("line.slope") * x, low), high)
    )
    return fitted.select(
        *work_orders.columns, when(col("others") > 0, estimate).alias("predicted_usd")
    )


def quality(predicted: DataFrame) -> DataFrame:
    """Return the median relative error of the model and of a median-budget baseline, over positive budgets."""
    budget = col("budget_usd").cast("double")
    budgeted = predicted.filter(budget > 0)
    with_baseline = budgeted.withColumn(
        "median_usd", budgeted.agg(percentile_approx(budget, 0.5)).scalar()
    )
    return with_baseline.agg(
        count("*").alias("works"),
        percentile_approx(F.abs(col("predicted_usd") / budget - 1), 0.5).alias(
            "median_error"
        ),
        percentile_approx(F.abs(col("median_usd") / budget - 1), 0.5).alias(
            "baseline_median_error"
        ),
    )


def _fit_ridge(sums_col: str, prior_col: str, penalty: float) -> Column:
    """Solve the normal equations of a ridge regression that shrinks towards the prior coefficients."""
    n, x, y, xx, xy = (
        _leave_one_out_sum(sums_col, term) for term in ("n", "x", "y", "xx", "xy")
    )
    n, xx = n + penalty, xx + penalty
    y = y + penalty * col(f"{prior_col}.intercept")
    xy = xy + penalty * col(f"{prior_col}.slope")
    determinant = n * xx - x * x
    return _coefficients_struct(
        (y * xx - x * xy) / determinant, (n * xy - x * y) / determinant
    )


def _leave_one_out_sum(sums_col: str, term: str) -> Column:
    return (col(f"{sums_col}.{term}") - col(term)).cast("double")


def _coefficients_struct(intercept: Column, slope: Column) -> Column:
    return struct(intercept.alias("intercept"), slope.alias("slope"))
