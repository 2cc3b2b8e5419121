"""Forecast each account's payments for the next month.

The forecast is an account's typical amount times a factor learned from its behaviour cohort. The factor is the
median ratio of payments in the last observed month to the typical amount before that month, weighted by that
amount. This minimizes the absolute error and is robust to outliers such as 100x payments.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_remove,
    avg,
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    floor,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    size,
    sort_array,
    when,
)

from fiberbooks.functions.billing import (
    is_bill,
    is_ordinary_bill,
    is_payment,
    to_money,
    money_sum,
)
from fiberbooks.functions.dates import month_number, shift_months
from fiberbooks.operators.ordered import OrderedGroups
from fiberbooks.sources.scratch import materialize
from fiberbooks.sources.tables import ACCOUNT_KEY

RECENT_MONTHS = 3
HABIT_MONTHS = 6
# With at least this many payments a month, the monthly total is stable enough to use as the typical amount.
FREQUENT_PAYER_THRESHOLD = 10
# Smooth each cohort with this many pseudo-accounts at the global factor, so one outlier cannot set its own factor.
PRIOR_ACCOUNTS = 2
_BEHAVIOUR_COLUMNS = ["busy", "just_billed", "just_paid", "habit"]


def forecast_collections(ledger: DataFrame, month: date) -> DataFrame:
    """Forecast payments in the month starting on `month` for each account billed in the previous three months.

    `predicted_paid` uses only rows dated and recorded before the month. `actual_paid` is the ledger total for the
    month, and `previous_paid` is the previous month's total as known at forecast time.
    """
    accounts = materialize(_pivot_monthly_totals(ledger, month))
    factors = _compute_median_factors(
        _with_behaviour_features(accounts, months_ago=1).filter(col("usual") > 0)
    )
    return (
        # Safe to broadcast: three flags and four `habit` buckets give at most 32 factors.
        _with_behaviour_features(accounts, months_ago=0)
        .join(broadcast(factors), _BEHAVIOUR_COLUMNS, "left")
        .select(
            *ACCOUNT_KEY,
            col("paid_1").alias("previous_paid"),
            col("paid_0").alias("actual_paid"),
            greatest(col("usual") * coalesce("factor", lit(1.0)), lit(0.0)).alias(
                "predicted_paid"
            ),
        )
    )


def quality(forecast: DataFrame) -> DataFrame:
    """Return the mean absolute error of the forecast and of a naive previous-month baseline."""
    actual = col("actual_paid").cast("double")
    return forecast.agg(
        count("*").alias("accounts"),
        avg(F.abs(col("predicted_paid") - actual)).alias("mean_error"),
        avg(F.abs(col("previous_paid") - actual)).alias("baseline_mean_error"),
    )


def _compute_median_factors(training: DataFrame) -> DataFrame:
    """Return the smoothed `factor` for each behaviour cohort in the training data."""
    ratio = (col("paid_1") / col("usual")).alias("ratio")
    weight = to_money("usual").alias("weight")
    ratios = training.select(*_BEHAVIOUR_COLUMNS, ratio, weight)
    (global_factor,) = (
        _compute_weighted_medians(ratios.withColumn("all", lit(0)), ["all"])
        .agg(F.min("factor"))
        .first()
    )
    prior = ratios.groupBy(*_BEHAVIOUR_COLUMNS).agg(
        (PRIOR_ACCOUNTS * avg("weight")).alias("weight")
    )
    return _compute_weighted_medians(
        ratios.unionByName(prior.withColumn("ratio", lit(global_factor))),
        _BEHAVIOUR_COLUMNS,
    )


def _compute_weighted_medians(ratios: DataFrame, keys: list[str]) -> DataFrame:
    """Return each group's exact median `ratio`, weighted by `weight`, as `factor`."""
    weights = materialize(
        ratios.groupBy(*keys, "ratio").agg(F.sum("weight").alias("weight"))
    )
    ordered = OrderedGroups(weights, keys, ["ratio"])
    totals = weights.groupBy(*keys).agg(F.sum("weight").alias("total"))
    cumulative = ordered.attach(ordered.running_sums(so_far=col("weight")), totals)
    return (
        cumulative.filter(2 * col("so_far") >= col("total"))
        .groupBy(*keys)
        .agg(F.min("ratio").alias("factor"))
    )


def _pivot_monthly_totals(ledger: DataFrame, month: date) -> DataFrame:
    """Return one row per account with lagged monthly columns, e.g. `paid_2` for two months before `month`."""
    entry_date = col("entry_date")
    lag = col("ago")
    in_range = (entry_date >= shift_months(month, -HABIT_MONTHS - 1)) & (
        entry_date < shift_months(month, 1)
    )
    known_or_target = (col("recorded_at").cast("date") < month) | (entry_date >= month)
    entries = ledger.filter(
        in_range & known_or_target & isnotnull("customer_id") & isnotnull("amount")
    )

    def sum_at_lag(condition: Column, months: int) -> Column:
        return money_sum(when((lag == months) & condition, col("amount")))

    return (
        entries.withColumn("ago", month_number(month) - month_number(entry_date))
        .groupBy(*ACCOUNT_KEY)
        .agg(
            *(
                sum_at_lag(is_payment(), n).alias(f"paid_{n}")
                for n in range(HABIT_MONTHS + 2)
            ),
            *(
                sum_at_lag(is_ordinary_bill(), n).cast("double").alias(f"billed_{n}")
                for n in range(1, RECENT_MONTHS + 2)
            ),
            *(
                bool_or((lag == n) & is_bill()).alias(f"has_bill_{n}")
                for n in range(1, HABIT_MONTHS + 2)
            ),
            *(
                count_if((lag == n) & is_payment()).alias(f"payments_{n}")
                for n in (1, 2)
            ),
        )
    )


def _with_behaviour_features(accounts: DataFrame, months_ago: int) -> DataFrame:
    """Filter to recently billed accounts and add `usual` and the behaviour columns, as of the given month's start."""

    def lag_array(measure: str, months: int) -> Column:
        return array(*(f"{measure}_{months_ago + n}" for n in range(1, months + 1)))

    def prev_month(measure: str) -> Column:
        return col(f"{measure}_{months_ago + 1}")

    bills = sort_array(
        F.filter(lag_array("billed", RECENT_MONTHS), lambda amount: amount > 0)
    )
    median_bill = get(bills, floor((size(bills) - 1) / 2).cast("int"))
    is_frequent = prev_month("payments") >= FREQUENT_PAYER_THRESHOLD
    paid_months = size(
        F.filter(lag_array("paid", HABIT_MONTHS), lambda amount: amount > 0)
    )
    billed_months = size(array_remove(lag_array("has_bill", HABIT_MONTHS), False))
    return accounts.filter(
        array_contains(lag_array("has_bill", RECENT_MONTHS), True)
    ).withColumns(
        {
            "usual": greatest(
                when(is_frequent, prev_month("paid").cast("double")).otherwise(
                    median_bill
                ),
                lit(0.0),
            ),
            "busy": is_frequent,
            "just_billed": prev_month("has_bill"),
            "just_paid": prev_month("paid") > 0,
            "habit": least(
                floor(4 * (paid_months + 1) / (billed_months + 1.5)), lit(3)
            ),
        }
    )
