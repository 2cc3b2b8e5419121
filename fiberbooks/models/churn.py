"""Predict which accounts will have no active contracts in six months.

A logistic regression is trained on the six months before the cutoff and evaluated on the six months after it.
Features are point-in-time correct: they use only data dated, recorded and closed before the as-of date.
"""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_sub,
    datediff,
    dayofmonth,
    greatest,
    least,
    lit,
    log,
    log1p,
    sqrt,
    try_divide,
    when,
)

from fiberbooks.functions.billing import (
    contract_end,
    is_ordinary_bill,
    is_payment,
    zero_if_null,
    to_cents,
)
from fiberbooks.functions.dates import shift_months
from fiberbooks.operators.joins import lookup_join
from fiberbooks.operators.ordered import OrderedGroups
from fiberbooks.sources.scratch import materialize, materialize_all
from fiberbooks.sources.tables import ACCOUNT_KEY, CUSTOMER_KEY

HORIZON_MONTHS = 6
QUARTER_DAYS, YEAR_DAYS = 90, 365
FEATURES = [
    "share_quarter",
    "share_year",
    "pace",
    "silence",
    "pay_day",
    "pay_day_spread",
    "ticket_rate",
]
_REGULARIZATION = 0.01


def churn_risk(
    accounts: DataFrame,
    contracts: DataFrame,
    ledger: DataFrame,
    tickets: DataFrame,
    cutoff: date,
) -> DataFrame:
    """Return the predicted `risk` and the observed `churned` label for each account active at the cutoff."""
    as_of_dates = shift_months(cutoff, -HORIZON_MONTHS), cutoff
    training, scoring = materialize_all(
        *(examples(accounts, contracts, ledger, tickets, day) for day in as_of_dates)
    )
    total, churned = training.agg(count("*"), count_if("churned")).first()
    if churned in (0, total):
        # A classifier needs both classes, so fall back to the smoothed base rate for every account.
        return scoring.select(
            *ACCOUNT_KEY, "churned", lit((churned + 1) / (total + 2)).alias("risk")
        )
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    estimator = LogisticRegression(regParam=_REGULARIZATION, tol=1e-4, maxIter=30)
    model = estimator.fit(
        assembler.transform(training).withColumn("label", col("churned").cast("double"))
    )
    scored = model.transform(assembler.transform(scoring))
    return scored.select(
        *ACCOUNT_KEY, "churned", vector_to_array(col("probability"))[1].alias("risk")
    )


def examples(
    accounts: DataFrame,
    contracts: DataFrame,
    ledger: DataFrame,
    tickets: DataFrame,
    as_of: date,
) -> DataFrame:
    """Return the accounts active on `as_of`, with point-in-time features and the `churned` label at the horizon."""
    contract_status = contracts.groupBy(*ACCOUNT_KEY).agg(
        _is_active(as_of).alias("live"),
        (~_is_active(shift_months(as_of, HORIZON_MONTHS))).alias("churned"),
    )
    account_stats = (
        lookup_join(
            accounts.select(*ACCOUNT_KEY, "code"),
            _count_tickets(tickets, as_of),
            CUSTOMER_KEY,
            "left",
        )
        .join(contract_status.filter("live"), ACCOUNT_KEY)
        .join(_aggregate_payment_history(ledger, as_of), ACCOUNT_KEY, "left")
        .fillna(0)
    )
    return account_stats.withColumns(_features()).select(
        *ACCOUNT_KEY, "churned", *FEATURES
    )


def quality(scored: DataFrame) -> DataFrame:
    """Return the `accounts` and `churned` counts and the ROC AUC, which is null if only one class is present."""
    counts_by_risk = scored.groupBy(lit(0).alias("all"), "risk").agg(
        count_if("churned").alias("lost"), count_if(~col("churned")).alias("kept")
    )
    ranked = OrderedGroups(materialize(counts_by_risk), ["all"], ["risk"]).running_sums(
        kept_so_far=col("kept")
    )
    negatives_below = col("kept_so_far") - col("kept") / 2
    positives = zero_if_null(F.sum("lost"))
    negatives = zero_if_null(F.sum("kept"))
    return ranked.withColumn("wins", col("lost") * negatives_below).agg(
        (positives + negatives).alias("accounts"),
        positives.alias("churned"),
        try_divide(try_divide(F.sum("wins"), positives), negatives).alias("roc_area"),
    )


def _is_active(as_of: date) -> Column:
    end_date = contract_end()
    return (
        count_if((col("from_date") <= as_of) & (end_date.isNull() | (end_date > as_of)))
        > 0
    )


def _features() -> dict[str, Column]:
    """Return the feature expressions. The constants smooth accounts with little history towards a typical payer."""
    payments = col("payments")
    day_sum = col("day_sum")
    months = col("known_days") / 30
    safe_count = greatest(payments, lit(1))
    return {
        "share_quarter": _paid_share("quarter"),
        "share_year": _paid_share("year"),
        "pace": least((payments + 1.5) / (months + 2), lit(1.0)),
        "silence": log1p("silent_days"),
        "pay_day": (day_sum + 15) / (payments + 1),
        "pay_day_spread": sqrt(
            (col("day_squares") - day_sum**2 / safe_count + 36) / safe_count
        ),
        "ticket_rate": log((col("tickets") + 0.5) / (months + 6)),
    }


def _paid_share(period: str) -> Column:
    return least(
        coalesce(try_divide(f"paid_{period}", f"billed_{period}"), lit(0.8)), lit(1.0)
    )


def _aggregate_payment_history(ledger: DataFrame, as_of: date) -> DataFrame:
    """Aggregate each account's trailing year: cents paid and billed, payment count, and day-of-month statistics."""
    age_days = datediff(lit(as_of), "entry_date")
    in_last_year = col("entry_date").between(
        date_sub(lit(as_of), YEAR_DAYS), date_sub(lit(as_of), 1)
    )
    entries = ledger.filter(
        in_last_year & (col("recorded_at").cast("date") < as_of) & (col("amount") > 0)
    )
    conditions = {"paid": is_payment(), "billed": is_ordinary_bill()}
    pay_day = when(is_payment(), dayofmonth("entry_date"))
    return entries.groupBy(*ACCOUNT_KEY).agg(
        *(
            F.sum(when(condition & (age_days <= days), to_cents("amount"))).alias(
                f"{name}_{period}"
            )
            for name, condition in conditions.items()
            for period, days in (("quarter", QUARTER_DAYS), ("year", YEAR_DAYS))
        ),
        count(pay_day).alias("payments"),
        F.sum(pay_day).alias("day_sum"),
        F.sum(pay_day * pay_day).alias("day_squares"),
        F.max(age_days).alias("known_days"),
        coalesce(F.min(when(is_payment(), age_days)), F.max(age_days)).alias(
            "silent_days"
        ),
    )


def _count_tickets(tickets: DataFrame, as_of: date) -> DataFrame:
    opened = col("fecha_apertura").cast("date")
    closed = col("fecha_cierre").cast("date")
    recent_closed = tickets.filter(
        (opened < as_of)
        & (closed < as_of)
        & (datediff(lit(as_of), opened) <= YEAR_DAYS)
    )
    per_customer = recent_closed.groupBy("tenant", col("codigo_cliente").alias("code"))
    return per_customer.agg(count_distinct("fecha_apertura").alias("tickets"))
