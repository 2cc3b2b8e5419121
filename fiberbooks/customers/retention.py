"""Monthly active contract counts, churn and cohort retention of fiber customers."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    sequence,
    try_divide,
    when,
)

from fiberbooks.functions.billing import contract_end, zero_if_null
from fiberbooks.functions.dates import (
    day_of_month_number,
    last_whole_month,
    month_number,
)
from fiberbooks.network.activation import fiber_moves
from fiberbooks.operators.spans import covered_periods
from fiberbooks.sources.tables import ACCOUNT_KEY


def count_contracts_by_month(
    contracts: DataFrame, first_month: date, run_date: date
) -> DataFrame:
    """Return the opening, started, ended and closing contract counts and the churn rate per tenant and month.

    Contracts are pre-aggregated by start and end month before being exploded across the reporting months.
    """
    contract_terms = contracts.select(
        "tenant", "from_date", contract_end().alias("end")
    )
    valid_terms = contract_terms.filter(
        col("from_date") <= coalesce("end", "from_date")
    )
    span_counts = valid_terms.groupBy(
        "tenant",
        month_number("from_date").alias("first"),
        month_number("end").alias("last"),
    ).count()
    month_grid = span_counts.withColumn(
        "month", explode(sequence(month_number(first_month), month_number(run_date)))
    )
    start_month = col("first")
    end_month = col("last")
    month = col("month")
    conditions = {
        "opening": (start_month < month) & (end_month.isNull() | (end_month >= month)),
        "started": start_month == month,
        "ended": end_month == month,
    }
    counts = month_grid.groupBy(
        "tenant", day_of_month_number(month).alias("month_start")
    ).agg(
        *(
            zero_if_null(F.sum(when(condition, col("count")))).alias(name)
            for name, condition in conditions.items()
        )
    )
    return counts.select(
        "*",
        (col("opening") + col("started") - col("ended")).alias("closing"),
        try_divide("ended", "opening").alias("churn_rate"),
    )


def compute_cohort_retention(
    accounts: DataFrame, account_log: DataFrame, contracts: DataFrame, run_date: date
) -> DataFrame:
    """Return how many accounts in each monthly fiber activation cohort have a contract at each later month end."""
    last_month = last_whole_month(lit(run_date))
    cohort_accounts = (
        fiber_moves(account_log)
        .select(*ACCOUNT_KEY, month_number("fecha_alta").alias("cohort"))
        .filter(col("cohort") <= last_month)
        .join(accounts, ACCOUNT_KEY, "left_semi")
    )
    # Grouping by start month limits each account to one span per month, however many contracts it has.
    by_start_month = contracts.filter(isnotnull("from_date")).groupBy(
        *ACCOUNT_KEY, month_number("from_date").alias("first")
    )
    spans = by_start_month.agg(
        F.max(least(last_whole_month(contract_end()), last_month)).alias("last")
    )
    cohort_spans = spans.join(cohort_accounts, ACCOUNT_KEY).withColumn(
        "first", greatest("first", "cohort")
    )
    period_key = ["tenant", "cohort", "period"]
    retained = (
        covered_periods(cohort_spans, [*ACCOUNT_KEY, "cohort"])
        .groupBy(period_key)
        .agg(count("*").alias("retained"))
    )
    cohort_sizes = cohort_accounts.groupBy("tenant", "cohort").agg(
        count("*").alias("accounts")
    )
    period_grid = cohort_sizes.withColumn(
        "period", explode(sequence("cohort", last_month))
    )
    return period_grid.join(retained, period_key, "left").select(
        "tenant",
        day_of_month_number("cohort").alias("cohort"),
        (col("period") - col("cohort")).alias("age_months"),
        "accounts",
        zero_if_null("retained").alias("retained"),
        (zero_if_null("retained") / col("accounts")).alias("retention"),
    )
