"""Gaps in the exchange rate series, and the ledger amounts converted at a stale rate during them."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    explode,
    isnotnull,
    lead,
    struct,
    when,
)

from fiberbooks.functions.billing import (
    billed_amount,
    to_dollars,
    money_sum,
    zero_if_null,
    paid_amount,
)
from fiberbooks.operators.merge import union_all
from fiberbooks.rates.conversion import get_positive_quotes, with_rate
from fiberbooks.rates.quotes import rate_series
from fiberbooks.sources.scratch import materialize


def find_quote_gaps(responses: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return each date range that has no quote, with the preceding quote (if any) and the range's ledger totals.

    The period checked covers all quote, request and ledger entry dates. The ledger is scanned once and aggregated
    to one row per quote; gaps are never exploded into individual days.
    """
    rates = materialize(rate_series(responses))
    quotes = get_positive_quotes(rates)
    stale_totals = materialize(_aggregate_stale_quote_totals(ledger, rates))
    entry_bounds = stale_totals.select(explode(array("first_entry", "last_entry")))
    days = union_all(
        [
            df.toDF("day")
            for df in (
                quotes.select("quote_date"),
                responses.select("requested_for"),
                entry_bounds,
            )
        ]
    )
    min_day, max_day = (
        days.select(agg_func("day")).scalar() for agg_func in (F.min, F.max)
    )
    # An all-null sentinel row represents the period before the first quote.
    intervals = union_all([quotes, quotes.sparkSession.range(1).select()]).select(
        coalesce(date_add("quote_date", 1), min_day).alias("gap_start"),
        coalesce(
            date_sub(lead("quote_date").over(Window.orderBy("quote_date")), 1), max_day
        ).alias("gap_end"),
        *quotes.columns,
        struct("quote_date").alias("quote"),
    )
    gaps = intervals.filter(col("gap_start") <= col("gap_end")).join(
        stale_totals, "quote", "left"
    )
    return gaps.select(
        "gap_start",
        "gap_end",
        (datediff("gap_end", "gap_start") + 1).alias("gap_days"),
        *quotes.columns,
        *(zero_if_null(total).alias(total) for total in ("entries", "billed", "paid")),
        *(
            when(isnotnull("venta"), zero_if_null(total)).alias(total)
            for total in ("billed_usd", "paid_usd")
        ),
    )


def _aggregate_stale_quote_totals(ledger: DataFrame, rates: DataFrame) -> DataFrame:
    """Return, per effective `quote`, the date range of its entries and the totals of those not on the quote date."""
    entry_date = col("entry_date")
    entries = with_rate(ledger.filter(entry_date.isNotNull()), rates, entry_date)
    stale_amounts = entries.withColumn(
        "amount", when(~entry_date.eqNullSafe(col("quote_date")), col("amount"))
    )
    amounts = {"billed": billed_amount(), "paid": paid_amount()}
    return stale_amounts.groupBy(struct("quote_date").alias("quote")).agg(
        F.min(entry_date).alias("first_entry"),
        F.max(entry_date).alias("last_entry"),
        count("amount").alias("entries"),
        *(money_sum(amount).alias(name) for name, amount in amounts.items()),
        *(
            money_sum(to_dollars(amount)).alias(f"{name}_usd")
            for name, amount in amounts.items()
        ),
    )
