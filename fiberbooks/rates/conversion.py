"""As-of join that looks up the effective exchange rate for a date without sorting the input rows."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    date_sub,
    explode,
    lead,
    least,
    lit,
    make_date,
    sequence,
    struct,
    year,
)

from fiberbooks.operators.joins import lookup_join


def get_positive_quotes(rates: DataFrame) -> DataFrame:
    """Return `quote_date` and `venta` for quotes with a positive rate, the only ones valid for conversion."""
    return rates.filter(col("venta") > 0).select(
        col("fecha").alias("quote_date"), "venta"
    )


def with_rate(df: DataFrame, rates: DataFrame, as_of_date: Column) -> DataFrame:
    """Add `quote_date` and `venta` from the latest positive quote on or before `as_of_date`; null if there is none.

    The as-of join is implemented as two equi-joins: quotes are forward-filled by day to the end of their own year,
    and by year after that. Both lookup tables stay small however far apart the dates are, and are broadcast if the
    rate series is small enough.
    """
    last_day = coalesce(
        date_sub(lead("quote_date").over(Window.orderBy("quote_date")), 1),
        lit(date.max),
    )
    intervals = get_positive_quotes(rates).withColumn("last_day", last_day)
    quote = struct("quote_date", "venta")
    days = sequence(
        "quote_date", least("last_day", make_date(year("quote_date"), lit(12), lit(31)))
    )
    later_years = array_remove(
        sequence(year("quote_date"), year("last_day")), year("quote_date")
    )
    by_day = intervals.select(explode(days).alias("_day"), quote.alias("_of_day"))
    by_year = intervals.select(
        explode(later_years).alias("_year"), quote.alias("_of_year")
    )
    keyed = df.withColumns({"_day": as_of_date, "_year": year(as_of_date)})
    joined = lookup_join(
        lookup_join(keyed, by_day, ["_day"], "left"),
        by_year,
        ["_year"],
        "left",
        skewed_like=keyed,
    )
    rate_columns = (
        coalesce(f"_of_day.{name}", f"_of_year.{name}").alias(name)
        for name in ("quote_date", "venta")
    )
    return joined.select(*df.columns, *rate_columns)
