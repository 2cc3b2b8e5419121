"""Effective fiber start dates per customer, and the amounts billed and paid since then.

An effective start is the later of the port activation date and the contract start date, for any port and history
row with the same code; if one date is null, the other is used. Joining those rows would cause a row explosion for
a house code with many ports and contracts, so both start date functions use each side's earliest dates instead.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    isnotnull,
    isnull,
    lead,
    least,
    lit,
    sequence,
    struct,
    when,
)

from fiberbooks.customers.accounts import get_account_codes
from fiberbooks.functions.billing import (
    billed_amount,
    is_bill,
    is_payment,
    to_money,
    money_sum,
    money_sum_or_null,
    paid_amount,
)
from fiberbooks.functions.dates import closing_month, day_of_month_number, month_number
from fiberbooks.functions.ports import port_code
from fiberbooks.ledger.entries import get_entries_since
from fiberbooks.operators.joins import lookup_join
from fiberbooks.operators.merge import union_all
from fiberbooks.rules import CLOSING_DAY
from fiberbooks.sources.tables import CUSTOMER_KEY


def get_effective_starts(ports: DataFrame, history: DataFrame) -> DataFrame:
    """Return the distinct start dates (`fecha_inicio`), including null, for each non-empty code on a port.

    With nulls ordered first, a date from one side is the later date of some pair if and only if it is on or after
    the other side's earliest date.
    """
    by_code_and_day = _get_dates_by_code(ports, history).groupBy(
        "codigo_cliente", "day"
    )
    distinct_dates = by_code_and_day.agg(
        bool_or("on_port").alias("on_port"),
        bool_or(~col("on_port")).alias("in_history"),
    )
    # One row per code and day bounds the window partition size. Wrapping the date in a struct makes null sort first.
    day = struct("day")
    code_window = Window.partitionBy("codigo_cliente")
    earliest_dates = {
        f"first_{side}": F.min(when(col(side), day)).over(code_window)
        for side in ("on_port", "in_history")
    }
    return (
        distinct_dates.withColumns(earliest_dates)
        .filter(isnotnull("first_on_port") & (day >= greatest(*earliest_dates)))
        .select("codigo_cliente", col("day").alias("fecha_inicio"))
    )


def get_earliest_starts(ports: DataFrame, history: DataFrame) -> DataFrame:
    """Return the earliest start date (`fecha_inicio`) per numeric `code`, excluding codes without one."""
    on_port, day = col("on_port"), col("day")
    first_activation = F.min(when(on_port, day))
    first_contract_start = F.min(when(~on_port, day))
    earliest_start = least(
        when(
            first_activation.isNotNull(),
            greatest(first_activation, first_contract_start),
        ),
        when(_has_null_date(~on_port), first_activation),
        when(_has_null_date(on_port), first_contract_start),
    )
    raw_code_starts = (
        _get_dates_by_code(ports, history)
        .groupBy("codigo_cliente")
        .agg(earliest_start.alias("fecha_inicio"))
    )
    by_numeric_code = (
        raw_code_starts.select(port_code().alias("code"), "fecha_inicio")
        .dropna()
        .groupBy("code")
    )
    return by_numeric_code.agg(F.min("fecha_inicio").alias("fecha_inicio"))


def get_rows_since_start(
    ledger: DataFrame, accounts: DataFrame, starts: DataFrame
) -> DataFrame:
    """Return the ledger rows dated on or after their code's start date, for every tenant with accounts using that code."""
    return get_entries_since(
        ledger,
        lookup_join(get_account_codes(accounts), starts, ["code"]),
        "fecha_inicio",
    )


def compute_totals_since_start(
    ledger: DataFrame, accounts: DataFrame, starts: DataFrame
) -> DataFrame:
    """Count and sum each customer's `bills` and `payments` since their start date, in one pass over the ledger.

    When there are no amounts to sum, `pagado` is 0 and `facturado` is null.
    """
    entries = get_rows_since_start(
        ledger.drop("entry_id", "recorded_at"), accounts, starts
    )
    return entries.groupBy("tenant", "code", "fecha_inicio").agg(
        count_if(is_bill()).alias("bills"),
        count_if(is_payment()).alias("payments"),
        money_sum(paid_amount()).alias("pagado"),
        money_sum_or_null(billed_amount()).alias("facturado"),
    )


def compute_account_totals(
    ledger: DataFrame, accounts: DataFrame, starts: DataFrame
) -> DataFrame:
    """Return the totals for customers who have both a bill and a payment since their start date."""
    totals = compute_totals_since_start(ledger, accounts, starts)
    return totals.filter((col("bills") > 0) & (col("payments") > 0)).drop(
        "bills", "payments"
    )


def compute_totals_by_closing_day(
    ledger: DataFrame,
    accounts: DataFrame,
    starts: DataFrame,
    first_month: date,
    last_month: date,
) -> DataFrame:
    """Return the `compute_account_totals` amounts as of each month's closing day (`fecha`) in the inclusive range.

    An entry is included from the day it was recorded. Entries are pre-aggregated by month before the running sums,
    which limits each window partition to one row per month.
    """
    effective_month = greatest(
        closing_month(col("recorded_at").cast("date")), month_number(first_month)
    )
    entries = get_rows_since_start(
        ledger.drop("entry_id"), accounts, starts
    ).withColumn("month", effective_month)
    aggregations = {
        "bills": count_if(is_bill()),
        "payments": count_if(is_payment()),
        "monto_abonado": money_sum(paid_amount()),
        "monto_facturado": money_sum_or_null(billed_amount()),
    }
    by_customer_month = entries.filter(
        col("month") <= month_number(last_month)
    ).groupBy(*CUSTOMER_KEY, "month")
    customer_window = Window.partitionBy(*CUSTOMER_KEY).orderBy("month")
    fill_end_month = coalesce(
        lead("month").over(customer_window) - 1, month_number(last_month)
    )
    return (
        by_customer_month.agg(
            *(expr.alias(name) for name, expr in aggregations.items())
        )
        .withColumns(
            {
                "until": fill_end_month,
                **{name: F.sum(name).over(customer_window) for name in aggregations},
            }
        )
        .filter((col("bills") > 0) & (col("payments") > 0))
        .withColumn("month", explode(sequence("month", "until")))
        .select(
            day_of_month_number("month", CLOSING_DAY).alias("fecha"),
            "tenant",
            "code",
            *(
                to_money(column).alias(column)
                for column in ("monto_abonado", "monto_facturado")
            ),
        )
    )


def _get_dates_by_code(ports: DataFrame, history: DataFrame) -> DataFrame:
    activations = ports.select(
        "codigo_cliente", col("fecha_alta").alias("day"), lit(True).alias("on_port")
    )
    contract_starts = history.select(
        "codigo_cliente",
        col("inicio_contrato").alias("day"),
        lit(False).alias("on_port"),
    )
    return union_all([activations, contract_starts]).filter(col("codigo_cliente") != "")


def _has_null_date(source_filter: Column) -> Column:
    return bool_or(source_filter & isnull("day"))
