"""Billed and collected revenue: per month, per close, per work, and before and after a technology change."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    greatest,
    isnotnull,
    isnull,
    when,
)

from fiberbooks.customers.accounts import join_customer_accounts, get_customer_ports
from fiberbooks.customers.history import get_resolved_tickets
from fiberbooks.functions.billing import (
    MONEY,
    billed_amount,
    to_dollars,
    is_bill,
    is_payment,
    to_money,
    money_sum,
    zero_if_null,
    paid_amount,
    signed_amount,
)
from fiberbooks.functions.dates import closing_day, month_start
from fiberbooks.functions.text import all_present
from fiberbooks.ledger.entries import get_account_entries, get_entries_since
from fiberbooks.operators.merge import deduplicate_by_order
from fiberbooks.rates.conversion import with_rate
from fiberbooks.sources.tables import ACCOUNT_KEY, CUSTOMER_KEY, move_tenant_first

COMPARISON_WINDOW_DAYS = 90


def compute_monthly_revenue(ledger: DataFrame, rates: DataFrame) -> DataFrame:
    """Sum bills and payments per tenant and month, in local currency and in USD at each entry date's exchange rate."""
    entries = ledger.filter(all_present("entry_date", "amount"))
    with_rates = with_rate(entries, rates, col("entry_date")).withColumn(
        "local", signed_amount()
    )
    totals_by_kind = with_rates.groupBy(
        "tenant", month_start("entry_date").alias("month_start"), "kind"
    ).agg(
        money_sum("local").alias("local"),
        money_sum(to_dollars("local")).alias("usd"),
        count_if(isnull("venta")).alias("unconverted"),
    )
    return totals_by_kind.groupBy("tenant", "month_start").agg(
        money_sum(when(is_bill(), col("local"))).alias("billed"),
        money_sum(when(is_payment(), col("local"))).alias("paid"),
        money_sum(when(is_bill(), col("usd"))).alias("billed_usd"),
        money_sum(when(is_payment(), col("usd"))).alias("paid_usd"),
        F.sum("unconverted").alias("unconverted"),
    )


def compute_late_restatements(ledger: DataFrame) -> DataFrame:
    """Sum entries by accounting close and arrival close; `restated` is the running total over arrival closes."""
    due_close = closing_day("entry_date")
    seen_close = closing_day(greatest("entry_date", col("recorded_at").cast("date")))
    totals_by_close = (
        ledger.filter(isnotnull("entry_date"))
        .groupBy(
            "tenant",
            "kind",
            due_close.alias("due_close"),
            seen_close.alias("seen_close"),
        )
        .agg(count("*").alias("entries"), money_sum(signed_amount()).alias("amount"))
    )
    window = Window.partitionBy("tenant", "kind", "due_close").orderBy("seen_close")
    return totals_by_close.withColumn(
        "restated", to_money(F.sum("amount").over(window))
    )


def compute_work_payback(
    descriptions: DataFrame,
    ports: DataFrame,
    accounts: DataFrame,
    ledger: DataFrame,
    rates: DataFrame,
) -> DataFrame:
    """Compare each work's budget with its customers' cumulative USD payments and find the payback date.

    A customer is attributed to the work of its first activated port, starting on the activation date. Payments are
    aggregated per work and day before the running sum, which bounds each window partition by the number of dates.
    """
    activated_ports = get_customer_ports(ports, "fecha_alta", "card_id").dropna()
    customers = deduplicate_by_order(
        activated_ports, CUSTOMER_KEY, ["fecha_alta", "card_id"], smallest=True
    )
    payments = ledger.filter(is_payment() & isnotnull("amount")).select(
        *ACCOUNT_KEY, "entry_date", "amount"
    )
    work_payments = get_entries_since(
        payments, join_customer_accounts(accounts, customers), "fecha_alta"
    )
    with_rates = with_rate(work_payments, rates, col("entry_date")).filter(
        isnotnull("venta")
    )
    daily = with_rates.groupBy("card_id", "entry_date").agg(
        money_sum(to_dollars("amount")).alias("usd")
    )
    budgets = descriptions.select(
        "card_id", col("valor_presupuesto").try_cast(MONEY).alias("budget_usd")
    )
    cumulative_usd = F.sum("usd").over(
        Window.partitionBy("card_id").orderBy("entry_date")
    )
    return (
        budgets.join(daily, "card_id", "left")
        .withColumn(
            "reached_on", when(cumulative_usd >= col("budget_usd"), col("entry_date"))
        )
        .groupBy("card_id", "budget_usd")
        .agg(
            money_sum("usd").alias("paid_usd"), F.min("reached_on").alias("payback_on")
        )
    )


def compute_tech_change_effect(
    tickets: DataFrame, accounts: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Sum each customer's bills and payments for the 90 days before and after its latest technology change.

    The change date falls in the "after" period.
    """
    change_tickets = get_resolved_tickets(tickets).filter(
        all_present("codigo_cliente", "fecha_cambio_tec")
    )
    changes = change_tickets.groupBy(col("codigo_cliente").alias("code"), "tenant").agg(
        F.max("fecha_cambio_tec").cast("date").alias("changed_on")
    )
    entries = ledger.select(
        *ACCOUNT_KEY,
        "entry_date",
        billed_amount().alias("billed"),
        paid_amount().alias("paid"),
    )
    day_offset = datediff("entry_date", "changed_on")
    entries_in_range = get_account_entries(
        entries, join_customer_accounts(accounts, changes)
    ).filter(day_offset.between(-COMPARISON_WINDOW_DAYS, COMPARISON_WINDOW_DAYS - 1))
    sums = {
        f"{amount_col}_{period}": money_sum(when(in_period, col(amount_col)))
        for amount_col in ("billed", "paid")
        for period, in_period in (
            ("before", day_offset < 0),
            ("after", day_offset >= 0),
        )
    }
    totals = entries_in_range.groupBy(*CUSTOMER_KEY).agg(
        *(total.alias(name) for name, total in sums.items())
    )
    return move_tenant_first(
        changes.join(totals, CUSTOMER_KEY, "left").withColumns(
            {name: zero_if_null(name) for name in sums}
        )
    )
