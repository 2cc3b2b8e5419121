"""Streaming ledger aggregations. Partial aggregation keeps a high-volume house account from becoming a hot key."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, isnull, lit, when

from fiberbooks.customers.accounts import join_customer_accounts, get_customer_ports
from fiberbooks.functions.billing import (
    MONEY,
    billed_amount,
    from_cents,
    is_bill,
    is_payment,
    zero_if_null,
    paid_amount,
    to_cents,
)
from fiberbooks.sources.tables import (
    ACCOUNT_KEY,
    ACCOUNTS,
    CUSTOMER_KEY,
    LEDGER,
    PORTS,
    define_table,
)
from fiberbooks.streaming.accounts import join_accounts
from fiberbooks.streaming.sinks import StreamConfig, StreamOutputs, KeyedTable

MAX_DAYS_LATE = 30


def _add_customer_amounts(sums: DataFrame) -> DataFrame:
    return sums.withColumns(
        {
            "pagado": from_cents(zero_if_null("paid_cents")),
            "facturado": from_cents("billed_cents"),
        }
    )


def _add_daily_amounts(sums: DataFrame) -> DataFrame:
    return sums.withColumns(
        {
            column: from_cents(zero_if_null(f"{column}_cents"))
            for column in ("billed", "paid")
        }
    )


CUSTOMER_TOTALS = KeyedTable(
    define_table(
        "customer_totals",
        tenant="string",
        code="bigint",
        fecha_alta="date",
        entries="bigint",
        pagado=MONEY,
        facturado=MONEY,
    ),
    CUSTOMER_KEY,
    {"fecha_alta": F.min, "entries": F.sum, "paid_cents": F.sum, "billed_cents": F.sum},
    _add_customer_amounts,
)
DAILY_TOTALS = KeyedTable(
    define_table(
        "daily_totals",
        tenant="string",
        entry_date="date",
        bills="bigint",
        billed=MONEY,
        payments="bigint",
        paid=MONEY,
        late_entries="bigint",
    ),
    ["entry_date", "tenant"],
    dict.fromkeys(
        ["bills", "billed_cents", "payments", "paid_cents", "late_entries"], F.sum
    ),
    _add_daily_amounts,
)
QUARANTINED_ENTRIES = define_table("set_aside_entries", **LEDGER.types, reason="string")


def follow_customer_totals(feed: StreamConfig) -> StreamOutputs:
    """Maintain each fiber customer's billed and paid totals since their first port activation.

    Ports and accounts are read at the start of a run. Changes to them apply only to rows processed from then on.
    """
    activated_ports = get_customer_ports(feed.at_rest(PORTS), "fecha_alta").dropna()
    customers = activated_ports.groupBy(*CUSTOMER_KEY).agg(
        F.min("fecha_alta").alias("fecha_alta")
    )
    cents = {
        "paid_cents": to_cents(paid_amount()),
        "billed_cents": to_cents(billed_amount()),
    }
    entries = (
        feed.stream(LEDGER)
        .withColumns(cents)
        .select(*ACCOUNT_KEY, "entry_date", *cents, lit(1).alias("entries"))
    )
    customer_entries = join_accounts(
        entries,
        join_customer_accounts(feed.at_rest(ACCOUNTS), customers),
        feed.some_arrivals(LEDGER),
    )
    return {
        CUSTOMER_TOTALS: customer_entries.filter(col("entry_date") >= col("fecha_alta"))
    }


def follow_daily_totals(feed: StreamConfig) -> StreamOutputs:
    """Maintain daily billing and payment totals. Rows that have no date or are over 30 days late are quarantined.

    Lateness is based on the row's `recorded_at` rather than a watermark, so a replay gives the same totals.
    """
    ledger = feed.stream(LEDGER)
    is_undated = isnull("entry_date")
    is_late = datediff(col("recorded_at").cast("date"), "entry_date") > MAX_DAYS_LATE
    entry_metrics = ledger.filter(~is_undated).select(
        "tenant",
        "entry_date",
        (~is_late & is_bill()).cast("int").alias("bills"),
        to_cents(when(~is_late, billed_amount())).alias("billed_cents"),
        (~is_late & is_payment()).cast("int").alias("payments"),
        to_cents(when(~is_late, paid_amount())).alias("paid_cents"),
        is_late.cast("int").alias("late_entries"),
    )
    quarantined = ledger.filter(is_undated | is_late).withColumn(
        "reason", when(is_undated, "no date").otherwise("late")
    )
    return {DAILY_TOTALS: entry_metrics, QUARANTINED_ENTRIES: quarantined}
