"""Streams that maintain the latest value per key: rates, descriptions, activation dates and technology changes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, struct, when

from fiberbooks.customers.accounts import get_account_codes
from fiberbooks.customers.history import get_resolved_tickets
from fiberbooks.functions.billing import is_fiber_move
from fiberbooks.rates.quotes import (
    PRECEDENCE,
    REJECTED_RESPONSES,
    rejected_responses,
    valid_quotes,
)
from fiberbooks.sources.tables import (
    ACCOUNT_KEY,
    ACCOUNT_LOG,
    ACCOUNTS,
    CUSTOMER_KEY,
    DESCRIPTIONS,
    RATE_RESPONSES,
    RATES,
    TASK_EXPORTS,
    TICKETS,
    define_table,
)
from fiberbooks.streaming.accounts import join_accounts
from fiberbooks.streaming.sinks import StreamConfig, StreamOutputs, KeyedTable
from fiberbooks.works.descriptions import extract_finished_versions


def _unpack_latest(rows: DataFrame) -> DataFrame:
    return rows.select("*", "latest.*")


def _nullify_date_if_undated(rows: DataFrame) -> DataFrame:
    return rows.withColumn(
        "fecha_cambio_tec", when(~col("undated"), col("fecha_cambio_tec"))
    )


CURRENT_RATES = KeyedTable(
    define_table("current_rates", **RATES.types, fetched_at="timestamp_ntz"),
    ["fecha"],
    {"latest": F.max},
    _unpack_latest,
)
CURRENT_DESCRIPTIONS = KeyedTable(
    define_table("current_descriptions", **DESCRIPTIONS.types, exported_on="date"),
    ["card_id"],
    {"latest": F.max},
    _unpack_latest,
)
ACTIVATION_DATES = KeyedTable(
    define_table("activation_dates", tenant="string", code="bigint", fecha_alta="date"),
    CUSTOMER_KEY,
    {"fecha_alta": F.max},
)
TECH_CHANGES = KeyedTable(
    define_table(
        "tech_changes",
        tenant="string",
        codigo_cliente="bigint",
        fecha_cambio_tec="timestamp_ntz",
    ),
    ["codigo_cliente", "tenant"],
    {"undated": F.max, "fecha_cambio_tec": F.max},
    _nullify_date_if_undated,
)


def follow_rates(feed: StreamConfig) -> StreamOutputs:
    """Maintain the most recently fetched quote for each date, and quarantine invalid responses."""
    responses = feed.stream(RATE_RESPONSES)
    quotes = valid_quotes(responses).select(
        "fecha", struct(*PRECEDENCE).alias("latest")
    )
    return {CURRENT_RATES: quotes, REJECTED_RESPONSES: rejected_responses(responses)}


def follow_descriptions(feed: StreamConfig) -> StreamOutputs:
    """Maintain each work's most recently exported description, even if exports arrive out of order."""
    versions = extract_finished_versions(feed.stream(TASK_EXPORTS)).filter("described")
    version_struct = struct(
        "exported_on",
        *(column for column in DESCRIPTIONS.columns if column != "card_id")
    )
    return {
        CURRENT_DESCRIPTIONS: versions.select("card_id", version_struct.alias("latest"))
    }


def follow_activation_dates(feed: StreamConfig) -> StreamOutputs:
    """Maintain the date of each customer's latest move to fiber."""
    activation_date = col("logged_at").cast("date").alias("fecha_alta")
    fiber_moves = (
        feed.stream(ACCOUNT_LOG)
        .filter(is_fiber_move())
        .select(*ACCOUNT_KEY, activation_date)
    )
    sampled_moves = feed.some_arrivals(ACCOUNT_LOG).filter(is_fiber_move())
    return {
        ACTIVATION_DATES: join_accounts(
            fiber_moves, get_account_codes(feed.at_rest(ACCOUNTS)), sampled_moves
        )
    }


def follow_tech_changes(feed: StreamConfig) -> StreamOutputs:
    """Maintain each customer's latest resolved technology change. A null close time is treated as the latest."""
    resolved_tickets = get_resolved_tickets(feed.stream(TICKETS)).filter(
        isnotnull("codigo_cliente")
    )
    return {
        TECH_CHANGES: resolved_tickets.withColumn("undated", isnull("fecha_cambio_tec"))
    }
