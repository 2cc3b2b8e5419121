"""Stream entry points: each processes all files in a directory, writes to scratch space and returns the result."""

from pyspark.sql import DataFrame, SparkSession

from fiberbooks.sources.scratch import scratch_path
from fiberbooks.sources.store import read_table
from fiberbooks.streaming import billing, current, events
from fiberbooks.streaming.sinks import StreamConfig, Stream, read_appended


def stream_fx_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the dollar rate table as responses and corrections arrive."""
    return read_table(
        spark,
        _run_stream_to_completion(spark, data_dir, current.follow_rates),
        current.CURRENT_RATES.table,
    )


def stream_work_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the descriptions of finished works as exports arrive."""
    return read_table(
        spark,
        _run_stream_to_completion(spark, data_dir, current.follow_descriptions),
        current.CURRENT_DESCRIPTIONS.table,
    )


def stream_activation_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each customer's activation date from the account log."""
    return read_table(
        spark,
        _run_stream_to_completion(spark, data_dir, current.follow_activation_dates),
        current.ACTIVATION_DATES.table,
    )


def stream_tech_change_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each customer's latest technology change as tickets arrive."""
    return read_table(
        spark,
        _run_stream_to_completion(spark, data_dir, current.follow_tech_changes),
        current.TECH_CHANGES.table,
    )


def stream_account_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update fiber customers' billed and paid totals as ledger rows arrive."""
    return read_table(
        spark,
        _run_stream_to_completion(spark, data_dir, billing.follow_customer_totals),
        billing.CUSTOMER_TOTALS.table,
    )


def stream_daily_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update daily billing and payment totals, quarantining rows that arrive too late."""
    return read_table(
        spark,
        _run_stream_to_completion(spark, data_dir, billing.follow_daily_totals),
        billing.DAILY_TOTALS.table,
    )


def stream_ticket_activation_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match technology-change tickets with moves to fiber as both arrive."""
    return read_appended(
        spark,
        _run_stream_to_completion(spark, data_dir, events.follow_ticket_matches),
        events.TICKET_MATCHES,
    )


def stream_repeat_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect customers who open several tickets in quick succession."""
    return read_table(
        spark,
        _run_stream_to_completion(spark, data_dir, events.follow_ticket_episodes),
        events.REPEAT_EPISODES,
    )


def stream_log_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the account log, deduplicated and partitioned by tenant and month, and summarize the result."""
    output_dir = _run_stream_to_completion(spark, data_dir, events.follow_account_log)
    return events.summarize_landed_log(
        read_appended(spark, output_dir, events.LANDED_LOG)
    )


def _run_stream_to_completion(
    spark: SparkSession, data_dir: str, stream: Stream
) -> str:
    config = StreamConfig(spark, data_dir, scratch_path(spark, "stream"))
    config.start(stream).wait()
    return config.output
