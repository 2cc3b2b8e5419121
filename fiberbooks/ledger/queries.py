"""Billing and payment queries over a directory of extracts and stored tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fiberbooks.ledger import anomalies, estimates, receivables, revenue
from fiberbooks.rules import DEFAULT_RUN_DATE
from fiberbooks.sources.store import read_table, read_tables
from fiberbooks.sources.tables import (
    ACCOUNT_LOG,
    ACCOUNTS,
    LEDGER,
    PORTS,
    RATE_RESPONSES,
    TASK_EXPORTS,
    TICKETS,
)
from fiberbooks.works.descriptions import build_descriptions


def account_running_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each account's statement, with the running balance after each bill and payment."""
    return receivables.build_statements(read_table(spark, data_dir, LEDGER))


def bill_settlement_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each debt's settlement date or outstanding amount after applying payments and credit notes."""
    return receivables.compute_settlements(read_table(spark, data_dir, LEDGER))


def receivables_aging(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Split each account's outstanding balance into aging bands."""
    return receivables.compute_aging(read_table(spark, data_dir, LEDGER), run_date)


def top_debtors_per_work(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Rank the top five customers per work by outstanding balance."""
    return receivables.rank_top_debtors(
        *read_tables(spark, data_dir, PORTS, ACCOUNTS, LEDGER), run_date
    )


def late_entry_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the restatements of each monthly close caused by late-arriving entries."""
    return revenue.compute_late_restatements(read_table(spark, data_dir, LEDGER))


def tech_change_billing_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare customers' billed and paid amounts before and after their technology change."""
    return revenue.compute_tech_change_effect(
        *read_tables(spark, data_dir, TICKETS, ACCOUNTS, LEDGER)
    )


def double_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bills and payments posted twice within minutes."""
    return anomalies.find_double_postings(read_table(spark, data_dir, LEDGER))


def outlier_bills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bills that exceed ten times their account's typical amount."""
    return anomalies.find_outlier_bills(read_table(spark, data_dir, LEDGER))


def balance_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts whose cached balance does not match their ledger balance."""
    return anomalies.find_balance_mismatches(
        *read_tables(spark, data_dir, ACCOUNTS, LEDGER)
    )


def approx_paying_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct paying accounts per month and trailing year."""
    return estimates.estimate_paying_accounts(read_table(spark, data_dir, LEDGER))


def approx_bill_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of bill amounts per month."""
    return estimates.estimate_bill_quantiles(read_table(spark, data_dir, LEDGER))


def approx_heavy_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: catch-all accounts and codes with an outsized share of ledger, log or ticket rows."""
    id_columns = {
        LEDGER: "customer_id",
        ACCOUNT_LOG: "customer_id",
        TICKETS: "codigo_cliente",
    }
    return estimates.find_heavy_hitters(
        {
            table.name: read_table(spark, data_dir, table).withColumnRenamed(
                column, "holder_id"
            )
            for table, column in id_columns.items()
        }
    )
