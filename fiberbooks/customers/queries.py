"""Queries on fiber customers and their contracts, run against a directory of extracts and stored tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fiberbooks.concurrency import run_concurrently
from fiberbooks.customers import accounts, history, retention, totals, trends
from fiberbooks.functions.billing import contract_end, last_service_end
from fiberbooks.rules import DEFAULT_RUN_DATE, FIRST_REPORTED_MONTH, MAIN
from fiberbooks.sources.store import Store, read_table, read_tables
from fiberbooks.sources.tables import (
    ACCOUNT_LOG,
    ACCOUNTS,
    CONTRACTS,
    HISTORY,
    LEDGER,
    PORTS,
    RATE_RESPONSES,
    TICKETS,
)


def tenant_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each tenant's customer codes from the stored ports, in raw and numeric form."""
    return accounts.get_raw_codes(read_table(spark, data_dir, PORTS))


def customer_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each account's distinct categories and flag the current one."""
    return accounts.explode_account_categories(read_table(spark, data_dir, ACCOUNTS))


def contract_last_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each contract's latest service line end date and its effective end date."""
    return read_table(spark, data_dir, CONTRACTS).select(
        "tenant",
        "contract_id",
        last_service_end().alias("last_service_end"),
        contract_end().alias("fin_contrato"),
    )


def contract_snapshot(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Build the snapshot of contracts, balances and categories for both tenants' fiber customers."""
    ports, accounts_df, contracts = read_tables(
        spark, data_dir, PORTS, ACCOUNTS, CONTRACTS
    )
    return history.build_contract_snapshot(
        accounts.get_tenant_customers(ports), accounts_df, contracts, run_date
    )


def resolved_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the resolved technology-change tickets, with or without a customer code."""
    return history.get_resolved_tickets(read_table(spark, data_dir, TICKETS))


def latest_ticket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the close time of each customer's latest resolved technology change."""
    return history.latest_ticket(resolved_tickets(spark, data_dir))


def flag_tech_change(
    spark: SparkSession, data_dir: str, tenant: str = MAIN
) -> DataFrame:
    """Return the history with a tenant's technology changes flagged in every month."""
    history_df, ports, tickets = read_tables(spark, data_dir, HISTORY, PORTS, TICKETS)
    customers = accounts.get_tenant_customers(ports).filter(col("tenant") == tenant)
    return history.flag_tech_change(
        history_df, history.tech_changes(tickets, customers)
    )


def effective_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the effective fiber start dates for each customer code."""
    return totals.get_effective_starts(*read_tables(spark, data_dir, PORTS, HISTORY))


def rows_since(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the bills and payments included in each customer's totals."""
    entries = totals.get_rows_since_start(*_ledger_accounts_starts(spark, data_dir))
    return entries.select(
        "tenant",
        "code",
        "fecha_inicio",
        "kind",
        "entry_id",
        "bill_type_id",
        "entry_date",
        "amount",
    )


def paid_since(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum payments since the start date for each customer with at least one, whether or not they were billed."""
    customer_totals = totals.compute_totals_since_start(
        *_ledger_accounts_starts(spark, data_dir)
    )
    return customer_totals.filter(col("payments") > 0).select(
        "tenant", "code", "payments", "pagado"
    )


def billed_since(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum bills since the start date, net of credit notes, for each customer with at least one, paid or not."""
    customer_totals = totals.compute_totals_since_start(
        *_ledger_accounts_starts(spark, data_dir)
    )
    return customer_totals.filter(col("bills") > 0).select(
        "tenant", "code", "bills", "facturado"
    )


def account_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fiber customer's billed and paid totals since their start date."""
    return totals.compute_account_totals(*_ledger_accounts_starts(spark, data_dir))


def restate_amounts(
    spark: SparkSession,
    data_dir: str,
    tenant: str = MAIN,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Return the history with the run date's amounts replaced by a tenant's ledger totals."""
    history_df, ports, accounts_df, ledger = read_tables(
        spark, data_dir, HISTORY, PORTS, ACCOUNTS, LEDGER
    )
    tenant_filter = col("tenant") == tenant
    customer_totals = totals.compute_account_totals(
        ledger.filter(tenant_filter),
        accounts_df.filter(tenant_filter),
        totals.get_earliest_starts(ports, history_df),
    )
    return history.restate_amounts(
        history_df, history.build_amount_changes(customer_totals), run_date
    )


def history_monthly_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each customer's cumulative totals to deltas between runs."""
    return trends.compute_monthly_deltas(read_table(spark, data_dir, HISTORY))


def history_status_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse the snapshots into spans during which a contract's status was unchanged."""
    return trends.build_status_spans(read_table(spark, data_dir, HISTORY))


def contract_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customers who become active, terminate, appear or disappear between runs."""
    return trends.count_status_transitions(read_table(spark, data_dir, HISTORY))


def work_monthly_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer counts and amounts per work and run."""
    return trends.compute_work_trends(*read_tables(spark, data_dir, HISTORY, PORTS))


def active_contracts_by_month(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Count active, started and ended contracts per tenant and month."""
    return retention.count_contracts_by_month(
        read_table(spark, data_dir, CONTRACTS), FIRST_REPORTED_MONTH, run_date
    )


def fiber_cohort_retention(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Measure how many accounts in each monthly activation cohort still have a contract in later months."""
    return retention.compute_cohort_retention(
        *read_tables(spark, data_dir, ACCOUNTS, ACCOUNT_LOG, CONTRACTS), run_date
    )


def _ledger_accounts_starts(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    read = Store(spark, data_dir).read_for_joins
    ledger, accounts_df, ports, history_df = run_concurrently(
        spark, read, (LEDGER, ACCOUNTS, PORTS, HISTORY)
    )
    return ledger, accounts_df, totals.get_earliest_starts(ports, history_df)
