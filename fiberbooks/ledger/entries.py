"""Ledger access patterns for reports: aggregate per account first, or join at the entry level."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull

from fiberbooks.functions.billing import effect, money_sum
from fiberbooks.operators.joins import lookup_join
from fiberbooks.sources.buckets import bucket_join, is_bucketed_by
from fiberbooks.sources.tables import ACCOUNT_KEY


def compute_account_balances(ledger: DataFrame) -> DataFrame:
    """Return each account's ledger balance as `owed`; negative if the account is in credit."""
    return (
        ledger.filter(isnotnull("customer_id"))
        .groupBy(*ACCOUNT_KEY)
        .agg(money_sum(effect()).alias("owed"))
    )


def get_account_entries(ledger: DataFrame, accounts: DataFrame) -> DataFrame:
    """Join the ledger to a table with one row per selected account. A ledger bucketed by account is not shuffled."""
    if is_bucketed_by(ledger, ACCOUNT_KEY):
        return bucket_join(ledger, accounts)
    return lookup_join(ledger, accounts, ACCOUNT_KEY, measure=True)


def get_entries_since(
    ledger: DataFrame, accounts: DataFrame, start_col: str
) -> DataFrame:
    """Return the selected accounts' ledger entries dated on or after each account's `start_col` date."""
    return get_account_entries(ledger, accounts).filter(
        col("entry_date") >= col(start_col)
    )
