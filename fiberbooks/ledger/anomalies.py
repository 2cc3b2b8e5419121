"""Ledger anomaly detection: duplicate postings, outlier bills and balance mismatches."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, isnotnull

from fiberbooks.functions.billing import is_ordinary_bill, to_money, zero_if_null
from fiberbooks.functions.text import all_present
from fiberbooks.ledger.entries import compute_account_balances
from fiberbooks.operators.joins import lookup_join
from fiberbooks.operators.ordered import OrderedGroups
from fiberbooks.sources.scratch import materialize
from fiberbooks.sources.tables import ACCOUNT_KEY, move_tenant_first

DUPLICATE_KEY_COLUMNS = (
    "tenant",
    "kind",
    "customer_id",
    "entry_date",
    "amount",
    "bill_type_id",
)
DOUBLE_POSTING_GAP = timedelta(minutes=15)
OUTLIER_FACTOR = 10
MIN_BILLS_FOR_MEDIAN = 5


def find_double_postings(ledger: DataFrame) -> DataFrame:
    """Return the rows recorded within 15 minutes of the previous row with the same duplicate key, with that row's id."""
    complete_entries = ledger.filter(all_present("customer_id", "entry_date", "amount"))
    entries_with_previous = OrderedGroups(
        complete_entries, DUPLICATE_KEY_COLUMNS, ["recorded_at", "entry_id"]
    ).with_previous("previous")
    return entries_with_previous.filter(
        col("recorded_at") <= col("previous.recorded_at") + DOUBLE_POSTING_GAP
    ).select(
        "tenant",
        "kind",
        "entry_id",
        col("previous.entry_id").alias("previous_entry_id"),
        "customer_id",
        "entry_date",
        "amount",
    )


def find_outlier_bills(ledger: DataFrame) -> DataFrame:
    """Return the bills above ten times their account's exact lower median, for accounts with at least five bills.

    An account can only have an outlier if its largest bill exceeds ten times its smallest. A cheap aggregation finds
    those few candidate accounts, so only their bills are sorted.
    """
    amount = col("amount")
    positive_bills = ledger.filter(
        is_ordinary_bill() & isnotnull("customer_id") & (amount > 0)
    )
    bills = positive_bills.select(*ACCOUNT_KEY, "entry_id", "amount")
    account_stats = bills.groupBy(*ACCOUNT_KEY).agg(
        count("*").alias("bills"),
        (F.max(amount) > OUTLIER_FACTOR * F.min(amount)).alias("wide"),
    )
    candidate_accounts = materialize(
        account_stats.filter(col("wide") & (col("bills") >= MIN_BILLS_FOR_MEDIAN)).drop(
            "wide"
        )
    )
    candidate_bills = materialize(lookup_join(bills, candidate_accounts, ACCOUNT_KEY))
    ranked = OrderedGroups(
        candidate_bills, ACCOUNT_KEY, ["amount", "entry_id"]
    ).numbered("rank")
    medians = ranked.filter(col("rank") == ceil(col("bills") / 2)).select(
        *ACCOUNT_KEY, amount.alias("usual_amount")
    )
    outliers = lookup_join(candidate_bills, medians, ACCOUNT_KEY).filter(
        amount > OUTLIER_FACTOR * col("usual_amount")
    )
    return outliers.select(
        "tenant", "entry_id", "customer_id", "amount", "usual_amount"
    )


def find_balance_mismatches(accounts: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the accounts whose cached balance is null or differs from their ledger balance, with the difference."""
    balances = accounts.join(
        compute_account_balances(ledger), ACCOUNT_KEY, "left"
    ).select(
        *ACCOUNT_KEY,
        to_money(col("total_credit") - col("total_payed")).alias("cached_owed"),
        to_money(zero_if_null("owed")).alias("ledger_owed"),
    )
    balance_diffs = balances.withColumn(
        "gap", to_money(col("cached_owed") - col("ledger_owed"))
    )
    return move_tenant_first(balance_diffs.filter(~col("gap").eqNullSafe(0)))
