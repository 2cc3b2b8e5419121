"""Accounts receivable: statements, debt settlement, aging and top debtors."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    datediff,
    desc,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    row_number,
    sort_array,
    struct,
    try_element_at,
    when,
)

from fiberbooks.customers.accounts import get_account_codes, get_customer_ports
from fiberbooks.functions.billing import (
    effect,
    from_cents,
    is_ordinary_bill,
    money_sum,
    zero_if_null,
    to_cents,
)
from fiberbooks.functions.text import all_present
from fiberbooks.ledger.entries import compute_account_balances
from fiberbooks.operators.joins import lookup_join
from fiberbooks.operators.ordered import OrderedGroups, with_sorted_count
from fiberbooks.operators.skew import should_pre_aggregate
from fiberbooks.sources.tables import ACCOUNT_KEY, CUSTOMER_KEY

# Sorting `kind` alphabetically puts bills before payments within a day.
STATEMENT_ORDER = ("entry_date", "kind", "entry_id")
ENTRY_COLUMNS = ("tenant", "kind", "entry_id", "customer_id", "entry_date")
CALENDAR_DAYS = date.max.toordinal()
AGE_BANDS = {
    "days_0_30": (0, 30),
    "days_31_60": (31, 60),
    "days_61_90": (61, 90),
    "days_over_90": (91, CALENDAR_DAYS),
}
TOP_DEBTORS = 5


def build_statements(ledger: DataFrame) -> DataFrame:
    """Return each account's dated entries in statement order, with `line_no`, `effect` and the running `balance`."""
    lines = OrderedGroups(_get_postings(ledger), ACCOUNT_KEY, STATEMENT_ORDER)
    running_totals = lines.running_sums(line_no=lit(1), balance=col("cents"))
    return running_totals.select(
        *ENTRY_COLUMNS,
        "line_no",
        from_cents("cents").alias("effect"),
        from_cents("balance").alias("balance"),
    )


def compute_settlements(ledger: DataFrame) -> DataFrame:
    """Apply each account's credits to its debts in FIFO order; return `open_amount` and `settled_on` per debt.

    A debt is settled on the first day that cumulative credits cover it and all earlier debts. Credits are aggregated
    daily, so each account's credit array has at most one element per date. That array is searched for each debt.
    """
    nonzero = ledger.filter(col("amount") != 0)
    is_debt = is_ordinary_bill() == (col("amount") > 0)
    debts = OrderedGroups(
        _get_postings(nonzero.filter(is_debt)), ACCOUNT_KEY, STATEMENT_ORDER
    )
    with_credits = debts.attach(
        debts.running_sums(due=col("cents")),
        _compute_cumulative_credits(_get_postings(nonzero.filter(~is_debt))),
    )
    due = col("due")
    with_index = with_sorted_count(
        with_credits,
        "too_low",
        "credited",
        lambda credited: credited < due,
        CALENDAR_DAYS,
    )
    outstanding = due - zero_if_null(try_element_at("credited", lit(-1)))
    covered_on = get("credit_days", col("too_low"))
    return with_index.select(
        *ENTRY_COLUMNS,
        from_cents("cents").alias("debt"),
        from_cents(greatest(least("cents", outstanding), lit(0))).alias("open_amount"),
        when(covered_on.isNotNull(), greatest(covered_on, "entry_date")).alias(
            "settled_on"
        ),
    )


def compute_aging(ledger: DataFrame, run_date: date) -> DataFrame:
    """Split each account's outstanding balance as of the run date into aging bands.

    Credits apply in FIFO order, so the newest debts remain open. Debts are pre-aggregated per day and credits per
    account, which bounds each window partition by the number of dates. Accounts that rarely have two bills a day
    would gain nothing from this, so their bills skip pre-aggregation and are shuffled only once.
    """
    entries = ledger.filter(col("entry_date") <= run_date)
    needs_pre_agg = should_pre_aggregate(
        _get_postings(entries.filter(is_ordinary_bill())), ACCOUNT_KEY, "entry_date"
    )
    skip_pre_agg = is_ordinary_bill().eqNullSafe(True) & ~needs_pre_agg
    debt_day = when(col("cents") > 0, col("entry_date")).alias("day")
    daily = (
        _get_postings(entries.filter(~skip_pre_agg))
        .groupBy(*ACCOUNT_KEY, debt_day)
        .agg(F.sum("cents").alias("cents"))
    )
    amounts = (
        _get_postings(entries.filter(skip_pre_agg))
        .select(*ACCOUNT_KEY, debt_day, "cents")
        .unionByName(daily)
    )
    # Credits have a null day and sort first, so the running sum is the cumulative debt net of all credits.
    window = (
        Window.partitionBy(*ACCOUNT_KEY)
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    open_debts = amounts.withColumn(
        "open", least("cents", F.sum("cents").over(window))
    ).filter(col("open") > 0)
    age = datediff(lit(run_date), "day")
    bands = {
        band: when(age.between(*bounds), col("open")).otherwise(0)
        for band, bounds in AGE_BANDS.items()
    }
    return open_debts.groupBy("tenant", "customer_id").agg(
        from_cents(F.sum("open")).alias("owed"),
        *(from_cents(F.sum(cents)).alias(band) for band, cents in bands.items()),
        F.min("day").alias("oldest_open"),
    )


def rank_top_debtors(
    ports: DataFrame, accounts: DataFrame, ledger: DataFrame, run_date: date
) -> DataFrame:
    """Rank the top five customers per work by outstanding balance as of the run date."""
    balances = compute_account_balances(
        ledger.filter(col("entry_date") <= run_date)
    ).join(get_account_codes(accounts), ACCOUNT_KEY)
    debtors = (
        balances.groupBy(*CUSTOMER_KEY)
        .agg(money_sum("owed").alias("owed"))
        .filter(col("owed") > 0)
    )
    work_customers = get_customer_ports(ports, "card_id").filter(isnotnull("card_id"))
    # Spark applies the row_number limit within each task before the shuffle, so even a large work shuffles few rows.
    rank = row_number().over(
        Window.partitionBy("card_id").orderBy(desc("owed"), "tenant", "code")
    )
    return (
        lookup_join(
            work_customers.distinct(), debtors, CUSTOMER_KEY, skewed_like=work_customers
        )
        .select("card_id", rank.alias("debt_rank"), "tenant", "code", "owed")
        .filter(col("debt_rank") <= TOP_DEBTORS)
    )


def _get_postings(ledger: DataFrame) -> DataFrame:
    """Return the entries that have an account and a date, with their effect on the balance in `cents`."""
    valid_entries = ledger.filter(all_present("customer_id", "entry_date"))
    return valid_entries.select(
        *ENTRY_COLUMNS, zero_if_null(to_cents(effect())).alias("cents")
    )


def _compute_cumulative_credits(credits: DataFrame) -> DataFrame:
    """Return each account's sorted `credit_days` and the cumulative amount `credited` by the end of each day."""
    daily = credits.groupBy(*ACCOUNT_KEY, "entry_date").agg(
        F.sum("cents").alias("cents")
    )
    credited = -F.sum("cents").over(
        Window.partitionBy(*ACCOUNT_KEY).orderBy("entry_date")
    )
    running_totals = daily.withColumn(
        "step", struct("entry_date", credited.alias("credited"))
    )
    credit_history = running_totals.groupBy(*ACCOUNT_KEY).agg(
        sort_array(collect_list("step")).alias("steps")
    )
    return credit_history.select(
        *ACCOUNT_KEY, col("steps.entry_date").alias("credit_days"), "steps.credited"
    )
