"""Tests for ledger reports and exchange rate lookups, covering hand-calculated results and query plans."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from fiberbooks.ledger import anomalies, queries, receivables
from fiberbooks.rates.conversion import with_rate
from fiberbooks.sources.scratch import materialize
from fiberbooks.sources.tables import LEDGER, RATE_RESPONSES, RATES
from tests.builders import (
    RUN_DATE,
    to_multiset,
    get_final_plan,
    make_df,
    to_dict,
    get_physical_plan,
)

NOON = datetime(2024, 1, 1, 12)


def ago(days: int) -> date:
    return RUN_DATE - timedelta(days=days)


def account(*entries: tuple):
    """Build a single-account ledger from (kind, days_ago, amount[, recorded_at]) tuples. Entry IDs start at 1."""
    rows = [
        (
            entry_id,
            "main",
            kind,
            1,
            None,
            ago(days_ago),
            Decimal(amount),
            *(recorded_at or [NOON]),
        )
        for entry_id, (kind, days_ago, amount, *recorded_at) in enumerate(
            entries, start=1
        )
    ]
    return make_df(LEDGER, *rows)


def test_statement_orders_bills_before_same_day_payments():
    statement = receivables.build_statements(
        account(("payment", 5, 30), ("bill", 5, 100), ("bill", 9, -10))
    )
    assert to_dict(statement, "entry_id", "line_no", "balance") == {
        3: (1, -10),
        2: (2, 90),
        1: (3, 60),
    }


def test_statement_preserves_precision_at_max_amount():
    max_amount = "9999999999999999.99"
    statement = receivables.build_statements(
        account(("bill", 2, max_amount), ("payment", 1, "0.01"))
    )
    assert to_dict(statement, "entry_id", "balance") == {
        1: Decimal(max_amount),
        2: Decimal("9999999999999999.98"),
    }


def test_settlements_are_fifo_and_never_predate_the_bill():
    ledger = account(
        ("payment", 50, 100),
        ("bill", 40, 100),
        ("bill", 30, 50),
        ("bill", 20, 50),
        ("payment", 10, 70),
    )
    settlements = to_dict(
        receivables.compute_settlements(ledger), "entry_id", "open_amount", "settled_on"
    )
    assert settlements == {2: (0, ago(40)), 3: (0, ago(10)), 4: (30, None)}


def test_aging_bucket_bounds_are_inclusive():
    bills = [("bill", days, 10) for days in (-1, 0, 30, 31, 60, 61, 90, 91, 200)]
    aging = receivables.compute_aging(account(*bills, ("payment", 0, 13)), RUN_DATE)
    assert to_multiset(aging) == to_multiset([("main", 1, 67, 20, 20, 20, 7, ago(91))])


@pytest.mark.parametrize(
    "others", [0, 2000], ids=["alone", "among accounts with one bill"]
)
def test_aging_includes_duplicates_and_null_kinds_and_skips_incomplete_rows(others):
    bill = (1, "main", "bill", 1, None, ago(40), Decimal(10))
    rows = [
        *[bill] * 3,
        (2, "main", "bill", 1, 4, ago(1), Decimal(4)),
        (3, "main", "payment", 1, None, ago(70), Decimal(-5)),
        (4, "main", None, 1, None, ago(2), Decimal(12)),
        (5, "main", None, 1, None, ago(3), Decimal(-1)),
        (6, "main", "bill", 1, None, ago(99), None),
        (7, "main", "bill", 1, None, None, Decimal(100)),
        (8, "main", "bill", None, None, ago(1), Decimal(100)),
        (9, "main", "bill", 2, None, ago(1), Decimal(0)),
        (10, None, "bill", 1, None, ago(91), Decimal(7)),
        *((n, "bwa", "bill", n, None, ago(5), Decimal(1)) for n in range(others)),
    ]
    aging = receivables.compute_aging(make_df(LEDGER, *rows), RUN_DATE)
    single_bill_aging = to_multiset(
        ("bwa", n, 1, 1, 0, 0, 0, ago(5)) for n in range(others)
    )
    assert to_multiset(aging) == single_bill_aging + to_multiset(
        [("main", 1, 20, 1, 19, 0, 0, ago(40)), (None, 1, 7, 0, 0, 0, 7, ago(91))]
    )
    assert receivables.compute_aging(make_df(LEDGER), RUN_DATE).isEmpty()


def get_shuffle_row_counts(node) -> list[int]:
    """Return the number of rows written by each shuffle in an executed plan, last shuffle first."""
    node_counts = (
        [node.metrics().apply("shuffleRecordsWritten").value()]
        if node.nodeName() == "Exchange"
        else []
    )
    children = node.children()
    return node_counts + [
        count
        for i in range(children.size())
        for count in get_shuffle_row_counts(children.apply(i))
    ]


def run_bill_aging(spark, num_bills: int, customer_id_expr: str, days_ago_expr: str):
    """Compute aging for bills of amount 1 and return the amounts owed and shuffle row counts.

    `customer_id_expr` and `days_ago_expr` are SQL expressions over each bill's `id`.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    bills = session.range(0, num_bills, numPartitions=2).selectExpr(
        "id as entry_id",
        "'main' as tenant",
        "'bill' as kind",
        f"{customer_id_expr} as customer_id",
        "1 as bill_type_id",
        f"date_sub(date'{RUN_DATE}', int({days_ago_expr})) as entry_date",
        "1 as amount",
        "null as recorded_at",
    )
    aging = receivables.compute_aging(materialize(LEDGER.conform(bills)), RUN_DATE)
    return to_multiset(row.owed for row in aging.collect()), get_shuffle_row_counts(
        aging._jdf.queryExecution().executedPlan()
    )


def test_aging_shuffles_regular_bills_once_and_preaggregates_hot_account(spark):
    accounts, days = 500, 20
    customer_id_expr = f"if(id % 2 = 0, -1, id div {2 * days})"
    owed, (window_shuffle_rows, agg_shuffle_rows) = run_bill_aging(
        spark, 2 * accounts * days, customer_id_expr, f"id div 2 % {days}"
    )
    assert owed == {days: accounts, accounts * days: 1}
    assert window_shuffle_rows == (accounts + 1) * days and agg_shuffle_rows <= 2 * days


def test_aging_preaggregates_hot_account_with_small_share_of_rows(spark):
    accounts, days, hot_account_bills = 5000, 20, 3000
    customer_id_expr = f"least(id div {days}, {accounts})"
    owed, (window_shuffle_rows, agg_shuffle_rows) = run_bill_aging(
        spark, accounts * days + hot_account_bills, customer_id_expr, f"id % {days}"
    )
    assert owed == {days: accounts, hot_account_bills: 1}
    assert window_shuffle_rows == (accounts + 1) * days and agg_shuffle_rows <= 2 * days


@pytest.mark.parametrize(("accounts", "a_day"), [(2000, 3), (50, 100)])
def test_aging_preaggregates_all_bills_when_accounts_have_several_per_day(
    spark, accounts, a_day
):
    days = 20
    owed, shuffle_row_counts = run_bill_aging(
        spark, accounts * days * a_day, f"id div {days * a_day}", f"id % {days}"
    )
    assert owed == {days * a_day: accounts}
    assert shuffle_row_counts == [accounts * days, accounts * days]


def test_detects_duplicate_postings_within_fifteen_minutes():
    timestamps = [
        NOON,
        NOON,
        NOON + timedelta(minutes=15),
        NOON + timedelta(minutes=30, microseconds=1),
    ]
    duplicates = anomalies.find_double_postings(
        account(*(("bill", 1, 10, ts) for ts in timestamps), ("bill", 1, 11))
    )
    assert to_dict(duplicates, "entry_id", "previous_entry_id") == {2: 1, 3: 2}


def test_outlier_bills_exceed_ten_times_lower_median():
    ledger = account(*(("bill", 1, amount) for amount in (1, 2, 3, 4, 30, "30.01")))
    assert to_dict(
        anomalies.find_outlier_bills(ledger), "entry_id", "usual_amount"
    ) == {6: 3}


def test_with_rate_forward_fills_latest_positive_rate_without_limit():
    rates = make_df(
        RATES,
        *(
            (ago(days), None, Decimal(rate))
            for days, rate in ((400, 50), (10, 100), (5, 0))
        ),
    )
    dates = make_df(
        "day date", (None,), *((ago(days),) for days in (401, 400, 11, 10, -900))
    )
    rates_by_day = to_dict(with_rate(dates, rates, col("day")), "day", "venta")
    assert rates_by_day == {
        None: None,
        ago(401): None,
        ago(400): 50,
        ago(11): 50,
        ago(10): 100,
        ago(-900): 100,
    }


def test_aging_scan_uses_column_pruning_and_predicate_pushdown(spark, small_data):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    plan = get_physical_plan(queries.receivables_aging(session, small_data))
    assert "LessThanOrEqual(entry_date,2024-01-28)" in plan
    assert "recorded_at" not in plan and "entry_id" not in plan


def test_far_future_rate_does_not_force_broadcast(no_broadcast):
    rates = make_df(RATES, (ago(400), None, Decimal(2)), (date.max, None, Decimal(3)))
    result = with_rate(
        make_df("day date", (ago(401),), (RUN_DATE,), (date.max,), (None,)),
        rates,
        col("day"),
    )
    assert to_dict(result, "day", "venta") == {
        ago(401): None,
        RUN_DATE: 2,
        date.max: 3,
        None: None,
    }
    assert "Broadcast" not in get_physical_plan(result)


def test_statements_scan_ledger_once_and_settlements_twice_after_sampling(
    spark, data_root, no_broadcast
):
    reports = (
        query(spark, str(data_root / "sf0.01"))
        for query in (queries.account_running_balance, queries.bill_settlement_dates)
    )
    scans = [
        [
            line
            for line in get_final_plan(report).splitlines()
            if "FileScan" in line and "amount" in line
        ]
        for report in reports
    ]
    assert list(map(len, scans)) == [1, 2]
