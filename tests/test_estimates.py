"""Tests that approximate aggregates stay within their stated error bounds."""

from bisect import bisect_left, bisect_right
from decimal import Decimal

import pytest

from fiberbooks.ledger import estimates, queries
from fiberbooks.sources.tables import LEDGER
from tests.awkward import EdgeCaseTables
from tests.builders import RUN_DATE, make_df, to_dict
from tests.compare import connect


@pytest.fixture(scope="module", params=["sample", "awkward"])
def folder(request, data_root, tmp_path_factory) -> str:
    if request.param == "sample":
        return str(data_root / "sf0.1")
    return EdgeCaseTables(seed=2).write(tmp_path_factory.mktemp("awkward"))


def test_approx_paying_accounts_are_within_five_percent(spark, folder):
    exact = connect(folder).sql("""
        WITH payments AS (
            SELECT tenant, customer_id, date_trunc('month', entry_date)::DATE AS paid_in FROM billing_ledger
            WHERE kind = 'payment' AND amount > 0 AND customer_id IS NOT NULL AND entry_date IS NOT NULL
        )
        SELECT
            tenant, shown, count(*) FILTER (paid_in = shown),
            count(DISTINCT customer_id) FILTER (paid_in = shown), count(DISTINCT customer_id)
        FROM (SELECT DISTINCT tenant, paid_in AS shown FROM payments) JOIN payments USING (tenant)
        WHERE date_diff('month', paid_in, shown) BETWEEN 0 AND 11
        GROUP BY tenant, shown
    """)
    estimated = queries.approx_paying_accounts(spark, folder).collect()
    for estimated_row, exact_row in zip(
        sorted(estimated), sorted(exact.fetchall()), strict=True
    ):
        assert estimated_row[:3] == exact_row[:3]
        assert estimated_row[3:] == pytest.approx(exact_row[3:], rel=0.05, abs=2)


def test_approx_bill_quantiles_are_within_rank_error(spark, folder):
    exact = connect(folder).sql("""
        SELECT tenant, date_trunc('month', entry_date)::DATE, list(amount ORDER BY amount) FROM billing_ledger
        WHERE kind = 'bill' AND coalesce(bill_type_id, 0) NOT IN (4, 8, 11, 15, 17)
            AND amount IS NOT NULL AND entry_date IS NOT NULL
        GROUP BY ALL
    """)
    estimated = queries.approx_bill_quantiles(spark, folder).collect()
    for row, (tenant, month, amounts) in zip(
        sorted(estimated), sorted(exact.fetchall()), strict=True
    ):
        assert row[:3] == (tenant, month, len(amounts))
        assert row.p50 <= row.p90 <= row.p99
        for quantile, amount in zip((0.5, 0.9, 0.99), row[3:]):
            min_rank = bisect_left(amounts, amount) + 1
            max_rank = bisect_right(amounts, amount)
            tolerance = 0.005 * row.bills + 1
            assert min_rank <= max_rank
            assert min_rank - tolerance <= quantile * row.bills <= max_rank + tolerance


def test_bill_quantiles_preserve_precision_of_large_amounts():
    amounts = {
        "main": Decimal("1234567890123456.78"),
        "bwa": Decimal("9999999999999999.99"),
    }
    ledger = make_df(
        LEDGER,
        *(
            (1, tenant, "bill", 1, None, RUN_DATE, amount)
            for tenant, amount in amounts.items()
        ),
    )
    assert (
        to_dict(estimates.estimate_bill_quantiles(ledger), "tenant", "p50") == amounts
    )


def test_approx_heavy_accounts_includes_heavy_hitters_and_excludes_infrequent_accounts(
    spark, folder
):
    reported = {
        tuple(row[:3]): row.row_estimate
        for row in queries.approx_heavy_accounts(spark, folder).collect()
    }
    account_columns = {
        "billing_ledger": "customer_id",
        "customer_log": "customer_id",
        "helpdesk_ticket": "codigo_cliente",
    }
    assert {table for table, _, _ in reported} == set(account_columns)
    for table, column in account_columns.items():
        sql = f"SELECT tenant, {column}, count(*) FROM {table} WHERE {column} IS NOT NULL GROUP BY ALL"
        counts = connect(folder).sql(sql).fetchall()
        total = sum(count for _, _, count in counts)
        for tenant, account_id, count in counts:
            estimate = reported.pop((table, tenant, account_id), None)
            if estimate is None:
                assert count < 0.01 * total
            else:
                assert count >= 0.005 * total and abs(estimate - count) <= 0.005 * total
    assert not reported
