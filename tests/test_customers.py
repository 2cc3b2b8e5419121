"""Tests for the contract history business rules."""

import itertools
from datetime import date, datetime
from decimal import Decimal

from fiberbooks.customers import accounts, history, totals
from fiberbooks.sources.tables import (
    ACCOUNTS,
    CONTRACTS,
    HISTORY,
    LEDGER,
    PORTS,
    TICKETS,
)
from tests.builders import RUN_DATE, to_multiset, make_df, to_dict

START = date(2020, 6, 1)
CUSTOMERS_SCHEMA = "tenant string, code bigint"


def test_snapshot_has_one_row_per_contract_and_category():
    categories = [(1, "Home", None), (1, "House", None), (2, "House", None), None]
    billing_accounts = make_df(
        ACCOUNTS, (1, "main", 5, None, None, categories), (2, "main", 6), (1, "bwa", 5)
    )
    contracts = make_df(
        CONTRACTS, (1, "main", 1, START), (2, "main", 1, START), (1, "bwa", 2, START)
    )
    snapshot = history.build_contract_snapshot(
        make_df(CUSTOMERS_SCHEMA, ("main", 5), ("main", 6)),
        billing_accounts,
        contracts,
        RUN_DATE,
    )
    expected = [("5", START, "House")] * 4 + [("6", None, None)]
    assert to_multiset(
        snapshot, "codigo_cliente", "inicio_contrato", "cus_categoria"
    ) == to_multiset(expected)


def test_category_takes_max_name_and_max_timestamp_independently():
    early = datetime(2022, 1, 1)
    late = datetime(2023, 1, 1)
    categories = [
        (1, "Z", early),
        (1, "A", late),
        (2, None, late),
        (3, "C", None),
        (None, "D", datetime(2024, 1, 1)),
    ]
    exploded_df = accounts.explode_account_categories(
        make_df(ACCOUNTS, (1, "main", 5, None, None, categories))
    )
    actual = to_dict(
        exploded_df,
        "customer_category_id",
        "category_name",
        "date_updated",
        "is_current",
    )
    assert actual == {
        1: ("Z", late, False),
        2: (None, late, True),
        3: ("C", None, False),
    }


def test_ticket_with_null_close_time_takes_precedence_across_months_and_tenants():
    closed_at = datetime(2024, 1, 5)
    tickets = make_df(
        TICKETS,
        *(
            (5, "main", 137, "cerrado (resuelto)", None, timestamp)
            for timestamp in (closed_at, None)
        )
    )
    keys = [(START, "main", "5"), (RUN_DATE, "bwa", "5"), (RUN_DATE, "main", "05")]
    history_df = make_df(HISTORY, *((*key, *[None] * 7, closed_at) for key in keys))
    flagged_df = history.flag_tech_change(
        history_df,
        history.tech_changes(tickets, make_df(CUSTOMERS_SCHEMA, ("main", 5))),
    )
    expected = [("5", True, None), ("5", True, None), ("05", None, closed_at)]
    assert to_multiset(
        flagged_df, "codigo_cliente", "cambio_tecnologia", "fecha_cambio_tec"
    ) == to_multiset(expected)


def test_start_dates_match_brute_force_for_all_date_combinations():
    days = [None, date(2020, 1, 1), START, date(2021, 1, 1)]
    subsets = [
        subset for size in range(5) for subset in itertools.combinations(days, size)
    ]
    cases = {
        str(code): subset_pair
        for code, subset_pair in enumerate(itertools.product(subsets, subsets))
    }
    ports = make_df(
        "codigo_cliente string, fecha_alta date",
        *((code, day) for code in cases for day in cases[code][0])
    )
    history_df = make_df(
        "codigo_cliente string, inicio_contrato date",
        *((code, day) for code in cases for day in cases[code][1])
    )
    expected = {
        (code, max(filter(None, pair), default=None))
        for code, (activation_dates, contract_dates) in cases.items()
        for pair in itertools.product(activation_dates, contract_dates or [None])
    }
    assert to_multiset(totals.get_effective_starts(ports, history_df)) == to_multiset(
        expected
    )
    expected_earliest = {
        int(code): day
        for code, day in sorted((pair for pair in expected if pair[1]), reverse=True)
    }
    assert (
        to_dict(totals.get_earliest_starts(ports, history_df), "code", "fecha_inicio")
        == expected_earliest
    )


def test_totals_require_bill_and_payment_on_or_after_start_date():
    entries = [
        ("bill", 1, 1, START, Decimal(100)),
        ("bill", 1, 4, START, Decimal(30)),
        ("bill", 1, 1, date(2020, 5, 31), Decimal(50)),
        ("bill", 1, 1, None, Decimal(50)),
        ("payment", 1, None, START, None),
        ("bill", 2, 1, START, Decimal(100)),
        ("bill", 3, 1, START, None),
        ("payment", 3, None, date(2030, 1, 1), Decimal(5)),
    ]
    ledger = make_df(
        LEDGER, *((entry_id, "main", *entry) for entry_id, entry in enumerate(entries))
    )
    billing_accounts = make_df(ACCOUNTS, *((code, "main", code) for code in (1, 2, 3)))
    start_dates = make_df(
        "code bigint, fecha_inicio date", *((code, START) for code in (1, 2, 3))
    )
    account_totals = totals.compute_account_totals(
        ledger, billing_accounts, start_dates
    )
    assert to_dict(account_totals, "code", "pagado", "facturado") == {
        1: (0, 70),
        3: (5, None),
    }


def test_ticket_with_null_code_counts_as_resolved_but_is_excluded_from_latest():
    resolved_tickets = history.get_resolved_tickets(
        make_df(TICKETS, (None, "main", 137, "cerrado (resuelto)"))
    )
    assert (
        resolved_tickets.count(),
        history.latest_ticket(resolved_tickets).count(),
    ) == (1, 0)
