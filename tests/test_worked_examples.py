"""Test queries on small inputs against hand-computed results, covering boundaries, ties and nulls."""

import json
from datetime import date, datetime
from decimal import Decimal
from itertools import count

import pytest

from fiberbooks import rules
from fiberbooks.catalog import get_named_queries
from fiberbooks.sources.tables import (
    ACCOUNT_LOG,
    ACCOUNTS,
    CONTRACTS,
    DEVICE_PORTS,
    DEVICES,
    SOURCE_TABLES,
    HISTORY,
    LEDGER,
    PORTS,
    RATE_RESPONSES,
    REGISTRATIONS,
    TASK_EXPORTS,
    TICKETS,
)
from tests.builders import add_parquet_file, to_multiset, task

day = date.fromisoformat
OCT, NOV, DEC, JAN = map(day, ("2023-10-28", "2023-11-28", "2023-12-28", "2024-01-28"))
LONG_AGO = day("2020-01-01")
_ids = count(1000)


@pytest.fixture
def ask(spark, tmp_path):
    """Return a function that runs a named query on the given table rows, leaving all other tables empty."""

    def run_query(name: str, rows_by_table: dict):
        for table in (*SOURCE_TABLES, PORTS, HISTORY):
            add_parquet_file(tmp_path, table, rows_by_table.get(table, []))
        return get_named_queries()[name](spark, str(tmp_path))

    return run_query


def make_port(code=None, seal="seal", **columns) -> dict:
    return {"id": str(next(_ids)), "codigo_cliente": code, "precinto": seal, **columns}


def accounts(*codes: int, tenant: str = "main") -> list[tuple]:
    """Build account rows that use the customer code as the account ID."""
    return [(code, tenant, code) for code in codes]


def bill(
    account_id,
    entry_date,
    amount,
    bill_type=None,
    tenant="main",
    recorded="2020-01-01",
    kind="bill",
) -> tuple:
    amount = None if amount is None else Decimal(amount)
    return (
        next(_ids),
        tenant,
        kind,
        account_id,
        bill_type,
        entry_date and day(entry_date),
        amount,
        datetime.fromisoformat(recorded),
    )


def payment(*args, **kwargs) -> tuple:
    return bill(*args, **kwargs, kind="payment")


def make_contract(
    account_id, start_date, end_date=None, status="active", service_end_dates=None
) -> tuple:
    return (
        next(_ids),
        "main",
        account_id,
        start_date and day(start_date),
        end_date and day(end_date),
        status,
        service_end_dates,
    )


def move(account_id, moved_at, tenant="main") -> tuple:
    return (
        account_id,
        tenant,
        moved_at and datetime.fromisoformat(moved_at),
        "Cambio de NODO",
        "ftth-1",
    )


def ticket(code, closed_at, tenant="main", state=rules.RESOLVED_STATE) -> tuple:
    return (
        code,
        tenant,
        137,
        state,
        None,
        closed_at and datetime.fromisoformat(closed_at),
    )


def quote(quote_date: str, sell_rate: int) -> tuple:
    return (
        day(quote_date),
        datetime(2024, 2, 1),
        200,
        json.dumps({"fecha": quote_date, "compra": 1, "venta": sell_rate}),
    )


def snapshot(
    run_date, code, paid=None, billed=None, status=None, tenant="main", **columns
) -> dict:
    base_row = {
        "fecha": run_date,
        "tenant": tenant,
        "codigo_cliente": code,
        "cont_estado": status,
    }
    return {**base_row, "monto_abonado": paid, "monto_facturado": billed, **columns}


def test_restatement_updates_both_tenants_by_unpadded_code_on_run_date_only(ask):
    history = [
        snapshot(JAN, "7", 1, 1),
        snapshot(JAN, "7", 1, 1, tenant="bwa"),
        snapshot(DEC, "7", 1, 1),
    ]
    history += [snapshot(JAN, "007", 1, 1), snapshot(JAN, "8", 1, 1)]
    ledger = [
        payment(7, "2023-11-27", 99),
        payment(7, "2023-11-28", 5),
        bill(7, "2030-01-01", None),
        bill(8, "2024-01-01", 3),
    ]
    rows_by_table = {
        HISTORY: history,
        PORTS: [make_port("007", fecha_alta=NOV), make_port("8", fecha_alta=NOV)],
        ACCOUNTS: accounts(7, 8),
        LEDGER: ledger,
    }
    result = to_multiset(
        ask("restate_amounts", rows_by_table),
        "fecha",
        "codigo_cliente",
        "monto_abonado",
        "monto_facturado",
    )
    assert result == {
        (JAN, "7", 5, None): 2,
        (DEC, "7", 1, 1): 1,
        (JAN, "007", 1, 1): 1,
        (JAN, "8", 1, 1): 1,
    }


def test_second_rollout_run_restores_reservation_date(ask):
    rows_by_table = {
        PORTS: [make_port("5", id="1"), make_port("5", id="2")],
        REGISTRATIONS: [(1, None, "Amber", "instalada", 1, LONG_AGO)],
        ACCOUNTS: accounts(5),
        ACCOUNT_LOG: [move(5, "2023-11-28T23:59")],
    }
    assert to_multiset(
        ask("rollout_second_run", rows_by_table), "id", "first_fecha_alta", "fecha_alta"
    ) == to_multiset([("1", NOV, LONG_AGO), ("2", NOV, NOV)])


def test_occupancy_groups_devices_by_label_and_capacity(ask):
    devices = [
        (1, "A", 3, 1),
        (2, "A", 1, 1),
        (3, "A", 3, None),
        (4, "", 3, 8),
        (5, None, 3, 8),
        (6, "B", 3, 8),
    ]
    states = [
        (1, "ocupado"),
        (2, "RESERVADO"),
        (2, None),
        (3, "Ocupado "),
        (4, "Libre"),
        (5, "Ocupado"),
        (6, None),
        (9, "Ocupado"),
    ]
    result = ask(
        "nap_occupancy",
        {
            DEVICES: devices,
            DEVICE_PORTS: [(n, *state) for n, state in enumerate(states)],
        },
    )
    assert to_multiset(result) == to_multiset(
        [("A", 1, 2, 2), ("A", None, 1, 0), ("", 8, 1, 0)]
    )


def test_sample_returns_three_distinct_root_tasks_from_latest_export(ask):
    tasks = [
        task(1, exported_on=DEC),
        task(2, parent=[9, "Up"]),
        task(3, name=None, stage=False),
        task(3, name=None, stage=False),
    ]
    tasks += [task(10, stage=[1, " open "]), task(4, stage=[1, 2]), task(11)]
    assert to_multiset(ask("sample_root_tasks", {TASK_EXPORTS: tasks})) == to_multiset(
        [(3, None, None), (4, "Work", None), (10, "Work", " open ")]
    )


def test_take_up_counts_each_access_point_once(ask):
    ports = [
        make_port("7", card_id="1", nap="A", bocas=2, ocupacion=1, empresa="Amber"),
        make_port(
            "07",
            card_id="1",
            nap="A",
            bocas=4,
            ocupacion=None,
            empresa="Amber",
            fecha_baja=NOV,
        ),
        make_port("7", "BWA", card_id="1", nap="B", ocupacion=5),
        make_port("8", None, card_id="1", bocas=50, ocupacion=50),
        make_port("s/d", card_id="2"),
        make_port("9"),
    ]
    assert to_multiset(ask("work_take_up", {PORTS: ports})) == to_multiset(
        [("1", 4, 2, 4, 6, 1.5, 2, 1, 1), ("2", 1, 0, 0, 0, None, 0, 0, 0)]
    )


def test_activation_curve_includes_empty_months_and_ends_on_run_date(ask):
    ports = [
        make_port(card_id="1", fecha_alta=activation_date)
        for activation_date in (day("2023-11-30"), JAN, day("2024-01-29"), None)
    ] + [make_port(card_id="2")]
    assert to_multiset(ask("work_activation_curve", {PORTS: ports})) == {
        ("1", day("2023-11-01"), 0, 1, 1, 0.25): 1,
        ("1", day("2023-12-01"), 1, 0, 1, 0.25): 1,
        ("1", day("2024-01-01"), 2, 1, 2, 0.5): 1,
    }


def test_work_monthly_evolution_deduplicates_customers_and_amounts(ask):
    history = [
        snapshot(DEC, "5", 10, None, "low"),
        snapshot(DEC, "5", 10, 30, "ACTIVE", cambio_tecnologia=True),
        snapshot(DEC, "6", 1),
    ]
    history += [
        snapshot(JAN, "6"),
        snapshot(JAN, "5", 99, tenant="bwa"),
        snapshot(JAN, "05", 99),
    ]
    ports = [
        make_port("5", card_id="9"),
        make_port("5", card_id="10"),
        make_port("6", card_id="10"),
        make_port("6"),
    ]
    result = ask("work_monthly_evolution", {HISTORY: history, PORTS: ports})
    assert to_multiset(result) == to_multiset(
        [("10", DEC, 2, 1, 1, 11, 30), ("10", JAN, 1, 0, 0, 0, 0)]
    )


def test_stage_transitions_compare_with_previous_export_containing_work(ask):
    tasks = [
        task(1, exported_on=OCT, stage=[1, " done\t"]),
        task(1, exported_on=NOV, parent=[2, "Up"]),
        task(1, stage=False),
    ]
    tasks += [task(2, exported_on=OCT, stage=[1, "Done"])] * 2
    assert to_multiset(
        ask("work_stage_transitions", {TASK_EXPORTS: tasks})
    ) == to_multiset([(OCT, "(new)", "DONE", 2), (JAN, "DONE", "(none)", 1)])


def test_port_is_reclaimable_when_all_contracts_ended_before_run_date(ask):
    contracts = [
        make_contract(1, None, "2024-01-27"),
        make_contract(1, None, None, "Low", [OCT]),
        make_contract(2, None, "2024-01-28"),
    ]
    contracts += [
        make_contract(3, None, "2020-01-01"),
        make_contract(3, None, "2020-01-01", "low"),
    ]
    ports = [(code, 9, "reservado", "seal", f"0{code}") for code in (1, 2, 3, 4)] + [
        (5, 9, "Libre", "seal", "1"),
        (6, 9, "Ocupado", "BWA", "1"),
    ]
    result = ask(
        "reclaimable_ports",
        {DEVICE_PORTS: ports, ACCOUNTS: accounts(1, 2, 3, 4), CONTRACTS: contracts},
    )
    assert to_multiset(result) == to_multiset(
        [(1, None, "main", 1, day("2024-01-27"), 1)]
    )


def test_unbilled_ports_ignores_credit_notes_and_future_bills(ask):
    rows_by_table = {
        DEVICE_PORTS: [(code, 1, "Ocupado", "seal", str(code)) for code in (1, 2, 3, 4)]
        + [(5, 1, "Reservado", "seal", "1")],
        ACCOUNTS: accounts(1, 2, 3, 4),
        CONTRACTS: [
            make_contract(code, "2023-10-30", status="Active") for code in (1, 2, 3)
        ]
        + [make_contract(4, "2023-10-31")],
        LEDGER: [
            bill(1, "2023-10-30", None),
            bill(1, "2024-01-01", 5, 4),
            bill(2, "2023-10-31", 0),
            bill(3, "2024-01-29", 5),
        ],
    }
    assert to_multiset(ask("unbilled_ports", rows_by_table)) == to_multiset(
        [(1, "main", 1, day("2023-10-30")), (3, "main", 3, None)]
    )


def test_days_to_full_uses_180_day_lookback_and_rounds_up(ask):
    activation_dates = [
        day("2023-08-01"),
        *[day("2023-08-02")] * 6,
        JAN,
        day("2024-01-29"),
    ]
    ports = [
        make_port(nap="A", bocas=8, ocupacion=7, fecha_alta=activation_date)
        for activation_date in activation_dates
    ]
    ports += [
        make_port(nap="full", bocas=2, ocupacion=3),
        make_port(nap="still", bocas=2),
        make_port(nap="none", bocas=0),
    ]
    assert to_multiset(ask("nap_days_to_full", {PORTS: ports})) == to_multiset(
        [("A", 8, 7, 7, 26), ("full", 2, 3, 0, 0), ("still", 2, 0, 0, None)]
    )


def test_status_transitions_use_per_tenant_run_dates(ask):
    history = [
        snapshot(OCT, "1", status="low"),
        snapshot(OCT, "1", status="Active"),
        snapshot(DEC, "1", status="follow-up"),
    ]
    history += [
        snapshot(OCT, "2"),
        snapshot(JAN, "2"),
        snapshot(JAN, "3"),
        snapshot(NOV, "1", tenant="bwa"),
    ]
    assert to_multiset(ask("contract_status_transitions", {HISTORY: history})) == {
        ("main", DEC, "active", "low", 1): 1,
        ("main", DEC, "other", "absent", 1): 1,
        ("main", JAN, "low", "absent", 1): 1,
        ("main", JAN, "absent", "other", 2): 1,
    }


def test_deltas_skip_missing_months_and_may_be_negative_or_null(ask):
    history = [
        snapshot(OCT, "1", 10, None),
        snapshot(OCT, "1", 4, None),
        snapshot(JAN, "1", 7, 20),
    ]
    expected = [
        ("main", "1", OCT, None, 10, None, None, None),
        ("main", "1", JAN, OCT, 7, 20, -3, None),
    ]
    assert to_multiset(
        ask("history_monthly_deltas", {HISTORY: history})
    ) == to_multiset(expected)


def test_status_span_ends_on_missed_run_or_letter_case_change(ask):
    statuses = [
        (OCT, "1", None),
        (NOV, "1", None),
        (JAN, "1", None),
        (OCT, "2", "active"),
        (OCT, "2", "Low"),
        (NOV, "2", "Active"),
    ]
    history = [
        snapshot(run_date, code, status=status, inicio_contrato=LONG_AGO)
        for run_date, code, status in statuses
    ] + [snapshot(DEC, "1")]
    result = to_multiset(
        ask("history_status_spans", {HISTORY: history}),
        "codigo_cliente",
        "first_run",
        "last_run",
        "cont_estado",
        "runs",
    )
    assert result == to_multiset(
        [
            ("1", OCT, NOV, None, 2),
            ("1", JAN, JAN, None, 1),
            ("2", OCT, OCT, "active", 1),
            ("2", NOV, NOV, "Active", 1),
        ]
    )


def test_counts_opening_started_and_ended_contracts_by_month(ask):
    contracts = [
        make_contract(1, "2020-12-31", "2021-01-01"),
        make_contract(1, "2021-01-01", "2021-01-01"),
        make_contract(1, "2021-01-02", "2021-01-01"),
    ]
    contracts += [
        make_contract(1, "2021-01-31", None, "low", [day("2021-02-28")]),
        make_contract(1, None),
        make_contract(1, "2024-01-31"),
    ]
    result = ask("active_contracts_by_month", {CONTRACTS: contracts})
    assert result.count() == 37
    assert to_multiset(result.filter("opening + started > 0")) == {
        ("main", day("2021-01-01"), 1, 2, 2, 1, 2.0): 1,
        ("main", day("2021-02-01"), 1, 0, 1, 0, 1.0): 1,
        ("main", day("2024-01-01"), 0, 1, 0, 1, None): 1,
    }


def test_retention_is_measured_on_last_day_of_each_complete_month(ask):
    rows_by_table = {
        ACCOUNTS: accounts(1, 2, 3, 4),
        ACCOUNT_LOG: [
            move(1, "2023-01-01"),
            move(1, "2023-10-31T23:00"),
            move(2, "2023-10-01"),
            move(3, "2024-01-02"),
            move(4, None),
        ],
        CONTRACTS: [
            make_contract(1, "2023-01-01", "2023-10-31"),
            make_contract(1, "2023-10-31", "2023-11-29"),
            make_contract(1, "2023-12-31"),
        ],
    }
    expected = [
        ("main", day("2023-10-01"), age, 2, retained, retained / 2)
        for age, retained in enumerate([1, 0, 1])
    ]
    assert to_multiset(ask("fiber_cohort_retention", rows_by_table)) == to_multiset(
        expected
    )


def test_top_five_debtors_are_ranked_by_debt_then_tenant_then_code(ask):
    ledger = [bill(code, "2024-01-28", 10) for code in range(1, 8)] + [
        bill(9, "2024-01-01", 10, tenant="bwa")
    ]
    ledger += [
        bill(7, "2024-01-01", 1),
        payment(7, "2024-01-29", 11),
        bill(1, "2024-01-01", 10, 8),
    ]
    ports = [make_port(str(code), card_id="1") for code in (*range(1, 8), 7)] + [
        make_port("9", "BWA", card_id="1"),
        make_port("1", card_id="2"),
    ]
    result = ask(
        "top_debtors_per_work",
        {
            PORTS: ports,
            ACCOUNTS: accounts(*range(1, 8)) + accounts(9, tenant="bwa"),
            LEDGER: ledger,
        },
    )
    expected_debtors = [
        ("main", 7, 11),
        ("bwa", 9, 10),
        ("main", 2, 10),
        ("main", 3, 10),
        ("main", 4, 10),
    ]
    assert to_multiset(result) == to_multiset(
        ("1", rank, *debtor) for rank, debtor in enumerate(expected_debtors, start=1)
    )


def test_tech_change_billing_effect_uses_90_day_windows_before_and_after(ask):
    amounts_by_date = {
        "2023-04-01": 1,
        "2023-04-02": 2,
        "2023-06-30": 4,
        "2023-07-01": 8,
        "2023-09-28": 16,
        "2023-09-29": 32,
    }
    rows_by_table = {
        TICKETS: [
            ticket(5, "2023-01-01"),
            ticket(5, "2023-07-01T18:00"),
            ticket(5, None),
            ticket(6, "2023-10-28"),
            ticket(None, "2023-10-28"),
        ],
        ACCOUNTS: accounts(5),
        LEDGER: [
            *(
                bill(5, entry_date, amount)
                for entry_date, amount in amounts_by_date.items()
            ),
            bill(5, "2023-07-02", 3, 4),
            payment(5, "2023-07-01", 7),
        ],
    }
    expected = [
        ("main", 5, day("2023-07-01"), 6, 21, 0, 7),
        ("main", 6, OCT, 0, 0, 0, 0),
    ]
    assert to_multiset(ask("tech_change_billing_effect", rows_by_table)) == to_multiset(
        expected
    )


def test_entry_recorded_after_28th_restates_its_closed_period(ask):
    ledger = [
        bill(1, "2023-11-28", 10, recorded="2023-11-28T23:59"),
        bill(1, "2023-10-29", None, recorded="2023-01-01"),
    ]
    ledger += [bill(1, "2023-11-01", 4, 11, recorded="2023-11-29"), bill(1, None, 99)]
    expected = [
        ("main", "bill", NOV, NOV, 2, 10, 10),
        ("main", "bill", NOV, DEC, 1, -4, 6),
    ]
    assert to_multiset(ask("late_entry_restatement", {LEDGER: ledger})) == to_multiset(
        expected
    )


def test_reconciliation_flags_null_balance_and_includes_undated_entries(ask):
    balances = [
        (1, "main", 1, 3, 10),
        (2, "main", 2, None, 0),
        (3, "main", 3, 0, Decimal("0.01")),
    ]
    ledger = [
        bill(1, None, 12),
        bill(1, "2030-01-01", 2, 15),
        payment(1, None, 3),
        payment(2, None, 4),
        bill(9, None, 1),
    ]
    expected = [
        ("main", 2, None, -4, None),
        ("main", 3, Decimal("0.01"), 0, Decimal("0.01")),
    ]
    assert to_multiset(
        ask("balance_reconciliation", {ACCOUNTS: balances, LEDGER: ledger})
    ) == to_multiset(expected)


def test_port_diff_compares_ids_and_codes_as_strings(ask):
    stored_ports = [
        make_port(code, id=port_id, nap="A")
        for port_id, code in (
            ("1", "s/d"),
            ("2", "5"),
            ("3", "5"),
            ("4", "5"),
            ("05", "5"),
        )
    ]
    current_ports = [
        (port_id, 1, None, None, code)
        for port_id, code in ((1, "5"), (2, "x"), (3, "05"), (4, "5"), (5, None))
    ] + [(6, 2), (7, 3)]
    rows_by_table = {
        PORTS: stored_ports,
        DEVICE_PORTS: current_ports,
        DEVICES: [(1, "A", 3), (2, "A", 1), (3, "B", 3)],
    }
    assert to_multiset(ask("port_state_diff", rows_by_table)) == {
        ("1", "connected", None, "5"): 1,
        ("2", "disconnected", "5", None): 1,
        ("3", "reassigned", "5", "05"): 1,
        ("05", "removed", "5", None): 1,
        ("5", "added", None, None): 1,
    }


def test_label_audit_reports_first_matching_finding(ask):
    labels = [("T.W", 3), ("T.W", 3), ("D.T", 3), ("OK", 3), ("O.K.", None), ("", 3)]
    rows_by_table = {
        TASK_EXPORTS: [task(1, naps="T.W,D.T,O K,OK,O.K.,O.K,.,"), task(2, naps="OK")],
        DEVICES: [(n, *device) for n, device in enumerate(labels)],
    }
    assert to_multiset(ask("nap_label_audit", rows_by_table)) == {
        ("1", "T.W", 1, 2, "ambiguous"): 1,
        ("1", "D.T", 1, 1, "dotted"): 1,
        ("1", "OK", 2, 1, "ok"): 1,
        ("2", "OK", 2, 1, "ok"): 1,
        ("1", "O.K.", 1, 0, "wrong_type"): 1,
        ("1", "O.K", 1, 0, "extra_dots"): 1,
        ("1", ".", 1, 0, "unknown"): 1,
    }


def test_suggestions_are_ranked_by_edit_distance_then_label(ask):
    devices = [
        (n, label, 3) for n, label in enumerate(["AB1", "AB1", "a.b 2", "X"])
    ] + [(9, "AB3", 1)]
    result = ask(
        "nap_label_suggestions",
        {TASK_EXPORTS: [task(1, naps="AB1,AB2,AB3,BA1,.")], DEVICES: devices},
    )
    assert to_multiset(result) == to_multiset(
        [
            ("AB2", "a.b 2", 0, 2),
            ("AB3", "AB1", 1, 2),
            ("BA1", None, None, 0),
            (".", None, None, 0),
        ]
    )


def test_cross_tenant_code_requires_exact_string_match_on_port(ask):
    rows_by_table = {
        ACCOUNTS: [*accounts(7, 8, 9), (70, "main", 7), *accounts(7, 8, tenant="bwa")],
        PORTS: [
            make_port("7"),
            make_port("7", "bwa"),
            make_port("7", None),
            make_port("7", None),
            make_port("007"),
            make_port("08"),
            make_port("9"),
        ],
        HISTORY: [
            snapshot(JAN, "7"),
            snapshot(JAN, "7"),
            snapshot(JAN, "07", tenant="bwa"),
        ],
    }
    assert to_multiset(ask("cross_tenant_codes", rows_by_table)) == to_multiset(
        [(7, 1, 1, 2, 2, 0)]
    )


def test_fx_gaps_are_detected_from_first_to_last_observed_date(ask):
    quotes = [
        quote("2023-11-03", 8),
        quote("2023-11-04", 2),
        quote("2023-11-05", 0),
        quote("2023-11-07", 4),
        quote("2023-11-08", 0),
    ]
    ledger = [
        bill(1, "2023-11-01", None),
        bill(1, "2023-11-02", 5),
        bill(1, "2023-11-04", 99),
        bill(1, "2023-11-05", "0.01", 4),
        payment(1, "2023-11-06", 6),
    ]
    assert to_multiset(ask("fx_gaps", {RATE_RESPONSES: quotes, LEDGER: ledger})) == {
        (day("2023-11-01"), day("2023-11-02"), 2, None, None, 1, 5, 0, None, None): 1,
        (
            day("2023-11-05"),
            day("2023-11-06"),
            2,
            day("2023-11-04"),
            2,
            2,
            Decimal("-0.01"),
            6,
            Decimal("-0.01"),
            3,
        ): 1,
        (
            day("2023-11-08"),
            day("2023-11-08"),
            1,
            day("2023-11-07"),
            4,
            0,
            0,
            0,
            0,
            0,
        ): 1,
    }


def test_coverage_audit_reports_first_reason_account_is_untracked(ask):
    rows_by_table = {
        ACCOUNTS: [*accounts(1, 2, 3, 4, 6), (5, "main", None)],
        ACCOUNT_LOG: [
            move(1, "2023-11-28T20:00"),
            *(move(account_id, None) for account_id in (2, 3, 4, 5, 9)),
        ],
        PORTS: [
            make_port("01"),
            make_port("2", None),
            make_port("3", "BWA"),
            make_port("4", "BWA"),
            make_port("s/d"),
        ],
        DEVICE_PORTS: [(1, 1, None, "seal", "2"), (2, 1, None, None, "3")],
        LEDGER: [
            payment(1, "2023-11-27", 1),
            payment(1, "2023-11-28", 2),
            bill(1, "2023-11-28", 4),
            payment(2, "2023-11-28", 8),
        ],
    }
    result = to_multiset(
        ask("fiber_coverage_audit", rows_by_table), "customer_id", "finding", "paid"
    )
    assert result == to_multiset(
        [
            (1, "followed", 2),
            (2, "not_loaded", 0),
            (3, "unsealed", 0),
            (4, "other_tenant", 0),
            (5, "no_port", 0),
        ]
    )
