"""Tests for the label, property, port holder and amount lineage audits against hand-computed results."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from fiberbooks import rules
from fiberbooks.audits.holders import find_holder_mismatches
from fiberbooks.audits.origins import trace_amount_lineage
from fiberbooks.audits.properties import audit_properties
from fiberbooks.plans.jobs import Locations
from fiberbooks.plans.rollout import run_rollout
from fiberbooks.sources import tables
from fiberbooks.sources.collation import ACCENT_INSENSITIVE, normalise_spelling
from tests.builders import (
    RUN_DATE,
    add_parquet_file,
    to_multiset,
    make_df,
    to_dict,
    make_property,
    task,
)

EARLY = date(2022, 1, 1)
LATE = date(2023, 1, 1)
TOMORROW = RUN_DATE + timedelta(days=1)


@pytest.mark.parametrize(
    ("collation", "budget", "operator"),
    [(None, None, None), (ACCENT_INSENSITIVE, "9.00", "Amber")],
)
def test_rollout_with_collation_ignores_accents_in_labels_and_states(
    spark, tmp_path, collation, budget, operator
):
    properties = make_property(
        "cotizacion obra USD:", value_number=Decimal(9)
    ), make_property("Coordenadas ", value_text="padded")
    rows_by_table = {
        tables.TASK_EXPORTS: [task(1, *properties, None, naps="A")],
        tables.DEVICES: [(1, "A", 3, 8)],
        tables.DEVICE_PORTS: [(7, 1)],
        tables.REGISTRATIONS: [(1, None, "Amber", "Instaláda", 7)],
    }
    for table in tables.SOURCE_TABLES:
        add_parquet_file(tmp_path, table, rows_by_table.get(table, []))
    result = run_rollout(
        spark, Locations(str(tmp_path), str(tmp_path / "output"), collation=collation)
    )
    assert to_multiset(
        result.read(tables.DESCRIPTIONS), "valor_presupuesto", "geo"
    ) == to_multiset([(budget, None)])
    assert to_multiset(result.read(tables.PORTS), "empresa") == to_multiset([operator])


def test_normalise_spelling_changes_only_known_values_and_preserves_types():
    states = make_df("estado string", ("instaláda  ",), ("BÁJA",), (None,))
    normalised = normalise_spelling(
        tables.REGISTRATIONS, states, f"{ACCENT_INSENSITIVE}_RTRIM"
    )
    assert (normalised.dtypes, to_multiset(normalised, "estado")) == (
        states.dtypes,
        to_multiset([rules.INSTALLED_STATE, "BÁJA", None]),
    )


def test_reports_first_applicable_finding_per_attribute():
    properties = [
        make_property(rules.WORK_TYPE_LABEL, value_text="rural"),
        make_property(
            rules.WORK_TYPE_LABEL.upper(), value_text="ignored", selection_label="Rural"
        ),
        *[make_property(rules.COORDINATES_LABEL, value_text="1,2")] * 2,
        make_property("Coordenadas:", value_text="3,4"),
        make_property(rules.PERMIT_LABEL),
        make_property(rules.QUOTE_DATE_LABEL, None, value_date=EARLY),
        make_property("Fecha solicitud cotizacion", "Separator", value_date=EARLY),
        make_property(rules.BUDGET_LABEL),
        make_property("cotizacion obra usd"),
        make_property("COTIZACIÓN  OBRA USD"),
        None,
    ]
    exports = [
        task(1, naps="old", exported_on=EARLY),
        *[task(1, *properties, exported_on=LATE)] * 2,
    ]
    exports += [
        task(1, stage=False),
        task(2) | {"properties": None},
        task(3, parent=[1]),
    ]
    findings = audit_properties(make_df(tables.TASK_EXPORTS, *exports))
    detail_columns = ("finding", "distinct_values", "chosen_value", "near_label")
    assert to_dict(findings.filter("card_id = '1'"), "attribute", *detail_columns) == {
        "tipo_obra": ("conflict", 2, "rural", None),
        "geo": ("ok", 1, "1,2", "Coordenadas:"),
        "posteo": ("no_value", 0, None, None),
        "fecha_presupuesto": ("unusable_type", 0, None, None),
        "valor_presupuesto": ("mislabelled", 0, None, "COTIZACIÓN  OBRA USD"),
        "naps": ("absent", 0, None, None),
    }
    assert to_multiset(findings.filter("card_id != '1'"), *detail_columns) == {
        ("absent", 0, None, None): 6
    }
    assert to_multiset(findings, "card_id", "exported_on") == {
        ("1", LATE): 6,
        ("2", RUN_DATE): 6,
    }


def test_reconciles_leases_with_port_inventory():
    ports = [
        (1, 1, "Libre"),
        (2, 1, "ocupado", None, "007"),
        (3, 1, "Ocupado"),
        (4, 9, "Reservado", None, "s/d"),
    ]
    ports += [
        (5, 1, "Ocupado"),
        (6, 1, "Ocupado "),
        (7, 1, None, None, "5"),
        (8, 1, "Ocupado", None, "5"),
    ]
    registrations = [
        (1, None, "Amber", "instalada", 1, LATE, [EARLY, TOMORROW, None]),
        (2, None, "Zinc", "INSTALADA", 1, EARLY),
        (3, None, None, "INSTALADA", 2, RUN_DATE, [None]),
        (4, None, "Amber", "INSTALADA", 2, RUN_DATE),
        (5, 5, "Amber", "INSTALADA", 3, EARLY),
        (6, None, "Amber", "INSTALADA", 4, EARLY, [RUN_DATE]),
        (7, None, "Amber", "INSTALADA", 4, TOMORROW),
        (8, None, None, "INSTALADA", 7, EARLY),
        (9, None, "Amber", "INSTALADA", 99, EARLY),
        (10, None, "Amber", "INSTALADA ", 98, EARLY),
    ]
    inventory_dfs = make_df(tables.DEVICE_PORTS, *ports), make_df(
        tables.DEVICES, (1, "A", 1)
    )
    mismatches = find_holder_mismatches(
        *inventory_dfs, make_df(tables.REGISTRATIONS, *registrations), RUN_DATE
    )
    assert to_dict(mismatches, *mismatches.columns) == {
        1: ("A", "not_in_use", "Amber"),
        2: ("A", "also_retail", "Amber"),
        4: (None, "no_current_lease", None),
        5: ("A", "no_holder", None),
        7: ("A", "not_in_use", None),
        99: (None, "unknown_port", "Amber"),
    }


def test_lineage_attributes_amount_to_last_step_that_wrote_it():
    rows = [
        (RUN_DATE, tenant, code, None, Decimal(3))
        for tenant in rules.TENANTS
        for code in ("1", "2", "02")
    ]
    history = make_df(
        tables.HISTORY,
        *rows,
        (RUN_DATE, "main", "1", None, Decimal(4)),
        (LATE, "main", "9"),
    )
    starts_schema = "code bigint, fecha_inicio date"
    totals = {
        "main": make_df(starts_schema, (1, EARLY), (2, EARLY)),
        "bwa": make_df(starts_schema, (2, LATE)),
    }

    def collect_lineage(*tenants: str) -> dict:
        lineage = trace_amount_lineage(
            history, RUN_DATE, {tenant: totals[tenant] for tenant in tenants}
        )
        return {
            (row.tenant, row.codigo_cliente): tuple(row[2:6])
            for row in lineage.collect()
        }

    assert collect_lineage("main", "bwa") == {
        ("main", "1"): (2, "own_ledger", EARLY, 4),
        ("main", "2"): (1, "other_ledger", LATE, 3),
        ("main", "02"): (1, "cached_balance", None, 3),
        ("bwa", "1"): (1, "cached_balance", None, 3),
        ("bwa", "2"): (1, "own_ledger", LATE, 3),
        ("bwa", "02"): (1, "cached_balance", None, 3),
    }
    without_bwa = collect_lineage("main")
    assert without_bwa["bwa", "1"] == (1, "other_ledger", EARLY, 3)
    assert without_bwa["bwa", "02"] == (1, "stored", None, 3)
