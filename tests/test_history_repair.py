"""Tests for backfilling historical monthly totals."""

from datetime import date, datetime

from fiberbooks.plans import history_repair
from fiberbooks.plans.jobs import Locations
from fiberbooks.sources.tables import (
    ACCOUNTS,
    CONTRACTS,
    SOURCE_TABLES,
    HISTORY,
    LEDGER,
    PORTS,
)
from tests.builders import RUN_DATE, add_parquet_file, to_multiset

OCTOBER, NOVEMBER, DECEMBER = (date(2023, month, 28) for month in (10, 11, 12))


def test_backfill_includes_entries_by_recorded_at_and_overwrites_only_requested_dates(
    spark, tmp_path
):
    def make_entry(
        entry_id: int, kind: str, amount: int | None, recorded_at: datetime
    ) -> tuple:
        return entry_id, "main", kind, 1, None, RUN_DATE, amount, recorded_at

    def run_backfill(start_date: date, end_date: date):
        result = history_repair.run_totals_backfill(
            spark, Locations(str(tmp_path), str(tmp_path)), start_date, end_date
        )
        return to_multiset(
            result.read(history_repair.MONTHLY_TOTALS),
            "fecha",
            "monto_abonado",
            "monto_facturado",
        )

    add_parquet_file(
        tmp_path, PORTS, [{"id": "1", "codigo_cliente": "5", "fecha_alta": OCTOBER}]
    )
    add_parquet_file(tmp_path, ACCOUNTS, [(1, "main", 5)])
    early_entries = [
        make_entry(1, "bill", None, datetime(2020, 1, 1)),
        make_entry(2, "payment", 3, datetime(2023, 11, 28, 23)),
    ]
    add_parquet_file(
        tmp_path,
        LEDGER,
        [*early_entries, make_entry(3, "bill", 10, datetime(2023, 12, 29))],
    )
    assert run_backfill(OCTOBER, RUN_DATE) == to_multiset(
        [(NOVEMBER, 3, None), (DECEMBER, 3, None), (RUN_DATE, 3, 10)]
    )
    add_parquet_file(
        tmp_path, LEDGER, [make_entry(4, "payment", 1, datetime(2020, 1, 1))]
    )
    assert run_backfill(DECEMBER, DECEMBER) == to_multiset(
        [(NOVEMBER, 3, None), (DECEMBER, 4, None), (RUN_DATE, 3, 10)]
    )
