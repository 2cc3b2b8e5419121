"""Tests for atomic publishing, failure recovery, idempotency and invalid record handling in jobs."""

import json
import shutil
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pytest

from fiberbooks.plans import intake, queries
from fiberbooks.plans.jobs import Locations, Workspace
from fiberbooks.plans.rollout import Rollout, run_rollout
from fiberbooks.sources import tables
from fiberbooks.sources.store import SourceError, Store, read_table
from fiberbooks.statements import load_sql
from tests.builders import RUN_DATE, add_parquet_file, to_multiset, to_dict, task
from tests.compare import assert_matches_sql, connect


class SimulatedFailure(Exception):
    """Raised to simulate an arbitrary failure during a job run."""


@pytest.fixture
def locations(small_data, tmp_path) -> Locations:
    return Locations(
        source=small_data, previous=small_data, output=str(tmp_path / "output")
    )


def inject_failure_after_write(monkeypatch, job_class, job_name: str) -> None:
    original_write = job_class.write

    def write_and_fail(job, draft):
        original_write(job, draft)
        if job.name == job_name:
            raise SimulatedFailure

    monkeypatch.setattr(job_class, "write", write_and_fail)


def extracts(source_dir: Path, rows_by_table: dict) -> str:
    for table in {*tables.SOURCE_TABLES, *rows_by_table}:
        add_parquet_file(source_dir, table, rows_by_table.get(table, []))
    return str(source_dir)


def run(spark, locations, job_class, *args):
    workspace = Workspace(spark, locations)
    return workspace.run(job_class(workspace, *args))


def quote(request_date: date, hour: int, sell_rate: float, status: int = 200) -> tuple:
    return (
        request_date,
        datetime(2024, 3, 1, hour),
        status,
        json.dumps({"fecha": str(request_date), "compra": 1, "venta": sell_rate}),
    )


def test_failed_rollout_publishes_nothing_and_retry_matches_clean_run(
    spark, locations, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        inject_failure_after_write(patch, Rollout, "rollout")
        run_rollout(spark, locations, RUN_DATE)
    assert not any(map(Store(spark, locations.output).has, tables.STATE_TABLES))

    result = run_rollout(spark, locations, RUN_DATE)
    assert_matches_sql(
        result.read(tables.PORTS), load_sql("rollout_job"), locations.source
    )
    counts = result.outcome.counts
    card_count = result.read(tables.CARDS).count()
    assert counts["tasks"] == len(connect(locations.source).sql(load_sql("task_ids")))
    assert (
        counts["finished_tasks"]
        == counts["new_tasks"]
        == counts["cards_written"]
        == card_count
    )

    assert (
        run_rollout(
            spark, Locations(locations.source, locations.output), RUN_DATE
        ).outcome
        == result.outcome
    )
    assert Store(spark, locations.output).release == 1


def test_nonexistent_previous_location_raises_source_error(spark, small_data, tmp_path):
    with pytest.raises(SourceError, match="does not exist"):
        run_rollout(
            spark, Locations(small_data, str(tmp_path), previous=str(tmp_path / "typo"))
        )


def test_ledger_landing_is_idempotent_and_preserves_all_rows(spark, locations):
    for _ in range(2):
        result = run(spark, locations, intake.LedgerLanding)
    landed = result.read(intake.LANDED_LEDGER)
    rejected = result.read(intake.REJECTED_LEDGER)
    written_rows = to_multiset(landed, *tables.LEDGER.columns) + to_multiset(
        rejected, *tables.LEDGER.columns
    )
    assert written_rows == to_multiset(
        read_table(spark, locations.source, tables.LEDGER)
    )
    assert set(to_multiset(rejected, "reason")) <= {"no account", "no date"}
    assert any(
        "/tenant=main/month_start=2023-12-01/" in path for path in landed.inputFiles()
    )


def test_malformed_task_records_are_quarantined_with_raw_payload(spark, tmp_path):
    # The payload is intentionally truncated.
    malformed = {**task(2), "payload": '{"id": 2, "na'}
    data_dir = extracts(
        tmp_path,
        {
            tables.TASK_EXPORTS: [
                task(1),
                malformed,
                malformed,
                {**task(3), "payload": None},
            ]
        },
    )
    result = run(spark, Locations(data_dir, data_dir), intake.TaskRecordLoad)
    assert to_dict(result.read(intake.TASK_RECORDS), "id", "verdict") == {
        1: "ok",
        2: "malformed",
        3: "missing",
    }
    assert to_multiset(result.read(intake.REJECTED_TASK_RECORDS)) == to_multiset(
        [(2, RUN_DATE, malformed["payload"])]
    )


def test_source_audit_writes_each_failing_row(spark, tmp_path):
    rows_by_table = {
        tables.DEVICES: [(1, "A")],
        tables.DEVICE_PORTS: [(1, 1, None, None, "x"), (2, None)],
    }
    data_dir = extracts(tmp_path, rows_by_table)
    result = run(spark, Locations(data_dir, data_dir), intake.SourceAudit)
    failures = to_dict(result.read(intake.AUDIT_FAILURES), "check_name", "source_row")
    assert {check: json.loads(row)["id"] for check, row in failures.items()} == {
        "port_code": 1,
        "port_device": 2,
    }
    assert_matches_sql(
        result.read(intake.AUDIT_SUMMARY), load_sql("source_integrity_audit"), data_dir
    )
