"""Tests that the CLI runs jobs, streams and queries, and exits non-zero on failure."""

import pytest

from fiberbooks import cli
from fiberbooks.sources.store import Store
from fiberbooks.sources.tables import LEDGER, RATES
from fiberbooks.statements import load_sql
from fiberbooks.streaming.current import TECH_CHANGES
from tests.compare import assert_matches_sql


@pytest.fixture
def run(spark, small_data, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    return lambda *args: cli.main(
        [*args, "--source", small_data, "--output", str(tmp_path / "output")]
    )


def test_job_publishes_output_and_exits_with_zero(run, spark, tmp_path):
    assert run("daily-rate", "--run-date", "2024-01-28") == 0
    assert Store(spark, tmp_path / "output").read(RATES).count() == 1


def test_missing_quote_or_table_exits_with_one(run):
    assert run("daily-rate", "--run-date", "1999-01-01") == 1
    assert run("contracts", "--tenant", "main", "--run-date", "2024-01-28") == 1


def test_stream_processes_available_data_and_stops(run, spark, small_data, tmp_path):
    assert run("stream", "tech-changes") == 0
    published = Store(spark, tmp_path / "output").read(TECH_CHANGES.table)
    assert_matches_sql(published, load_sql("latest_ticket"), small_data)


def test_copy_ledger_applies_cutoff_and_bucketing(run, spark, tmp_path):
    assert run("copy-ledger", "--cut", "2021-03-01T12:00", "--buckets", "2") == 0
    store = Store(spark, tmp_path / "output")
    assert store.bucketing(LEDGER).buckets == 2
    assert (
        store.read(LEDGER)
        .selectExpr("max(recorded_at) <= timestamp_ntz'2021-03-01 12:00'")
        .first()[0]
    )


def test_optional_job_arguments_can_be_omitted(run, spark, tmp_path):
    assert run("pruned-extract", "--collation", "UNICODE_CI_AI") == 0
    assert (
        Store(spark, tmp_path / "output")
        .outcomes["pruned-extract"]
        .counts["billing_ledger_written"]
        > 0
    )


def test_query_accepts_run_date_override(run, spark, tmp_path):
    assert run("query", "active_contracts_by_month", "--run-date", "2021-03-28") == 0
    assert spark.read.parquet(str(tmp_path / "output")).count() == 2 * 3


def test_superseded_directories_are_listed_but_not_deleted(run, tmp_path, capsys):
    for _ in range(2):
        assert run("daily-rate", "--run-date", "2024-01-28") == 0
    assert (
        cli.main(
            ["superseded", "--output", str(tmp_path / "output"), "--keep-releases", "1"]
        )
        == 0
    )
    (superseded_path,) = capsys.readouterr().out.splitlines()
    assert superseded_path in [
        f"file:{path}" for path in tmp_path.glob("output/dollar_rates/write=*")
    ]


def test_backfills_totals_between_two_closing_dates(run, spark, small_data, tmp_path):
    assert (
        run(
            "totals-backfill",
            "--previous",
            small_data,
            "--first-day",
            "2023-11-28",
            "--last-day",
            "2023-12-28",
        )
        == 0
    )
    assert len(Store(spark, tmp_path / "output").parts["monthly_totals"]) == 2 * 2
