"""Query wrappers for the batch jobs. Each reads one directory of extracts and stored tables, publishes to scratch
space, and returns its main output table. The input directory is never modified."""

from collections.abc import Callable
from dataclasses import replace
from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fiberbooks.audits.origins import trace_amount_lineage
from fiberbooks.concurrency import run_concurrently
from fiberbooks.customers.history import find_changed_flags
from fiberbooks.customers.queries import account_totals
from fiberbooks.functions.dates import shift_months
from fiberbooks.operators.merge import union_all
from fiberbooks.plans import history_repair, intake, modelling
from fiberbooks.plans.jobs import Job, JobResult, Locations, Workspace
from fiberbooks.plans.ledger_copy import LEDGER_RUN_LOG, LedgerCopy, run_ledger_copy
from fiberbooks.plans.rollout import Rollout, run_rollout
from fiberbooks.rules import (
    BWA,
    CLOSING_DAY,
    DEFAULT_RUN_DATE,
    FIRST_REPORTED_MONTH,
    MAIN,
    TENANTS,
)
from fiberbooks.sources.collation import ACCENT_INSENSITIVE
from fiberbooks.sources.scratch import scratch_path
from fiberbooks.sources.store import read_table
from fiberbooks.sources.tables import (
    CARDS,
    DESCRIPTIONS,
    HISTORY,
    PORTS,
    RATES,
    WORK_NAPS,
)


def rollout_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the monthly rollout job and return the ports table."""
    return run_rollout(spark, _make_scratch_locations(spark, data_dir)).read(PORTS)


def rollout_second_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the rollout job, rerun it on its own output, and return each port's date from both runs.

    The dates can differ: reservations are reapplied, while only codes with an undated port are looked up again.
    """
    first_locations = _make_scratch_locations(spark, data_dir)
    first_ports = run_rollout(spark, first_locations).read(PORTS)
    second_ports = run_rollout(
        spark,
        replace(
            _make_scratch_locations(spark, data_dir), previous=first_locations.output
        ),
    ).read(PORTS)
    return second_ports.join(
        first_ports.select("id", col("fecha_alta").alias("first_fecha_alta")),
        "id",
        "left",
    )


def incremental_ledger_extract(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Simulate four monthly incremental ledger loads and return the run log. The last loads all remaining rows."""
    output_path = scratch_path(spark, "output")
    for months_ago in (3, 2, 1):
        run_ledger_copy(
            spark,
            data_dir,
            output_path,
            datetime.combine(shift_months(run_date, -months_ago), time.max),
        )
    return (
        run_ledger_copy(spark, data_dir, output_path)
        .read(LEDGER_RUN_LOG)
        .drop("cut", "last_id")
    )


def bucketed_account_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket the ledger by account, then compute each fiber customer's totals without reshuffling it."""
    workspace = Workspace(spark, locations := _make_scratch_locations(spark, data_dir))
    workspace.run(
        LedgerCopy(
            workspace, buckets=int(spark.conf.get("spark.sql.shuffle.partitions"))
        )
    )
    return account_totals(spark, locations.output)


def adopt_legacy_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the history as if it had no tenants, and return each row with its tenant and assignment outcome."""
    return _run_job(spark, data_dir, history_repair.HistoryMigration).read(
        history_repair.HISTORY_PLACEMENT
    )


def backfill_monthly_totals(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Backfill each fiber customer's ledger totals as of the closing day of every reported month."""
    first_day, last_day = (
        day.replace(day=CLOSING_DAY) for day in (FIRST_REPORTED_MONTH, run_date)
    )
    return _run_job(
        spark, data_dir, history_repair.TotalsBackfill, first_day, last_day
    ).read(history_repair.MONTHLY_TOTALS)


def land_ledger_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the ledger partitioned by tenant and month, and return the control totals."""
    return _run_job(spark, data_dir, intake.LedgerLanding).read(
        intake.LEDGER_CONTROL_TOTALS
    )


def parse_task_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw task records into typed columns, quarantining the malformed ones."""
    return _run_job(spark, data_dir, intake.TaskRecordLoad).read(intake.TASK_RECORDS)


def source_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-check counts of the source rows that the monthly run's lookups would drop or duplicate."""
    return _run_job(spark, data_dir, intake.SourceAudit).read(intake.AUDIT_SUMMARY)


def churn_risk_model(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return each account's predicted risk of losing all contracts in the last six months, with the actual outcome."""
    return _run_job(spark, data_dir, modelling.ChurnRisk, run_date).read(
        modelling.ChurnRisk.predictions
    )


def work_budget_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each work's budget from the other works, to help impute missing quotes and detect outliers."""
    return _run_job(spark, data_dir, modelling.WorkBudgets).read(
        modelling.WorkBudgets.predictions
    )


def payment_behaviour_segments(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Segment accounts by last year's paid share and payment regularity."""
    return _run_job(spark, data_dir, modelling.PaymentSegments, run_date).read(
        modelling.PaymentSegments.predictions
    )


def collections_forecast(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Forecast each account's payments for last month using only earlier data, and return them with the actuals."""
    result = _run_job(spark, data_dir, modelling.CollectionsForecast, run_date)
    return result.read(modelling.CollectionsForecast.predictions)


def _make_scratch_locations(spark: SparkSession, data_dir: str) -> Locations:
    return Locations(
        source=data_dir, previous=data_dir, output=scratch_path(spark, "output")
    )


def _run_job(
    spark: SparkSession, data_dir: str, job_factory: Callable[..., Job], *args: object
) -> JobResult:
    workspace = Workspace(spark, _make_scratch_locations(spark, data_dir))
    return workspace.run(job_factory(workspace, *args))
