"""Ingestion jobs that land the ledger, parse task records and audit the sources. Nothing is dropped
silently: invalid rows are written to separate tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, isnull, lit, when

from fiberbooks.audits.integrity import (
    AUDITED_TABLES,
    union_failing_rows,
    build_integrity_checks,
)
from fiberbooks.functions.billing import MONEY, money_sum
from fiberbooks.functions.dates import month_start
from fiberbooks.operators.merge import union_all
from fiberbooks.operators.preview import build_count_table
from fiberbooks.plans.jobs import Job, DryRunDraft, Workspace
from fiberbooks.sources.scratch import materialize
from fiberbooks.sources.store import PendingRelease
from fiberbooks.sources.tables import LEDGER, TASK_EXPORTS, define_table
from fiberbooks.works import records

LANDED_LEDGER = define_table(
    "landed_ledger",
    partition_by=("tenant", "month_start"),
    **LEDGER.types,
    month_start="date"
)
REJECTED_LEDGER = define_table("rejected_ledger", **LEDGER.types, reason="string")
LEDGER_CONTROL_TOTALS = define_table(
    "ledger_control_totals",
    destination="string",
    tenant="string",
    kind="string",
    month_start="date",
    entries="bigint",
    amount_sum=MONEY,
)
TASK_RECORDS = define_table(
    "task_records",
    id="bigint",
    exported_on="date",
    verdict="string",
    record_name="string",
    is_root="boolean",
    parent_id="bigint",
    stage_id="bigint",
    stage_name="string",
)
REJECTED_TASK_RECORDS = define_table(
    "rejected_task_records", id="bigint", exported_on="date", payload="string"
)
AUDIT_FAILURES = define_table(
    "audit_failures", check_name="string", source_row="string"
)
AUDIT_SUMMARY = define_table(
    "audit_summary", check_name="string", checked="bigint", failed="bigint"
)


class LedgerLanding(Job):
    """Partitions the ledger by tenant and month, quarantines rows with no account or date, and writes control totals."""

    name = "land-ledger"

    def __init__(self, workspace: Workspace):
        self._ledger = workspace.source(LEDGER)

    def write(self, release: PendingRelease | DryRunDraft) -> None:
        """Write the landed and rejected rows, then compute control totals from the written files."""
        reason = when(isnull("customer_id"), "no account").when(
            isnull("entry_date"), "no date"
        )
        landed, rejected = release.replace_all(
            {
                LANDED_LEDGER: self._ledger.filter(reason.isNull()).withColumn(
                    "month_start", month_start("entry_date")
                ),
                REJECTED_LEDGER: self._ledger.filter(reason.isNotNull()).withColumn(
                    "reason", reason
                ),
            }
        )
        release.replace(LEDGER_CONTROL_TOTALS, compute_control_totals(landed, rejected))


def compute_control_totals(landed: DataFrame, rejected: DataFrame) -> DataFrame:
    """Compute counts and amount totals of the written rows. Quarantined rows use the month of `recorded_at`."""
    written = union_all(
        [
            landed.withColumn("destination", lit("landed")),
            rejected.withColumns(
                {
                    "destination": lit("quarantine"),
                    "month_start": month_start("recorded_at"),
                }
            ),
        ]
    )
    grouped = written.groupBy("destination", "tenant", "kind", "month_start")
    return grouped.agg(
        count("*").alias("entries"), money_sum("amount").alias("amount_sum")
    )


class TaskRecordLoad(Job):
    """Parses task records into typed columns and quarantines the raw payloads of malformed records."""

    name = "task-records"

    def __init__(self, workspace: Workspace):
        self._exports = workspace.source(TASK_EXPORTS)

    def write(self, release: PendingRelease | DryRunDraft) -> None:
        """Write the parsed and quarantine tables from a single pass over the payloads."""
        is_malformed = col("verdict") == records.MALFORMED
        raw_payload = when(is_malformed, col("payload")).alias("payload")
        parsed = materialize(
            records.parse_records(self._exports)
            .select(*TASK_RECORDS.columns, raw_payload)
            .distinct()
        )
        release.replace_all(
            {TASK_RECORDS: parsed, REJECTED_TASK_RECORDS: parsed.filter(is_malformed)}
        )


class SourceAudit(Job):
    """Runs the integrity checks and keeps every failing row for review."""

    name = "source-audit"

    def __init__(self, workspace: Workspace):
        self._checks = build_integrity_checks(
            dict(zip(AUDITED_TABLES, workspace.sources(*AUDITED_TABLES)))
        )

    def write(self, release: PendingRelease | DryRunDraft) -> None:
        """Write the failing rows with their check name, then the checked and failed counts per check."""
        failures = release.replace(AUDIT_FAILURES, union_failing_rows(self._checks))
        failed_counts = failures.groupBy("check_name").agg(count("*").alias("failed"))
        check_inputs = {
            (name,): {"checked": check.examined} for name, check in self._checks.items()
        }
        checked_counts = build_count_table(check_inputs, ["check_name"])
        release.replace(
            AUDIT_SUMMARY,
            checked_counts.join(failed_counts, "check_name", "left").fillna(0),
        )
