"""One-off jobs that migrate the legacy contract history and backfill monthly totals."""

from datetime import date

from pyspark.sql import SparkSession
from pyspark.sql.functions import isnotnull

from fiberbooks import rules
from fiberbooks.customers import totals
from fiberbooks.customers.legacy import assign_tenants
from fiberbooks.functions.billing import MONEY
from fiberbooks.functions.dates import shift_months
from fiberbooks.plans.jobs import Job, JobResult, Locations, DryRunDraft, Workspace
from fiberbooks.sources.store import PendingRelease, SourceError
from fiberbooks.sources.tables import (
    ACCOUNTS,
    CONTRACTS,
    HISTORY,
    LEDGER,
    PORTS,
    define_table,
)

LEGACY_HISTORY = define_table(
    HISTORY.name,
    **{column: dtype for column, dtype in HISTORY.types.items() if column != "tenant"},
)
HISTORY_PLACEMENT = define_table("history_placement", **HISTORY.types, outcome="string")
REJECTED_HISTORY = define_table(
    "rejected_history", **LEGACY_HISTORY.types, reason="string"
)
MONTHLY_TOTALS = define_table(
    "monthly_totals",
    partition_by=("fecha", "tenant"),
    fecha="date",
    tenant="string",
    code="bigint",
    monto_abonado=MONEY,
    monto_facturado=MONEY,
)


def run_history_migration(
    spark: SparkSession,
    legacy_path: str,
    source_path: str,
    output_path: str,
    dry_run: bool = False,
) -> JobResult:
    """Migrate `stored_history` from `legacy_path`, so that later jobs can continue from `output_path`."""
    workspace = Workspace(
        spark, Locations(source_path, output_path, previous=legacy_path), dry_run
    )
    return workspace.run(HistoryMigration(workspace))


def run_totals_backfill(
    spark: SparkSession,
    locations: Locations,
    first_day: date,
    last_day: date,
    dry_run: bool = False,
) -> JobResult:
    """Backfill customer totals for the closing days in the inclusive range, leaving other partitions unchanged."""
    workspace = Workspace(spark, locations, dry_run)
    return workspace.run(TotalsBackfill(workspace, first_day, last_day))


class HistoryMigration(Job):
    """Assigns tenants to legacy history rows and quarantines the rows whose tenant cannot be resolved."""

    name = "adopt-history"

    def __init__(self, workspace: Workspace):
        if not workspace.starts_elsewhere():
            raise SourceError(
                "Name the folder of the old history as the previous state."
            )
        ports = (
            workspace.source(PORTS)
            if workspace.extracts.has(PORTS)
            else workspace.state(PORTS, required=True)
        )
        legacy_history = workspace.state(LEGACY_HISTORY, required=True)
        self._rows = assign_tenants(
            legacy_history, ports, *workspace.sources(ACCOUNTS, CONTRACTS)
        )

    def write(self, release: PendingRelease | DryRunDraft) -> None:
        """Write each row's assignment outcome for review, then split the rows into history and quarantine tables."""
        assignments = release.replace(HISTORY_PLACEMENT, self._rows)
        has_tenant = isnotnull("tenant")
        rejected = assignments.filter(~has_tenant).withColumnRenamed(
            "outcome", "reason"
        )
        release.replace_all(
            {HISTORY: assignments.filter(has_tenant), REJECTED_HISTORY: rejected}
        )


class TotalsBackfill(Job):
    """Recomputes each customer's paid and billed totals as of past closing days."""

    name = "totals-backfill"

    def __init__(self, workspace: Workspace, first_day: date, last_day: date):
        if first_day > last_day or {first_day.day, last_day.day} != {rules.CLOSING_DAY}:
            raise ValueError(
                f"Expected two closing days, each the {rules.CLOSING_DAY}th of a month, in order"
            )
        num_months = (
            (last_day.year - first_day.year) * 12 + last_day.month - first_day.month + 1
        )
        self._days = [shift_months(first_day, offset) for offset in range(num_months)]
        start_dates = totals.get_earliest_starts(
            workspace.state(PORTS, required=True), workspace.state(HISTORY)
        )
        self._totals = totals.compute_totals_by_closing_day(
            *workspace.sources(LEDGER, ACCOUNTS), start_dates, first_day, last_day
        )

    def write(self, release: PendingRelease | DryRunDraft) -> None:
        """Overwrite the partitions for the backfilled closing days."""
        partitions = [
            {"fecha": day, "tenant": tenant}
            for day in self._days
            for tenant in rules.TENANTS
        ]
        release.replace_partitions(
            MONTHLY_TOTALS,
            self._totals.hint("rebalance", *MONTHLY_TOTALS.partition_by),
            partitions,
        )
