"""Shared batch job infrastructure: locations, previous state, publishing and dry runs."""

import logging
from abc import ABC, abstractmethod
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fiberbooks.concurrency import run_concurrently
from fiberbooks.operators.preview import PendingRows, count_each
from fiberbooks.sources.buckets import BucketSpec
from fiberbooks.sources.collation import normalise_spelling
from fiberbooks.sources.scratch import materialize
from fiberbooks.sources.store import PendingRelease, Outcome, SourceError, Store
from fiberbooks.sources.tables import HISTORY, PORTS, STATE_TABLES, Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Locations:
    """Paths to a job's source extracts, previous state and output.

    Without `previous`, a job continues from the latest release in `output`, or from empty state if there is none.
    With it, a job refuses to discard what other runs have published in `output`, unless `start_over` is set.
    `collation`, such as `UNICODE_CI_AI`, defines which spellings of a label or state the source treats as equal.
    """

    source: str
    output: str
    previous: str | None = None
    start_over: bool = False
    collation: str | None = None


class JobFailed(Exception):
    """Raised when the sources are valid but the job cannot complete with them. The run is recorded as failed."""


class DryRunDraft:
    """Dry-run substitute for `PendingRelease` that records DataFrames without writing them."""

    def __init__(self) -> None:
        self.tables: dict[Table, DataFrame] = {}

    def has(self, table: Table) -> bool:
        """Return whether the table has been recorded."""
        return table in self.tables

    def lies_in_folders(self, table: Table) -> bool:
        """Always return False, so that jobs supply full tables for the next job to read."""
        return False

    def replace(self, table: Table, df: DataFrame, rebalance: bool = True) -> DataFrame:
        """Record the DataFrame as the table's full contents."""
        self.tables[table] = table.conform(df)
        return self.tables[table]

    def replace_all(self, tables: Mapping[Table, DataFrame]) -> list[DataFrame]:
        """Record the contents of several tables."""
        return [self.replace(table, df) for table, df in tables.items()]

    def append(
        self, table: Table, df: DataFrame, bucketing: BucketSpec | None = None
    ) -> DataFrame:
        """Record the rows that would be appended."""
        return self.replace(table, df)

    def replace_partitions(
        self, table: Table, df: DataFrame, partitions: Iterable[Mapping[str, object]]
    ) -> None:
        """Record the new contents of the partitions."""
        self.replace(table, df)


class Job(ABC):
    """A single batch job run. The constructor opens every input, so a missing one fails before any write."""

    name: str
    run_date: date | None = None

    @abstractmethod
    def write(self, release: PendingRelease | DryRunDraft) -> None:
        """Write the job's output tables to the pending release."""

    def tallies(self) -> dict[str, DataFrame]:
        """Return the DataFrames whose row counts are reported in addition to those of the written tables."""
        return {}

    def pending(self) -> dict[str, PendingRows]:
        """Return the pending rows by step. For a job without steps, dry runs preview the full tables instead."""
        return {}


@dataclass(frozen=True)
class JobResult:
    """The result of a job run. For dry runs, `pending` holds the pending rows by step."""

    outcome: Outcome
    workspace: "Workspace"
    pending: dict[str, PendingRows] = field(default_factory=dict)

    def read(self, table: Table) -> DataFrame:
        """Return a table's state after the run, or its simulated state after a dry run."""
        return self.workspace.state(table)


class Workspace:
    """The stores shared by a sequence of jobs. Each job sees the state produced by the previous one."""

    def __init__(
        self, spark: SparkSession, locations: Locations, dry_run: bool = False
    ):
        self.spark = spark
        self.dry_run = dry_run
        self.collation = locations.collation
        self._start_over = locations.start_over
        self.output = Store(spark, locations.output)
        self._previous = (
            Store(spark, locations.previous) if locations.previous else self.output
        )
        self.extracts = Store(spark, locations.source)
        self._opened: dict[Table, DataFrame] = {}
        self._passed_on: list[Table] = []
        self._rehearsed: dict[Table, DataFrame] = {}
        if self.starts_elsewhere() and not self._previous.folder.exists(""):
            raise SourceError(
                f"The previous state {self._previous.folder.uri} does not exist"
            )

    def source(self, table: Table) -> DataFrame:
        """Return an extract, validated against its declared schema."""
        if table not in self._opened:
            self._opened[table] = normalise_spelling(
                table, self.extracts.read(table), self.collation
            )
        return self._opened[table]

    def sources(self, *tables: Table) -> list[DataFrame]:
        """Return several extracts, in the order given."""
        return run_concurrently(self.spark, self.source, tables)

    def pass_on(self, *tables: Table) -> None:
        """Reference these extracts from the output without reading them, skipping any the source lacks."""
        self._passed_on += tables

    def require_own_output(self) -> None:
        """Raise `SourceError` if the output is also the source, where new extracts would shadow the originals."""
        if self.output.folder.uri == self.extracts.folder.uri:
            raise SourceError(
                f"This job writes extracts, so its output cannot be its source {self.output.folder.uri}"
            )

    def state(self, table: Table, required: bool = False) -> DataFrame:
        """Return a table from the previous state, or an empty DataFrame if it is missing and not required.

        Ports and history cannot be rebuilt from the sources, so a manually created state must include them.
        """
        if table in self._rehearsed:
            return materialize(self._rehearsed[table])
        is_manual_state = self.starts_elsewhere() and not self._previous.release
        if required or (is_manual_state and table in (PORTS, HISTORY)):
            return self._previous.read(table)
        return self._previous.read_or_empty(table)

    def run(self, job: Job) -> JobResult:
        """Publish the job's tables in one release, or simulate that in a dry run. No table is published on error."""
        self.protect_output(job.name, job.run_date)
        run_id = job.run_date and job.run_date.isoformat()
        try:
            result = (
                self._rehearse(job, run_id)
                if self.dry_run
                else self._publish(job, run_id)
            )
        except JobFailed as error:
            return JobResult(self.record_failure(job.name, run_id, error), self)
        log.info(
            "%s %s: %s",
            job.name,
            "rehearsed" if self.dry_run else "published",
            result.outcome.counts,
        )
        return result

    def protect_output(self, job_name: str, run_date: date | None) -> None:
        """Raise `SourceError` if this run would overwrite the output of other runs with the previous state."""
        if self._start_over or self.dry_run or not self.starts_elsewhere():
            return
        current_run = (job_name, run_date and run_date.isoformat())
        # A release only records each job's latest run, so reruns of this job may hide earlier runs.
        for version in range(self.output.release, 0, -1):
            outcomes = Store(
                self.spark, self.output.folder.uri, version
            ).outcomes.values()
            if conflicts := [
                prior.job
                for prior in outcomes
                if prior.succeeded and (prior.job, prior.run) != current_run
            ]:
                raise SourceError(
                    f"{self.output.folder.uri} holds the work of {', '.join(conflicts)}. "
                    "Leave out the previous state to carry on from there, or ask to start over."
                )

    def record_failure(
        self, job_name: str, run_id: str | None, error: Exception
    ) -> Outcome:
        """Record a job failure in the output, leaving all tables unchanged."""
        outcome = Outcome(job_name, run_id, error=f"{type(error).__name__}: {error}")
        log.error("%s failed: %s", job_name, outcome.error)
        if not self.dry_run:
            self.output = PendingRelease(
                Store(self.spark, self.output.folder.uri)
            ).publish(outcome)
        return outcome

    def done(self, job_name: str, run_date: date) -> Outcome | None:
        """Return the job's latest outcome if it succeeded for this run date, otherwise None."""
        outcome = self.output.outcomes.get(job_name)
        return (
            outcome
            if outcome and outcome.succeeded and outcome.run == run_date.isoformat()
            else None
        )

    def skip(self, prior_outcome: Outcome) -> JobResult:
        """Skip a completed job and use the output, which holds its results, as the previous state."""
        log.info("%s is already done for %s", prior_outcome.job, prior_outcome.run)
        self._previous = self.output
        return JobResult(prior_outcome, self)

    def starts_elsewhere(self) -> bool:
        """Return whether the previous state and the output are in different directories."""
        return self._previous.folder.uri != self.output.folder.uri

    def _publish(self, job: Job, run_id: str | None) -> JobResult:
        release = PendingRelease(self.output)
        # The release also references its source extracts, so reports can read everything from one store.
        release.carry_over(self.extracts, [*self._opened, *self._passed_on])
        release.carry_over(self._previous, STATE_TABLES)
        if self.starts_elsewhere():
            release.forget_outcomes()
        job.write(release)
        written = {f"{table.name}_written": df for table, df in release.written.items()}
        outcome = Outcome(job.name, run_id, count_each({**job.tallies(), **written}))
        self.output = self._previous = release.publish(outcome)
        return JobResult(outcome, self)

    def _rehearse(self, job: Job, run_id: str | None) -> JobResult:
        draft = DryRunDraft()
        job.write(draft)
        self._rehearsed.update(draft.tables)
        full_tables = {
            table.name: PendingRows(df, table.columns)
            for table, df in draft.tables.items()
        }
        pending = job.pending() or full_tables
        counts = count_each(
            {
                **job.tallies(),
                **{
                    f"{step}_pending": preview.rows for step, preview in pending.items()
                },
            }
        )
        return JobResult(Outcome(job.name, run_id, counts), self, pending)
