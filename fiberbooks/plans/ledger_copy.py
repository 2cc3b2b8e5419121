"""Incremental load of bills and payments into an append-only copy of the ledger.

Each run fixes its cutoff before reading, and publishes the new rows atomically with a run log that stores the
cutoff. A failed run therefore exposes no partial data, and the next run resumes from the last published cutoff.

The copy can be bucketed by account. Each row is then shuffled once, at ingestion, and never again by the
monthly totals, which would otherwise shuffle the whole ledger for each tenant and month.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, xxhash64

from fiberbooks import rules
from fiberbooks.concurrency import run_concurrently
from fiberbooks.functions.billing import MONEY, money_sum, zero_if_null
from fiberbooks.operators.merge import union_all
from fiberbooks.plans.jobs import Job, JobResult, Locations, DryRunDraft, Workspace
from fiberbooks.sources import operational
from fiberbooks.sources.buckets import BucketSpec
from fiberbooks.sources.dialects import EVERY_ROW
from fiberbooks.sources.extraction import SystemCopy
from fiberbooks.sources.jdbc import Database
from fiberbooks.sources.scratch import materialize
from fiberbooks.sources.store import PendingRelease, SourceError, Store
from fiberbooks.sources.tables import ACCOUNT_KEY, SOURCE_TABLES, LEDGER, define_table

LEDGER_RUN_LOG = define_table(
    "ledger_run_log",
    run_no="int",
    tenant="string",
    kind="string",
    entries="bigint",
    amount_sum=MONEY,
    backdated="bigint",
    stored_entries="bigint",
    cut="timestamp_ntz",
    last_id="bigint",
)
_TENANT_KIND_KEY = ["tenant", "kind"]


def run_ledger_copy(
    spark: SparkSession,
    source_path: str,
    output_path: str,
    cut: datetime | None = None,
    buckets: int | None = None,
    databases: Mapping[str, Database] | None = None,
) -> JobResult:
    """Run one incremental load, or skip it if the high watermark has already reached the cutoff `cut`."""
    workspace = Workspace(spark, Locations(source_path, output_path))
    last_run_log = _read_last_run_log(workspace.output)
    watermark = _get_cutoff(last_run_log)
    if cut and watermark and cut <= watermark:
        return workspace.skip(workspace.output.outcomes[LedgerCopy.name])
    return workspace.run(LedgerCopy(workspace, cut, buckets, databases, last_run_log))


@dataclass(frozen=True)
class _IncrementalBatch:
    """The new rows up to a cutoff, with the (tenant, kind) pairs observed in the source as `books`."""

    rows: DataFrame
    books: DataFrame
    cut: datetime | None


class LedgerCopy(Job):
    """Appends the rows that have arrived since the last run to the ledger copy.

    For files, new rows are those recorded after the previous cutoff and up to `cut`, which defaults to the latest
    timestamp. The billing `databases` have no arrival timestamp, so new rows are those above the last copied id, up
    to the maximum id at the start of the run, and `cut` becomes their `recorded_at`. In both cases, the source must
    not insert late rows behind the high watermark.

    The output also references the source's other extracts, so downstream jobs can use it as their source. Callers
    that have already read the last run's log can pass it as `last_run_log`.
    """

    name = "copy-ledger"

    def __init__(
        self,
        workspace: Workspace,
        cut: datetime | None = None,
        buckets: int | None = None,
        databases: Mapping[str, Database] | None = None,
        last_run_log: list[Row] | None = None,
    ):
        workspace.require_own_output()
        target = workspace.output
        if target.has(LEDGER) and not target.has(LEDGER_RUN_LOG):
            raise SourceError(
                f"{target.folder.uri} holds a ledger that this job did not copy, so its cut is unknown"
            )
        self._bucketing = _bucketing(target, buckets)
        self._log = target.read_or_empty(LEDGER_RUN_LOG)
        self._last = (
            _read_last_run_log(target) if last_run_log is None else last_run_log
        )
        if databases:
            self._arrivals = _extract_from_databases(
                workspace.spark, databases, self._last, cut
            )
        else:
            self._arrivals = _extract_from_files(
                workspace.extracts.read(LEDGER), _get_cutoff(self._last), cut
            )
        workspace.pass_on(*(table for table in SOURCE_TABLES if table is not LEDGER))

    def write(self, release: PendingRelease | DryRunDraft) -> None:
        """Append the new rows in a separate directory, then update the run log from the written files."""
        appended = release.append(LEDGER, self._arrivals.rows, self._bucketing)
        release.replace(
            LEDGER_RUN_LOG, union_all([self._log, self._logged(appended)]).coalesce(1)
        )

    def _logged(self, appended: DataFrame) -> DataFrame:
        """Build one log row per tenant and kind. `backdated` counts rows dated on or before the previous cutoff."""
        last_run_no = self._last[0].run_no if self._last else 0
        previous_stats = self._log.filter(col("run_no") == last_run_no).select(
            *_TENANT_KIND_KEY, "stored_entries", "last_id"
        )
        batch_stats = appended.groupBy(*_TENANT_KIND_KEY).agg(
            count("*").alias("entries"),
            money_sum("amount").alias("amount_sum"),
            count_if(
                col("entry_date")
                <= _timestamp_ntz_literal(_get_cutoff(self._last)).cast("date")
            ).alias("backdated"),
            count("*").alias("stored_entries"),
            F.max("entry_id").alias("last_id"),
        )
        sums = (
            zero_if_null(F.sum(name)).alias(name)
            for name in ("entries", "amount_sum", "backdated", "stored_entries")
        )
        grouped = union_all(
            [self._arrivals.books, previous_stats, batch_stats]
        ).groupBy(*_TENANT_KIND_KEY)
        run_columns = {
            "run_no": lit(last_run_no + 1),
            "cut": _timestamp_ntz_literal(self._arrivals.cut),
        }
        return grouped.agg(*sums, F.max("last_id").alias("last_id")).withColumns(
            run_columns
        )


def _extract_from_files(
    ledger: DataFrame, watermark: datetime | None, cut: datetime | None
) -> _IncrementalBatch:
    """Scan three columns for the (tenant, kind) pairs, the cutoff and the files with new rows; reread only those files.

    Spark does not push TIMESTAMP_NTZ predicates down to Parquet, so the filter alone would skip no data. Files are
    identified by a hash of their path; a collision only causes an unnecessary file read.
    """
    recorded_at = col("recorded_at")
    file_hash = xxhash64("_metadata.file_path")
    new_rows = (
        ledger.filter(recorded_at > _timestamp_ntz_literal(watermark))
        if watermark
        else ledger
    )
    time_bounds = F.min(recorded_at).alias("earliest"), F.max(recorded_at).alias(
        "latest"
    )
    file_stats = materialize(
        new_rows.groupBy(file_hash.alias("file"), *_TENANT_KIND_KEY).agg(*time_bounds)
    )
    cut = max(
        filter(None, [watermark, cut or file_stats.agg(F.max("latest")).first()[0]]),
        default=None,
    )
    files_to_read = {
        row.file
        for row in file_stats.filter(col("earliest") <= _timestamp_ntz_literal(cut))
        .select("file")
        .collect()
    }
    return _IncrementalBatch(
        new_rows.filter(
            file_hash.isin(files_to_read) & (recorded_at <= _timestamp_ntz_literal(cut))
        ),
        file_stats.select(*_TENANT_KIND_KEY),
        cut,
    )


def _extract_from_databases(
    spark: SparkSession,
    databases: Mapping[str, Database],
    last_run_log: list[Row],
    cut: datetime | None,
) -> _IncrementalBatch:
    roles = {tenant: f"billing_{tenant}" for tenant in rules.TENANTS}
    if missing := set(roles.values()) - set(databases):
        raise SourceError(f"No database is configured for {sorted(missing)}")
    if not cut:
        raise SourceError(
            "Databases keep no arrival times, so copying from them takes a cut."
        )
    extractors = {
        tenant: SystemCopy(spark, databases[role], operational.BILLING)
        for tenant, role in roles.items()
    }
    last_ids = {(row.tenant, row.kind): row.last_id for row in last_run_log}

    def extract_new_rows(tenant: str) -> DataFrame:
        extractor, predicates = extractors[tenant], {}
        for kind, id_column in operational.BILLING.rising_ids.items():
            last_id = last_ids.get((tenant, kind))
            predicates[kind] = (
                EVERY_ROW
                if last_id is None
                else f"{extractor.database.dialect.quoted(id_column)} > {last_id}"
            )
        extractor.take(**predicates)
        return operational.fold_ledger(extractor.tables).withColumns(
            {"tenant": lit(tenant), "recorded_at": _timestamp_ntz_literal(cut)}
        )

    new_rows = union_all(run_concurrently(spark, extract_new_rows, extractors))
    return _IncrementalBatch(new_rows, new_rows.select(*_TENANT_KIND_KEY).limit(0), cut)


def _bucketing(target: Store, buckets: int | None) -> BucketSpec | None:
    """Resolve the bucket spec. The first run sets it, and later runs cannot change it."""
    requested_spec = BucketSpec(tuple(ACCOUNT_KEY), buckets) if buckets else None
    if not target.has(LEDGER):
        return requested_spec
    existing_spec = target.bucketing(LEDGER)
    if requested_spec and requested_spec != existing_spec:
        raise SourceError(
            f"The ledger in {target.folder.uri} does not lie in {buckets} buckets; copy it to a new folder"
        )
    return existing_spec


def _read_last_run_log(target: Store) -> list[Row]:
    """Return the latest run's log rows, one per tenant and kind."""
    run_log = target.read_or_empty(LEDGER_RUN_LOG)
    return run_log.filter(
        col("run_no") == run_log.select(F.max("run_no")).scalar()
    ).collect()


def _get_cutoff(run_log: list[Row]) -> datetime | None:
    return run_log[0].cut if run_log else None


def _timestamp_ntz_literal(value: datetime | None) -> Column:
    """Return a TIMESTAMP_NTZ literal, cast from a string to avoid time zone conversion."""
    return lit(value and value.isoformat()).cast("timestamp_ntz")
