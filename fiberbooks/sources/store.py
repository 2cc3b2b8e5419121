"""A folder of Parquet tables that is updated through atomic releases.

    <root>/<table>.parquet                 an unversioned table, added manually or by another tool
    <root>/<table>/write=<id>/...          files written by a job, always into a new folder
    <root>/_releases/<number>.json         release manifest: each table's folders and each job's latest outcome

A job writes its tables first and the manifest last. Readers follow the latest release, so they never see a
partially written table, and a failed run publishes nothing. Files are never overwritten or deleted, which also
lets a job write to the store it reads from. A store supports only one writer at a time.
"""

import json
import re
import uuid
from bisect import bisect
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import asdict, dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, DataType, IntegralType, StructType

from fiberbooks.concurrency import run_concurrently
from fiberbooks.sources.buckets import BucketSpec, get_bucket_spec
from fiberbooks.sources.files import Folder
from fiberbooks.sources.tables import Table

_WRITE_PATH_PATTERN = re.compile(r".+/write=[0-9a-f]{32}(/[^/]+=[^/]*)*")


class SourceError(Exception):
    """A required table or column is missing, or has the wrong type."""


@dataclass(frozen=True)
class Outcome:
    """The result of a job run. `run` identifies it by run date or streaming batch ID."""

    job: str
    run: str | None = None
    counts: dict[str, int] = field(default_factory=dict)
    error: str | None = None

    @property
    def succeeded(self) -> bool:
        """True unless the job reported an error."""
        return self.error is None


class Store:
    """A snapshot of a folder's tables as of a release (the latest by default), unaffected by later releases."""

    def __init__(self, spark: SparkSession, root: str, release: int | None = None):
        self.spark = spark
        self.folder = Folder(spark, root)
        self.release = _find_latest_release(self.folder) if release is None else release
        manifest = (
            json.loads(self.folder.read_text(_release_manifest_path(self.release)))
            if self.release
            else {}
        )
        self.parts: dict[str, list[str]] = manifest.get("tables", {})
        self.outcomes = {
            outcome["job"]: Outcome(**outcome)
            for outcome in manifest.get("outcomes", [])
        }

    def superseded(self, retention_count: int) -> list[str]:
        """Return the folders that predate the last `retention_count` releases and are not referenced by them.

        They can be deleted once no reader, and no store that used this one as its previous state, still needs them.
        """
        if retention_count < 1:
            raise ValueError("The latest release must be kept.")
        if not self.release:
            return []
        releases = range(max(1, self.release - retention_count + 1), self.release + 1)
        parts_by_release = (
            Store(self.spark, self.folder.uri, release).parts.values()
            for release in releases
        )
        retained_parts = {
            part
            for release_parts in parts_by_release
            for parts in release_parts
            for part in parts
        }
        partition_depths = {
            "/".join(part.split("/")[:2]): len(_get_partition_dirs(part))
            for part in retained_parts
        }
        cutoff_time = self.folder.modified(_release_manifest_path(releases[0]))
        write_dirs = (
            path
            for path in self.folder.glob("*/write=*")
            if self.folder.modified(path) <= cutoff_time
        )
        parts = (
            part
            for path in write_dirs
            for part in self.folder.glob(path + "/*=*" * partition_depths.get(path, 0))
        )
        return [self.folder.path(part) for part in parts if part not in retained_parts]

    def has(self, table: Table) -> bool:
        """Return whether the table exists in the store, even if it is empty."""
        return table.name in self.parts or self.folder.exists(
            _unversioned_table_path(table)
        )

    def paths(self, table: Table) -> list[str]:
        """Return the files or folders that make up the table."""
        if not self.has(table):
            raise SourceError(f"Table {table.name} is missing from {self.folder.uri}")
        return [
            self.folder.path(part)
            for part in self.parts.get(table.name, [_unversioned_table_path(table)])
        ]

    def read(self, table: Table) -> DataFrame:
        """Read a table with its declared schema; raise `SourceError` if it or one of its columns is missing."""
        return _read_parquet(self.spark, table, self.paths(table))

    def bucketing(self, table: Table) -> BucketSpec | None:
        """Return the table's bucket spec, or None if it is not bucketed."""
        paths = self.paths(table)
        return (
            get_bucket_spec(self.spark, paths)
            if all(map(_is_versioned_path, paths))
            else None
        )

    def read_for_joins(self, table: Table) -> DataFrame:
        """Like `read`, but preserve the table's bucketing, if any, for `bucket_join`."""
        bucketing = self.bucketing(table)
        return (
            bucketing.read(self.spark, table.ddl, self.paths(table))
            if bucketing
            else self.read(table)
        )

    def read_or_empty(self, table: Table) -> DataFrame:
        """Read a table, or return an empty DataFrame if it does not exist yet."""
        return self.read(table) if self.has(table) else table.empty(self.spark)

    def read_stream(
        self, table: Table, files_per_batch: int | None = None
    ) -> DataFrame:
        """Stream the files that arrive in `<table>.parquet`, using the table's declared schema."""
        name = _unversioned_table_path(table)
        if not self.folder.exists(name):
            raise SourceError(f"Table {table.name} is missing from {self.folder.uri}")
        path = self.folder.path(name)
        is_single_file = self.folder.is_file(name)
        if is_single_file or self.folder.last_match(f"{name}/[^_.]*"):
            check_schema(table, self.spark.read.parquet(path).schema)
        reader = self.spark.readStream.schema(table.ddl)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The file source requires a folder or a glob, so pass a single file as a glob that matches only that file.
        return reader.parquet(
            self.folder.path(f"{{{name}}}") if is_single_file else path
        ).select(table.columns)


class PendingRelease:
    """Staged changes for a store's next release. Nothing is visible to readers until `publish`."""

    def __init__(self, store: Store):
        self.store = store
        self._folder = store.folder
        self._parts = dict(store.parts)
        self._outcomes = dict(store.outcomes)
        self.written: dict[Table, DataFrame] = {}

    def carry_over(self, source_store: Store, tables: Iterable[Table]) -> None:
        """Shallow-clone tables from another store, referencing their files rather than copying them."""
        for table in tables:
            if source_store.has(table):
                self._parts[table.name] = [
                    self._folder.relative(path) for path in source_store.paths(table)
                ]

    def keep_as(self, source: Table, target: Table) -> None:
        """Shallow-clone `source` as `target`. Later writes to `source` do not affect `target`."""
        self._parts[target.name] = self._parts[source.name]

    def forget_outcomes(self) -> None:
        """Clear the outcomes of earlier jobs, because the tables no longer contain their output."""
        self._outcomes.clear()

    def has(self, table: Table) -> bool:
        """Return whether the table would exist if the release were published now."""
        return table.name in self._parts or self.store.has(table)

    def lies_in_folders(self, table: Table) -> bool:
        """Return whether a table supports partition overwrites, which an existing unversioned table does not."""
        return not self.has(table) or all(
            map(
                _is_versioned_path,
                self._parts.get(table.name, [_unversioned_table_path(table)]),
            )
        )

    def replace(self, table: Table, df: DataFrame, rebalance: bool = True) -> DataFrame:
        """Overwrite the whole table with `df`, and return the written rows."""
        return self._write(table, df, keep=[], rebalance=rebalance)

    def replace_all(self, tables: Mapping[Table, DataFrame]) -> list[DataFrame]:
        """Overwrite several tables concurrently."""
        return run_concurrently(
            self.store.spark, lambda table: self.replace(table, tables[table]), tables
        )

    def append(
        self, table: Table, df: DataFrame, bucketing: BucketSpec | None = None
    ) -> DataFrame:
        """Append `df` to a table written by this store's jobs, and return the written rows."""
        return self._write(
            table, df, keep=self._parts.get(table.name, []), bucketing=bucketing
        )

    def replace_partitions(
        self, table: Table, df: DataFrame, partitions: Iterable[Mapping[str, object]]
    ) -> None:
        """Overwrite the given partitions with `df`, without a shuffle. All other partitions are left unchanged."""
        if not self.lies_in_folders(table):
            raise ValueError(
                f"Table {table.name} does not lie in partition folders yet, so it must be replaced whole."
            )
        replaced = {
            tuple(f"{column}={values[column]}" for column in table.partition_by)
            for values in partitions
        }
        retained_parts = [
            part
            for part in self._parts.get(table.name, [])
            if _get_partition_dirs(part) not in replaced
        ]
        self._write(table, df, retained_parts, rebalance=False)

    def publish(self, outcome: Outcome) -> Store:
        """Atomically commit the staged changes; raise `FileExistsError` if another writer committed first."""
        release = self.store.release + 1
        outcomes = {**self._outcomes, outcome.job: outcome}
        manifest = {
            "number": release,
            "tables": self._parts,
            "outcomes": [asdict(o) for o in outcomes.values()],
        }
        staging_path = f"_releases/{uuid.uuid4().hex}.pending"
        self._folder.create_text(staging_path, json.dumps(manifest, indent=1))
        self._folder.rename(staging_path, _release_manifest_path(release))
        return Store(self.store.spark, self._folder.uri, release)

    def _write(
        self,
        table: Table,
        df: DataFrame,
        keep: list[str],
        rebalance: bool = True,
        bucketing: BucketSpec | None = None,
    ) -> DataFrame:
        write_dir = f"{table.name}/write={uuid.uuid4().hex}"
        df = table.conform(df)
        if table.partition_by and rebalance:
            # Rebalancing avoids small files, while still splitting a large partition across many tasks.
            df = df.hint("rebalance", *table.partition_by)
        if bucketing:
            bucketing.write(df, self._folder.path(write_dir))
        else:
            df.write.partitionBy(*table.partition_by).parquet(
                self._folder.path(write_dir)
            )
        new_parts = self._folder.glob(
            write_dir + "".join(f"/{column}=*" for column in table.partition_by)
        )
        self._parts[table.name] = keep + new_parts
        self.written[table] = _read_parquet(
            self.store.spark, table, [self._folder.path(part) for part in new_parts]
        )
        return self.written[table]


def read_tables(spark: SparkSession, root: str, *tables: Table) -> list[DataFrame]:
    """Read several tables from the store at `root`, and return them in the order given."""
    return run_concurrently(spark, Store(spark, root).read, tables)


def read_table(spark: SparkSession, root: str, table: Table) -> DataFrame:
    """Read one table from the store at `root`."""
    return Store(spark, root).read(table)


def check_schema(table: Table, actual_schema: StructType) -> None:
    """Raise `SourceError` unless every declared column and nested field is present, with the same type family.

    Spark itself would silently read a missing column as nulls.
    """
    actual_types = dict(_iter_leaf_types(actual_schema))
    mismatches = [
        f"{column} is {actual_types.get(column, 'missing')}, expected {expected_type}"
        for column, expected_type in _iter_leaf_types(StructType.fromDDL(table.ddl))
        if actual_types.get(column) != expected_type
    ]
    if mismatches:
        raise SourceError(f"Table {table.name}: {'; '.join(mismatches)}")


def _iter_leaf_types(data_type: DataType, path: str = "") -> Iterator[tuple[str, str]]:
    if isinstance(data_type, StructType):
        for child in data_type:
            yield from _iter_leaf_types(
                child.dataType, f"{path}.{child.name.lower()}".lstrip(".")
            )
    elif isinstance(data_type, ArrayType):
        yield from _iter_leaf_types(data_type.elementType, f"{path}[]")
    elif isinstance(data_type, IntegralType):
        yield path, "integer"
    else:
        yield path, data_type.typeName().removesuffix("_ntz")


def _unversioned_table_path(table: Table) -> str:
    return f"{table.name}.parquet"


def _release_manifest_path(release: int) -> str:
    return f"_releases/{release:012d}.json"


def _find_latest_release(folder: Folder) -> int:
    """Find the latest release by exponential search. Release numbers are contiguous, so no listing is needed."""

    def is_missing(release: int) -> bool:
        return not folder.exists(_release_manifest_path(release))

    upper_bound = 1
    while not is_missing(upper_bound):
        upper_bound *= 2
    return bisect(range(upper_bound), False, upper_bound // 2 + 1, key=is_missing) - 1


def _is_versioned_path(part: str) -> bool:
    return _WRITE_PATH_PATTERN.fullmatch(part) is not None


def _get_partition_dirs(part: str) -> tuple[str, ...]:
    """Return the `column=value` folders that follow `<table>/write=<id>`."""
    return tuple(part.rpartition("/write=")[2].split("/")[1:])


def _read_parquet(spark: SparkSession, table: Table, paths: list[str]) -> DataFrame:
    if not paths:
        return table.empty(spark)
    if not _is_versioned_path(paths[0]):
        check_schema(table, spark.read.parquet(*paths).schema)
    elif table.partition_by:
        # Partitions shallow-cloned from another store have a different base path, so scan each base separately.
        by_base = defaultdict(list)
        for path in paths:
            by_base[path.rpartition("/write=")[0]].append(path)
        schema = f"{table.ddl}, write string"
        scans = (
            spark.read.schema(schema).option("basePath", base).parquet(*dirs)
            for base, dirs in by_base.items()
        )
        return reduce(
            DataFrame.union, (scan.selectExpr(*table.columns) for scan in scans)
        )
    return spark.read.schema(table.ddl).parquet(*paths).selectExpr(*table.columns)
