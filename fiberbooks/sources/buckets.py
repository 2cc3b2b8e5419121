"""Bucketed, sorted tables that can be joined on their keys without being shuffled.

Plain bucketing would put all rows of a hot key, such as a house account, into one file and skew every later join.
To avoid this, hot keys are salted and the salt is one of the bucket columns. Each folder records its layout in a
sidecar file, so no persistent metastore is needed and other tools can read the folder as ordinary Parquet.
"""

import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from os.path import commonprefix

from pyspark.sql import DataFrame, SparkSession

from fiberbooks.operators.skew import HotKeys, find_hot_keys, get_shuffle_partitions
from fiberbooks.sources.files import Folder
from fiberbooks.sources.scratch import scratch_path

SALT_COLUMN = "_piece"
_LAYOUT_FILE = "_buckets.json"


@dataclass(frozen=True)
class BucketSpec:
    """A table's join keys and bucket count. The bucket count is also the number of tasks in the join."""

    keys: tuple[str, ...]
    buckets: int

    def write(self, df: DataFrame, path: str) -> None:
        """Write a DataFrame to a new folder, as one sorted file per bucket."""
        hot_keys = find_hot_keys(df, self.keys)
        _write_bucketed_table(
            hot_keys.spread(df, SALT_COLUMN),
            [*self.keys, SALT_COLUMN],
            self.buckets,
            path,
        )
        layout = {
            "keys": self.keys,
            "buckets": self.buckets,
            "pieces": list(hot_keys.pieces.items()),
        }
        Folder(df.sparkSession, path).create_text(_LAYOUT_FILE, json.dumps(layout))

    def read(self, spark: SparkSession, ddl: str, paths: Sequence[str]) -> DataFrame:
        """Read folders created by `write` as one bucketed table, with the salt column that `bucket_join` needs."""
        # A key's salt count may differ between folders. Sorting ascending makes the dict keep the largest.
        salt_counts = dict(
            sorted(
                pair for path in paths for pair in _read_layout(spark, path)["pieces"]
            )
        )
        df = _read_bucketed_table(
            spark,
            f"{ddl}, {SALT_COLUMN} int",
            [*self.keys, SALT_COLUMN],
            self.buckets,
            paths,
        )
        return df.withMetadata(
            SALT_COLUMN,
            {"keys": list(self.keys), "pieces": json.dumps(list(salt_counts.items()))},
        )


def get_bucket_spec(spark: SparkSession, paths: Sequence[str]) -> BucketSpec | None:
    """Return the bucket spec shared by all the folders, or None if they do not share one."""
    specs = set()
    for path in paths:
        if not (layout := _read_layout(spark, path)):
            return None
        specs.add(BucketSpec(tuple(layout["keys"]), layout["buckets"]))
    return specs.pop() if len(specs) == 1 else None


def is_bucketed_by(df: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether the DataFrame, filtered or not, comes from a table bucketed by these keys."""
    return SALT_COLUMN in df.columns and df.schema[SALT_COLUMN].metadata.get(
        "keys"
    ) == list(keys)


def bucket_join(bucketed_df: DataFrame, other_df: DataFrame) -> DataFrame:
    """Inner-join on the bucket keys. Only `other_df` is shuffled, with its hot key rows replicated per salt value."""
    metadata = bucketed_df.schema[SALT_COLUMN].metadata
    hot_keys = HotKeys(metadata["keys"], dict(json.loads(metadata["pieces"])))
    return bucketed_df.join(
        hot_keys.copied(other_df, SALT_COLUMN), [*hot_keys.keys, SALT_COLUMN]
    ).drop(SALT_COLUMN)


def materialize_in_buckets(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Materialize a DataFrame as a bucketed scratch table that joins on `columns` can reuse without a shuffle."""
    path = scratch_path(df.sparkSession, "buckets")
    buckets = get_shuffle_partitions(df)
    _write_bucketed_table(df, columns, buckets, path)
    ddl = ", ".join(f"{name} {dtype}" for name, dtype in df.dtypes)
    return _read_bucketed_table(df.sparkSession, ddl, columns, buckets, [path])


def _read_layout(spark: SparkSession, path: str) -> dict | None:
    folder = Folder(spark, path)
    return (
        json.loads(folder.read_text(_LAYOUT_FILE))
        if folder.exists(_LAYOUT_FILE)
        else None
    )


def _write_bucketed_table(
    df: DataFrame, columns: Sequence[str], buckets: int, path: str
) -> None:
    writer = (
        df.repartition(buckets, *columns)
        .write.bucketBy(buckets, *columns)
        .sortBy(*columns)
    )
    with _temporary_table_name(df.sparkSession) as name:
        writer.saveAsTable(name, format="parquet", path=path)


def _read_bucketed_table(
    spark: SparkSession,
    ddl: str,
    columns: Sequence[str],
    buckets: int,
    paths: Sequence[str],
) -> DataFrame:
    base = commonprefix(paths).rpartition("/")[0]
    pattern = (
        base + "/{" + ",".join(path.removeprefix(f"{base}/") for path in paths) + "}"
    )
    column_list = ", ".join(columns)
    bucket_clause = (
        f"CLUSTERED BY ({column_list}) SORTED BY ({column_list}) INTO {buckets} BUCKETS"
    )
    with _temporary_table_name(spark) as name:
        spark.sql(
            f"CREATE TABLE {name} ({ddl}) USING parquet {bucket_clause} LOCATION :pattern",
            {"pattern": pattern},
        )
        return spark.table(name)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark supports bucketing only for catalog tables. Dropping an external table leaves its files in place.
    """
    name = f"fiberbooks_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
