"""Dry-run previews of a step's pending writes, kept as DataFrames so that they can be counted and reviewed."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct

from fiberbooks.operators.joins import lookup_join
from fiberbooks.operators.merge import union_all

WEIGHT = "weight"


@dataclass(frozen=True)
class PendingRows:
    """The rows that a step submits for writing, and the key columns used to sort them for review."""

    rows: DataFrame
    keys: Sequence[str]

    def ordered(self) -> DataFrame:
        """Return the rows in key order, using a range-partitioned sort."""
        return self.rows.orderBy(
            *self.keys,
            *(column for column in self.rows.columns if column not in self.keys)
        )


def get_changed_rows(
    target: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return a row for each target row whose values `update_by_key` would change, using null-safe comparison."""
    values = struct(*(column for column in changes.columns if column not in keys))
    joined = lookup_join(
        target.select(*keys, values.alias("before")),
        changes.select(*keys, values.alias("after")),
        keys,
    )
    return joined.filter(col("before") != col("after"))


def count_matched_rows(
    target: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the number of target rows per key that `update_by_key` would match, in the `weight` column."""
    return (
        target.groupBy(*keys)
        .agg(count("*").alias(WEIGHT))
        .join(changes, list(keys), "left_semi")
    )


def build_count_table(
    cells: Mapping[tuple, Mapping[str, DataFrame]], labels: Sequence[str]
) -> DataFrame:
    """Count many DataFrames in one query, with a row per `cells` key (in the `labels` columns) and a column per name.

    Every row is present, and a missing or empty DataFrame counts as 0. Rows are weighted by `weight` if it exists.
    """

    def build_count_expr(df: DataFrame) -> Column:
        return F.sum(WEIGHT) if WEIGHT in df.columns else count("*")

    names = list(dict.fromkeys(name for dfs in cells.values() for name in dfs))
    counts = [
        df.select(
            *(lit(value).alias(label) for label, value in zip(labels, key)),
            build_count_expr(df).alias(name)
        )
        for key, dfs in cells.items()
        for name, df in dfs.items()
    ]
    return (
        union_all(counts)
        .groupBy(*labels)
        .agg(*(coalesce(F.sum(name), lit(0)).alias(name) for name in names))
    )


def count_each(dfs: Mapping[str, DataFrame]) -> dict[str, int]:
    """Return the row count of each DataFrame."""
    if not dfs:
        return {}
    tagged = union_all([df.select(lit(name).alias("name")) for name, df in dfs.items()])
    return dict.fromkeys(dfs, 0) | dict(tagged.groupBy("name").count().collect())
