"""Keyed merge operations that take a target table and a set of changes and return the updated table.

Parquet has no `MERGE`, so each is implemented as one join. All are idempotent and independent of row order. A null
in a change overwrites the target value like any other value.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, max_by, struct, when

from fiberbooks.operators.joins import lookup_join


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def deduplicate_by_order(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    smallest: bool = False,
) -> DataFrame:
    """Keep the largest (or smallest) row per key according to `order_by`. Nulls rank lowest.

    The remaining columns break ties. Partial aggregation reduces hot keys before the shuffle.
    """
    tiebreakers = [column for column in df.columns if column not in (*keys, *order_by)]
    agg_func = F.min if smallest else F.max
    deduplicated = df.groupBy(*keys).agg(
        agg_func(struct(*order_by, *tiebreakers)).alias("_winner")
    )
    return deduplicated.select(*keys, "_winner.*").select(df.columns)


def get_latest_records(
    df: DataFrame, keys: Sequence[str], version_col: str
) -> DataFrame:
    """Return the row with the highest version per key, assuming rows with the same key and version are identical.

    Each column is aggregated separately, so columns that are unused downstream can be pruned.
    """
    latest_values = [
        max_by(column, version_col).alias(column)
        for column in df.columns
        if column not in keys
    ]
    return df.groupBy(*keys).agg(*latest_values).select(df.columns)


def insert_missing(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Insert source rows (one per key) whose key is not in the target. Existing rows are unchanged."""
    return union_all([target, source.join(target, list(keys), "left_anti")])


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Insert source rows (one per key), replacing target rows with the same key."""
    return (
        target.join(source, list(keys), "left_anti")
        .unionByName(source)
        .select(target.columns)
    )


def upsert_columns(
    target: DataFrame, source: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Upsert source rows (one per key), updating only `columns` for existing keys."""
    value_cols = [column for column in source.columns if column not in keys]
    joined = target.withColumn("_stored", lit(True)).join(
        _pack_non_key_columns(source, keys, "_new"), list(keys), "full"
    )
    in_source = isnotnull("_new")
    is_insert = isnull("_stored")
    merged = {
        column: _struct_field_or_column(
            "_new", column, in_source if column in columns else is_insert
        )
        for column in value_cols
    }
    return joined.withColumns(merged).select(target.columns)


def update_by_key(
    target: DataFrame,
    keys: Sequence[str],
    *change_sets: DataFrame,
    unique: bool = False,
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Update matching target rows with each change set's non-key columns. Nothing is inserted.

    A change set has one row per key, while the target may have any number. Change sets are applied in the order
    given, but the target is joined only once. Pass `unique` to skip skew handling when the keys are unique in the
    target; otherwise see `lookup_join` for `skewed_like`.
    """
    changes_by_name = {
        f"_change_{index}": changes for index, changes in enumerate(change_sets)
    }
    packed = [
        _pack_non_key_columns(changes, keys, name)
        for name, changes in changes_by_name.items()
    ]
    combined = reduce(lambda left, right: left.join(right, list(keys), "full"), packed)
    if unique:
        updated = target.join(combined, list(keys), "left")
    else:
        updated = lookup_join(
            target, combined, keys, "left", measure=True, skewed_like=skewed_like
        )
    for name, changes in changes_by_name.items():
        is_matched = isnotnull(name)
        updated = updated.withColumns(
            {
                column: _struct_field_or_column(name, column, is_matched)
                for column in changes.columns
                if column not in keys
            }
        )
    return updated.select(target.columns)


def replace_slice(
    target: DataFrame, source: DataFrame, slice_values: Mapping[str, object]
) -> DataFrame:
    """Replace the target rows matching `slice_values` with `source`, so that reloading a slice is idempotent."""
    return union_all([target.filter(~in_slice(slice_values)), source])


def in_slice(slice_values: Mapping[str, object]) -> Column:
    """Return a predicate that is true for rows matching all the given column values. It never evaluates to null."""
    return reduce(
        and_, (col(column).eqNullSafe(value) for column, value in slice_values.items())
    )


def _pack_non_key_columns(
    df: DataFrame, keys: Sequence[str], struct_col: str
) -> DataFrame:
    """Pack the non-key columns into one struct, which is null after an outer join only if no row matched."""
    return df.select(
        *keys,
        struct(*(column for column in df.columns if column not in keys)).alias(
            struct_col
        ),
    )


def _struct_field_or_column(struct_col: str, column: str, condition: Column) -> Column:
    return when(condition, col(f"{struct_col}.{column}")).otherwise(col(column))
