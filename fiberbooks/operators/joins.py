"""Joins for skewed data, where a single key (possibly null) may account for a large share of the rows."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from fiberbooks.operators.bloom import BloomFilter, bloom_filter
from fiberbooks.operators.skew import (
    find_hot_keys,
    find_hot_pairs,
    fits_broadcast,
    get_shuffle_partitions,
)
from fiberbooks.sources.scratch import materialize, require_scratch

_ROW_PRESERVING_JOINS = ("inner", "left", "left_semi", "left_anti")


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    measure: bool = False,
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Join `df` to a lookup table that has one row, or very few, per key.

    The lookup table is broadcast if it is small enough. Pass `measure` if it may be far smaller than its source:
    it is then materialized first, which gives accurate size statistics and can avoid shuffling `df`.

    Otherwise the join shuffles and hot keys are salted. Detecting them takes an extra scan of the key columns of
    `df`. If that is expensive, pass a materialized table with a similar key distribution as `skewed_like`.
    """
    if measure:
        require_scratch(df.sparkSession)
        if not fits_broadcast(lookup_df) and not fits_broadcast(df):
            lookup_df = materialize(lookup_df)
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), list(keys), how)
    if fits_broadcast(df):
        return df.join(lookup_df, list(keys), how)
    return salted_join(df, lookup_df, keys, how, skewed_like=skewed_like)


class KeySet:
    """The distinct keys of a table, used to filter other tables. The keys are never collected to the driver.

    The key set is broadcast if it is small enough. Otherwise a Bloom filter is broadcast to drop most non-matching
    rows map-side, so that only the remaining candidates are shuffled for the exact join.
    """

    def __init__(self, keys_df: DataFrame, keys: Sequence[str]):
        require_scratch(keys_df.sparkSession)
        self._keys = list(keys)
        self._distinct = keys_df.select(*keys).distinct()

    def restrict(self, df: DataFrame) -> DataFrame:
        """Keep the rows whose key is in the set. Null keys never match."""
        keys_df, candidates = self._distinct, df
        if not fits_broadcast(keys_df) and not fits_broadcast(df):
            keys_df = self._stored
            if not fits_broadcast(keys_df) and self._filter:
                _require_same_types(df, keys_df, self._keys)
                candidates = self._filter.candidates(df)
        return lookup_join(
            candidates, keys_df, self._keys, "left_semi", skewed_like=df
        ).select(df.columns)

    @cached_property
    def _stored(self) -> DataFrame:
        return materialize(self._distinct)

    @cached_property
    def _filter(self) -> BloomFilter | None:
        return bloom_filter(self._stored)


def restrict_to_keys(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep the rows whose key is in `keys_df` (semi join). Duplicates in `keys_df` have no effect."""
    return KeySet(keys_df, keys).restrict(df)


def exclude_keys(df: DataFrame, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the rows whose key is not in `keys_df` (anti join). Rows with a null key are always kept."""
    return lookup_join(df, keys_df.select(*keys).distinct(), keys, "left_anti").select(
        df.columns
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Join by salting hot keys in `left` across tasks and replicating the matching `right` rows for each salt.

    The result is the same as an unsalted join. Join keys must have the same types on both sides.
    """
    if how not in _ROW_PRESERVING_JOINS:
        raise ValueError(f"A {how} join would return the copies of unmatched partners.")
    _require_same_types(left, right, keys)
    hot_keys = find_hot_keys(left if skewed_like is None else skewed_like, keys)
    if not hot_keys:
        return left.join(right, list(keys), how)
    return (
        hot_keys.spread(left, "_salt")
        .join(hot_keys.copied(right, "_salt"), [*keys, "_salt"], how)
        .drop("_salt")
    )


def many_to_many_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner-join two DataFrames that may both have many rows per key.

    Hot keys are detected from both input rows and output pairs, then salted on both sides to form a grid.
    """
    _require_same_types(left, right, keys)
    left_hot_keys, right_hot_keys = find_hot_pairs(left, right, keys)
    if not left_hot_keys:
        return left.join(right, list(keys))
    salted_keys = [*keys, "_left_salt", "_right_salt"]
    left = right_hot_keys.copied(
        left_hot_keys.spread(left, "_left_salt"), "_right_salt"
    )
    right = left_hot_keys.copied(
        right_hot_keys.spread(right, "_right_salt"), "_left_salt"
    )
    # The output can be far larger than the input, so prevent AQE from coalescing partitions by input size.
    left, right = (
        side.repartition(get_shuffle_partitions(side), *salted_keys)
        for side in (left, right)
    )
    return left.join(right, salted_keys).drop("_left_salt", "_right_salt")


def _require_same_types(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> None:
    """Raise if the join key types differ. Hot keys are matched by hash, which depends on the data type."""
    if any(
        left.schema[key].dataType.simpleString()
        != right.schema[key].dataType.simpleString()
        for key in keys
    ):
        raise ValueError(
            f"The key columns {list(keys)} differ in type between the two sides."
        )
