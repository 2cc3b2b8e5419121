"""Pre-shuffle checks for broadcast eligibility and key skew.

These estimates only affect how rows are distributed, never which rows are returned.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import lru_cache

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 28
# Keys with fewer rows or join pairs are not worth salting and are too rare to estimate from the sample.
MIN_HOT_ROWS = 400
# Salt buckets are hash-partitioned, so each must be several times smaller than the average task load to balance out.
_PIECES_PER_TASK = 8
# Duplicates are considered rare if they increase the row count by at most this fraction.
_RARE_DUPLICATE_RATIO = 0.05
_MAX_LISTED_KEYS = 1000


@dataclass(frozen=True)
class HotKeys:
    """The skewed keys of a table. `pieces` maps each key hash to its number of salt buckets."""

    keys: Sequence[str]
    pieces: Mapping[int, int]
    estimated_rows: float = 0.0

    def __bool__(self) -> bool:
        return bool(self.pieces)

    def match(self) -> Column:
        """Return a predicate that matches rows with a hot key."""
        return xxhash64(*self.keys).isin(list(self.pieces))

    def piece_count(self) -> Column:
        """Return the key's salt bucket count, or 1 if not hot. Counts are powers of two, which keeps the CASE small."""
        count_expr = lit(1)
        for num_salts in sorted(set(self.pieces.values()) - {1}):
            hashes = [
                key_hash
                for key_hash, key_salts in self.pieces.items()
                if key_salts == num_salts
            ]
            count_expr = when(xxhash64(*self.keys).isin(hashes), num_salts).otherwise(
                count_expr
            )
        return count_expr

    def spread(self, df: DataFrame, salt_col: str) -> DataFrame:
        """Assign each row to one of its key's salt buckets, storing the bucket number in `salt_col`."""
        # The salt is independent of row order, so it is stable on task retry. The partition id separates duplicates.
        hashable_cols = [
            name
            for name, dtype in df.dtypes
            if "map<" not in dtype and "variant" not in dtype
        ]
        return df.withColumn(
            salt_col,
            pmod(F.hash(spark_partition_id(), *hashable_cols), self.piece_count()),
        )

    def copied(self, df: DataFrame, salt_col: str) -> DataFrame:
        """Replicate each row across its key's salt buckets, storing the bucket number in `salt_col`."""
        return df.withColumn(
            salt_col, explode(sequence(lit(0), self.piece_count() - 1))
        )


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Sample the key columns to find keys that exceed half the average shuffle partition size.

    Recent results are cached, so the steps of a job sample each table and key only once.
    """
    keys_df = df.select(*keys)
    return _find_hot_keys_cached(
        _HotKeyRequest(
            keys_df.semanticHash(), tuple(keys), get_shuffle_partitions(df), keys_df
        )
    )


def find_hot_keys_in_sample(
    sample: DataFrame, keys: Sequence[str], fraction: float = SAMPLE_FRACTION
) -> HotKeys:
    """Find the hot keys of a table from a sample containing `fraction` of its rows."""
    key_loads = sample.groupBy(xxhash64(*keys).alias("key_hash")).agg(
        (count("*") / fraction).alias("load")
    )
    overloaded, total_load = _find_overloaded_keys(key_loads)
    return HotKeys(
        keys, {row.key_hash: num_salts for row, num_salts in overloaded}, total_load
    )


def find_hot_pairs(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> tuple[HotKeys, HotKeys]:
    """Find the keys whose input and output rows overload an inner join task, with salt counts for each side.

    The salt buckets of the two sides form a grid of nearly square cells, which minimises row replication.
    """
    key_hash = xxhash64(*keys).alias("key_hash")
    left_keys = left.dropna(subset=list(keys)).select(
        key_hash, lit(True).alias("is_left")
    )
    all_keys = left_keys.union(
        right.dropna(subset=list(keys)).select(key_hash, lit(False))
    )
    left_count = count_if("is_left").cast("double")
    right_count = count_if(~col("is_left")).cast("double")
    load = left_count + right_count + left_count * right_count
    ratio = (left_count + 1) / (right_count + 1)
    overloaded, total_load = _find_overloaded_keys(
        all_keys.groupBy("key_hash").agg(load.alias("load"), ratio.alias("ratio"))
    )
    left_salts = {
        row.key_hash: min(cells, _next_power_of_two(math.sqrt(cells * row.ratio)))
        for row, cells in overloaded
    }
    right_salts = {
        row.key_hash: cells // left_salts[row.key_hash] for row, cells in overloaded
    }
    return HotKeys(keys, left_salts, total_load), HotKeys(keys, right_salts, total_load)


def should_pre_aggregate(df: DataFrame, keys: Sequence[str], column: str) -> Column:
    """Return a predicate for keys with enough sampled duplicates in `column` to benefit from pre-aggregation.

    The key list is capped. Unless duplicates are rare among the unlisted keys, the predicate matches every key.
    """
    key_hash = xxhash64(*keys)
    sample = df.select(*keys, column).sample(SAMPLE_FRACTION, SAMPLE_SEED)
    counts = sample.groupBy(key_hash.alias("key_hash"), column).count()
    key_stats = counts.rollup("key_hash").agg(
        count("*").alias("groups"), F.sum(col("count") - 1).alias("repeats")
    )
    top_rows = (
        key_stats.orderBy(desc("repeats"), "key_hash")
        .limit(_MAX_LISTED_KEYS + 1)
        .collect()
    )
    if not top_rows:
        return lit(True)
    total = top_rows[0]
    listed_keys = [
        row for row in top_rows[1:] if row.repeats >= MIN_HOT_ROWS * SAMPLE_FRACTION
    ]
    # A duplicate is only seen if both rows are sampled, so it needs one more scaling factor than the group count.
    unlisted_duplicates = (
        total.repeats - sum(row.repeats for row in listed_keys)
    ) / SAMPLE_FRACTION
    if unlisted_duplicates > _RARE_DUPLICATE_RATIO * total.groups:
        return lit(True)
    return key_hash.isin([row.key_hash for row in listed_keys])


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the total size of the plan's leaf nodes is within the session's broadcast threshold.

    This is an upper bound for a table with at most one row per input key, whereas Spark's own estimate multiplies
    the sizes of joined tables. An input of unknown size is treated as too large.
    """
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    total_bytes = 0
    for index in range(leaves.size()):
        total_bytes += int(str(leaves.apply(index).stats().sizeInBytes()))
        if total_bytes > threshold:
            return False
    return True


@dataclass(frozen=True)
class _HotKeyRequest:
    plan_hash: int
    keys: tuple[str, ...]
    tasks: int
    key_rows: DataFrame = field(compare=False)


@lru_cache(maxsize=64)
def _find_hot_keys_cached(question: _HotKeyRequest) -> HotKeys:
    return find_hot_keys_in_sample(
        question.key_rows.sample(SAMPLE_FRACTION, SAMPLE_SEED), question.keys
    )


def _find_overloaded_keys(key_loads: DataFrame) -> tuple[list[tuple[Row, int]], float]:
    """Return (row, salt count) for each key whose `load` exceeds half the per-task average, and the total load.

    At most two keys per task can reach that threshold, so the collect is bounded without missing any.
    """
    num_partitions = get_shuffle_partitions(key_loads)
    totals = key_loads.rollup("key_hash").agg(
        *(F.sum(column).alias(column) for column in key_loads.columns[1:])
    )
    top_rows = (
        totals.orderBy(desc("load"), "key_hash").limit(2 * num_partitions + 1).collect()
    )
    total_load = top_rows[0].load if top_rows else 0.0
    overloaded = [
        row
        for row in top_rows[1:]
        if row.load >= max(MIN_HOT_ROWS, total_load / num_partitions / 2)
    ]
    return [
        (
            row,
            _next_power_of_two(
                _PIECES_PER_TASK * num_partitions * row.load / total_load
            ),
        )
        for row in overloaded
    ], total_load


def _next_power_of_two(value: float) -> int:
    return 1 << (math.ceil(value) - 1).bit_length()
