"""Skew-tolerant running totals, row numbers and lags within groups of any size.

A window sends each group to one task, which fails when a house account holds a third of the ledger. Here a hot
group is range-partitioned into blocks that are windowed in parallel. Each block needs only one summary row for the
preceding blocks, which a small aggregate provides. The input is scanned twice: once to sample the hot groups and
their block boundaries, and once for the single shuffle that feeds both the window and that aggregate.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    inline,
    lag,
    lit,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from fiberbooks.operators.skew import (
    SAMPLE_FRACTION,
    SAMPLE_SEED,
    find_hot_keys_in_sample,
    get_shuffle_partitions,
)
from fiberbooks.sources.scratch import materialize

BLOCK = "_block"
# Hash of the group keys and block. As the leading sort key, it lets most comparisons use only the sort prefix.
_CELL = "_cell"
_BLOCKS_PER_TASK = 16


class OrderedGroups:
    """Rows grouped by `keys` and sorted by `order_by`, which must be unique within each group.

    Results include helper columns such as `_block`; all other columns are independent of the block boundaries.
    All columns of `df` are shuffled, so select the required ones first. With a `sampled` fraction of 1, hot
    groups are detected from exact counts, so none is missed due to sampling.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        sampled: float = SAMPLE_FRACTION,
    ):
        self._keys, self._sampled = list(keys), sampled
        self._position = struct(*order_by)
        self._within_block = Window.partitionBy(_CELL, *keys, BLOCK).orderBy(*order_by)
        sample = materialize(df.select(*keys, *order_by).sample(sampled, SAMPLE_SEED))
        self._hot = find_hot_keys_in_sample(sample, keys, sampled)
        # Boundaries are sampled at random, so their count varies around the target. Cap it at twice the target.
        self._max_cuts = 2 * _BLOCKS_PER_TASK * get_shuffle_partitions(df)
        self._cuts = self._draw_cuts(sample) if self._hot else None
        self._rows = self._shuffled(self._with_blocks(df))

    def running_sums(self, **values: Column) -> DataFrame:
        """Add an inclusive running sum for each keyword argument, named after it. Values must be non-null."""
        running_window = self._within_block.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        summed = self._rows.withColumns(
            {name: F.sum(value).over(running_window) for name, value in values.items()}
        )
        return self._carry(
            summed,
            F.sum,
            values,
            lambda local_sum, offset: coalesce(local_sum + offset, local_sum),
        )

    def numbered(self, output_col: str) -> DataFrame:
        """Add the 1-based row number within each group as a 64-bit integer."""
        return self.running_sums(**{output_col: lit(1)})

    def with_previous(self, output_col: str) -> DataFrame:
        """Add the previous row's sort columns as a struct; null for the first row of each group."""
        lagged = self._rows.withColumn(
            output_col, lag(self._position).over(self._within_block)
        )
        return self._carry(lagged, F.max, {output_col: self._position}, coalesce)

    def attach(self, result: DataFrame, per_group: DataFrame) -> DataFrame:
        """Left-join one row per group to `result`, replicating it for each block to avoid reshuffling `result`."""
        last_block = coalesce(array_size("_cuts"), lit(0)) if self._hot else lit(0)
        blocks = explode(sequence(lit(0), last_block)).alias(BLOCK)
        replicated = self._with_cuts(per_group).select(*per_group.columns, blocks)
        return result.join(
            self._with_cell(replicated), [_CELL, *self._keys, BLOCK], "left"
        )

    def _draw_cuts(self, sample: DataFrame) -> DataFrame:
        """Sample block boundaries for the hot groups and materialize them so that every task sees the same ones."""
        fraction = min(
            1.0, self._max_cuts / 2 / (self._hot.estimated_rows * self._sampled)
        )
        hot_sample = sample.sample(fraction, SAMPLE_SEED).filter(self._hot.match())
        boundaries = hot_sample.select(
            xxhash64(*self._keys).alias("_group"), self._position.alias("_cut")
        ).limit(self._max_cuts)
        return materialize(
            boundaries.groupBy("_group").agg(
                sort_array(collect_list("_cut")).alias("_cuts")
            )
        )

    def _with_cuts(self, df: DataFrame) -> DataFrame:
        return (
            self._join_bounded(df, self._cuts, xxhash64(*self._keys))
            if self._hot
            else df
        )

    def _with_cell(self, df: DataFrame) -> DataFrame:
        return df.withColumn(_CELL, F.hash(*self._keys, BLOCK))

    def _shuffled(self, df: DataFrame) -> DataFrame:
        # The generator blocks predicate and projection pushdown, so all consumers reuse the same shuffle.
        return (
            self._with_cell(df)
            .repartition(_CELL)
            .select(inline(array(struct(*df.columns))), _CELL)
        )

    def _with_blocks(self, df: DataFrame) -> DataFrame:
        if not self._hot:
            return df.withColumn(BLOCK, lit(0))
        with_position = self._with_cuts(df).withColumn("_position", self._position)
        with_block = with_sorted_count(
            with_position,
            BLOCK,
            "_cuts",
            lambda bound: bound <= col("_position"),
            self._max_cuts,
        )
        return with_block.select(*df.columns, BLOCK)

    def _carry(
        self,
        windowed: DataFrame,
        agg_func: Callable[[Column | str], Column],
        values: Mapping[str, Column],
        combine: Callable[[Column, Column], Column],
    ) -> DataFrame:
        """Combine each windowed value with the aggregate of that value over the group's preceding blocks."""
        if not self._hot:
            return windowed
        per_block = (
            self._rows.filter(self._hot.match())
            .groupBy(*self._keys, BLOCK)
            .agg(*(agg_func(value).alias(name) for name, value in values.items()))
        )
        preceding_window = (
            Window.partitionBy(*self._keys)
            .orderBy(BLOCK)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        preceding_aggs = struct(
            *(agg_func(name).over(preceding_window).alias(name) for name in values)
        )
        # Struct equality treats null fields as equal, which makes the join null-safe.
        block_key = struct(*self._keys, BLOCK)
        carryover = per_block.select(
            block_key.alias("_group"), preceding_aggs.alias("_earlier")
        )
        return (
            self._join_bounded(windowed, carryover, when(col(BLOCK) > 0, block_key))
            .withColumns(
                {name: combine(col(name), col(f"_earlier.{name}")) for name in values}
            )
            .drop("_earlier")
        )

    @staticmethod
    def _join_bounded(
        df: DataFrame, lookup_df: DataFrame, join_key: Column
    ) -> DataFrame:
        """Broadcast-join a table with one row per boundary or hot key. Its size does not grow with the data."""
        return df.join(broadcast(lookup_df), join_key == col("_group"), "left").drop(
            "_group"
        )


def with_sorted_count(
    df: DataFrame,
    output_col: str,
    array_col: str,
    predicate: Callable[[Column], Column],
    max_size: int,
) -> DataFrame:
    """Add the number of leading elements of a sorted array that satisfy `predicate`; 0 for a null array.

    Uses a binary search unrolled into one projection per bit of `max_size`, so it stays in whole-stage codegen.
    """
    count = col(output_col)
    df = df.withColumn(output_col, lit(0))
    for bit in reversed(range(max_size.bit_length())):
        candidate = count + 2**bit
        df = df.withColumn(
            output_col,
            when(predicate(get(array_col, candidate - 1)), candidate).otherwise(count),
        )
    # Each step references the previous one three times. The generator prevents the optimizer from inlining them
    # into a downstream filter or join key, which would take exponential time.
    return df.withColumn(output_col, explode(array(count)))
