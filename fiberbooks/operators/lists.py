"""Per-group string aggregation, intended for display. To filter by a set of keys, use a join instead."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    isnotnull,
    lit,
    repeat,
    sort_array,
    struct,
    transform,
)


def aggregate_sorted_list(
    df: DataFrame, column: str, by: Sequence[str], separator: str = ", "
) -> DataFrame:
    """Return the `count` and sorted, delimited `list` of a column's non-null strings per group, keeping duplicates.

    Duplicates are counted before the shuffle, so even a value in a third of the rows is shuffled as a single row.
    """

    def expand_run(run: Column) -> Column:
        return concat(
            repeat(concat(run[column], lit(separator)), run["times"] - 1), run[column]
        )

    value_counts = df.filter(isnotnull(column)).groupBy(*by, column).count()
    runs = sort_array(
        collect_list(struct(column, col("count").cast("int").alias("times")))
    )
    concatenated = array_join(transform(runs, expand_run), separator)
    return value_counts.groupBy(*by).agg(
        F.sum("count").alias("count"), concatenated.alias("list")
    )
