"""Tests that skew-aware joins and windows match native Spark results and distribute hot keys across partitions."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    lag,
    lit,
    pmod,
    row_number,
    spark_partition_id,
    when,
)

from fiberbooks.operators.joins import (
    exclude_keys,
    lookup_join,
    many_to_many_join,
    restrict_to_keys,
    salted_join,
)
from fiberbooks.operators.ordered import BLOCK, OrderedGroups, with_sorted_count
from fiberbooks.operators.skew import find_hot_keys, fits_broadcast
from tests.builders import (
    to_multiset,
    get_final_plan,
    make_df,
    to_dict,
    get_physical_plan,
)

ROWS = 12_000


@pytest.fixture
def skewed(spark):
    """Return rows where a third have key 1 and a sixth have a null key; `rank` is pseudorandom with ties."""
    key = expr(
        "case when id % 3 = 0 then 1 when id % 6 = 1 then null else id % 500 end"
    )
    return spark.range(0, ROWS, 1, 8).select(
        "id", key.alias("key"), pmod(F.hash("id"), 50).alias("rank")
    )


@pytest.fixture
def table(spark):
    return spark.range(1, 400).select(
        col("id").alias("key"), (col("id") * 2).alias("value")
    )


@pytest.fixture
def fixed_partitions(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "32")
    yield
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.shuffle.partitions", "8")


def max_partition_fraction(df) -> float:
    partition_sizes = to_multiset(
        df.withColumn("task", spark_partition_id()), "task"
    ).values()
    return max(partition_sizes) / sum(partition_sizes)


def test_find_hot_keys_detects_only_skewed_keys(skewed):
    hot_keys = find_hot_keys(skewed, ["key"])
    assert set(to_multiset(skewed.filter(hot_keys.match()), "key")) == {1, None}
    assert not find_hot_keys(skewed, ["id"])


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_native_join(skewed, table, how, no_broadcast):
    lookup_df = table.union(table.filter("key < 3"))
    assert to_multiset(lookup_join(skewed, lookup_df, ["key"], how)) == to_multiset(
        skewed.join(lookup_df, "key", how)
    )


def test_lookup_join_distributes_hot_key_across_partitions(
    skewed, table, no_broadcast, fixed_partitions
):
    assert max_partition_fraction(skewed.join(table, "key", "left")) > 1 / 3
    assert max_partition_fraction(lookup_join(skewed, table, ["key"], "left")) < 0.1


def test_lookup_join_distributes_duplicate_rows(
    skewed, table, no_broadcast, fixed_partitions
):
    assert (
        max_partition_fraction(
            lookup_join(skewed.select("key"), table, ["key"], "left")
        )
        < 0.2
    )


def test_many_to_many_join_distributes_hot_keys_from_both_sides(
    spark, skewed, no_broadcast, fixed_partitions
):
    key = expr("case when id % 3 = 0 then 2 when id % 1000 = 1 then 1 else id end")
    right = spark.range(0, ROWS // 4, 1, 8).select(
        col("id").alias("other"), key.alias("key")
    )
    joined = many_to_many_join(skewed, right, ["key"])
    assert to_multiset(joined) == to_multiset(skewed.join(right, "key"))
    assert max_partition_fraction(joined) < 0.15


def test_many_to_many_join_emits_each_pair_once_for_shared_hot_key(spark):
    left, right = (
        spark.range(900).select(lit(1).alias("key"), col("id").alias(name))
        for name in "ab"
    )
    assert (
        tuple(
            many_to_many_join(left, right, ["key"])
            .agg(count("*"), count_distinct("a", "b"))
            .first()
        )
        == (900**2,) * 2
    )


def test_many_to_many_join_distributes_infrequent_key_with_high_fanout(
    spark, no_broadcast, fixed_partitions
):
    key = when(col("id") < 300, -1).otherwise(col("id")).alias("key")
    left, right = (
        spark.range(0, 30_000, 1, 8).select(key, col("id").alias(name)) for name in "ab"
    )
    assert max_partition_fraction(left.join(right, "key")) > 0.7
    assert max_partition_fraction(many_to_many_join(left, right, ["key"])) < 0.1


def test_hot_key_count_is_not_capped(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "20000")
    df = session.range(0, 6_000_000, 1, 2).select((col("id") % 1500).alias("key"))
    assert len(find_hot_keys(df, ["key"]).pieces) == 1500


def test_hot_keys_are_cached_per_dataframe_and_key(skewed):
    assert find_hot_keys(skewed, ["key"]) is find_hot_keys(skewed, ["key"])


def test_table_is_broadcast_only_within_threshold(spark, skewed, table):
    assert "BroadcastHashJoin" in get_physical_plan(lookup_join(skewed, table, ["key"]))
    assert not fits_broadcast(spark.range(10**9).groupBy(col("id") % 10).count())
    assert not fits_broadcast(
        spark.createDataFrame(spark.sparkContext.emptyRDD(), "key int")
    )


def test_small_lookup_from_large_input_is_broadcast_when_measured(spark):
    df = spark.range(2_000_000).select((col("id") % 10).alias("key"))
    assert "BroadcastHashJoin" not in get_physical_plan(
        lookup_join(df, df.distinct(), ["key"])
    )
    assert "BroadcastHashJoin" in get_physical_plan(
        lookup_join(df, df.distinct(), ["key"], measure=True)
    )


def test_lookup_join_does_not_broadcast_when_disabled(skewed, table, no_broadcast):
    assert "Broadcast" not in get_physical_plan(lookup_join(skewed, table, ["key"]))


def test_salted_join_rejects_full_join_and_mismatched_key_types(skewed, table):
    with pytest.raises(ValueError, match="full join"):
        salted_join(skewed, table, ["key"], "full")
    with pytest.raises(ValueError, match="differ in type"):
        salted_join(skewed, table.withColumn("key", col("key").cast("int")), ["key"])


def test_key_filters_do_not_duplicate_rows():
    df = make_df("n int, key int", (1, 1), (2, 2), (3, None))
    keys = make_df("key int", (1,), (1,), (None,))
    assert to_multiset(restrict_to_keys(df, keys, ["key"])) == to_multiset([(1, 1)])
    assert to_multiset(exclude_keys(df, keys, ["key"])) == to_multiset(
        [(2, 2), (3, None)]
    )


def test_running_sums_match_native_window_and_split_skewed_groups(skewed):
    window = Window.partitionBy("key").orderBy("rank", "id")
    expected = skewed.select("id", row_number().over(window), F.sum("id").over(window))
    result = OrderedGroups(skewed, ["key"], ["rank", "id"]).running_sums(
        line=lit(1), total=col("id")
    )
    assert to_multiset(result, "id", "line", "total") == to_multiset(expected)
    assert max(to_multiset(result, "key", BLOCK).values()) < ROWS / 10


def test_running_sums_scan_input_once(skewed):
    result = OrderedGroups(skewed, ["key"], ["rank", "id"]).running_sums(
        total=col("id")
    )
    assert get_final_plan(result).count("Range") == 1


def test_with_previous_matches_lag_across_block_boundaries(skewed):
    expected = skewed.select(
        "id", lag("id").over(Window.partitionBy("key").orderBy("rank", "id"))
    )
    lagged = OrderedGroups(skewed, ["key"], ["rank", "id"]).with_previous("previous")
    assert to_multiset(lagged, "id", "previous.id") == to_multiset(expected)


def test_attach_joins_group_values_to_every_block(skewed, table):
    groups = OrderedGroups(skewed, ["key"], ["id"])
    joined = groups.attach(groups.numbered("line"), table)
    assert to_multiset(joined, "id", "value") == to_multiset(
        skewed.join(table, "key", "left"), "id", "value"
    )


def test_ordered_groups_support_large_shuffle_partition_count(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "20000")
    df = session.range(0, 3000, 1, 2).withColumn("key", col("id") % 2)
    numbered = OrderedGroups(df, ["key"], ["id"]).numbered("line")
    assert to_dict(numbered, "id", "line") == {n: n // 2 + 1 for n in range(3000)}


def test_with_sorted_count_counts_items_below_bound():
    df = make_df(
        "bound int, items array<int>",
        *((n, [1, 2, 2, 4, 5]) for n in range(7)),
        (7, []),
        (8, None),
    )
    result = with_sorted_count(
        df, "below", "items", lambda item: item < col("bound"), max_size=5
    )
    assert to_dict(result, "bound", "below") == {
        0: 0,
        1: 0,
        2: 1,
        3: 3,
        4: 3,
        5: 4,
        6: 5,
        7: 0,
        8: 0,
    }


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir_even_for_small_tables(
    spark, table, monkeypatch, master
):
    original_get = spark.conf.get
    monkeypatch.setattr(
        spark.conf,
        "get",
        lambda key, *args: None if "checkpoint" in key else original_get(key, *args),
    )
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", master)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        lookup_join(table, table.select("key"), ["key"], measure=True)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        OrderedGroups(table, ["key"], ["value"])
