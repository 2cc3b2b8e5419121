"""Tests that a Bloom filter drops most unmatched rows before the shuffle when a key set is too large to broadcast."""

import pytest
from pyspark.sql import DataFrame

from fiberbooks.operators import joins
from fiberbooks.operators.bloom import bloom_filter
from fiberbooks.operators.joins import restrict_to_keys
from fiberbooks.sources.scratch import materialize
from tests.builders import to_multiset, get_final_plan, make_df

KEYS = ["number", "tenant"]


@pytest.fixture(scope="module")
def rows(spark) -> DataFrame:
    """Return skewed rows where the `number` key is 1 for a third of them and null for a few."""
    number_expr = (
        "case when id % 3 = 0 then 1 when id % 1000 != 1 then id end as number"
    )
    return materialize(
        spark.range(60_000).selectExpr(
            "id", number_expr, "if(id % 7 = 0, 'bwa', 'main') as tenant"
        )
    )


@pytest.fixture(scope="module")
def wanted(spark) -> DataFrame:
    return materialize(
        spark.range(-100, 60_000, 20).selectExpr(
            "nullif(id, 0) as number", "'main' as tenant"
        )
    )


def count_shuffled_rows(df: DataFrame) -> int:
    def sum_shuffle_records(node) -> int:
        node_type = node.getClass().getSimpleName()
        if node_type.endswith("QueryStageExec"):
            return sum_shuffle_records(node.plan())
        node_records = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node_type == "ShuffleExchangeExec"
            else 0
        )
        return node_records + sum(
            sum_shuffle_records(node.children().apply(i))
            for i in range(node.children().size())
        )

    return sum_shuffle_records(df._jdf.queryExecution().executedPlan().executedPlan())


def test_bloom_filter_runs_before_shuffle_and_preserves_results(
    rows, wanted, no_broadcast, monkeypatch
):
    with_bloom = restrict_to_keys(rows, wanted.union(wanted), KEYS)
    monkeypatch.setattr(joins, "bloom_filter", lambda keys: None)
    without_bloom = restrict_to_keys(rows, wanted, KEYS)
    plan = get_final_plan(with_bloom)
    assert (
        plan.index("SortMergeJoin")
        < plan.index("Exchange hashpartitioning")
        < plan.index("BroadcastHashJoin")
    )
    assert "BroadcastHashJoin" not in get_final_plan(without_bloom)
    assert 0 < count_shuffled_rows(with_bloom) < count_shuffled_rows(without_bloom) / 5
    assert (
        to_multiset(with_bloom)
        == to_multiset(without_bloom)
        == to_multiset(rows.join(wanted, KEYS, "left_semi"), *rows.columns)
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark, wanted):
    bloom = bloom_filter(wanted)
    absent_keys = spark.range(50_000).selectExpr("id as number", "'bwa' as tenant")
    assert bloom.strangers(wanted).isEmpty()
    assert bloom.candidates(absent_keys).count() < 0.01 * 50_000
    assert (
        bloom.candidates(absent_keys).count() + bloom.strangers(absent_keys).count()
        == 50_000
    )


def test_bloom_filter_fits_max_bytes_or_returns_none(wanted):
    assert (
        bloom_filter(wanted, max_bytes=2048)
        .lines.selectExpr("sum(8 * size(words))")
        .first()[0]
        <= 2048
    )
    assert bloom_filter(wanted, max_bytes=2048).strangers(wanted).isEmpty()
    assert bloom_filter(wanted, max_bytes=512) is None


def test_empty_key_set_matches_no_rows(rows, wanted, no_broadcast):
    assert restrict_to_keys(rows, wanted.limit(0), KEYS).isEmpty()


def test_rejects_different_key_types_to_avoid_hash_mismatch(rows, no_broadcast):
    with pytest.raises(ValueError, match="differ in type"):
        restrict_to_keys(rows, make_df("number int", (1,)), ["number"])
