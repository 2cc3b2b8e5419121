"""Test schema validation, atomic releases and scratch storage."""

import pytest
from pyspark.sql.functions import lit

from fiberbooks.sources.files import Folder
from fiberbooks.sources.scratch import materialize
from fiberbooks.sources.store import PendingRelease, Outcome, SourceError, Store
from fiberbooks.sources.tables import define_table
from tests.builders import add_parquet_file, to_multiset, make_df, get_physical_plan

UNPARTITIONED = define_table(
    "plain", id="bigint", tags="array<struct<name: string, weight: int>>"
)
SALES = define_table("sales", partition_by=("region",), region="string", amount="int")


def publish(spark, root, *rows) -> Store:
    pending = PendingRelease(Store(spark, root))
    pending.replace(SALES, make_df(SALES, *rows))
    return pending.publish(Outcome("test"))


def test_missing_table_raises(spark, tmp_path):
    with pytest.raises(SourceError, match="plain is missing"):
        Store(spark, tmp_path).read(UNPARTITIONED)
    assert (
        Store(spark, tmp_path).read_or_empty(UNPARTITIONED).dtypes
        == make_df(UNPARTITIONED).dtypes
    )


@pytest.mark.parametrize(
    ("types", "complaint"),
    [
        ({"tags": UNPARTITIONED.types["tags"]}, "id is missing"),
        (
            {"id": "bigint", "tags": "array<struct<name: string>>"},
            r"tags\[\].weight is missing",
        ),
        ({**UNPARTITIONED.types, "id": "string"}, "id is string, expected integer"),
    ],
)
def test_missing_column_or_type_mismatch_raises(spark, tmp_path, types, complaint):
    add_parquet_file(tmp_path, define_table("plain", **types), [{}])
    for read in (Store.read, Store.read_stream):
        with pytest.raises(SourceError, match=complaint):
            read(Store(spark, tmp_path), UNPARTITIONED)


def test_extra_columns_and_narrower_integers_are_accepted(spark, tmp_path):
    add_parquet_file(
        tmp_path,
        define_table(
            "plain", note="string", tags=UNPARTITIONED.types["tags"], id="int"
        ),
        [{"id": 3}],
    )
    assert to_multiset(Store(spark, tmp_path).read(UNPARTITIONED)) == to_multiset(
        [(3, None)]
    )


def test_reads_partitioned_extract(spark, tmp_path):
    make_df(SALES, ("north", 1)).write.partitionBy("region").parquet(
        str(tmp_path / "sales.parquet")
    )
    assert to_multiset(Store(spark, tmp_path).read(SALES)) == to_multiset(
        [("north", 1)]
    )


def test_writes_are_not_visible_until_published(spark, tmp_path):
    before = publish(spark, tmp_path, ("north", 1))
    pending = PendingRelease(before)
    pending.replace(SALES, before.read(SALES).withColumn("amount", lit(2)))
    assert to_multiset(Store(spark, tmp_path).read(SALES)) == to_multiset(
        [("north", 1)]
    )
    pending.publish(Outcome("test"))
    assert to_multiset(Store(spark, tmp_path).read(SALES)) == to_multiset(
        [("north", 2)]
    )
    assert to_multiset(before.read(SALES)) == to_multiset([("north", 1)])


def test_second_concurrent_writer_fails_to_publish(spark, tmp_path):
    stale_release = PendingRelease(Store(spark, tmp_path))
    publish(spark, tmp_path, ("north", 1))
    with pytest.raises(FileExistsError):
        stale_release.publish(Outcome("late"))
    assert to_multiset(Store(spark, tmp_path).read(SALES)) == to_multiset(
        [("north", 1)]
    )


@pytest.mark.parametrize("south", [[("south", 5), ("south", 5)], []])
def test_partition_overwrite_preserves_files_of_other_partitions(
    spark, tmp_path, south
):
    before = publish(spark, tmp_path, ("north", 1), ("south", 2))
    pending = PendingRelease(before)
    pending.replace_partitions(SALES, make_df(SALES, *south), [{"region": "south"}])
    after = pending.publish(Outcome("test"))
    assert to_multiset(after.read(SALES)) == to_multiset([("north", 1), *south])
    assert before.paths(SALES)[0] in after.paths(SALES)


def test_append_preserves_existing_files_and_named_snapshot(spark, tmp_path):
    before = publish(spark, tmp_path, ("north", 1))
    snapshot_table = define_table("earlier", ("region",), **SALES.types)
    pending = PendingRelease(before)
    pending.keep_as(SALES, snapshot_table)
    pending.append(SALES, make_df(SALES, ("north", 2)))
    after = pending.publish(Outcome("test"))
    assert (
        to_multiset(after.read(SALES), "amount"),
        to_multiset(after.read(snapshot_table)),
    ) == (to_multiset([1, 2]), to_multiset([("north", 1)]))
    assert before.paths(SALES)[0] in after.paths(SALES)


def test_finds_latest_release_without_directory_listing(spark, tmp_path, monkeypatch):
    monkeypatch.delattr(Folder, "glob")
    monkeypatch.delattr(Folder, "last_match")
    for expected_release in range(20):
        store = Store(spark, tmp_path)
        assert store.release == expected_release
        PendingRelease(store).publish(Outcome("test"))


def test_superseded_paths_exclude_retained_releases_and_pending_writes(spark, tmp_path):
    first = publish(spark, tmp_path, ("east", 0))
    second = publish(spark, tmp_path, ("north", 1), ("south", 2))
    pending = PendingRelease(second)
    pending.replace_partitions(
        SALES, make_df(SALES, ("south", 3)), [{"region": "south"}]
    )
    latest = pending.publish(Outcome("test"))
    PendingRelease(latest).replace(SALES, make_df(SALES, ("west", 4)))
    first_write_dir = first.paths(SALES)[0].removesuffix("/region=east")
    assert [
        to_multiset(latest.superseded(num_retained)) for num_retained in (3, 2, 1)
    ] == [
        {},
        to_multiset([first_write_dir]),
        to_multiset([first_write_dir, second.paths(SALES)[1]]),
    ]


def test_filters_prune_partitions(spark, tmp_path):
    north_sales = (
        publish(spark, tmp_path, ("north", 1), ("south", 2))
        .read(SALES)
        .filter("region = 'north'")
    )
    assert "PartitionFilters: [isnotnull(region" in get_physical_plan(north_sales)


def test_store_path_supports_special_characters(spark, tmp_path):
    assert to_multiset(
        publish(spark, tmp_path / "año 2024" / "run=1", ("north", 1)).read(SALES)
    ) == to_multiset([("north", 1)])


def test_scratch_tables_are_written_to_session_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    materialized = materialize(session.range(3))
    assert materialized.count() == 3
    assert all(str(tmp_path) in path for path in materialized.inputFiles())
