"""Task relationships: the subtask hierarchy of each work, and groups of works that share access points."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, isnull, lit, when

from fiberbooks.functions.ports import nap_key
from fiberbooks.operators.graphs import connected_components, resolve_chain_roots
from fiberbooks.operators.joins import lookup_join
from fiberbooks.sources.scratch import materialize
from fiberbooks.works import records
from fiberbooks.works.descriptions import explode_naps


def resolve_root_works(exports: DataFrame) -> DataFrame:
    """Resolve each task in the latest export to its root work.

    The `outcome` is `rooted`, with `root_id` and `depth`; `cycle` if the parent chain contains a cycle; or `broken`
    if it ends at a missing or unparseable task.
    """
    parsed = records.parse_records(records.filter_latest_export(exports))
    tasks = materialize(
        parsed.select("id", col("parent_id").alias("parent"), "is_root").distinct()
    )
    roots = tasks.filter("is_root").select(
        col("id").alias("end"), col("id").alias("root_id")
    )
    has_root = isnotnull("root_id")
    return lookup_join(resolve_chain_roots(tasks), roots, ["end"], "left").select(
        "id",
        when(has_root, "rooted")
        .when(isnull("end"), "cycle")
        .otherwise("broken")
        .alias("outcome"),
        "root_id",
        when(has_root, col("steps")).cast("int").alias("depth"),
    )


def find_overlap_groups(descriptions: DataFrame) -> DataFrame:
    """Group works that share access points, directly or transitively, ignoring dots in the labels.

    The `group_id` is the group's lexicographically smallest `card_id`. Each work gets an edge only to the smallest
    `card_id` per label, so a placeholder label on a million works produces a million edges rather than all pairs.
    """
    works = materialize(descriptions.select("card_id", nap_key("naps").alias("naps")))
    work_naps = explode_naps(works)
    nap_stats = work_naps.groupBy("nap").agg(
        F.min("card_id").alias("b"), count("*").alias("listers")
    )
    shared_naps = nap_stats.filter(col("listers") > 1).drop("listers")
    edges = lookup_join(work_naps, shared_naps, ["nap"]).select(
        col("card_id").alias("a"), "b"
    )
    members = materialize(
        connected_components(edges).withColumnRenamed("node", "card_id")
    )
    groups = members.groupBy("component").agg(
        F.min("card_id").alias("group_id"), count("*").alias("group_size")
    )
    return works.join(
        lookup_join(members, groups, ["component"]), "card_id", "left"
    ).select(
        "card_id",
        coalesce("group_id", "card_id").alias("group_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )
