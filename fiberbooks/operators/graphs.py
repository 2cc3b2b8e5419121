"""Root resolution for parent chains and connected components, in a logarithmic number of iterations.

Each iteration is materialized to shared scratch storage, which truncates lineage and survives executor loss.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    isnull,
    least,
    lit,
    struct,
    when,
)

from fiberbooks.operators.joins import lookup_join
from fiberbooks.operators.merge import union_all
from fiberbooks.sources.scratch import materialize


def resolve_chain_roots(nodes: DataFrame) -> DataFrame:
    """Follow `parent` from each `id` to its root: a node with no parent, or an id missing from `nodes`.

    Returns `id`, its root (`end`) and the distance to it (`steps`). The last two are null if the chain leads to a
    cycle. Uses pointer jumping, which doubles the distance covered in each iteration. If an iteration resolves no
    chain, all remaining chains lead to cycles.
    """
    is_root = isnull("parent")
    initial = nodes.select(
        "id",
        coalesce("parent", "id").alias("end"),
        (~is_root).cast("bigint").alias("steps"),
        is_root.alias("ended"),
    )
    current = materialize(initial)
    resolved: list[DataFrame] = []
    prev_unresolved_count = None
    while (unresolved_count := current.filter(~col("ended")).count()) not in (
        0,
        prev_unresolved_count,
    ):
        targets = union_all([*resolved, current]).select(
            col("id").alias("end"), struct("end", "steps", "ended").alias("target")
        )
        resolved.append(current.filter("ended"))
        advanced = lookup_join(
            current.filter(~col("ended")), targets, ["end"], "left"
        ).select(
            "id",
            coalesce("target.end", "end").alias("end"),
            (col("steps") + coalesce("target.steps", lit(0))).alias("steps"),
            coalesce("target.ended", lit(True)).alias("ended"),
        )
        current = materialize(advanced)
        prev_unresolved_count = unresolved_count
    return union_all([*resolved, current]).select(
        "id",
        *(when(col("ended"), col(column)).alias(column) for column in ("end", "steps")),
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` in the edges `(a, b)` with the largest node id in its `component`, ignoring self-loops.

    Each iteration links every node to its largest neighbour, if larger than itself, and contracts the resulting
    trees. A node not merged in one iteration is merged in the next, so two iterations at least halve the graph.
    The mappings are then composed in reverse order, so that the smallest ones are joined first.
    """
    edges = materialize(_normalise_edges(edges))
    mappings: list[DataFrame] = []
    while not edges.isEmpty():
        parents = edges.groupBy(col("a").alias("id")).agg(F.max("b").alias("parent"))
        mapping = resolve_chain_roots(parents).select(
            col("id").alias("node"), col("end").alias("component")
        )
        mappings.append(mapping)
        edges = materialize(_normalise_edges(relabel(edges, ["a", "b"], mapping)))
    components = mappings.pop() if mappings else edges.toDF("node", "component")
    for mapping in reversed(mappings):
        components = materialize(
            relabel(mapping, ["component"], components).union(components)
        )
    return components.union(
        components.select("component").distinct().select("component", "component")
    )


def relabel(df: DataFrame, columns: Sequence[str], components: DataFrame) -> DataFrame:
    """Replace node ids in `columns` of a materialized DataFrame with component ids. Unmapped nodes are unchanged."""
    relabelled = df
    for column in columns:
        mapping = components.select(
            col("node").alias(column), col("component").alias("_merged")
        )
        joined = lookup_join(relabelled, mapping, [column], "left", skewed_like=df)
        relabelled = joined.withColumn(column, coalesce("_merged", column)).select(
            df.columns
        )
    return relabelled


def _normalise_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.filter(col("a") != col("b"))
    return non_loop_edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()
