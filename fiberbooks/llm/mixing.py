"""Weighted source mixing using pivotal sampling (dependent rounding).

A source's sampling rate is its target divided by its size. Each document gets floor(rate) copies, plus one more with
probability equal to the fractional part. Independent Bernoulli sampling would miss the target by a random amount.
Instead, pairs of unresolved documents exchange size-weighted probability mass until one of them is resolved
(Deville and Tillé, "Unequal probability sampling without replacement through a splitting method", 1998). Each
step preserves both the expected copies of each document and the total word count.

Sampling runs as a tree reduction: each group passes its one unresolved document to a group at the next level. A task
therefore holds only a few hundred rows at a time, regardless of source size.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    get,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from fiberbooks.llm.corpus import (
    join_rows,
    deterministic_uniform,
    unpack_rows,
    text_or_empty,
    word_count,
)
from fiberbooks.llm.tasks import ship_package
from fiberbooks.operators.joins import lookup_join
from fiberbooks.operators.merge import union_all
from fiberbooks.operators.ordered import OrderedGroups
from fiberbooks.sources.scratch import materialize

FAN_IN = 256


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    scale_factor: float,
    max_copies: int,
    seed: int = 0,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Compute the copies of each document for a mix with `scale_factor` times the word count of `docs`.

    The word budget is allocated by `weight` in `weights`, which has one row per `source`. Missing weights default to
    zero, and null is treated as a regular source. Each target is capped at `max_copies` times the source size, and the
    excess is redistributed to the other sources by weight. A source's last unresolved document is rounded to the
    nearest copy, so the source misses its target by at most half that document's size. Within a group, documents are
    sampled by descending size, with ties broken by id.

    Returns `doc_id`, `source`, `size` in words, `source_size`, `target`, `copies` and the sampled word count `taken`.
    Rows with the same id, source and text are sampled as one unit and produce one row, with their count in `rows`.
    Documents without words get zero copies. The result is deterministic for the same rows and seed.
    """
    ship_package(docs.sparkSession.sparkContext)
    doc_sizes = docs.select(
        _key().alias("key"), word_count(text_or_empty()).alias("size")
    )
    units = materialize(doc_sizes.groupBy("key", "size").agg(count("*").alias("rows")))
    units = units.withColumns(
        {"pool": struct("key.source"), "words": col("size") * col("rows")}
    )
    sources = _with_targets(units, weights, scale_factor, max_copies).withColumn(
        "leaves", ceil(col("units") / fan_in)
    )
    rate = coalesce(try_divide("target", "source_size"), lit(0.0))
    unresolved = lookup_join(units, sources, ["pool"]).select(
        *units.columns,
        "source_size",
        "target",
        floor(rate).alias("sure_copies"),
        ((rate - floor(rate)) * col("words")).alias("mass"),
        pmod(xxhash64(lit(seed), "key"), col("leaves")).alias("node"),
    )
    resolved = _reduce_tree(
        unresolved, sources.agg(F.max("leaves")).first()[0] or 1, seed, fan_in
    )
    extra_copy = (2 * col("mass") >= col("words")).cast("bigint")
    copies = when(col("size") > 0, col("sure_copies") + extra_copy).otherwise(0)
    return resolved.select(
        "key.doc_id",
        "key.source",
        "size",
        "source_size",
        "target",
        copies.alias("copies"),
        (copies * col("words")).alias("taken"),
        "rows",
        "key",
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row of `docs` according to its `copies` in the `plan_mix` output."""
    sampled = join_rows(
        docs, _key(), plan.filter(col("copies") > 0).select("key", "copies")
    )
    return unpack_rows(sampled.select("row", explode(sequence(lit(1), "copies"))))


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign `weights` to sources round-robin, in code point order with nulls last."""
    sources = docs.select(
        lit(0).alias("all"), isnull("source").alias("unnamed"), "source"
    ).distinct()
    numbered = OrderedGroups(
        materialize(sources), ["all"], ["unnamed", "source"]
    ).numbered("number")
    weight_index = ((col("number") - 1) % len(weights)).cast("int")
    return numbered.select(
        "source", get(lit(list(weights)), weight_index).alias("weight")
    )


def pivotal_sample(
    masses: Sequence[float], sizes: Sequence[int], random_draws: Sequence[float]
) -> tuple[list[float], int]:
    """Round all but one unit's mass to zero or its full size; return the masses and the unresolved unit's index.

    The unresolved unit (the pivot) is paired with each subsequent unit. It receives the largest or smallest feasible
    share of their combined mass, with probabilities that preserve its expected mass. Each step resolves one of the two.
    """
    masses, pivot = list(masses), 0
    for i in range(1, len(masses)):
        pair_mass = masses[pivot] + masses[i]
        max_mass = min(sizes[pivot], pair_mass)
        min_mass = max(0.0, pair_mass - sizes[i])
        recipient, donor = (
            (pivot, i)
            if random_draws[i] * (max_mass - min_mass) < masses[pivot] - min_mass
            else (i, pivot)
        )
        masses[recipient] = min(float(sizes[recipient]), pair_mass)
        masses[donor] = pair_mass - masses[recipient]
        pivot = donor if pair_mass >= sizes[recipient] else recipient
    return masses, pivot


def _key() -> Column:
    """Build a composite key that distinguishes documents sharing an id. Struct fields compare null-safely."""
    return struct("doc_id", "source", xxhash64(text_or_empty()).alias("text_hash"))


def _with_targets(
    units: DataFrame, weights: DataFrame, scale_factor: float, max_copies: int
) -> DataFrame:
    """Compute each source's `target` by water-filling, redistributing excess from capped sources to uncapped ones."""
    totals = units.groupBy("pool").agg(
        F.sum("words").alias("source_size"), count("*").alias("units")
    )
    source_weights = weights.groupBy(struct("source").alias("pool")).agg(
        F.max("weight").cast("double").alias("weight")
    )
    sources = materialize(
        totals.join(source_weights, "pool", "left").fillna({"weight": 0.0})
    )
    cap = max_copies * col("source_size")
    words_per_weight = 0.0
    while True:
        is_capped = col("weight") * words_per_weight >= cap
        remaining_words = scale_factor * F.sum("source_size") - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        next_estimate = sources.agg(
            try_divide(remaining_words, F.sum(when(~is_capped, col("weight"))))
        ).first()[0]
        if next_estimate is None or next_estimate <= words_per_weight:
            return sources.withColumn(
                "target", least(cap, col("weight") * words_per_weight)
            )
        words_per_weight = next_estimate


def _reduce_tree(
    unresolved: DataFrame, num_nodes: int, seed: int, fan_in: int
) -> DataFrame:
    """Run pivotal sampling level by level, passing each group's unresolved row to its parent node."""
    resolved: list[DataFrame] = []
    while True:
        with_draws = unresolved.withColumns(
            {
                "coin": deterministic_uniform(lit(seed), lit(len(resolved)), "key"),
                "open": lit(False),
            }
        )
        sampled = materialize(
            with_draws.groupBy("pool", "node").applyInArrow(
                _sample_group, with_draws.schema
            )
        )
        if num_nodes == 1:
            return union_all([*resolved, sampled])
        resolved.append(sampled.filter(~col("open")))
        unresolved = sampled.filter("open").withColumn(
            "node", floor(col("node") / fan_in)
        )
        num_nodes = -(-num_nodes // fan_in)


def _sample_group(group: pa.Table) -> pa.Table:
    # Process large documents first so that the unresolved one tends to be small.
    group = group.sort_by(
        [
            ("words", "descending"),
            (("key", "doc_id"), "ascending"),
            ("coin", "ascending"),
        ]
    )
    masses, pivot = pivotal_sample(
        *(group[column].to_pylist() for column in ("mass", "words", "coin"))
    )
    updated_columns = {
        "mass": pa.array(masses, pa.float64()),
        "open": pa.array([i == pivot for i in range(len(masses))]),
    }
    return pa.table(
        [updated_columns.get(name, group[name]) for name in group.column_names],
        schema=group.schema,
    )
