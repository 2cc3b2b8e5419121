"""Block-wise matching of texts from different clusters within a bucket, without materializing a row per pair.

Texts that consist mostly of one shared passage are all close to the threshold, so no sketch can tell which pairs
are similar. Spark partitions them into bounded-size tiles in two passes: first as summaries, to find texts that may
have a match, and then only those candidates, with their words. Each tile returns fewer edges than it has texts.
"""

import math
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    signum,
    struct,
    when,
)

from fiberbooks.llm.corpus import deterministic_uniform
from fiberbooks.llm.order_minhash import PARITY_WORDS, EPSILON, OrderMinHash
from fiberbooks.llm.tasks import ship_package
from fiberbooks.operators.joins import lookup_join
from fiberbooks.operators.skew import get_shuffle_partitions
from fiberbooks.sources.scratch import materialize

STRIPE_TEXTS = 2048
BLOCK_WORDS = 1 << 19
# Fixed overhead added to each text's word count, which bounds the number of pairs in a tile of short texts.
TEXT_WEIGHT = 1024
_PAIR_BATCH_SIZE = 1 << 16
_SUMMARY_COLUMNS = (
    "bucket",
    "node",
    "label",
    "outsider",
    "size",
    "parity",
    "lower_buckets",
    "block",
)


def assign_chunk(outsider_weight: Column, total: Column, capacity: int) -> Column:
    """Assign a text to a chunk of about `capacity` in a group of `total` weight. `outsider` rows fill the first chunks."""
    u = deterministic_uniform("node")
    offset = when(col("outsider"), u * outsider_weight).otherwise(
        outsider_weight + u * (total - outsider_weight)
    )
    return floor(offset / capacity)


def find_candidate_blocks(postings: DataFrame, minhash: OrderMinHash) -> DataFrame:
    """Return a text's summary once for each `partner_block` in its bucket that contains a candidate match.

    Texts are compared only if they have postings with the same `bucket` and `word`.
    """

    def find_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in (
            pa.RecordBatch.from_struct_array(tile.values)
            for batch in batches
            for tile in batch["texts"]
        ):
            blocks = texts["block"].to_numpy()
            candidates = set()
            for left, right in _iter_candidate_pairs(texts, minhash):
                candidates.update(
                    zip(left.tolist(), blocks[right].tolist()),
                    zip(right.tolist(), blocks[left].tolist()),
                )
            if candidates:
                indices, partner_blocks = np.array(list(candidates), np.int64).T
                yield texts.select(_SUMMARY_COLUMNS).take(indices).append_column(
                    "partner_block", pa.array(partner_blocks)
                )

    ship_package(postings.sparkSession.sparkContext)
    tiles = _group_into_tiles(
        _assign_stripes(postings), ["bucket", "word"], "stripe"
    ).agg(
        collect_list(struct(*_SUMMARY_COLUMNS, "side")).alias("texts"),
        (F.min("label") < F.max("label")).alias("mixed"),
    )
    output_schema = postings.select(
        *_SUMMARY_COLUMNS, col("block").alias("partner_block")
    ).schema.simpleString()
    return (
        tiles.filter("mixed")
        .select("texts")
        .mapInArrow(find_candidates, output_schema)
        .distinct()
    )


def links(texts: DataFrame, minhash: OrderMinHash) -> DataFrame:
    """Return label edges (`a`, `b`) connecting all similar texts, given `find_candidate_blocks` rows with `words`."""

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        (batch,) = tile.combine_chunks().to_batches()
        words = [
            np.frombuffer(buffer, np.uint32) for buffer in batch["words"].to_pylist()
        ]
        left, right = np.hstack(list(_iter_candidate_pairs(batch, minhash)))
        edges = minhash.links(words, batch["label"].to_numpy(), left, right)
        return pa.table(
            list(np.array(list(edges), np.int64).reshape(-1, 2).T), ["a", "b"]
        )

    ship_package(texts.sparkSession.sparkContext)
    return _group_into_tiles(texts, ["bucket"], "block").applyInArrow(
        find_tile_edges, "a bigint, b bigint"
    )


def _assign_stripes(postings: DataFrame) -> DataFrame:
    """Split each word's postings into stripes, replicating each row per `partner_stripe` it must be compared with."""
    sizes = postings.groupBy("bucket", "word").agg(
        count_if("outsider").alias("outsiders"), count("*").alias("all")
    )
    sized = lookup_join(
        postings,
        materialize(sizes.filter(col("all") > STRIPE_TEXTS)),
        ["bucket", "word"],
        "left",
    )
    n_outsiders, total = (coalesce(name, lit(1)) for name in ("outsiders", "all"))
    n_partner_stripes = ceil(
        when(col("outsider"), total).otherwise(n_outsiders) / STRIPE_TEXTS
    )
    return sized.filter(n_partner_stripes > 0).select(
        *postings.columns,
        assign_chunk(n_outsiders, total, STRIPE_TEXTS).alias("stripe"),
        explode(sequence(lit(0), n_partner_stripes - 1)).alias("partner_stripe"),
    )


def _group_into_tiles(texts: DataFrame, keys: list[str], chunk_col: str) -> GroupedData:
    """Group texts by unordered (chunk, partner chunk) pair. `side` is 1 or -1, or 0 for a chunk paired with itself."""
    chunk = col(chunk_col)
    partner = col(f"partner_{chunk_col}")
    tile_keys = {"low": least(chunk, partner), "high": greatest(chunk, partner)}
    tiled = texts.withColumns(
        {**tile_keys, "side": signum(chunk - partner).cast("int")}
    )
    # A tile's cost scales with its pair count, so Spark must not coalesce partitions based on input size.
    return tiled.repartition(get_shuffle_partitions(tiled), *keys, *tile_keys).groupBy(
        *keys, *tile_keys
    )


def _iter_candidate_pairs(
    texts: pa.RecordBatch, minhash: OrderMinHash
) -> Iterator[np.ndarray]:
    """Yield a tile's cross-cluster index pairs, skipping those that share a lower bucket or fail the parity filter."""
    label, size, side = (texts[name].to_numpy() for name in ("label", "size", "side"))
    is_outsider = texts["outsider"].to_numpy(zero_copy_only=False)
    parities = (
        texts["parity"].flatten().to_numpy().view(np.uint64).reshape(-1, PARITY_WORDS)
    )
    lower_buckets = cache(
        lambda index: frozenset(
            texts["lower_buckets"][index].values.to_numpy().tolist()
        )
    )
    indices = np.arange(len(texts))
    outsiders = np.flatnonzero(is_outsider)
    step = math.ceil(_PAIR_BATCH_SIZE / len(texts))
    for start in range(0, len(outsiders), step):
        batch = outsiders[start : start + step, None]
        rows, right = np.nonzero(
            (side[batch] == -side)
            & (label[batch] != label)
            & (~is_outsider | (batch < indices))
        )
        left = batch[rows, 0]
        hamming = np.bitwise_count(parities[left] ^ parities[right]).sum(
            axis=1, dtype=np.int64
        )
        size_diff = abs(size[left] - size[right])
        max_size = np.maximum(size[left], size[right])
        max_edits = np.floor((1 - minhash.threshold) * max_size + EPSILON)
        pairs = np.stack([left, right])[
            :, (size_diff <= max_edits) & (hamming + size_diff <= 2 * max_edits)
        ]
        yield pairs.compress(
            [
                lower_buckets(a).isdisjoint(lower_buckets(b))
                for a, b in zip(*pairs.tolist())
            ],
            axis=1,
        )
