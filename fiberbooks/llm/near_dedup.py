"""Near-duplicate clustering with Order MinHash.

Two texts are connected by an edge if they share an LSH bucket and pass a banded edit distance check. Each connected
component is a cluster. The algorithm avoids enumerating all pairs in a bucket:

1. Deduplicate identical texts.
2. Verify each text against its bucket's pivot (the most central text), which clusters most near duplicates.
3. In buckets that still span several clusters, compare only texts from different clusters. If many texts are outside
   the largest cluster, as with templated pages, apply prefix filtering: compare only texts that share one of their
   rarest words, as any similar pair must. Skip pairs whose parity signatures differ in too many bits.
4. Run those comparisons in tiles. Each tile verifies its likeliest pairs first and skips clusters it has merged.

The resulting clusters are identical to those from verifying every pair in every bucket.
"""

import operator
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    bit_count,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from fiberbooks.llm import tiles
from fiberbooks.llm.corpus import (
    join_rows,
    text_digest,
    unpack_rows,
    text_or_empty,
    with_fields,
)
from fiberbooks.llm.order_minhash import (
    PARITY_WORDS,
    EPSILON,
    OrderMinHash,
    labelled,
    parity,
    hash_words,
)
from fiberbooks.llm.tasks import python_column, slice_batches
from fiberbooks.operators.bloom import bloom_filter
from fiberbooks.operators.graphs import connected_components, relabel
from fiberbooks.operators.joins import lookup_join
from fiberbooks.sources.scratch import materialize

# With up to this many texts outside a bucket's largest cluster, direct comparison is cheaper than prefix filtering.
MAX_OUTSIDERS = 256
# Shuffling a text for one more blocking word costs about as much as this many parity signature comparisons.
POSTING_COST = 50
_WORD_COUNT_BUCKETS = 1 << 18


def cluster_near_duplicates(
    docs: DataFrame, minhash: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Return each row's `doc_id`, `class_id` (the smallest id in its cluster), `class_size` in rows, and `kept` flag.

    `kept` marks the document with the smallest id. Null, empty and blank texts form one cluster, and a text shorter
    than a k-mer only matches texts with the same words. Null ids sort first. Rows with the same id are distinguished
    by text; rows with the same id and text get identical results.
    """
    rows, clusters = _assign_clusters(_versions(docs), minhash)
    return lookup_join(rows.select("digest", "key"), clusters, ["digest"]).select(
        "key.doc_id",
        col("first.doc_id").alias("class_id"),
        "class_size",
        (col("key") == col("first")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    minhash: OrderMinHash = OrderMinHash(),
    earlier: DataFrame | None = None,
) -> DataFrame:
    """Return exactly one unmodified row per cluster, from those that `cluster_near_duplicates` marks as `kept`.

    Cleaning can remove the content that made two documents similar. If `earlier` provides the `doc_id` and `text` of
    previous versions, those are clustered too, and a document is also dropped if its previous version is in a cluster
    with a smaller id.
    """
    rows, clusters = _assign_clusters(_versions(docs, earlier), minhash)
    representatives = clusters.filter(
        (col("first.digest") == col("digest")) & ~col("first.earlier")
    )
    retained_keys = representatives.select(col("first").alias("key"))
    if earlier is not None:
        earlier_clusters = lookup_join(
            rows.filter("key.earlier").select("digest", "key.doc_id").distinct(),
            clusters,
            ["digest"],
        )
        duplicate_ids = earlier_clusters.filter(
            ~col("doc_id").eqNullSafe(col("first.doc_id"))
        ).select("doc_id")
        retained_keys = retained_keys.join(
            duplicate_ids, col("key.doc_id") == col("doc_id"), "left_anti"
        )
    return _keep_one_row_per_key(docs, rows.filter(~col("key.earlier")), retained_keys)


def _keep_one_row_per_key(
    docs: DataFrame, keys: DataFrame, retained_keys: DataFrame
) -> DataFrame:
    """Return one row per key in `retained_keys`. A Bloom filter avoids shuffling texts of ids with no rows to drop."""
    key_status = (
        keys.groupBy("key")
        .count()
        .join(retained_keys.withColumn("stays", lit(True)), "key", "left")
    )
    affected_keys = materialize(
        key_status.filter("stays is null or count > 1").select(
            "key", isnull("stays").alias("goes")
        )
    )

    def deduplicate(rows: DataFrame) -> DataFrame:
        retained_rows = _join_by_key(rows, lit(False), affected_keys, "left").filter(
            "goes is not true"
        )
        return unpack_rows(retained_rows.dropDuplicates(["key"]))

    bloom = bloom_filter(
        affected_keys.select(
            col("key.doc_id").cast(docs.schema["doc_id"].dataType).alias("doc_id")
        )
    )
    return (
        bloom.strangers(docs).union(deduplicate(bloom.candidates(docs)))
        if bloom
        else deduplicate(docs)
    )


def _versions(docs: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
    current = docs.select("doc_id", "text", lit(False).alias("earlier"))
    return (
        current
        if earlier is None
        else current.union(earlier.select("doc_id", "text", lit(True)))
    )


def _key(earlier: Column) -> Column:
    return struct(
        "doc_id", earlier.alias("earlier"), text_digest(text_or_empty()).alias("digest")
    )


def _join_by_key(
    docs: DataFrame, earlier: Column, table: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join a materialized table on `key`. Casting to its exact key type lets a later groupBy reuse the join shuffle."""
    return join_rows(docs, _key(earlier).cast(table.schema["key"].dataType), table, how)


def _prefilter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Drop most unmatched rows with a Bloom filter, reducing the shuffle in a later join with materialized `keys`."""
    bloom = bloom_filter(keys)
    return bloom.candidates(rows) if bloom else rows


def _assign_clusters(
    docs: DataFrame, minhash: OrderMinHash
) -> tuple[DataFrame, DataFrame]:
    """Return each row's `key` and `digest`, and a mapping from digest to its cluster's `first` key and size."""

    def compute_buckets(text: bytes) -> np.ndarray:
        return minhash.buckets(hash_words(text))

    buckets = python_column(
        docs.sparkSession,
        lambda: compute_buckets,
        text_or_empty().cast("binary"),
        "array<bigint>",
    )
    sketched = docs.select(_key(col("earlier")).alias("key"), buckets.alias("buckets"))
    rows = materialize(sketched).select("*", "key.digest")
    distinct_texts = materialize(
        rows.groupBy("digest").agg(
            F.min("key").alias("key"),
            count("*").alias("copies"),
            any_value("buckets").alias("buckets"),
        )
    )
    candidates = _find_candidates(docs, distinct_texts, minhash)
    pivot_components = connected_components(
        _verify_pairs(_build_pivot_pairs(candidates, minhash), candidates, minhash)
    )
    singletons = candidates.drop("words").withColumn("label", col("node"))
    clustered = materialize(relabel(singletons, ["label"], pivot_components))
    merged_components = connected_components(
        _find_remaining_edges(clustered, candidates, minhash)
    )
    members = materialize(
        relabel(
            clustered.select("key", "copies", "label"), ["label"], merged_components
        )
    )
    cluster_stats = members.groupBy("label").agg(
        F.min("key").alias("first"), F.sum("copies").alias("class_size")
    )
    assignments = lookup_join(
        members.select("key.digest", "label"), cluster_stats, ["label"]
    )
    clusters = distinct_texts.join(assignments, "digest", "left").select(
        "digest",
        coalesce("first", "key").alias("first"),
        coalesce("class_size", "copies").alias("class_size"),
    )
    return rows, clusters


def _find_candidates(
    docs: DataFrame, texts: DataFrame, minhash: OrderMinHash
) -> DataFrame:
    """Return texts that share a bucket, with their shared `buckets`, hashed `words`, `size` in words and `parity`.

    `node` ids increase with a text's number of bucket collisions, so the largest id in a group identifies its most
    central text.
    """

    def extract_features(text: bytes) -> tuple:
        words = hash_words(text)
        return words.tobytes(), len(words), parity(words)

    postings_by_text = _find_shared_postings(texts).groupBy("key", "copies")
    ranked = postings_by_text.agg(
        F.sum("count").alias("met"), collect_list("bucket").alias("buckets")
    ).orderBy("met", "key")
    nodes = materialize(
        ranked.withColumn("node", monotonically_increasing_id()).drop("met")
    )
    with_texts = _join_by_key(
        _prefilter_by_keys(docs, nodes.select("key.doc_id")), col("earlier"), nodes
    ).dropDuplicates(["key"])
    text_bytes = text_or_empty("row.text").cast("binary")
    feature_schema = "words binary, size bigint, parity array<bigint>"
    with_features = with_fields(
        with_texts,
        python_column(
            docs.sparkSession, lambda: extract_features, text_bytes, feature_schema
        ),
    )
    return materialize(with_features.drop("row"))


def _find_shared_postings(texts: DataFrame) -> DataFrame:
    """Return one row per text and shared `bucket`, with the text's `key` and `copies` and the bucket's text `count`."""
    postings = texts.select("key", "copies", explode("buckets").alias("bucket"))
    # Skip buckets that contain only a document and its own previous version, as they cannot connect two documents.
    same_doc_id = (count("key.doc_id") == 2) & (
        F.min("key.doc_id") == F.max("key.doc_id")
    )
    is_self_match = (
        (count("*") == 2)
        & same_doc_id
        & (count_if("key.earlier") == 1)
        & (F.max("copies") == 1)
    )
    bucket_sizes = postings.groupBy("bucket").agg(
        when(~is_self_match, count("*")).alias("count")
    )
    shared_buckets = materialize(bucket_sizes.filter(col("count") > 1))
    return lookup_join(
        _prefilter_by_keys(postings, shared_buckets.select("bucket")),
        shared_buckets,
        ["bucket"],
    )


def _build_pivot_pairs(candidates: DataFrame, minhash: OrderMinHash) -> DataFrame:
    """Pair each text with the pivot (most central text) of each of its buckets."""
    node_features = struct("node", col("node").alias("label"), "size", "parity")
    members = candidates.select(
        explode("buckets").alias("bucket"), node_features.alias("own")
    )
    pivots = members.groupBy("bucket").agg(F.max("own").alias("other"))
    return _select_pairs(
        lookup_join(members, pivots, ["bucket"]).filter(_passes_parity_filter(minhash))
    ).distinct()


def _find_remaining_edges(
    clustered: DataFrame, candidates: DataFrame, minhash: OrderMinHash
) -> DataFrame:
    """Find edges between clusters, comparing each pair of texts only in its first shared bucket.

    Texts in a bucket's largest cluster are never compared with each other.
    """
    texts = materialize(
        clustered.select("node", "label", "size", "parity").join(
            _find_cross_cluster_buckets(clustered), "node"
        )
    )
    lower_buckets = F.filter("buckets", lambda bucket: bucket < col("bucket"))
    exploded = texts.select(
        "*", col("places.bucket").alias("buckets"), inline("places")
    )
    postings = exploded.withColumn("lower_buckets", lower_buckets).drop(
        "places", "buckets"
    )
    candidate_blocks = materialize(
        tiles.find_candidate_blocks(
            _with_blocking_words(postings, candidates, minhash), minhash
        )
    )
    words = _prefilter_by_keys(
        candidates.select("node", "words"), candidate_blocks.select("node")
    )
    return tiles.links(lookup_join(candidate_blocks, words, ["node"]), minhash)


def _with_blocking_words(
    postings: DataFrame, candidates: DataFrame, minhash: OrderMinHash
) -> DataFrame:
    """Add the blocking key `word`: each of a text's rarest words if that lowers the bucket's cost, else a constant.

    The cost is estimated first because blocking does not help among near copies, which also share their rarest words.
    """
    with_constant_key = postings.withColumn("word", lit(0).cast("bigint"))
    large_bucket_postings = postings.filter(isnotnull("crowd"))
    if large_bucket_postings.isEmpty():
        return with_constant_key
    words = _prefilter_by_keys(
        candidates.select("node", "words"), large_bucket_postings.select("node")
    )
    rare_words = _find_rarest_words(
        materialize(words.join(large_bucket_postings, "node", "left_semi")), minhash
    )

    def explode_rare_words(rows: DataFrame) -> DataFrame:
        return (
            rows.join(rare_words, "node")
            .withColumn("word", explode("rare"))
            .drop("rare")
        )

    cost = (count_if("outsider") + POSTING_COST).cast("double") * count("*")
    word_costs = (
        explode_rare_words(large_bucket_postings)
        .groupBy("bucket", "crowd", "word")
        .agg(cost.alias("work"))
    )
    bucket_costs = word_costs.groupBy("bucket", "crowd").agg(
        F.sum("work").alias("work")
    )
    buckets_to_split = materialize(
        bucket_costs.filter(col("work") < col("crowd")).select("bucket")
    )
    if buckets_to_split.isEmpty():
        return with_constant_key
    with_word_keys = explode_rare_words(
        lookup_join(
            large_bucket_postings,
            buckets_to_split,
            ["bucket"],
            "left_semi",
            skewed_like=postings,
        )
    )
    return with_word_keys.unionByName(
        lookup_join(
            with_constant_key,
            buckets_to_split,
            ["bucket"],
            "left_anti",
            skewed_like=postings,
        )
    )


def _find_cross_cluster_buckets(clustered: DataFrame) -> DataFrame:
    """Collect each `node`'s multi-cluster buckets as `places`, with `outsider` set if it is not in the largest cluster.

    For buckets that exceed `MAX_OUTSIDERS`, `crowd` is the cost of comparing each such text with every text in the
    bucket. Each bucket's texts are split into blocks, weighted by word count.
    """
    weight = (col("size") + tiles.TEXT_WEIGHT).alias("weight")
    members = clustered.select(
        explode("buckets").alias("bucket"), "node", "label", weight
    )
    cluster_stats = members.groupBy("bucket", "label").agg(
        count("*").alias("texts"), F.sum("weight").alias("weight")
    )
    outsider_count = (F.sum("texts") - F.max("texts")).cast("double")
    bucket_stats = cluster_stats.groupBy("bucket").agg(
        # In a bucket with two texts, the only pair was already verified in the pivot pass.
        ((count("*") > 1) & (F.sum("texts") > 2)).alias("unsettled"),
        F.max(struct("texts", "label", "weight")).alias("largest"),
        F.sum("weight").alias("total"),
        when(outsider_count > MAX_OUTSIDERS, outsider_count * F.sum("texts")).alias(
            "crowd"
        ),
    )
    block = tiles.assign_chunk(
        col("total") - col("largest.weight"), col("total"), tiles.BLOCK_WORDS
    )
    assignment = struct("bucket", "crowd", "outsider", block.alias("block"))
    unresolved = lookup_join(members, bucket_stats.filter("unsettled"), ["bucket"])
    flagged = unresolved.withColumn("outsider", col("label") != col("largest.label"))
    return flagged.groupBy("node").agg(collect_list(assignment).alias("places"))


def _find_rarest_words(texts: DataFrame, minhash: OrderMinHash) -> DataFrame:
    """Return each `node` with its `rare` words. Tasks count into fixed-size hash tables to avoid shuffling words."""

    def select_rarest(words: bytes) -> np.ndarray:
        return minhash.rarest(np.frombuffer(words, np.uint32), broadcast_counts.value)

    partial_counts = texts.select("words").mapInArrow(
        _count_words, "cell bigint, count bigint"
    )
    totals = partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    counts = np.bincount(
        totals["cell"].to_numpy(), totals["count"].to_numpy(), _WORD_COUNT_BUCKETS
    )
    broadcast_counts = texts.sparkSession.sparkContext.broadcast(counts)
    rare_words = python_column(
        texts.sparkSession, lambda: select_rarest, col("words"), "array<bigint>"
    )
    return materialize(texts.select("node", rare_words.alias("rare")))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(_WORD_COUNT_BUCKETS, np.int64)
    for batch in slice_batches(batches):
        for words in batch["words"].to_pylist():
            np.add.at(
                counts,
                labelled(np.frombuffer(words, np.uint32)) % _WORD_COUNT_BUCKETS,
                1,
            )
    yield pa.record_batch({"cell": np.flatnonzero(counts), "count": counts[counts > 0]})


def _passes_parity_filter(minhash: OrderMinHash) -> Column:
    """Return a predicate for cross-cluster pairs that their lengths and parity signatures do not rule out.

    Spark evaluates it inside the join. Each edit accounts for at most two unshared words, or just one if the edit
    makes up a difference in length.
    """
    left, right = col("own"), col("other")
    differing_bits = (
        bit_count(left.parity[i].bitwiseXOR(right.parity[i]))
        for i in range(PARITY_WORDS)
    )
    length_diff = F.abs(left["size"] - right["size"])
    max_length = greatest(left["size"], right["size"])
    max_edits = floor((1 - minhash.threshold) * max_length + EPSILON)
    return (
        (left.label != right.label)
        & (length_diff <= max_edits)
        & (reduce(operator.add, differing_bits) + length_diff <= 2 * max_edits)
    )


def _select_pairs(joined: DataFrame) -> DataFrame:
    return joined.select("own.node", "other.node", "own.label", "other.label").toDF(
        "node", "partner", "a", "b"
    )


def _verify_pairs(
    pairs: DataFrame, candidates: DataFrame, minhash: OrderMinHash
) -> DataFrame:
    """Return the labels `a` and `b` of the pairs whose texts meet the edit similarity threshold."""

    def is_near_duplicate(pair: dict[str, bytes]) -> bool:
        return minhash.are_alike(
            *(np.frombuffer(words, np.uint32) for words in pair.values())
        )

    pairs = materialize(pairs)
    words = candidates.select("node", "words")
    left_words = _prefilter_by_keys(words, pairs.select("node"))
    right_words = _prefilter_by_keys(
        words.toDF("partner", "others"), pairs.select("partner")
    )
    joined = lookup_join(
        lookup_join(pairs, left_words, ["node"]),
        right_words,
        ["partner"],
        skewed_like=pairs,
    )
    is_match = python_column(
        pairs.sparkSession,
        lambda: is_near_duplicate,
        struct("words", "others"),
        "boolean",
    )
    return joined.withColumn("alike", is_match).filter("alike").select("a", "b")
