"""Document fingerprinting with spot signatures, using only Spark SQL functions.

Common words such as articles are frequent in prose and rare in menus and advertisements. A signature is one such
anchor word plus the chain of content words that follows it, so a document's signature set captures its prose and
ignores boilerplate (Theobald, Siddharth and Paepcke, "SpotSigs", 2008). Sets are compared by Jaccard similarity,
which cannot exceed the ratio of their sizes. They are therefore partitioned by size, and only sets in the same or
adjacent partitions are intersected.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    bitwise_not,
    coalesce,
    count,
    desc,
    explode,
    flatten,
    floor,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    log,
    lower,
    regexp_extract_all,
    row_number,
    shiftrightunsigned,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from fiberbooks.llm.corpus import let, text_digest, text_or_empty
from fiberbooks.llm.neighbours import with_next_document
from fiberbooks.operators.graphs import connected_components
from fiberbooks.operators.joins import lookup_join, many_to_many_join
from fiberbooks.sources.scratch import materialize

# Articles and forms of "to be" and "to have" in English, French, German and Spanish.
ANCHORS = tuple("""
    a an the is are was were be been has have had
    le la les un une des du est sont
    der die das den dem ein eine ist sind
    el los las una es son
    """.split())
# Other frequent function words in the same languages. Chains skip both these and the anchors.
STOP_WORDS = tuple("""
    of and or to in on at by for from with as that this it not
    de et ou en au dans sur par pour avec que qui pas
    und oder von zu mit auf für im als sich nicht
    y del al con por para se su lo no
    """.split())
_TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}]+"
_SIGNATURE_BITS = 48
# Tolerance on the bounds, so that rounding error never prunes a pair that is exactly at the threshold.
_EPSILON = 1e-9


@dataclass(frozen=True)
class SpotSignatureConfig:
    """Signature extraction settings: after each anchor, take `chain` content words with a stride of `distance`."""

    anchors: tuple[str, ...] = ANCHORS
    stop_words: tuple[str, ...] = STOP_WORDS
    distance: int = 2
    chain: int = 3


def fingerprint(
    text: Column, config: SpotSignatureConfig = SpotSignatureConfig()
) -> Column:
    """Return a text's distinct signature hashes as a sorted, space-separated hexadecimal string.

    Case and punctuation are ignored, and chains are truncated at the end of the text. If no anchor precedes a
    content word, as in a list or an unsupported language, each word is used as a signature. If there are no words,
    the whole text is used. Only null or empty text produces an empty fingerprint.
    """

    def hash_signatures(words: Column) -> Column:
        fallback = transform(
            when(F.size(words) > 0, words).otherwise(array(text)),
            lambda word: xxhash64(word),
        )
        return let(
            _hash_anchor_chains(words, config),
            lambda chains: when(F.size(chains) > 0, chains).otherwise(fallback),
        )

    hashes = let(
        regexp_extract_all(lower(text), lit(_TOKEN_PATTERN), 0), hash_signatures
    )
    signatures = array_distinct(
        transform(hashes, lambda h: shiftrightunsigned(h, 64 - _SIGNATURE_BITS))
    )
    serialized = array_join(
        transform(sort_array(signatures), lambda signature: F.hex(signature)), " "
    )
    return when(text != "", serialized).otherwise("")


def with_fingerprints(
    docs: DataFrame, config: SpotSignatureConfig = SpotSignatureConfig()
) -> DataFrame:
    """Add a `fingerprint` column without a shuffle. Identical texts, including duplicate rows, get the same value."""
    return docs.withColumn("fingerprint", fingerprint(text_or_empty(), config))


def compare_with_edits(
    docs: DataFrame, edit_fn: Callable[[Column, Column], Column]
) -> DataFrame:
    """Measure how well fingerprints separate edited texts from unrelated ones, to help choose a threshold.

    `edit_fn` builds the `edited` text from the current and next documents' texts. See `with_next_document` for the
    ordering and the handling of nulls and duplicate ids. Returns `doc_id`, the original and edited texts with their
    fingerprints, and the exact similarity of the original to the edited text (`near_edited`) and to the next
    document (`near_next`). Other columns are ignored.
    """
    paired = with_next_document(docs, fingerprint=fingerprint(F.col("text")))
    edited = paired.withColumn(
        "edited", edit_fn(F.col("text"), text_or_empty("next.text"))
    )
    hashed = edited.withColumn("edited_fingerprint", fingerprint(F.col("edited")))
    original = F.col("fingerprint")
    targets = {"near_edited": "edited_fingerprint", "near_next": "next.fingerprint"}
    return hashed.withColumns(
        {name: likeness(original, F.col(col)) for name, col in targets.items()}
    ).drop("next")


def likeness(left: Column, right: Column, threshold: float | None = None) -> Column:
    """Return the Jaccard similarity of two fingerprints. Identical fingerprints score 1, even if empty.

    If `threshold` is given, lower scores become 0, and the intersection is skipped when set sizes rule out a match.
    """

    def compute_jaccard(set_a: Column, set_b: Column) -> Column:
        sizes = F.size(set_a), F.size(set_b)
        jaccard = let(
            F.size(array_intersect(set_a, set_b)),
            lambda shared: shared / (sizes[0] + sizes[1] - shared),
        )
        if threshold is None:
            return jaccard
        is_adjacent = (
            F.abs(
                length_partition(sizes[0], threshold)
                - length_partition(sizes[1], threshold)
            )
            <= 1
        )
        thresholded = let(
            jaccard, lambda score: when(score >= threshold, score).otherwise(0.0)
        )
        return when(
            is_adjacent & (least(*sizes) >= _min_overlap(*sizes, threshold)),
            thresholded,
        ).otherwise(0.0)

    similarity = let(
        _parse_signatures(left),
        lambda a: let(_parse_signatures(right), lambda b: compute_jaccard(a, b)),
    )
    return when(coalesce(left, lit("")) == coalesce(right, lit("")), 1.0).otherwise(
        similarity
    )


def length_partition(size: Column, threshold: float) -> Column:
    """Map a set size to a partition. Bounds grow by 1 / `threshold`, so similar sets are at most one partition apart."""
    if not 0 < threshold <= 1:
        raise ValueError("A similarity threshold must be above 0 and at most 1.")
    return floor(log(greatest(size, lit(1))) / (_EPSILON - math.log(threshold)))


def match_fingerprints(
    docs: DataFrame, threshold: float = 0.8
) -> tuple[DataFrame, DataFrame]:
    """Find all near-duplicate documents among rows of `doc_id` and `fingerprint`. Rows with a null id are dropped.

    Returns `(members, edges)`. Members map each row's `doc_id` to a `representative`, the smallest id with the same
    fingerprint. Edges hold `representative`, a greater id `other` and their `likeness`, for every pair of
    representatives that meets the threshold. Identical fingerprints are never expanded into pairs.
    """
    rows = docs.filter(isnotnull("doc_id")).select(
        "doc_id", text_or_empty("fingerprint").alias("fingerprint")
    )
    rows = materialize(rows.withColumn("set", text_digest(F.col("fingerprint"))))
    min_doc_id = F.min("doc_id").alias("representative")
    sets = materialize(
        rows.groupBy("set").agg(
            min_doc_id, any_value("fingerprint").alias("fingerprint")
        )
    )
    members = lookup_join(
        rows.select("doc_id", "set"), sets.select("set", "representative"), ["set"]
    )
    pairs = materialize(_find_candidate_pairs(sets, threshold))
    other_sets = sets.toDF("other_set", "other", "other_fingerprint")
    edges = lookup_join(
        lookup_join(pairs, sets, ["set"]), other_sets, ["other_set"], skewed_like=pairs
    ).select(
        least("representative", "other").alias("representative"),
        greatest("representative", "other").alias("other"),
        likeness(F.col("fingerprint"), F.col("other_fingerprint"), threshold).alias(
            "likeness"
        ),
    )
    return members.drop("set"), edges.filter(F.col("likeness") > 0)


def assign_similarity_clusters(members: DataFrame, edges: DataFrame) -> DataFrame:
    """Cluster the output of `match_fingerprints`, returning one row per member.

    `class_id` is the smallest id in the member's connected component. `n_links` counts the other rows similar to it.
    """
    members = materialize(members)
    edges = materialize(edges.select("representative", "other"))
    counts = materialize(
        members.groupBy("representative").agg(count("*").alias("copies"))
    )
    symmetric_edges = edges.union(edges.select("other", "representative"))
    adjacent = lookup_join(
        symmetric_edges, counts.toDF("other", "copies"), ["other"]
    ).select("representative", "copies")
    degrees = (
        counts.union(adjacent)
        .groupBy("representative")
        .agg((F.sum("copies") - 1).alias("n_links"))
    )
    # Components are labelled by their largest node, so take the bitwise complement to get the smallest id instead.
    components = connected_components(
        edges.select(*map(bitwise_not, edges.columns)).toDF("a", "b")
    )
    labels = components.select(*map(bitwise_not, components.columns)).toDF(
        "representative", "class_id"
    )
    clusters = lookup_join(
        members,
        materialize(degrees.join(labels, "representative", "left")),
        ["representative"],
    )
    return clusters.select(
        "doc_id", coalesce("class_id", "representative").alias("class_id"), "n_links"
    )


def _hash_anchor_chains(words: Column, config: SpotSignatureConfig) -> Column:
    """Hash each anchor together with its chain, skipping anchors that no content word follows."""
    skip_words = sorted({*config.anchors, *config.stop_words})
    content_positions = array_compact(
        transform(words, lambda word, pos: when(~word.isin(skip_words), pos))
    )

    def hash_preceding_anchors(positions: Column, pos: Column, index: Column) -> Column:
        """Return the signatures of the anchors between content words `index - 1` and `index`."""
        gap = pos - coalesce(get(positions, index - 1), lit(-1)) - 1
        anchors = F.filter(
            F.slice(words, pos - gap + 1, gap), lambda word: word.isin(*config.anchors)
        )
        chain = [
            get(words, get(positions, index + step * config.distance))
            for step in range(config.chain)
        ]
        return when(
            gap > 0, transform(anchors, lambda anchor: xxhash64(anchor, *chain))
        )

    def hash_all_anchors(positions: Column) -> Column:
        return transform(
            positions, lambda pos, index: hash_preceding_anchors(positions, pos, index)
        )

    return flatten(array_compact(let(content_positions, hash_all_anchors)))


def _find_candidate_pairs(sets: DataFrame, threshold: float) -> DataFrame:
    """Find candidate pairs in the same or adjacent length partitions, using prefix and positional filtering.

    With signatures ordered rarest first, the overlap of two sets is bounded by the number of signatures remaining in
    either one from their first shared signature onward. This keeps frequent signatures out of the join.
    """
    signatures = _parse_signatures(F.col("fingerprint"))
    sized = sets.select(
        "set", F.size(signatures).alias("size"), signatures.alias("signatures")
    )
    postings = materialize(
        sized.select("set", "size", explode("signatures").alias("signature"))
    )
    shared = postings.groupBy("signature").count().filter(F.col("count") > 1)
    frequency_window = Window.partitionBy("set").orderBy(desc("count"), "signature")
    ranked = lookup_join(postings, shared, ["signature"]).withColumn(
        "left", row_number().over(frequency_window)
    )
    prefixes = ranked.filter(F.col("left") >= threshold * F.col("size") - _EPSILON)
    partition = length_partition(F.col("size"), threshold).alias("partition")
    index = materialize(
        prefixes.select(
            "signature", partition, struct("size", "set", "left").alias("short")
        )
    )
    probe_partition = explode(array(F.col("partition") - 1, "partition")).alias(
        "partition"
    )
    probes = index.select("signature", probe_partition, F.col("short").alias("long"))
    can_match = least("short.left", "long.left") >= _min_overlap(
        F.col("short.size"), F.col("long.size"), threshold
    )
    pairs = many_to_many_join(index, probes, ["signature", "partition"]).filter(
        (F.col("short") < F.col("long")) & can_match
    )
    return pairs.select("short.set", F.col("long.set").alias("other_set")).distinct()


def _parse_signatures(serialized: Column) -> Column:
    return when(serialized != "", split(serialized, " ")).otherwise(
        array().cast("array<string>")
    )


def _min_overlap(size: Column, other_size: Column, threshold: float) -> Column:
    return threshold / (1 + threshold) * (size + other_size) - _EPSILON
