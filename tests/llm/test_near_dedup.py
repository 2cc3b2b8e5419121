"""Test near-duplicate clustering against a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from fiberbooks.llm import near_dedup, order_minhash, queries, tiles
from fiberbooks.llm.near_dedup import drop_near_duplicates, cluster_near_duplicates
from fiberbooks.llm.order_minhash import OrderMinHash, edit_distance, hash_words
from tests.builders import to_multiset, make_df, to_dict
from tests.llm.texts import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    edited,
    numbered,
    prose,
    split_words,
)


def reference_edit_distance(first, second) -> int:
    second, offsets = np.array(second), np.arange(len(second) + 1)
    row = offsets
    for i, item in enumerate(first, start=1):
        row = np.concatenate(
            [[i], np.minimum(row[1:] + 1, row[:-1] + (second != item))]
        )
        row = np.minimum.accumulate(row - offsets) + offsets
    return row[-1]


def brute_force_similar_pairs(texts: dict) -> set:
    """Return all pairs within a word edit distance of 20% of the longer text, regardless of sketches or k-mers."""
    words = {
        doc_id: split_words((text or "").lower()) for doc_id, text in texts.items()
    }
    word_counts = {doc_id: Counter(doc_words) for doc_id, doc_words in words.items()}

    def is_similar(a, b) -> bool:
        min_len, max_len = sorted((len(words[a]), len(words[b])))
        if (
            5 * min_len < 4 * max_len
            or 5 * (word_counts[a] & word_counts[b]).total() < 4 * max_len
        ):
            return False
        return (
            words[a] == words[b]
            or 5 * reference_edit_distance(*(list(map(hash, words[n])) for n in (a, b)))
            <= max_len
        )

    return {pair for pair in combinations(texts, 2) if is_similar(*pair)}


def brute_force_clusters(texts: dict, similar_pairs: set) -> dict:
    """Cluster documents into connected components, using the similar pairs that share an LSH bucket as edges."""
    buckets = {
        n: set(OrderMinHash().buckets(hash_words((text or "").encode())))
        for n, text in texts.items()
    }
    clusters = {doc_id: doc_id for doc_id in texts}
    for a, b in similar_pairs:
        if clusters[a] != clusters[b] and buckets[a] & buckets[b]:
            low, high = sorted((clusters[a], clusters[b]))
            clusters = {
                doc_id: low if cluster_id == high else cluster_id
                for doc_id, cluster_id in clusters.items()
            }
    sizes = Counter(clusters.values())
    return {
        doc_id: (cluster_id, sizes[cluster_id], cluster_id == doc_id)
        for doc_id, cluster_id in clusters.items()
    }


def assert_clusters_match_brute_force(result, texts: dict) -> None:
    actual = to_dict(result, "doc_id", "class_id", "class_size", "kept")
    similar_pairs = brute_force_similar_pairs(texts)
    assert actual == brute_force_clusters(texts, similar_pairs)
    assert (
        np.mean(
            [
                actual[a][0] == actual[b][0]
                for a, b in similar_pairs
                if texts[a] != texts[b]
            ]
        )
        >= 0.9
    )


@settings(max_examples=1000, deadline=None)
@given(
    st.lists(st.integers(0, 2), max_size=14),
    st.lists(st.integers(0, 2), max_size=14),
    st.integers(0, 15),
)
def test_banded_edit_distance_is_exact_within_band(first, second, band):
    distance = reference_edit_distance(first, second)
    assert edit_distance(np.array(first), np.array(second), band) == (
        distance if distance <= band else None
    )


def test_sketches_and_verification_depend_on_order():
    minhash = OrderMinHash(sketches=400)
    paragraphs = [prose(n, 200) for n in range(6)]
    original, reordered = (
        hash_words(" ".join(order).encode()) for order in (paragraphs, paragraphs[::-1])
    )
    modified = hash_words(edited(" ".join(paragraphs), 5, 0).encode())
    assert np.mean(minhash.buckets(original) == minhash.buckets(modified)) > 0.8
    assert np.mean(minhash.buckets(original) == minhash.buckets(reordered)) < 0.1
    assert minhash.are_alike(original, modified) and not minhash.are_alike(
        original, reordered
    )


def test_similarity_threshold_is_inclusive():
    minhash = OrderMinHash()
    words = np.arange(54, dtype=np.uint32)
    assert [minhash.are_alike(words, words[:length]) for length in (44, 43)] == [
        True,
        False,
    ]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(0, 9), min_size=5, max_size=40), st.randoms())
def test_similar_texts_share_one_of_their_rarest_words(words, rng):
    minhash = OrderMinHash()
    counts = np.array([rng.randrange(3) for _ in range(7)])
    modified = list(words)
    for _ in range(minhash.band(len(words))):
        position = rng.randrange(len(modified))
        modified[position : position + 1] = rng.choice(
            [[], [10], [11, modified[position]]]
        )
    assert set(minhash.rarest(np.array(words), counts)) & set(
        minhash.rarest(np.array(modified), counts)
    )


def test_clustering_handles_scattered_edits_and_very_long_texts():
    words = prose(0, 1000).split()
    long_text = prose(1, 150_000)
    edited_text = " ".join(
        "other" if i % 40 == 7 else word for i, word in enumerate(words)
    )
    texts = [
        " ".join(words),
        edited_text,
        long_text,
        edited(long_text, 1500, 0),
        prose(2, 150_000),
    ]
    assert to_dict(cluster_near_duplicates(numbered(texts)), "doc_id", "class_id") == {
        0: 0,
        1: 0,
        2: 2,
        3: 2,
        4: 4,
    }


def test_large_clusters_chains_and_shared_passages_match_brute_force(
    no_broadcast, monkeypatch
):
    # Buckets with few outliers generate candidate pairs directly; the rest use prefix filtering on the rarest words.
    monkeypatch.setattr(near_dedup, "MAX_OUTSIDERS", 3)
    monkeypatch.setattr(near_dedup, "POSTING_COST", -1000)
    near_threshold_texts = [
        edited(prose("hot", 120), 4 * (n % 7), n) for n in range(160)
    ]
    outlier_near_duplicates = [
        edited(text, 1, "twin") for text in near_threshold_texts[6::7]
    ]
    chain = [
        " ".join(prose("chain", 400).split()[start : start + 100])
        for start in range(0, 240, 8)
    ]
    shared_passage_texts = [
        f"{prose('passage', 70)} {prose(n, 4 + n % 30)}" for n in range(60)
    ]
    texts = [
        *near_threshold_texts,
        *outlier_near_duplicates,
        *chain,
        *shared_passage_texts,
        *[prose("copy")] * 140,
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "ONE",
        "ha " * 50,
        "ha " * 55,
        "ha " * 90,
        prose(9, 6000),
        edited(prose(9, 6000), 60, 0),
    ]
    random.Random(0).shuffle(texts)
    assert_clusters_match_brute_force(
        cluster_near_duplicates(numbered(texts)), dict(enumerate(texts))
    )


def make_near_threshold_texts(count: int) -> list[str]:
    """Generate texts near the similarity threshold: those with up to 25 unshared words match, as do a few others."""
    return [f"{prose(n, 22 + n % 12)} {prose('passage', 100)}" for n in range(count)]


def test_dominant_shared_passage_does_not_materialize_all_pairs(monkeypatch):
    texts = make_near_threshold_texts(200)
    captured = []
    materialize = near_dedup.materialize
    monkeypatch.setattr(
        near_dedup,
        "materialize",
        lambda df: captured.append(materialize(df)) or captured[-1],
    )
    assert_clusters_match_brute_force(
        cluster_near_duplicates(numbered(texts)), dict(enumerate(texts))
    )
    assert max(df.count() for df in captured) < 10 * len(texts)


def test_finds_matches_across_tile_boundaries(monkeypatch):
    monkeypatch.setattr(tiles, "STRIPE_TEXTS", 7)
    monkeypatch.setattr(tiles, "BLOCK_WORDS", 5000)
    dissimilar = [f"{prose(n, 32)} {prose('passage', 100)}" for n in range(100, 120)]
    texts = [
        *make_near_threshold_texts(40),
        *dissimilar,
        *(f"{edited(text, 4, 0)} {prose('end', 5)}" for text in dissimilar),
    ]
    texts += [
        " ".join(
            "x" if i < 32 and i % 4 == 0 else word for i, word in enumerate(t.split())
        )
        for t in dissimilar
    ]
    assert_clusters_match_brute_force(
        cluster_near_duplicates(numbered(texts)), dict(enumerate(texts))
    )


def test_tile_computes_fewer_edit_distances_than_texts(monkeypatch):
    texts = [hash_words(text.encode()) for text in make_near_threshold_texts(200)]
    calls = []
    monkeypatch.setattr(
        order_minhash,
        "edit_distance",
        lambda *args: calls.append(args) or edit_distance(*args),
    )
    edges = list(
        OrderMinHash().links(
            texts, np.arange(len(texts)), *np.triu_indices(len(texts), 1)
        )
    )
    assert len(texts) // 3 <= len(edges) <= len(calls) < len(texts)


@settings(max_examples=500, deadline=None)
@given(
    st.lists(st.integers(0, 3), max_size=14), st.lists(st.integers(0, 3), max_size=14)
)
def test_shared_word_count_and_edit_distance_lower_bound_are_exact_for_short_texts(
    first, second
):
    texts = [np.array(words, np.uint32) for words in (first, second)]
    (shared_count,) = order_minhash.count_shared_words(
        texts, np.array([0]), np.array([1])
    )
    assert shared_count == (Counter(first) & Counter(second)).total()
    assert order_minhash.edit_distance_lower_bound(*texts) == reference_edit_distance(
        first, second
    )


def test_tile_matches_texts_too_long_for_bit_vectors():
    text = prose(0, 20_000)
    texts = [
        hash_words(variant.encode())
        for variant in (text, f"start {edited(text, 50, 0)} end")
    ]
    assert list(
        OrderMinHash().links(texts, np.array([5, 6]), np.array([0]), np.array([1]))
    ) == [(5, 6)]


def test_keeps_one_row_per_cluster_with_edge_case_ids_and_column_collisions(
    no_broadcast,
):
    expected = [
        (1, prose(1), "k", 1),
        (1, prose(2), None, 2),
        (None, prose(3), "k", 3),
        (5, None, "k", 4),
    ]
    duplicates = [
        *[expected[0]] * 2000,
        (2, f"{prose(1)} more", "k", 5),
        (0, prose(3), "k", 6),
        (6, " ", "k", 7),
    ]
    assert to_multiset(
        drop_near_duplicates(
            make_df(f"{DOCS_SCHEMA}, key string, row int", *duplicates, *expected)
        )
    ) == to_multiset(expected)


def test_drops_duplicates_when_earlier_texts_have_wider_id_type():
    expected = [(1, prose(1)), (4, prose(4))]
    docs = make_df("doc_id int, text string", *expected, (2, prose(1)), (3, prose(3)))
    assert to_multiset(
        drop_near_duplicates(
            docs, earlier=make_df(DOCS_SCHEMA, (3, f"{prose(1)} more"))
        )
    ) == to_multiset(expected)


def test_empty_input_returns_no_rows():
    assert cluster_near_duplicates(numbered([])).collect() == []


def test_near_duplicates_query_matches_brute_force(spark, data_root):
    data_dir = data_root / "sf0.01"
    texts = to_dict(
        spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id", "text"
    )
    assert_clusters_match_brute_force(
        queries.near_duplicates(spark, str(data_dir)), texts
    )
