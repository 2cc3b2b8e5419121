"""Tests for spot signatures and pruned similarity matching against a brute-force reference."""

import re
from itertools import combinations

import pytest
from pyspark.sql.functions import col, concat

from fiberbooks.llm import queries
from fiberbooks.llm.spot_signatures import (
    ANCHORS,
    STOP_WORDS,
    compare_with_edits,
    fingerprint,
    likeness,
    match_fingerprints,
    with_fingerprints,
)
from tests.builders import to_multiset, make_df, to_dict
from tests.llm.texts import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    edited,
    numbered,
    prose,
    uses_python_udf,
)


def signatures(text):
    words = re.findall(r"(?:[^\W_]|́)+", (text or "").lower())
    signature_set = set()
    for i, word in enumerate(words):
        chain = [
            candidate
            for candidate in words[i : i + 60]
            if candidate not in ANCHORS + STOP_WORDS
        ][:5:2]
        if word in ANCHORS and chain:
            signature_set.add((word, *chain))
    return frozenset(signature_set or words or ([text] if text else []))


def jaccard(left, right):
    return 1.0 if left == right else len(left & right) / len(left | right)


def test_likeness_returns_jaccard_similarity_or_zero_below_threshold():
    pairs = [(prose(i, 150), edited(prose(i, 150), 3 * i, i)) for i in range(20)]
    pairs += [
        (prose(0, 100), prose(0, length)) for length in (20, 35, 99, 250, 400, 20_000)
    ]
    pairs += [
        *combinations(EDGE_CASE_TEXTS, 2),
        ("home | shop | cart", "Home, shop!"),
        ("???", "!!!"),
        ("the", "the a"),
    ]
    pairs_df = make_df(
        "n int, one string, other string", *((i, *pair) for i, pair in enumerate(pairs))
    )
    fingerprints = pairs_df.select(
        "n", *(fingerprint(col(column)).alias(column) for column in ("one", "other"))
    )
    result = fingerprints.withColumn(
        "likeness", likeness(col("one"), col("other"), 0.3)
    )
    exact_scores = [
        jaccard(signatures(left), signatures(right)) for left, right in pairs
    ]
    assert to_dict(result, "n", "likeness") == {
        i: score if score >= 0.3 else 0 for i, score in enumerate(exact_scores)
    }
    assert not uses_python_udf(result)


def test_fingerprint_ignores_boilerplate_without_anchors():
    fingerprints = to_dict(
        with_fingerprints(
            numbered([prose(1), f"Home | Shop | Login\n{prose(1)}", None])
        ),
        "doc_id",
        "fingerprint",
    )
    assert fingerprints[0] == fingerprints[1] != fingerprints[2] == ""


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_matching_finds_every_similar_pair_of_distinct_fingerprints(threshold):
    texts = [edited(prose(i % 4, 60 + 15 * (i % 7)), i % 5, i) for i in range(120)] + [
        None,
        "",
        prose(0),
    ] * 3
    members, links = match_fingerprints(with_fingerprints(numbered(texts)), threshold)
    signature_sets = list(map(signatures, texts))
    representatives = {
        doc_id: signature_sets.index(signature_set)
        for doc_id, signature_set in enumerate(signature_sets)
    }
    scored_pairs = (
        (a, b, jaccard(signature_sets[a], signature_sets[b]))
        for a, b in combinations(sorted(set(representatives.values())), 2)
    )
    assert to_dict(members, "doc_id", "representative") == representatives
    assert (
        to_multiset(links)
        == to_multiset(pair for pair in scored_pairs if pair[2] >= threshold)
        != {}
    )


def test_handles_duplicate_rows_column_collisions_and_empty_input():
    docs = make_df(
        f"{DOCS_SCHEMA}, fingerprint int, set int",
        *[(1, "the cat", 5, 6)] * 2,
        (None, "the cat", 5, 6),
    )
    members, links = match_fingerprints(with_fingerprints(docs))
    assert (to_multiset(members), links.count()) == ({(1, 1): 2}, 0)
    assert [
        df.count() for df in match_fingerprints(with_fingerprints(numbered([])))
    ] == [0, 0]


@pytest.mark.parametrize("size", [0, 1, 400])
def test_similarity_to_edited_and_next_text_is_exact_with_null_duplicate_and_negative_ids(
    size,
):
    texts = [
        None,
        "",
        *(f"{prose(seed, 150)} {prose('shared', 12)}" for seed in range(397)),
        prose(0, 20_000),
    ]
    rows = [
        (i // 2 - 9 if i % 50 else None, text) for i, text in enumerate(texts[:size])
    ]
    sorted_rows = sorted(
        (doc_id is not None, doc_id or 0, text or "") for doc_id, text in rows
    )
    expected = [
        (
            doc_id if has_id else None,
            *(
                jaccard(signatures(text), signatures(other))
                for other in (text + adjacent_text, adjacent_text)
            ),
        )
        for (has_id, doc_id, text), (*_, adjacent_text) in zip(
            sorted_rows, sorted_rows[-1:] + sorted_rows
        )
    ]
    result = compare_with_edits(
        make_df(f"{DOCS_SCHEMA}, next int, block int", *rows), concat
    )
    assert to_multiset(result, "doc_id", "near_edited", "near_next") == to_multiset(
        expected
    )
    assert not uses_python_udf(result)


def test_query_matches_brute_force(spark, data_root):
    data_dir = data_root / "sf0.01"
    texts = to_dict(
        spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id", "text"
    )
    signature_sets, class_ids, link_counts = (
        {doc_id: signatures(text) for doc_id, text in texts.items()},
        {doc_id: doc_id for doc_id in texts},
        to_multiset([]),
    )
    for a, b in combinations(texts, 2):
        if (
            not signature_sets[a].isdisjoint(signature_sets[b])
            and jaccard(signature_sets[a], signature_sets[b]) >= 0.8
        ):
            link_counts.update((a, b))
            min_id, max_id = sorted((class_ids[a], class_ids[b]))
            class_ids = {
                doc_id: min_id if class_id == max_id else class_id
                for doc_id, class_id in class_ids.items()
            }
    result = to_dict(
        queries.spot_signature_matches(spark, str(data_dir)),
        "doc_id",
        "class_id",
        "n_links",
    )
    assert result == {
        doc_id: (class_ids[doc_id], link_counts[doc_id]) for doc_id in texts
    }
