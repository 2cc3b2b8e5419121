"""Tests for token alignments and pair counts, compared token by token with library tokenization of the full text."""

import hashlib
import random
from collections import Counter
from functools import cache
from itertools import accumulate, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from fiberbooks.llm import queries
from fiberbooks.llm.bitmaps import BLOCK_SIZE, Bitmaps
from fiberbooks.llm.pair_index import index_pairs
from fiberbooks.llm.tasks import resolve_tokenizer_path
from fiberbooks.llm.token_alignment import align_tokens, load_tokenizer_pair
from tests.builders import to_multiset, make_df, to_dict
from tests.llm.texts import DOCS_SCHEMA, EDGE_CASE_TEXTS, numbered, prose

RESULT_COLUMNS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]


@pytest.fixture(scope="module")
def tokenizers():
    return load_tokenizer_pair(
        resolve_tokenizer_path(queries.BPE_TOKENIZER),
        resolve_tokenizer_path(queries.PIECE_MODEL),
    )


@cache
def libraries() -> tuple[Tokenizer, SentencePieceProcessor]:
    bpe_tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.BPE_TOKENIZER))
    bpe_tokenizer.encode_special_tokens = True
    return bpe_tokenizer, SentencePieceProcessor(
        model_file=resolve_tokenizer_path(queries.PIECE_MODEL)
    )


def reference_alignment(
    text: str | None,
) -> tuple[int, int, list[str], list[tuple[int, int]]]:
    """Return both token counts, the groups and the links by mapping every byte to its token in each tokenization."""
    bpe_tokenizer, sp_tokenizer = libraries()
    b_ids = sp_tokenizer.encode(text or "")
    piece_bytes = [
        (
            bytes([int(piece[1:-1], 16)])
            if sp_tokenizer.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )
        for token_id, piece in zip(b_ids, sp_tokenizer.id_to_piece(b_ids))
    ]
    if not text or b"".join(piece_bytes) != f" {text}".encode():
        return 0, 0, [], []
    encoded = bpe_tokenizer.encode(f" {text}", add_special_tokens=False)
    a_ids = encoded.ids
    token_lengths = [list(map(len, tokens)) for tokens in (encoded.tokens, piece_bytes)]
    byte_to_a, byte_to_b = (
        [i for i, length in enumerate([*lengths, 1]) for _ in range(length)]
        for lengths in token_lengths
    )
    boundaries = sorted(
        {0, *accumulate(token_lengths[0])} & {0, *accumulate(token_lengths[1])}
    )
    aligned_ids = (
        (
            a_ids[byte_to_a[start] : byte_to_a[end]],
            b_ids[byte_to_b[start] : byte_to_b[end]],
        )
        for start, end in pairwise(boundaries)
    )
    groups = [
        "|".join(",".join(map(str, ids)) for ids in group) for group in aligned_ids
    ]
    return (
        len(a_ids),
        len(b_ids),
        groups,
        [(a_ids[i], b_ids[j]) for i, j in set(zip(byte_to_a[:-1], byte_to_b[:-1]))],
    )


def reference_scores(texts: dict) -> tuple[dict, list[tuple]]:
    """Return the expected metrics and groups per document, and the expected counts per token pair."""
    alignments = {doc_id: reference_alignment(text) for doc_id, text in texts.items()}
    doc_counts = Counter(
        pair for *_, links in alignments.values() for pair in set(links)
    )
    max_counts = {
        a_id: count for (a_id, _), count in reversed(doc_counts.most_common())
    }
    best_pairs = {
        pair for pair, count in doc_counts.items() if count == max_counts[pair[0]]
    }
    results = {}
    for doc_id, (n_a, n_b, groups, links) in alignments.items():
        scores = sum(link in best_pairs for link in links), sum(
            doc_counts[link] for link in links
        )
        results[doc_id] = (n_a, n_b, len(groups), len(links), *scores, ";".join(groups))
    link_counts = Counter(pair for *_, links in alignments.values() for pair in links)
    return results, [
        (*pair, count, link_counts[pair], pair in best_pairs)
        for pair, count in doc_counts.items()
    ]


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.sets(
            st.tuples(st.sampled_from([0, 1, 2**50]), st.integers(0, BLOCK_SIZE - 1))
        ),
        min_size=1,
    )
)
def test_bitmap_merge_matches_set_union(member_sets):
    bitmaps = [
        Bitmaps.of(*np.array(list(members), np.int64).reshape(-1, 2).T)
        for members in member_sets
    ]
    merged = Bitmaps(
        *map(
            np.concatenate,
            zip(*((bitmap.keys, bitmap.summaries, bitmap.words) for bitmap in bitmaps)),
        )
    ).merged()
    key_indices, positions = merged.members()
    union = set().union(*member_sets)
    assert list(zip(merged.keys[key_indices], positions)) == sorted(union)
    assert dict(zip(merged.keys, merged.sizes())) == Counter(key for key, _ in union)
    assert len(merged.words) == len({(key, position // 64) for key, position in union})


def test_edge_case_random_and_long_texts_match_brute_force_across_blocks(
    tokenizers, no_broadcast
):
    rng = random.Random(0)
    fragments = [
        *" \n\n\t\r.,'_!7sé中😀\xa0\x85 　\x1c\x00",
        " ",
        "  ",
        "the",
        " it",
        "'ll",
        "<s>",
        "<0x41>",
        "://",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 12)))
        for _ in range(2 * BLOCK_SIZE)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        " ",
        "a ▁ sign is not spelled",
        prose(0, 250_000),
        "ha" * 3000,
        *[prose(1)] * 3,
    ]
    index = index_pairs(align_tokens(numbered(texts).coalesce(1), tokenizers))
    expected_results, expected_counts = reference_scores(dict(enumerate(texts)))
    assert (
        to_dict(index.scored_rows(), "doc_id", *RESULT_COLUMNS, "groups")
        == expected_results
    )
    assert to_multiset(index.counts.drop("pair")) == to_multiset(expected_counts)


def test_counts_duplicate_rows_separately_and_handles_column_collisions(tokenizers):
    rows = [*[(None, "the", "old", 1, 2, 3)] * 2, (1, None, None, 4, 5, 6)]
    docs = make_df(
        f"{DOCS_SCHEMA}, n_best string, pairs int, number int, row int", *rows
    )
    scored_df = index_pairs(align_tokens(docs, tokenizers)).scored_rows()
    assert to_multiset(scored_df, "number", "row", *RESULT_COLUMNS) == {
        (2, 3, 1, 1, 1, 1, 1, 2): 2,
        (5, 6, 0, 0, 0, 0, 0, 0): 1,
    }


@pytest.mark.parametrize("texts", [[], [None, "", "▁"]], ids=["no rows", "no tokens"])
def test_input_without_tokens_returns_no_pairs(tokenizers, texts):
    index = index_pairs(align_tokens(numbered(texts), tokenizers))
    assert (
        index.counts.count(),
        to_multiset(index.scored_rows(), "count_sum", "groups"),
    ) == (0, to_multiset([(0, "")] * len(texts)))


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        load_tokenizer_pair(
            resolve_tokenizer_path("word_bpe_49k.json"),
            resolve_tokenizer_path(queries.PIECE_MODEL),
        )


def test_query_matches_brute_force(spark, small_data):
    results, _ = reference_scores(
        to_dict(spark.read.parquet(f"{small_data}/documents.parquet"), "doc_id", "text")
    )
    expected = {
        doc_id: (*counts, groups and hashlib.sha256(groups.encode()).hexdigest())
        for doc_id, (*counts, groups) in results.items()
    }
    assert (
        to_dict(
            queries.token_alignment(spark, small_data),
            "doc_id",
            *RESULT_COLUMNS,
            "groups_sha256",
        )
        == expected
    )
