"""Test that BPE encoding by prefix dynamic programming matches tiktoken, including after appends and edits."""

import hashlib
import random
import struct

import pytest
import tiktoken
from pyspark.sql.functions import col, lit

from fiberbooks.llm import byte_bpe, queries
from fiberbooks.llm.tasks import resolve_tokenizer_path
from tests.builders import to_multiset, make_df, to_dict
from tests.llm.texts import EDGE_CASE_TEXTS, numbered, prose

FRAGMENTS = [
    "a",
    "aa",
    "b",
    "the",
    "ing",
    " ",
    " ",
    "  ",
    "\n",
    "'",
    "'s",
    "l",
    "re",
    "0",
    "00",
    "é",
    "😀",
    "=",
    "-",
    "中",
]


def random_text(rng: random.Random, max_fragments: int) -> str:
    return "".join(rng.choices(FRAGMENTS, k=rng.randint(0, max_fragments)))


def make_tiktoken_encoder(vocabulary):
    pattern = byte_bpe.PRETOKEN_PATTERN.pattern
    return tiktoken.Encoding(
        "own", pat_str=pattern, mergeable_ranks=vocabulary.ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def vocabulary():
    return byte_bpe.load_vocabulary(resolve_tokenizer_path(queries.BPE_RANKS))


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_encode_matches_tiktoken_and_round_trips(name):
    vocabulary = byte_bpe.load_vocabulary(resolve_tokenizer_path(name))
    rng = random.Random(0)
    runs = [
        char * length for char in "a=-0 .\n" for length in (2, 3, 5, 31, 64, 65, 1000)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *runs,
        *(random_text(rng, 40) for _ in range(1500)),
        prose(0, 30_000).replace(" ", ""),
    ]
    result = byte_bpe.decode(byte_bpe.encode(numbered(texts), vocabulary), vocabulary)
    encode = make_tiktoken_encoder(vocabulary)
    expected = [
        (encode(text or ""), len(encode(text or "")), (text or "").encode())
        for text in texts
    ]
    assert to_dict(result, "doc_id", "ids", "n_tokens", "decoded") == dict(
        enumerate(expected)
    )


def test_incremental_edits_and_appends_match_full_reencoding(vocabulary):
    rng, rows = random.Random(1), []
    for doc_id in range(2000):
        text = random_text(rng, 20)
        start, end = sorted(rng.randint(0, len(text)) for _ in range(2))
        rows.append(
            (
                doc_id,
                text,
                start,
                rng.choice([start, end]),
                random_text(rng, 3),
                random_text(rng, 3),
            )
        )
    docs = make_df(
        "doc_id bigint, text string, start int, end int, new string, tail string", *rows
    )
    encoded = byte_bpe.encode_editable(docs, vocabulary)
    edited = byte_bpe.edit(encoded, vocabulary, col("start"), col("end"), col("new"))
    result = to_dict(
        byte_bpe.append(edited, vocabulary, col("tail")),
        "doc_id",
        "text",
        "ids",
        "last_tokens",
    )
    texts = [
        text[:start] + new + text[end:] + tail
        for _, text, start, end, new, tail in rows
    ]
    last_tokens = to_dict(
        byte_bpe.encode_editable(numbered(texts), vocabulary), "doc_id", "last_tokens"
    )
    encode = make_tiktoken_encoder(vocabulary)
    assert result == {
        doc_id: (text, encode(text), last_tokens[doc_id])
        for doc_id, text in enumerate(texts)
    }


def test_edit_reuses_cached_tokens_for_unchanged_words(vocabulary):
    # Use a synthetic `last_tokens` table with one token per byte to show which entries the edit does not recompute.
    text = "first second third"
    byte_ids = [vocabulary.ranks[bytes([byte])] for byte in text.encode()]
    df = make_df("text string, last_tokens array<int>", (text, byte_ids))
    ids = byte_bpe.edit(df, vocabulary, lit(6), lit(11), lit("wor")).first().ids
    assert ids == [*byte_ids[:5], vocabulary.ranks[b" word"], *byte_ids[-6:]]


def test_edit_handles_nulls_and_out_of_range_bounds(vocabulary):
    schema = "doc_id int, text string, last_tokens array<int>, start int, end int, new string"
    df = make_df(
        schema,
        (0, "ab", None, -5, 1, "x"),
        (1, "ab", None, 9, 0, "x"),
        (2, None, None, None, None, None),
    )
    result = byte_bpe.edit(df, vocabulary, col("start"), col("end"), col("new"))
    assert to_dict(result, "doc_id", "text") == {0: "xb", 1: "abx", 2: ""}


def test_unknown_ids_decode_to_null(vocabulary):
    df = make_df(
        "n int, ids array<int>", (0, None), (1, [64, None]), (2, [10**6]), (3, [64])
    )
    assert to_dict(byte_bpe.decode(df, vocabulary), "n", "decoded") == {
        0: b"",
        1: None,
        2: None,
        3: b"a",
    }


def test_encode_handles_duplicate_rows_column_collisions_and_empty_input(vocabulary):
    docs = make_df(
        "doc_id bigint, text string, n_tokens string, result int",
        *[(None, "a b", "old", 1)] * 2,
    )
    encoded = byte_bpe.encode_checked(docs, vocabulary)
    assert to_multiset(encoded, "doc_id", "n_tokens", "result", "round_trips") == {
        (None, 2, 1, True): 2
    }
    assert byte_bpe.encode(numbered([]), vocabulary).collect() == []


def test_vocabulary_rejects_tokens_unreachable_by_merges():
    with pytest.raises(ValueError, match="not a merge"):
        byte_bpe.Vocabulary(
            {bytes([byte]): byte for byte in range(256)} | {b"abc": 256}
        )


def test_round_trip_query_hashes_ids_and_decoded_text(spark, small_data, vocabulary):
    encode = make_tiktoken_encoder(vocabulary)
    expected = {}
    for doc_id, text in to_dict(
        spark.read.parquet(f"{small_data}/documents.parquet"), "doc_id", "text"
    ).items():
        ids = encode(text)
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (struct.pack(f"<{len(ids)}I", *ids), text.encode())
        )
        expected[doc_id] = (len(ids), *digests)
    result = queries.byte_bpe_round_trip(spark, small_data)
    assert (
        to_dict(result, "doc_id", "n_tokens", "ids_sha256", "decoded_sha256")
        == expected
    )
