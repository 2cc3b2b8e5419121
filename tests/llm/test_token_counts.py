"""Tests for trie-based token counts against a reference unigram tokenizer."""

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers.models import Unigram

from fiberbooks.llm import queries
from fiberbooks.llm.tasks import resolve_tokenizer_path
from fiberbooks.llm.token_counts import (
    ScoreTrie,
    UnigramModel,
    count_tokens,
    load_ranked_pieces,
)
from tests.builders import to_multiset, make_df, to_dict
from tests.llm.texts import EDGE_CASE_TEXTS, numbered, prose


@pytest.fixture(scope="module")
def model():
    return load_ranked_pieces(resolve_tokenizer_path(queries.PIECE_MODEL))


@pytest.mark.parametrize("batch_bytes", [1, 1 << 20])
def test_counts_match_reference_tokenizer_on_full_texts(model, batch_bytes):
    min_score = min(model.scores.values())
    fallback_pieces = [
        ("<unk>", min_score),
        *((f"<0x{byte:02X}>", min_score) for byte in range(256)),
    ]
    reference_tokenizer = Unigram(
        [*fallback_pieces, *model.scores.items()], unk_id=0, byte_fallback=True
    )
    texts = [
        *EDGE_CASE_TEXTS,
        *map(prose, range(30)),
        prose(0, 20_000).replace(" ", ""),
    ]
    expected = [
        len(reference_tokenizer.tokenize(model.normalize(text or ""))) for text in texts
    ]
    assert to_dict(
        count_tokens(numbered(texts), model, batch_bytes), "doc_id", "n_tokens"
    ) == dict(enumerate(expected))


def test_trie_scores_shared_prefix_once_and_breaks_ties_by_longest_last_token():
    trie = ScoreTrie(
        UnigramModel({"a": -1.0, "b": -1.0, "ab": -2.0, "abc": -9.0, "c": -1.0}, str)
    )
    assert [trie.insert(word) for word in ("ab", "abb", "abc", "abé")] == [1, 2, 2, 3]
    assert trie.nodes == 5


def test_rejects_pieces_that_span_words():
    with pytest.raises(ValueError, match="span words"):
        UnigramModel({"of▁the": -1.0}, str)


def test_handles_duplicate_rows_column_collisions_and_empty_input(model):
    docs = make_df(
        "doc_id bigint, text string, n_tokens string, row int",
        *[(None, "the cat", "old", 1)] * 2,
    )
    assert to_multiset(count_tokens(docs, model)) == {(None, "the cat", 2, 1, 2): 2}
    assert count_tokens(numbered([]), model).collect() == []


def test_query_approximates_bpe_token_count(spark, small_data):
    texts = to_dict(
        spark.read.parquet(f"{small_data}/documents.parquet"), "doc_id", "text"
    )
    counts = to_dict(queries.token_counts(spark, small_data), "doc_id", "n_tokens")
    bpe_ids = SentencePieceProcessor(
        model_file=resolve_tokenizer_path(queries.PIECE_MODEL)
    ).encode(list(texts.values()))
    assert counts.keys() == texts.keys()
    assert sum(counts.values()) == pytest.approx(sum(map(len, bpe_ids)), rel=0.05)
