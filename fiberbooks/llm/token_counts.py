"""Token counting for a unigram vocabulary, using Viterbi segmentation with prefix scores shared through a trie.

The best segmentation of a prefix does not depend on what follows it. Each task therefore inserts a batch's distinct
pre-tokens into a trie and computes each node's forward score once, no matter how many pre-tokens share it. Counts
at terminal nodes are stored, and a text's token count is the sum over its pre-tokens. No shuffle is needed.
"""

import math
import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from fiberbooks.llm.corpus import valid_utf8_text, with_fields
from fiberbooks.llm.segments import BATCH_BYTES, Segments, common_prefix_length
from fiberbooks.llm.tasks import arrow_column

# SentencePiece encodes a space as ▁. No piece has one after another character, so tokens never span pre-tokens.
PRE_TOKEN = re.compile("▁*[^▁]+|▁+")
# Log-probability penalty for an out-of-vocabulary character, relative to the rarest piece, as in SentencePiece.
UNKNOWN_PENALTY = 10.0
# Mandelbrot's correction to Zipf's law. Without it, two top-ranked pieces would often outscore a whole-word piece.
RANK_OFFSET = 300


@dataclass(frozen=True)
class UnigramModel:
    """Log probabilities of pieces. With `byte_fallback`, an unknown character counts as one token per UTF-8 byte."""

    scores: Mapping[str, float]
    normalize: Callable[[str], str]
    byte_fallback: bool = True

    def __post_init__(self) -> None:
        if not all(map(PRE_TOKEN.fullmatch, self.scores)):
            raise ValueError("Pieces must not span words.")


@cache
def load_ranked_pieces(path: str) -> UnigramModel:
    """Load a SentencePiece BPE model as a unigram vocabulary.

    A BPE model ranks its pieces but has no probabilities, so these are derived from the ranks using Zipf's law. Token
    counts are exact for the resulting unigram model and closely approximate those from the BPE merges.
    """
    processor = SentencePieceProcessor(model_file=path)
    ids = range(processor.get_piece_size())
    special_checks = (
        processor.is_control,
        processor.is_unknown,
        processor.is_byte,
        processor.is_unused,
    )
    pieces = [
        processor.id_to_piece(i)
        for i in ids
        if not any(is_special(i) for is_special in special_checks)
    ]
    total = sum(1 / rank for rank in range(RANK_OFFSET, RANK_OFFSET + len(pieces)))
    scores = {
        piece: -math.log(rank * total)
        for rank, piece in enumerate(pieces, start=RANK_OFFSET)
    }
    return UnigramModel(
        scores, processor.Normalize, byte_fallback=any(map(processor.is_byte, ids))
    )


def count_tokens(
    docs: DataFrame, model: UnigramModel, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Add `n_pre_tokens` and `n_tokens`, the length of each text's most likely segmentation.

    Ties are broken by the longest final token. Null or empty text has no tokens, and duplicate rows get identical
    counts. `batch_bytes` sets roughly how much text shares a trie and does not affect the counts.
    """
    broadcast = docs.sparkSession.sparkContext.broadcast(model)

    def make_counter() -> Callable[[pa.Array], pa.Array]:
        trie = ScoreTrie(broadcast.value)
        normalize = broadcast.value.normalize

        def count_batch(texts: pa.Array) -> pa.Array:
            normalized = pa.array(
                (normalize(text.as_py()) for text in texts), pa.string()
            )
            pre_tokens = Segments(normalized, _find_pre_token_boundaries)
            counts = pre_tokens.counts(), pre_tokens.sums(
                [trie.insert(pre_token) for pre_token in pre_tokens.distinct]
            )
            return pa.StructArray.from_arrays(counts, ["n_pre_tokens", "n_tokens"])

        return count_batch

    schema = "n_pre_tokens bigint, n_tokens bigint"
    return with_fields(
        docs,
        arrow_column(
            docs.sparkSession, make_counter, valid_utf8_text(), schema, batch_bytes
        ),
    )


class ScoreTrie:
    """A trie of pre-tokens. Each node holds the score and token count of the best segmentation of its prefix.

    Pre-tokens inserted in sorted order never revisit an earlier branch, so only the path from the root to the
    most recent terminal node is kept, as a list of nodes.
    """

    def __init__(self, model: UnigramModel):
        # Index every suffix of every piece, so the search for pieces ending at a node can stop at the first miss.
        suffixes = {
            piece[start:]: -math.inf
            for piece in model.scores
            for start in range(1, len(piece))
        }
        self._scores = suffixes | dict(model.scores)
        self._unknown_score = min(model.scores.values()) - UNKNOWN_PENALTY
        self._byte_fallback = model.byte_fallback
        self._latest = ""
        self._forward = [0.0]
        self._tokens = [0]
        self.nodes = 0

    def insert(self, pre_token: str) -> int:
        """Insert a pre-token, reusing the prefix it shares with the previous one, and return its token count."""
        get_score = self._scores.get
        forward_scores = self._forward
        token_counts = self._tokens
        prefix_len = common_prefix_length(self._latest, pre_token)
        del forward_scores[prefix_len + 1 :], token_counts[prefix_len + 1 :]
        for end, character in enumerate(pre_token[prefix_len:], start=prefix_len + 1):
            score = get_score(character, -math.inf)
            n_char_tokens = 1
            if score == -math.inf:
                score = self._unknown_score
                n_char_tokens = len(character.encode()) if self._byte_fallback else 1
            best_score = forward_scores[-1] + score
            best_count = token_counts[-1] + n_char_tokens
            for start in range(end - 2, -1, -1):
                if (score := get_score(pre_token[start:end])) is None:
                    break
                if (path_score := forward_scores[start] + score) >= best_score:
                    best_score = path_score
                    best_count = token_counts[start] + 1
            forward_scores.append(best_score)
            token_counts.append(best_count)
        self._latest = pre_token
        self.nodes += len(pre_token) - prefix_len
        return token_counts[-1]


def _find_pre_token_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of pre-token boundaries, one at the start of each run of ▁."""
    marker = "▁".encode()
    padded = np.pad(data, (0, len(marker)))
    is_start = np.logical_and.reduce(
        [padded[shift : shift + len(data)] == byte for shift, byte in enumerate(marker)]
    )
    is_start[len(marker) :] &= ~is_start[: -len(marker)]
    return is_start[1:]
