"""Token alignment by byte range between a byte-level BPE tokenizer (A) and a SentencePiece model (B).

A group ends wherever both tokenizers end a token at the same byte. Two tokens are linked if their byte ranges overlap.
Texts are split into segments where A's pattern is guaranteed to split and no piece of B can span the boundary, mostly
around words. Each distinct segment is tokenized and aligned once per task, and per-text results are assembled in Arrow.
"""

import os
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property, lru_cache
from itertools import pairwise
from pathlib import Path
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit, when
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, pre_tokenizers

from fiberbooks.llm.corpus import valid_utf8_text, with_fields
from fiberbooks.llm.segments import to_binary_array, to_offsets_and_bytes
from fiberbooks.llm.tasks import SLICE_BYTES, arrow_column

# A token pair is packed into one integer: A's id * PAIR_BASE + B's id.
PAIR_BASE = 1 << 20
_COUNT_COLUMNS = ["n_a", "n_b", "n_groups", "n_links"]
_RESULT_SCHEMA = ", ".join(
    [
        *(f"{name} bigint" for name in _COUNT_COLUMNS),
        "groups string, pairs array<bigint>, times array<int>",
    ]
)
_TOKEN_IDS_TYPE = pa.list_(pa.int64())
_PIECE_SPACE = "▁"
_MAX_CACHE_BYTES = 32 << 20
_SEGMENT_BATCH_SIZE = 2048
# Bytes that cannot start a whitespace character: printable ASCII, and all UTF-8 lead bytes except those of U+0085,
# U+00A0, U+1680, U+2000 to U+205F and U+3000.
_IS_WORD_START = np.array(
    [
        0x20 < byte < 0x7F or byte > 0xC2 and not 0xE1 <= byte <= 0xE3
        for byte in range(256)
    ]
)
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
_IS_PUNCTUATION = np.array([chr(byte) in punctuation for byte in range(256)])


@dataclass(frozen=True)
class TokenizerPair:
    """The contents of A's JSON file and B's model file."""

    byte_level: bytes
    pieces: bytes


def load_tokenizer_pair(byte_level_path: str, sentencepiece_path: str) -> TokenizerPair:
    """Load both tokenizer files. Raise `ValueError` if a tokenizer is unsupported or its vocabulary is too large."""
    pair = TokenizerPair(
        Path(byte_level_path).read_bytes(), Path(sentencepiece_path).read_bytes()
    )
    _sides(pair)
    return pair


def align_tokens(docs: DataFrame, tokenizers: TokenizerPair) -> DataFrame:
    """Tokenize each text with both tokenizers, with a leading space and no special tokens, and add alignment columns.

    Adds the counts `n_a`, `n_b`, `n_groups` and `n_links`; `groups`, as token ids in the form `a1,a2|b1;a3|b2,b3`; and
    the distinct linked `pairs` in ascending order, with their counts in `times`. A text gets zero counts and empty
    values if it is null or empty, or if either tokenizer's tokens do not round-trip to its bytes. Long texts are not
    truncated, duplicate rows get identical results, and no shuffle is needed.
    """
    broadcast = docs.sparkSession.sparkContext.broadcast(tokenizers)
    prefixed = when(col("text") != "", concat(lit(" "), valid_utf8_text())).otherwise(
        ""
    )
    aligned = arrow_column(
        docs.sparkSession,
        lambda: _Aligner(broadcast.value),
        prefixed,
        _RESULT_SCHEMA,
        SLICE_BYTES,
    )
    return with_fields(docs, aligned)


@dataclass(frozen=True)
class _TokenizerAdapter:
    """A tokenizer's segment encoding function and its mapping from token id to bytes."""

    encode: Callable[[list[str]], Sequence[list[int]]]
    spellings: pa.Array

    @cached_property
    def spans(self) -> np.ndarray:
        """A 256 x 256 lookup table of whether each byte bigram occurs within any token."""
        table = np.zeros((256, 256), bool)
        for bigram in {
            pair for token in self.spellings.to_pylist() for pair in pairwise(token)
        }:
            table[bigram] = True
        return table

    def ids(self, segments: pa.Array) -> pa.Array:
        batches = (
            segments.slice(i, _SEGMENT_BATCH_SIZE).to_pylist()
            for i in range(0, len(segments), _SEGMENT_BATCH_SIZE)
        )
        return pa.chunked_array(
            [pa.array(self.encode(batch), _TOKEN_IDS_TYPE) for batch in batches],
            _TOKEN_IDS_TYPE,
        ).combine_chunks()

    def spelled(self, ids: pa.Array) -> pa.Array:
        return _join_strings(ids.offsets, self.spellings.take(ids.values), b"")

    def ends(self, ids: pa.Array) -> np.ndarray:
        return np.cumsum(pc.binary_length(self.spellings.take(ids.values)).to_numpy())


class _Aligner:
    """Aligns batches of texts, caching segment alignments until the cache exceeds its size limit."""

    def __init__(self, tokenizers: TokenizerPair):
        self._sides = _sides(tokenizers)
        self._known = self._align(pa.array([], pa.string()))

    def __call__(self, texts: pa.Array) -> pa.Array:
        segments, segment_offsets = _split_segments(texts, self._sides[1].spans)
        aligned = self._recall(segments.dictionary)
        text_idx, segment_idx = (
            np.repeat(np.arange(len(texts)), np.diff(segment_offsets)),
            segments.indices.to_numpy(),
        )
        is_invalid = np.zeros(len(texts), bool)
        is_invalid[text_idx[aligned["n_a"].to_numpy()[segment_idx] == 0]] = True
        text_idx, segment_idx = (
            text_idx[~is_invalid[text_idx]],
            segment_idx[~is_invalid[text_idx]],
        )

        text_range = np.arange(len(texts) + 1)
        rows = aligned.take(segment_idx)
        counts = [
            np.bincount(text_idx, rows[name].to_numpy(), len(texts)).astype(np.int64)
            for name in _COUNT_COLUMNS
        ]
        groups = _join_strings(
            np.searchsorted(text_idx, text_range), rows["groups"], ";"
        )
        link_keys = (
            np.repeat(text_idx * PAIR_BASE**2, rows["n_links"].to_numpy())
            + rows["links"].flatten().to_numpy()
        )
        unique_keys, freqs = np.unique(link_keys, return_counts=True)
        pair_offsets = np.searchsorted(unique_keys, text_range * PAIR_BASE**2)
        list_cols = [
            _to_list_array(pair_offsets, values)
            for values in (unique_keys % PAIR_BASE**2, freqs.astype(np.int32))
        ]
        return pa.StructArray.from_arrays(
            [*counts, groups, *list_cols], [*_COUNT_COLUMNS, "groups", "pairs", "times"]
        )

    def _recall(self, segments: pa.Array) -> pa.RecordBatch:
        """Return the alignments of distinct segments in input order, computing and storing any cache misses."""
        if self._known.nbytes > _MAX_CACHE_BYTES:
            self._known = self._known.slice(0, 0)
        input_idx = (
            pc.index_in(self._known["segment"], segments).fill_null(-1).to_numpy()
        )
        cache_idx = np.full(len(segments), -1)
        cache_idx[input_idx[input_idx >= 0]] = np.flatnonzero(input_idx >= 0)
        misses = np.flatnonzero(cache_idx < 0)
        cache_idx[misses] = len(self._known) + np.arange(len(misses))
        self._known = pa.concat_batches(
            [self._known, self._align(segments.take(misses))]
        )
        return self._known.drop_columns("segment").take(cache_idx)

    def _align(self, segments: pa.Array) -> pa.RecordBatch:
        """Align segments as one concatenated text, each ending a group. Those that fail to round-trip get no tokens."""
        encoded = [side.ids(segments) for side in self._sides]
        round_trips = (
            pc.equal(side.spelled(ids), segments.view(pa.binary()))
            for side, ids in zip(self._sides, encoded)
        )
        is_valid = pc.and_(*round_trips)
        a, b = (pc.if_else(is_valid, ids, pa.scalar([], ids.type)) for ids in encoded)
        token_ends = [side.ends(ids) for side, ids in zip(self._sides, (a, b))]
        boundaries = np.append(0, token_ends[0])[a.offsets.to_numpy()]

        # Each byte range between consecutive token ends, from either side, lies in one token of each and forms one link.
        end_counts = np.bincount(np.concatenate(token_ends))
        link_ends = np.flatnonzero(end_counts > 0)
        group_ends = np.flatnonzero(end_counts == 2)
        linked_ids = [
            ids.values.to_numpy()[np.searchsorted(ends, link_ends)]
            for ids, ends in zip((a, b), token_ends)
        ]
        side_groups = (
            _join_strings(
                np.searchsorted(ends, np.append(0, group_ends), "right"),
                ids.values.cast(pa.string()),
                ",",
            )
            for ids, ends in zip((a, b), token_ends)
        )
        group_offsets, link_offsets = (
            np.searchsorted(ends, boundaries, "right")
            for ends in (group_ends, link_ends)
        )
        counts = (
            np.diff(offsets).astype(np.int32)
            for offsets in (a.offsets, b.offsets, group_offsets, link_offsets)
        )
        groups = _join_strings(
            group_offsets, pc.binary_join_element_wise(*side_groups, "|"), ";"
        )
        links = _to_list_array(link_offsets, linked_ids[0] * PAIR_BASE + linked_ids[1])
        return pa.record_batch(
            [segments, *counts, groups, links],
            ["segment", *_COUNT_COLUMNS, "groups", "links"],
        )


def _split_segments(
    texts: pa.Array, piece_bigrams: np.ndarray
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the dictionary-encoded segments of the texts and each text's offset into them.

    A's pattern always splits before a space or around a newline that precedes a word, and between a letter and
    punctuation. These are the segment boundaries, except where `piece_bigrams` shows that a piece of B could span one.
    """
    text_offsets, data = to_offsets_and_bytes(texts)
    word_follows = _IS_WORD_START[data[1:]]
    is_start = np.zeros(len(data) + 1, bool)
    newline_before_word = (data[:-1] == ord("\n")) & word_follows
    is_start[:-2] = newline_before_word | (data[:-1] == ord(" ")) & word_follows
    is_start[1:-1] |= (
        newline_before_word | _IS_LETTER[data[:-1]] & _IS_PUNCTUATION[data[1:]]
    )
    splits = np.flatnonzero(is_start)
    is_start[splits[piece_bigrams[data[splits - 1], data[splits]]]] = False
    is_start[text_offsets] = True
    offsets = np.flatnonzero(is_start).astype(np.int32)
    return to_binary_array(offsets, data).view(
        pa.string()
    ).dictionary_encode(), np.searchsorted(offsets, text_offsets)


@lru_cache(maxsize=1)
def _sides(tokenizers: TokenizerPair) -> tuple[_TokenizerAdapter, _TokenizerAdapter]:
    adapters = _build_byte_level_adapter(
        tokenizers.byte_level
    ), _build_sentencepiece_adapter(tokenizers.pieces)
    if any(len(adapter.spellings) > PAIR_BASE for adapter in adapters):
        raise ValueError(f"A tokenizer may have at most {PAIR_BASE} ids.")
    return adapters


def _build_byte_level_adapter(content: bytes) -> _TokenizerAdapter:
    # Disable tokenizer parallelism by default, since Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.encode_special_tokens = True
    splitter = tokenizer.pre_tokenizer
    if not (
        isinstance(splitter, pre_tokenizers.ByteLevel)
        and splitter.use_regex
        and not splitter.add_prefix_space
    ):
        raise ValueError(
            "The first tokenizer must be a byte-level one with the standard split into words."
        )
    # The vocabulary stores visible Latin-1 bytes as is and maps the rest, in order, to code points from U+0100.
    remapped_bytes = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    to_latin = dict(enumerate(remapped_bytes, start=256))
    vocab = map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
    return _TokenizerAdapter(
        lambda texts: [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ],
        pa.array(
            [token.translate(to_latin).encode("latin-1", "replace") for token in vocab]
        ),
    )


def _build_sentencepiece_adapter(content: bytes) -> _TokenizerAdapter:
    model = SentencePieceProcessor(model_proto=content)
    if model.normalize("a  b") != " a  b".replace(" ", _PIECE_SPACE):
        raise ValueError(
            "The second tokenizer must add a leading space and keep all others."
        )
    token_bytes = [
        (
            bytes.fromhex(piece[3:5])
            if model.is_byte(piece_id)
            else piece.replace(_PIECE_SPACE, " ").encode()
        )
        for piece_id, piece in enumerate(model.id_to_piece(list(range(len(model)))))
    ]
    # A text's first segment already has the leading space. A sentinel that never merges absorbs the one the model adds.
    sentinel = chr(
        min(
            set(range(1, 128))
            - {byte for token in token_bytes if len(token) > 1 for byte in token}
        )
    )
    prefix_len = len(model.encode(sentinel))
    return _TokenizerAdapter(
        lambda texts: [
            ids[prefix_len:]
            for ids in model.encode([sentinel + text for text in texts], num_threads=1)
        ],
        pa.array(token_bytes),
    )


def _to_list_array(
    offsets: np.ndarray | pa.Array, values: np.ndarray | pa.Array
) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def _join_strings(
    offsets: np.ndarray | pa.Array, values: pa.Array, separator: str | bytes
) -> pa.Array:
    return pc.binary_join(_to_list_array(offsets, values), separator)
