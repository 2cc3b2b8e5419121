"""Byte-level BPE using dynamic programming over prefixes.

A token sequence is the BPE encoding of its bytes if and only if the same holds for every adjacent pair. Each prefix
of a pretoken therefore has exactly one valid last token: the one that can follow the last token of the preceding
prefix. With that token stored for each byte, any prefix's encoding is recovered by backtracking through the table,
an append processes only the new bytes, and an edit re-encodes only the surrounding words.

Token ids match tiktoken without special tokens. Rows are encoded independently, so there is no shuffle and
duplicate rows get identical ids. Null text is treated as empty and has no tokens. Letters added in a Unicode
version newer than tiktoken's are pretokenized as letters here.
"""

import base64
import math
from array import array
from collections.abc import Callable, Mapping, Sequence
from functools import cache, lru_cache
from itertools import accumulate
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    length,
    lit,
    size,
    struct,
)
from pyspark.sql.types import StructType

from fiberbooks.llm.corpus import valid_utf8_text, with_fields
from fiberbooks.llm.segments import (
    BATCH_BYTES,
    Segments,
    to_binary_array,
    common_prefix_length,
    to_offsets_and_bytes,
)
from fiberbooks.llm.tasks import arrow_column, python_column

# Pretokenization pattern for the rank files. Each match (a pretoken) is encoded separately.
PRETOKEN_PATTERN = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# A pretoken always ends where whitespace begins, and the two sides are split independently.
_NEXT_BOUNDARY = regex.compile(r"\S\s")
_PREVIOUS_BOUNDARY = regex.compile(r"\S\s", regex.REVERSE)
_WHITE_SPACE = regex.findall(r"\s", "".join(map(chr, range(0x3001))))
_PAIR_CACHE_SIZE = 1 << 17


class Vocabulary:
    """A BPE vocabulary: tokens by rank, with the merge pair that produces each."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("A byte-level vocabulary needs a token for every byte.")
        self.ranks = dict(ranks)
        self.tokens = {rank: token for token, rank in ranks.items()}
        self._halves = {
            rank: self._last_merge(token)
            for token, rank in ranks.items()
            if len(token) > 1
        }
        self._merged = {pair: rank for rank, pair in self._halves.items()}
        self.longest_ending_in = [1] * 256
        for token in ranks:
            self.longest_ending_in[token[-1]] = max(
                self.longest_ending_in[token[-1]], len(token)
            )

    def can_follow(self, left: int, right: int) -> bool:
        """Return whether a token pair is the BPE encoding of its concatenated bytes.

        Merges are undone in reverse order. The pair is invalid if the parts at the token boundary would at any point
        have merged before the merge just undone; ties go to the leftmost merge.
        """
        rank_limit = math.inf
        while self._merged.get((left, right), math.inf) >= rank_limit:
            if left in self._halves and (left > right or right not in self._halves):
                rank_limit, left = left, self._halves[left][1]
            elif right in self._halves:
                rank_limit = right + 1
                right = self._halves[right][0]
            else:
                return True
        return False

    def _last_merge(self, token: bytes) -> tuple[int, int]:
        parts = [token[index : index + 1] for index in range(len(token))]
        while len(parts) > 2:
            ranks = [
                self.ranks.get(left + right, math.inf)
                for left, right in zip(parts, parts[1:])
            ]
            if min(ranks) > self.ranks[token]:
                raise ValueError(
                    f"The token {token!r} is not a merge of tokens with lower ranks."
                )
            merge_index = ranks.index(min(ranks))
            parts[merge_index : merge_index + 2] = [
                parts[merge_index] + parts[merge_index + 1]
            ]
        return self.ranks[parts[0]], self.ranks[parts[1]]


@cache
def load_vocabulary(path: str) -> Vocabulary:
    """Load a `.tiktoken` file with one base64 token and its rank per line. Executors receive it by broadcast."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    return Vocabulary(
        {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}
    )


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add each text's token `ids` and token count, `n_tokens`."""
    encoded = _apply_codec(
        docs,
        vocabulary,
        lambda codec, texts: [codec.encode(texts)],
        valid_utf8_text(),
        "ids array<int>",
    )
    return encoded.withColumn("n_tokens", size("ids").cast("bigint"))


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add the `decoded` bytes of each row's `ids`: empty for a null list, null if an id is null or unknown."""
    ids = coalesce("ids", F.array()).cast("array<bigint>")
    return _apply_codec(
        df,
        vocabulary,
        lambda codec, id_lists: [codec.decode(id_lists)],
        ids,
        "decoded binary",
    )


def encode_checked(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Like `encode`, but also decode in the same pass and set `round_trips` to whether the result matches the text."""

    def encode_and_compare(codec: _BpeCodec, texts: pa.Array) -> list[pa.Array]:
        ids = codec.encode(texts)
        return [ids, pc.equal(codec.decode(ids), texts.cast(pa.binary()))]

    encoded = _apply_codec(
        docs,
        vocabulary,
        encode_and_compare,
        valid_utf8_text(),
        "ids array<int>, round_trips boolean",
    )
    return encoded.withColumn("n_tokens", size("ids").cast("bigint"))


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode and decode in one pass: add `packed_ids` (little-endian, 32 bits each) and their `decoded` bytes."""

    def encode_and_decode(codec: _BpeCodec, texts: pa.Array) -> list[pa.Array]:
        ids = codec.encode(texts)
        packed = ids.values.to_numpy().astype("<i4", copy=False)
        return [
            to_binary_array(packed.itemsize * ids.offsets.to_numpy(), packed),
            codec.decode(ids),
        ]

    return _apply_codec(
        docs,
        vocabulary,
        encode_and_decode,
        valid_utf8_text(),
        "packed_ids binary, decoded binary",
    )


def encode_editable(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add `ids` and the per-byte `last_tokens` table that `edit` and `append` use for incremental encoding."""
    return _splice_encoding(
        docs, vocabulary, lit(""), lit(None), lit(0), lit(0), valid_utf8_text()
    )


def edit(
    df: DataFrame,
    vocabulary: Vocabulary,
    start: Column,
    end: Column,
    replacement: Column,
) -> DataFrame:
    """Replace the code points in [`start`, `end`) of `encode_editable` output and update the encoding.

    Bounds are clamped to the text; a null bound means the end of the text, and a null replacement is treated as
    empty. Rows with null `last_tokens` are encoded from scratch.
    """
    return _splice_encoding(
        df, vocabulary, valid_utf8_text(), col("last_tokens"), start, end, replacement
    )


def append(df: DataFrame, vocabulary: Vocabulary, suffix: Column) -> DataFrame:
    """Append `suffix` to each text in `encode_editable` output and update the encoding."""
    return edit(df, vocabulary, lit(None), lit(None), suffix)


class _BpeCodec:
    """Dynamic-programming BPE encoder and decoder with per-task caches."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._can_follow = lru_cache(_PAIR_CACHE_SIZE)(vocabulary.can_follow)
        self._tokens = pa.array(
            map(vocabulary.tokens.get, range(max(vocabulary.tokens) + 1)), pa.binary()
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each distinct word once, in sorted order, reusing the prefix shared with the previous pretoken."""
        words = Segments(
            texts, lambda data: _build_pretoken_boundary_table()[data[:-1], data[1:]]
        )
        previous, table, encoded = b"", [], []
        for word in words.distinct:
            ids = array("i")
            for pretoken in map(str.encode, PRETOKEN_PATTERN.findall(word)):
                del table[common_prefix_length(previous, pretoken) :]
                ids.fromlist(self._read_backwards(self._extend(pretoken, table)))
                previous = pretoken
            encoded.append(ids.tobytes())
        offsets, data = to_offsets_and_bytes(words.joined(encoded))
        return pa.ListArray.from_arrays(offsets // 4, data.view(np.int32))

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten()
        in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self._tokens)))
        offsets = pc.subtract(id_lists.offsets, id_lists.offsets[0])
        return pc.binary_join(
            pa.ListArray.from_arrays(
                offsets, self._tokens.take(pc.if_else(in_range, ids, None))
            ),
            b"",
        )

    def splice(
        self, text: str, table: list[int] | None, start: int, end: int, new: str
    ) -> tuple:
        """Return the edited text, its ids and its last-token table, re-encoding only the words around the edit."""
        edited = text[:start] + new + text[end:]
        if table is None:
            return self.splice("", [], 0, 0, edited)
        before = _PREVIOUS_BOUNDARY.search(text, 0, start)
        after = _NEXT_BOUNDARY.search(text, end)
        left = before.start() + 1 if before else 0
        right = after.start() + 1 if after else len(text)
        new_table = table[: len(text[:left].encode())]
        prefix_len = len(text[:start].encode())
        old_sizes = (
            len(pretoken.encode())
            for pretoken in PRETOKEN_PATTERN.findall(text[left:right])
        )
        bounds = list(accumulate(old_sizes, initial=len(new_table)))
        old_ends = dict(zip(bounds, bounds[1:]))
        for pretoken in map(
            str.encode,
            PRETOKEN_PATTERN.findall(text[left:start] + new + text[end:right]),
        ):
            # If an old pretoken started at the same offset, reuse the table entries for the common prefix.
            pos = len(new_table)
            new_table += self._extend(
                pretoken,
                table[
                    pos : min(old_ends.get(pos, pos), prefix_len, pos + len(pretoken))
                ],
            )
        new_table += table[bounds[-1] :]
        return edited, self._read_backwards(new_table), new_table

    def _extend(self, pretoken: bytes, last_tokens: list[int]) -> list[int]:
        """Extend a partial last-token table in place to cover every prefix of the pretoken."""
        get_rank = self._vocabulary.ranks.get
        max_lengths = self._vocabulary.longest_ending_in
        can_follow = self._can_follow
        for end in range(len(last_tokens) + 1, len(pretoken) + 1):
            for start in range(max(0, end - max_lengths[pretoken[end - 1]]), end):
                token = get_rank(pretoken[start:end])
                if token is not None and (
                    start == 0 or can_follow(last_tokens[start - 1], token)
                ):
                    last_tokens.append(token)
                    break
        return last_tokens

    def _read_backwards(self, last_tokens: Sequence[int]) -> list[int]:
        ids, end = [], len(last_tokens)
        while end > 0:
            ids.append(last_tokens[end - 1])
            end -= len(self._vocabulary.tokens[ids[-1]])
        return ids[::-1]


def _splice_encoding(
    df: DataFrame,
    vocabulary: Vocabulary,
    text: Column,
    table: Column,
    start: Column,
    end: Column,
    replacement: Column,
) -> DataFrame:
    start = greatest(least(start.cast("bigint"), length(text)), lit(0))
    splice_args = struct(
        text.alias("text"),
        table.cast("array<int>").alias("table"),
        start.alias("start"),
        greatest(least(end.cast("bigint"), length(text)), start).alias("end"),
        coalesce(replacement, lit("")).alias("new"),
    )
    broadcast_vocab = df.sparkSession.sparkContext.broadcast(vocabulary)

    def make_row_fn() -> Callable[[dict], tuple]:
        codec = _BpeCodec(broadcast_vocab.value)
        return lambda fields: codec.splice(**fields)

    schema = "text string, ids array<int>, last_tokens array<int>"
    return with_fields(
        df, python_column(df.sparkSession, make_row_fn, splice_args, schema)
    )


def _apply_codec(
    df: DataFrame,
    vocabulary: Vocabulary,
    codec_fn: Callable[[_BpeCodec, pa.Array], list[pa.Array]],
    input_col: Column,
    schema: str,
) -> DataFrame:
    broadcast_vocab = df.sparkSession.sparkContext.broadcast(vocabulary)
    field_names = StructType.fromDDL(schema).names

    def make_batch_fn() -> Callable[[pa.Array], pa.Array]:
        codec = _BpeCodec(broadcast_vocab.value)
        return lambda values: pa.StructArray.from_arrays(
            codec_fn(codec, values), field_names
        )

    return with_fields(
        df, arrow_column(df.sparkSession, make_batch_fn, input_col, schema, BATCH_BYTES)
    )


@cache
def _build_pretoken_boundary_table() -> np.ndarray:
    """Build a lookup table marking the byte pairs that are a pretoken boundary regardless of context."""
    byte_values = np.arange(256)
    is_letter = np.isin(byte_values, list(ascii_letters.encode()))
    may_end_whitespace = np.isin(
        byte_values, [character.encode()[-1] for character in _WHITE_SPACE]
    )
    is_ascii = byte_values < 128
    return np.outer(is_letter, is_ascii & ~is_letter) | np.outer(
        ~may_end_whitespace, is_ascii & may_end_whitespace
    )
