"""A Bloom filter for key sets that are too large to broadcast, built and probed using only SQL functions.

Each key sets a few bits of one 64-bit word. Building the filter is therefore a `bit_or` with map-side partial
aggregation, and probing it is one broadcast lookup. It uses two bytes per key regardless of key width, with a
false positive rate of about 0.5%. Spark only injects runtime Bloom filters when a small table has a selective
predicate, which a plain key set does not have.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
    when,
    xxhash64,
)

from fiberbooks.sources.scratch import materialize

MAX_BYTES = 128 << 20
BITS_PER_KEY = 16
# With fewer bits, most keys outside the set would be false positives.
MIN_BITS_PER_KEY = 3
_NUM_HASH_FUNCTIONS = 4
_WORDS_PER_LINE = 16
_LINE_BITS = 64 * _WORDS_PER_LINE


@dataclass(frozen=True)
class BloomFilter:
    """A filter materialized as at most `size` lines (word arrays). Probed columns must match the original key types."""

    keys: Sequence[str]
    lines: DataFrame
    size: int

    def candidates(self, df: DataFrame) -> DataFrame:
        """Return all rows whose key is in the set, plus a few false positives, without a shuffle."""
        return self._probe(df, "left_semi")

    def strangers(self, df: DataFrame) -> DataFrame:
        """Return the complement of `candidates`: rows whose key is definitely not in the set."""
        return self._probe(df, "left_anti")

    def _probe(self, df: DataFrame, how: str) -> DataFrame:
        line, word, mask = _hash_to_address([df[key] for key in self.keys], self.size)
        might_contain = (line == self.lines["line"]) & (
            self.lines["words"][word].bitwiseAND(mask) == mask
        )
        return df.join(broadcast(self.lines), might_contain, how)


def bloom_filter(keys_df: DataFrame, max_bytes: int = MAX_BYTES) -> BloomFilter | None:
    """Build a Bloom filter from materialized distinct keys. Return None if `max_bytes` is too small to be effective."""
    num_keys = keys_df.count()
    num_lines = min(
        math.ceil(max(num_keys, 1) * BITS_PER_KEY / _LINE_BITS),
        8 * max_bytes // _LINE_BITS,
    )
    if num_lines * _LINE_BITS < max(num_keys, 1) * MIN_BITS_PER_KEY:
        return None
    addresses = keys_df.select(
        *_hash_to_address([keys_df[key] for key in keys_df.columns], num_lines)
    ).toDF("line", "word", "mask")
    words = (
        bit_or(when(col("word") == word, col("mask")).otherwise(0))
        for word in range(_WORDS_PER_LINE)
    )
    return BloomFilter(
        keys_df.columns,
        materialize(addresses.groupBy("line").agg(array(*words).alias("words"))),
        num_lines,
    )


def _hash_to_address(
    keys: Sequence[Column], num_lines: int
) -> tuple[Column, Column, Column]:
    """Return a key's line index, word index and bit mask, each derived from different bits of a single hash."""
    key_hash = xxhash64(*keys)

    def extract_bit_field(index: int, num_values: int) -> Column:
        return shiftright(key_hash, 6 * index).bitwiseAND(num_values - 1).cast("int")

    bits = (
        call_function("shiftleft", lit(1).cast("bigint"), extract_bit_field(i, 64))
        for i in range(_NUM_HASH_FUNCTIONS)
    )
    line = shiftrightunsigned(key_hash, 6 * (_NUM_HASH_FUNCTIONS + 1)) % num_lines
    return (
        line,
        extract_bit_field(_NUM_HASH_FUNCTIONS, _WORDS_PER_LINE),
        reduce(lambda mask, bit: mask.bitwiseOR(bit), bits),
    )
