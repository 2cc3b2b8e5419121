"""Fuzzy matching of strings within an edit distance of one, without a cross join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    length,
    levenshtein,
    lit,
    sequence,
    substr,
    when,
    xxhash64,
)


def join_within_one_edit(
    left: DataFrame, left_col: str, right: DataFrame, right_col: str
) -> DataFrame:
    """Join rows whose strings have a Levenshtein distance of at most one, adding the distance as `edits`.

    Strings must be distinct and non-empty on each side, and the two sides must not share column names.

    Each string gets one blocking key per character, with that character replaced by a wildcard. Left strings also
    get keys for each wildcard insertion and each deletion; deletions match the unmodified right string. Strings
    that share a key differ in only one position, so block size is bounded by the alphabet size, and every
    candidate pair is a match.
    """
    left_text = col(left_col)
    position = col("_place")
    left_patterns = array(
        when(position < length(left_text), _pattern(left_text, position, skip=1)),
        _pattern(left_text, position, skip=0),
        xxhash64(concat(*_split_at_position(left_text, position, skip=1))),
    )
    probe_df = _explode_positions(left, left_col).select(
        *left.columns, explode(left_patterns).alias("_pattern")
    )
    right_text = col(right_col)
    right_pattern = when(
        position < length(right_text), _pattern(right_text, position, skip=1)
    ).otherwise(xxhash64(right_text))
    index_df = _explode_positions(right, right_col).select(
        *right.columns, right_pattern.alias("_pattern")
    )
    candidates = probe_df.join(index_df, "_pattern").drop("_pattern").distinct()
    # Verify the distance to guard against hash collisions; levenshtein returns -1 above the threshold.
    return candidates.withColumn("edits", levenshtein(left_text, right_text, 1)).filter(
        col("edits") >= 0
    )


def _explode_positions(df: DataFrame, text_col: str) -> DataFrame:
    return df.withColumn("_place", explode(sequence(lit(0), length(text_col))))


def _split_at_position(
    text: Column, position: Column, skip: int
) -> tuple[Column, Column]:
    return F.left(text, position), substr(text, position + skip + 1)


def _pattern(text: Column, position: Column, skip: int) -> Column:
    return xxhash64(position, *_split_at_position(text, position, skip))
