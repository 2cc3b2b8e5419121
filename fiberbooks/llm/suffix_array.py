"""Suffix array and longest common prefix (LCP) construction over a table of sequences, using only DataFrame operations.

Suffixes are sorted by prefix doubling (Manber and Myers, 1993): the ranks of two adjacent substrings of `prefix_len`
symbols determine the rank of the substring twice that long. A sequence drops out of the loop once all its suffixes
are fully ranked, so later iterations process only the few sequences with long repeats.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    lag,
    last,
    lead,
    lit,
    monotonically_increasing_id,
    sequence,
    struct,
    when,
    zip_with,
)

from fiberbooks.operators.joins import lookup_join
from fiberbooks.operators.merge import union_all
from fiberbooks.operators.ordered import OrderedGroups
from fiberbooks.sources.scratch import materialize

POSITION = ["sequence", "offset"]
SUFFIX_ORDER = ["ranks", *POSITION]
_END_SENTINEL = -1


def build_suffix_array(symbols: DataFrame) -> DataFrame:
    """Build a suffix array from rows of `sequence`, a zero-based `offset` and a non-negative `symbol`.

    Each row represents the suffix from that offset to the end of its sequence. Adds `ranks`, so that sorting by
    `SUFFIX_ORDER` gives the suffix array, and `lcp`, the length of the prefix shared with the preceding suffix.
    When `lcp` is nonzero, `previous` holds that suffix's position.
    """
    neighbours = OrderedGroups(
        _rank_suffixes(symbols), ["symbol"], SUFFIX_ORDER, sampled=1.0
    ).with_previous("previous")
    return _with_lcp(neighbours).select(*symbols.columns, "ranks", "previous", "lcp")


def _rank_suffixes(symbols: DataFrame) -> DataFrame:
    """Add each suffix's `length` and the `ranks` of its first 1, 2, 4, ... symbols, until its order is resolved."""
    window = Window.partitionBy("sequence")
    length = count("*").over(window) - col("offset")
    rank = col("symbol").cast("bigint")
    suffixes = symbols.withColumns(
        {"length": length, "rank": rank, "ranks": array(rank), "tied": length > 1}
    )
    finished, prefix_len = [], 1
    while True:
        next_rank = lead("rank", prefix_len, _END_SENTINEL).over(
            window.orderBy("offset")
        )
        suffixes = materialize(
            suffixes.withColumns(
                {"next_rank": next_rank, "active": F.max("tied").over(window)}
            )
        )
        finished.append(
            suffixes.filter(~col("active")).select(*symbols.columns, "length", "ranks")
        )
        active = suffixes.filter("active")
        if active.isEmpty():
            return union_all(finished)
        prefix_len *= 2
        ranks = when(col("tied"), array_append("ranks", col("name"))).otherwise(
            col("ranks")
        )
        reranked = lookup_join(
            active, _assign_pair_ranks(active, prefix_len), ["rank", "next_rank"]
        )
        suffixes = reranked.withColumns(
            {"ranks": ranks, "rank": col("name"), "tied": col("shared")}
        )
        suffixes = suffixes.drop("name", "shared")


def _assign_pair_ranks(suffixes: DataFrame, prefix_len: int) -> DataFrame:
    """Rank the distinct rank pairs in sort order. Gaps are allowed, so no task needs another task's row count."""
    is_tied = (count("*") > 1) & (F.max("length") > prefix_len)
    pairs = suffixes.groupBy("rank", "next_rank").agg(is_tied.alias("shared"))
    return materialize(
        pairs.orderBy("rank", "next_rank").withColumn(
            "name", monotonically_increasing_id()
        )
    )


def _with_lcp(neighbours: DataFrame) -> DataFrame:
    """Add `lcp`, comparing symbols only for irreducible values (Kärkkäinen, Manzini and Puglisi, 2009).

    The first rank at which two adjacent suffixes differ bounds their LCP within a factor of two. If the suffixes
    starting one symbol earlier are also adjacent, the LCP is one less than theirs. The remaining (irreducible)
    values sum to O(n log n).
    """
    window = Window.partitionBy("sequence").orderBy("offset")
    equal_ranks = zip_with(
        "ranks", "previous.ranks", lambda rank, prev_rank: rank.eqNullSafe(prev_rank)
    )
    mismatch_pos = array_position(equal_ranks, False)
    trivial_lcp = (
        when(isnull("previous"), 0)
        .when(mismatch_pos == 0, col("length"))
        .when(mismatch_pos == 2, 1)
    )
    diagonal = struct(
        "previous.sequence", (col("previous.offset") - col("offset")).alias("shift")
    )
    needs_comparison = trivial_lcp.isNull() & ~lag(diagonal).over(window).eqNullSafe(
        diagonal
    )
    min_lcp = when(needs_comparison, F.pow(2, mismatch_pos - 2).cast("int"))
    previous = col("previous").dropFields("ranks")
    bounded = materialize(
        neighbours.withColumns(
            {"evident": trivial_lcp, "at_least": min_lcp, "previous": previous}
        )
    )
    match_end = col("offset") + coalesce("evident", "compared")
    lcp = last(match_end, ignorenulls=True).over(window) - col("offset")
    return bounded.join(_find_first_mismatch(bounded), POSITION, "left").withColumn(
        "lcp", lcp.cast("int")
    )


def _find_first_mismatch(bounded: DataFrame) -> DataFrame:
    """Find the first relative offset, starting from `at_least`, where a suffix and its predecessor differ or end."""
    step = explode(sequence("at_least", 2 * col("at_least") - 1)).alias("step")
    probes = bounded.filter(isnotnull("at_least")).select(*POSITION, "previous", step)
    for side, prefix in (("own", ""), ("other", "previous.")):
        join_keys = {
            "within": col(f"{prefix}sequence"),
            "at": col(f"{prefix}offset") + col("step"),
        }
        symbols = bounded.select(*POSITION, "symbol").toDF(*join_keys, side)
        probes = probes.withColumns(join_keys).join(symbols, list(join_keys), "left")
    is_match = coalesce(col("own") == col("other"), lit(False))
    return (
        probes.filter(~is_match).groupBy(*POSITION).agg(F.min("step").alias("compared"))
    )
