"""Line-level deduplication with a suffix array, implemented entirely in DataFrame operations.

Each document is encoded as a sequence of line ids. In the suffix array, all occurrences of a run of `depth` lines form
a contiguous interval whose longest common prefix (LCP) is at least `depth`. The first occurrence in corpus order is
kept and the rest are removed. A unique line cannot be part of a repeat, so only the segments between unique lines are
indexed. Each distinct segment is indexed once, regardless of how many documents contain it.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_except,
    array_join,
    array_prepend,
    arrays_zip,
    btrim,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    dense_rank,
    explode,
    flatten,
    greatest,
    isnotnull,
    lag,
    lit,
    monotonically_increasing_id,
    posexplode,
    posexplode_outer,
    regexp_count,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from fiberbooks.functions.text import any_of
from fiberbooks.llm.corpus import (
    WHITE_SPACE,
    WORD,
    join_rows,
    let,
    unpack_rows,
    text_or_empty,
)
from fiberbooks.llm.suffix_array import POSITION, SUFFIX_ORDER, build_suffix_array
from fiberbooks.operators.joins import lookup_join, restrict_to_keys
from fiberbooks.operators.ordered import OrderedGroups
from fiberbooks.operators.skew import find_hot_keys
from fiberbooks.sources.scratch import materialize

MIN_RUN_CHARS = 50
# A single word or symbol can repeat by chance, but a line with this many words is treated as a copied phrase.
MIN_PHRASE_WORDS = 2
_WORD_WITH_LETTER = r"\p{L}[^\x20\x09-\x0D]*"
_LINE_DIGEST = ["line_high", "line_low"]
_SEGMENT_DIGEST = ["stretch_high", "stretch_low"]
_RUNS_TYPE = "array<struct<first_line:int,last_line:int>>"


def delete_repeated_runs(
    docs: DataFrame, min_chars: int = MIN_RUN_CHARS, min_words: int = MIN_PHRASE_WORDS
) -> DataFrame:
    """Remove non-trivial duplicate runs of lines, keeping the first occurrence in the corpus.

    A duplicate run of one or more lines is removed if it has at least `min_chars` characters, or a line with at least
    `min_words` words that contain a letter. Short footers are therefore removed, while a lone brace is removed only as
    part of such a run. The thresholds are independent of corpus size; `min_chars=1` removes every duplicate line.
    The corpus is ordered by `doc_id` (nulls first), then by line, so repeats within a document also count. Lines are
    trimmed for comparison and length. Blank lines are ignored when matching and removed if between deleted lines.

    Returns every row with its deduplicated `text`, the maximal `removed_runs` as zero-based line ranges,
    `n_removed_lines`, and `longest_repeat`, the line count of its longest repeat (including first occurrences).
    Text with nothing to remove, including null, is unchanged; text with every line removed becomes empty. Rows with
    the same id and text are treated as one document; other rows that share an id are ordered by text hash.
    """
    if min_chars < 1:
        raise ValueError("A run must have at least one character.")
    segments = materialize(
        _build_segments(_find_repeated_lines(docs, min_chars, min_words))
    )
    sequences = materialize(_deduplicate_segments(segments))
    suffixes = materialize(
        _with_depths(build_suffix_array(_symbols(sequences)), min_chars)
    )
    doc_repeats = _map_repeats_to_documents(
        segments, sequences.join(_find_repeats(suffixes), "sequence", "left"), min_chars
    )
    runs = coalesce("runs", array().cast(_RUNS_TYPE))
    return unpack_rows(
        join_rows(docs, _key(), materialize(doc_repeats), "left"),
        text=when(size(runs) > 0, _remove_line_runs(col("row.text"), runs)).otherwise(
            col("row.text")
        ),
        removed_runs=runs,
        n_removed_lines=aggregate(
            runs, lit(0), lambda acc, run: acc + run.last_line - run.first_line + 1
        ),
        longest_repeat=coalesce("longest_repeat", lit(0)),
    )


def get_texts_before_deletion(docs: DataFrame, originals: DataFrame) -> DataFrame:
    """Return `doc_id` and `text` for the `originals` that appear in `docs` with some lines removed."""
    line_hashes = transform(split(text_or_empty(), "\n"), lambda line: xxhash64(line))
    current_lines = docs.groupBy("doc_id").agg(F.min(line_hashes).alias("left"))
    original_lines = originals.select(
        _key().alias("key"), line_hashes.alias("lines")
    ).select("key.*", "lines")
    is_shortened = (size("left") < size("lines")) & (
        size(array_except("left", "lines")) == 0
    )
    keyed = originals.select("doc_id", "text", _key()["text_hash"].alias("text_hash"))
    matched = lookup_join(original_lines, current_lines, ["doc_id"]).filter(
        is_shortened
    )
    return restrict_to_keys(keyed, matched, ["doc_id", "text_hash"]).drop("text_hash")


def _key() -> Column:
    return struct("doc_id", xxhash64(text_or_empty()).alias("text_hash"))


def _digest(column: str, output_names: list[str]) -> list[Column]:
    """Return a 128-bit digest as two bigint columns, which Spark groups and sorts much faster than binary."""
    return [xxhash64(lit(name), column).alias(name) for name in output_names]


def _find_repeated_lines(docs: DataFrame, min_chars: int, min_words: int) -> DataFrame:
    """Return lines that occur more than once, with their id (`symbol`) and index among non-blank lines (`number`).

    A phrase counts as at least `min_chars` characters, so any run containing one meets the length threshold.
    """
    numbered = transform(
        split(text_or_empty(), "\n"),
        lambda raw, index: struct(index.alias("line"), raw.alias("raw")),
    )
    non_blank = docs.select(
        _key().alias("key"),
        F.filter(numbered, lambda line: line.raw.rlike(WORD)).alias("lines"),
    )
    entries = non_blank.select(
        "key", posexplode_outer("lines").alias("number", "entry")
    ).filter(isnotnull("number"))
    raw = col("entry.raw")
    needs_trim = any_of(
        [
            predicate(space)
            for space in WHITE_SPACE
            for predicate in (raw.startswith, raw.endswith)
        ]
    )
    trimmed = entries.withColumn(
        "content", when(needs_trim, btrim(raw, lit(WHITE_SPACE))).otherwise(raw)
    )
    length = F.length("content")
    is_short_phrase = (length < min_chars) & (
        regexp_count("content", lit(_WORD_WITH_LETTER)) >= min_words
    )
    chars = when(is_short_phrase, min_chars).otherwise(length).alias("chars")
    lines = materialize(
        trimmed.select(
            "key.*", "number", "entry.line", chars, *_digest("content", _LINE_DIGEST)
        )
    )
    duplicate_digests = lines.groupBy(*_LINE_DIGEST).count().filter(col("count") > 1)
    line_ids = materialize(
        duplicate_digests.select(
            *_LINE_DIGEST, monotonically_increasing_id().alias("symbol")
        )
    )
    repeated_lines = lookup_join(lines, line_ids, _LINE_DIGEST).drop(*_LINE_DIGEST)
    # The next step shuffles lines from duplicate rows to one task, so deduplicate first if `doc_id` is skewed.
    return (
        repeated_lines.distinct() if find_hot_keys(docs, ["doc_id"]) else repeated_lines
    )


def _build_segments(lines: DataFrame) -> DataFrame:
    """Group each document's consecutive repeated lines into one row per segment. Duplicate rows count once."""
    doc_key = ["doc_id", "text_hash"]
    window = Window.partitionBy(*doc_key).orderBy("number")
    segmented = lines.withColumns(
        {
            "stretch": col("number") - dense_rank().over(window),
            "before": lag("number", 1, -1).over(window),
        }
    )
    deduplicated = segmented.filter(col("before") != col("number"))
    entries = sort_array(collect_list(struct("line", "symbol", "chars"))).alias(
        "entries"
    )
    return (
        deduplicated.groupBy(*doc_key, "stretch")
        .agg(entries)
        .select(
            *doc_key,
            "stretch",
            col("entries.line").alias("lines"),
            col("entries.symbol").alias("symbols"),
            "entries.chars",
            *_digest("entries.symbol", _SEGMENT_DIGEST),
        )
    )


def _deduplicate_segments(segments: DataFrame) -> DataFrame:
    """Deduplicate segments and assign each a `sequence` id in order of its `first` occurrence."""
    distinct = segments.groupBy(*_SEGMENT_DIGEST, "symbols", "chars").agg(
        F.min(_place()).alias("first"), count("*").alias("copies")
    )
    return distinct.orderBy("first.doc_id", "first").withColumn(
        "sequence", monotonically_increasing_id()
    )


def _place() -> Column:
    return struct("doc_id", "text_hash", "stretch")


def _symbols(sequences: DataFrame) -> DataFrame:
    lines = arrays_zip("symbols", "chars")
    symbols = sequences.select("sequence", posexplode(lines).alias("offset", "line"))
    return symbols.select(*POSITION, col("line.symbols").alias("symbol"), "line.chars")


def _with_depths(suffixes: DataFrame, min_chars: int) -> DataFrame:
    """Add `depths`, the lengths in lines of the candidate runs starting at each suffix.

    A candidate reaches `min_chars` but falls short without its first line, or without its last. Every run that meets
    the threshold is covered by the candidates it contains, and there are at most twice as many candidates as lines.
    """
    window = Window.partitionBy("sequence").orderBy("offset")
    lookahead = collect_list(struct("offset", "chars", "total")).over(
        window.rowsBetween(0, min_chars - 1)
    )

    def is_candidate_run(last_line: Column) -> Column:
        excess_chars = last_line.total - col("total") + col("chars") - min_chars
        return (excess_chars >= 0) & (excess_chars < greatest(last_line.chars, "chars"))

    depths = transform(
        F.filter("ahead", is_candidate_run),
        lambda last_line: last_line.offset - col("offset") + 1,
    )
    with_lookahead = suffixes.withColumn(
        "total", F.sum("chars").over(window)
    ).withColumn("ahead", lookahead)
    return with_lookahead.select(*suffixes.columns, depths.alias("depths"))


def _find_repeats(suffixes: DataFrame) -> DataFrame:
    """Return per `sequence` its `longest` repeat in lines and the merged offset ranges of its duplicates (`later`)."""
    sequence_ids = explode(array("sequence", "previous.sequence")).alias("sequence")
    common_prefixes = suffixes.filter(col("lcp") > 0).select(sequence_ids, "lcp")
    longest = common_prefixes.groupBy("sequence").agg(F.max("lcp").alias("longest"))
    window = Window.partitionBy("sequence").orderBy("offset", "depth")
    end = col("offset") + col("depth")
    has_gap = col("offset") > F.max(end).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    islands = (
        _find_later_occurrences(suffixes)
        .withColumn("apart", has_gap)
        .withColumn("part", count_if("apart").over(window))
    )
    run = struct(F.min("offset").alias("start"), F.max(end).alias("end")).alias("run")
    merged_runs = (
        islands.groupBy("sequence", "part")
        .agg(run)
        .groupBy("sequence")
        .agg(collect_list("run").alias("later"))
    )
    return longest.join(merged_runs, "sequence", "left")


def _find_later_occurrences(suffixes: DataFrame) -> DataFrame:
    """Return the position and `depth` of every run except the earliest in its suffix array interval."""
    runs = suffixes.select(
        "symbol", *SUFFIX_ORDER, "lcp", explode("depths").alias("depth")
    )
    is_interval_start = (col("lcp") < col("depth")).cast("int")
    ordered_runs = OrderedGroups(runs, ["symbol", "depth"], SUFFIX_ORDER, sampled=1.0)
    intervals = ordered_runs.running_sums(interval=is_interval_start)
    earliest = intervals.groupBy("symbol", "depth", "interval").agg(
        F.min(struct(*POSITION)).alias("at")
    )
    # Join on position rather than interval so that a run shared by many sequences does not become a hot key.
    return runs.join(
        earliest.select("at.*", "depth"), [*POSITION, "depth"], "left_anti"
    )


def _map_repeats_to_documents(
    segments: DataFrame, sequences: DataFrame, min_chars: int
) -> DataFrame:
    """Join repeats back to segments and aggregate by document. Later occurrences of a segment are full duplicates."""
    num_lines = size("lines")
    num_chars = aggregate("chars", lit(0), lambda acc, x: acc + x)
    full_range = when(
        num_chars >= min_chars,
        array(struct(lit(0).alias("start"), num_lines.alias("end"))),
    )
    runs = transform(
        when(_place() == col("first"), col("later")).otherwise(full_range),
        lambda run: struct(col("lines")[run.start], col("lines")[run.end - 1]),
    )
    joined = lookup_join(segments, sequences.drop("symbols", "chars"), _SEGMENT_DIGEST)
    doc_repeats = (
        joined.withColumn("runs", runs.cast(_RUNS_TYPE))
        .groupBy("doc_id", "text_hash")
        .agg(
            sort_array(flatten(collect_list("runs"))).alias("runs"),
            F.max(when(col("copies") > 1, num_lines).otherwise(col("longest"))).alias(
                "longest_repeat"
            ),
        )
    )
    return doc_repeats.select(
        struct("doc_id", "text_hash").alias("key"), "runs", "longest_repeat"
    )


def _remove_line_runs(text: Column, runs: Column) -> Column:
    def drop_runs(lines: Column) -> Column:
        starts = array_prepend(transform(runs, lambda run: run.last_line + 1), 0)
        ends = array_append(runs["first_line"], size(lines))
        return flatten(
            zip_with(
                starts, ends, lambda start, end: F.slice(lines, start + 1, end - start)
            )
        )

    return array_join(let(split(text, "\n"), drop_runs), "\n")
