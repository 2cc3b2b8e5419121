"""An inverted index from aligned token pairs to the documents that contain them, stored as compressed bitmaps.

Documents are numbered and grouped into blocks by number. For each pair and block, bit plane 0 marks the documents that
contain the pair, and the higher planes encode the number of additional occurrences in binary. Popcounts therefore give
both document frequencies and link counts, and the same postings map those counts back to the documents. This avoids
creating a row per (pair, document), and a pair that appears in every document is distributed across all blocks.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    floor,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.group import GroupedData

from fiberbooks.functions.billing import zero_if_null
from fiberbooks.llm.bitmaps import BLOCK_SIZE, Bitmaps
from fiberbooks.llm.corpus import unpack_rows
from fiberbooks.llm.tasks import ship_package, slice_batches
from fiberbooks.llm.token_alignment import PAIR_BASE
from fiberbooks.operators.joins import lookup_join
from fiberbooks.sources.scratch import materialize

_BIT_PLANES = 32
_BITMAPS_SCHEMA = (
    "block bigint, pair bigint, plane bigint, summary bigint, words array<bigint>"
)
# Number of hash partitions for each block's pairs, and the batch size in bytes for processing its documents.
_PARTS_PER_BLOCK = 8
_SLICE_BYTES = 4 << 20


@dataclass(frozen=True)
class PairIndex:
    """The materialized `rows` with their document `number`, the posting `bitmaps`, and the per-pair `counts`.

    `counts` has `a_id`, `b_id`, the number of `documents` and `links` with that pair, and a `best` flag for pairs with
    the highest document frequency for their `a_id`, including ties. The best pairs map one vocabulary to the other.
    """

    rows: DataFrame
    bitmaps: DataFrame
    counts: DataFrame

    def scored_rows(self) -> DataFrame:
        """Return each row with `n_best` (best-pair link count) and `count_sum` (sum of `documents` over its links)."""
        postings = lookup_join(
            self.bitmaps.drop("size"),
            self.counts.select("pair", "documents", "best"),
            ["pair"],
        )
        partial_scores = _group_by_partition(postings).applyInArrow(
            _score_partition, "number bigint, n_best bigint, count_sum bigint"
        )
        scores = partial_scores.groupBy("number").agg(
            F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum")
        )
        scored = self.rows.join(scores, "number", "left")
        return unpack_rows(
            scored, n_best=zero_if_null("n_best"), count_sum=zero_if_null("count_sum")
        )


def index_pairs(aligned: DataFrame) -> PairIndex:
    """Build an inverted index from the `pairs` and `times` columns produced by `align_tokens`.

    All other columns are materialized, so drop any that are not needed first. Every row counts as a document,
    including duplicates and rows without an id. A row without tokens appears in no bitmap and scores 0.
    """
    ship_package(aligned.sparkSession.sparkContext)
    payload = struct("*").dropFields("pairs", "times")
    doc_number = monotonically_increasing_id()
    numbered_docs = materialize(
        aligned.select(
            payload.alias("row"), doc_number.alias("number"), "pairs", "times"
        )
    )
    fragments = numbered_docs.drop("row").mapInArrow(_invert, _BITMAPS_SCHEMA)
    bitmaps = materialize(
        _group_by_partition(fragments).applyInArrow(
            _merge_partition, f"{_BITMAPS_SCHEMA}, size bigint"
        )
    )
    return PairIndex(
        numbered_docs.select("row", "number"), bitmaps, _aggregate_pair_counts(bitmaps)
    )


def _aggregate_pair_counts(bitmaps: DataFrame) -> DataFrame:
    pair = col("pair")
    plane = col("plane")
    size = col("size")
    link_count = call_function(
        "shiftleft", size, greatest(plane - 1, lit(0)).cast("int")
    )
    pair_totals = bitmaps.groupBy(pair).agg(
        F.sum(when(plane == 0, size)).alias("documents"),
        F.sum(link_count).alias("links"),
    )
    counts = materialize(
        pair_totals.withColumns(
            {"a_id": floor(pair / PAIR_BASE), "b_id": pair % PAIR_BASE}
        )
    )
    max_doc_counts = counts.groupBy("a_id").agg(F.max("documents").alias("highest"))
    is_best = (col("documents") == col("highest")).alias("best")
    return materialize(
        lookup_join(counts, max_doc_counts, ["a_id"]).select(
            "pair", "a_id", "b_id", "documents", "links", is_best
        )
    )


def _group_by_partition(bitmaps: DataFrame) -> GroupedData:
    return bitmaps.withColumn(
        "part", pmod(xxhash64("pair"), lit(_PARTS_PER_BLOCK))
    ).groupBy("block", "part")


def _invert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Convert each batch of documents to partial bitmaps, each covering the batch's documents within one block."""
    for batch in slice_batches(batches, _SLICE_BYTES):
        blocks = batch["number"].to_numpy() // BLOCK_SIZE
        for block in np.unique(blocks):
            block_docs = batch.filter(blocks == block)
            doc_offsets = np.repeat(
                block_docs["number"].to_numpy() % BLOCK_SIZE,
                block_docs["pairs"].value_lengths().to_numpy(),
            )
            keys = block_docs["pairs"].flatten().to_numpy() * _BIT_PLANES
            # The lowest bit marks the pair as present; the higher bits count its additional occurrences.
            encoded_counts = (
                2 * block_docs["times"].flatten().to_numpy().astype(np.int64) - 1
            )
            for plane in range(int(encoded_counts.max(initial=0)).bit_length()):
                set_indices = np.flatnonzero(encoded_counts & 1 << plane > 0)
                yield _bitmaps_to_arrow(
                    Bitmaps.of(keys[set_indices] + plane, doc_offsets[set_indices]),
                    block,
                )


def _merge_partition(fragments: pa.Table) -> pa.Table:
    merged = _bitmaps_from_arrow(fragments).merged()
    return pa.table(
        _bitmaps_to_arrow(merged, fragments["block"][0].as_py()).append_column(
            "size", merged.sizes()
        )
    )


def _score_partition(postings: pa.Table) -> pa.Table:
    bitmap_indices, doc_offsets = _bitmaps_from_arrow(postings).members()
    plane_weights = 1 << np.maximum(postings["plane"].to_numpy() - 1, 0)
    n_best, count_sum = np.zeros((2, BLOCK_SIZE), np.int64)
    np.add.at(
        n_best,
        doc_offsets,
        (plane_weights * postings["best"].to_numpy())[bitmap_indices],
    )
    np.add.at(
        count_sum,
        doc_offsets,
        (plane_weights * postings["documents"].to_numpy())[bitmap_indices],
    )
    scored_offsets = np.flatnonzero(count_sum)
    doc_numbers = postings["block"][0].as_py() * BLOCK_SIZE + scored_offsets
    return pa.table(
        {
            "number": doc_numbers,
            "n_best": n_best[scored_offsets],
            "count_sum": count_sum[scored_offsets],
        }
    )


def _bitmaps_to_arrow(bitmaps: Bitmaps, block: int) -> pa.RecordBatch:
    pairs, planes = np.divmod(bitmaps.keys, _BIT_PLANES)
    words = pa.ListArray.from_arrays(
        bitmaps.offsets().astype(np.int32), bitmaps.words.view(np.int64)
    )
    columns = [
        np.full(len(pairs), block),
        pairs,
        planes,
        bitmaps.summaries.view(np.int64),
        words,
    ]
    return pa.record_batch(columns, ["block", "pair", "plane", "summary", "words"])


def _bitmaps_from_arrow(table: pa.Table) -> Bitmaps:
    keys = table["pair"].to_numpy() * _BIT_PLANES + table["plane"].to_numpy()
    words = table["words"].combine_chunks().flatten().to_numpy()
    return Bitmaps(
        keys, table["summary"].to_numpy().view(np.uint64), words.view(np.uint64)
    )
