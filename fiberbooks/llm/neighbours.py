"""Attach the next document's values to each document without an unpartitioned window."""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, get, lag, lit, struct, when

from fiberbooks.llm.corpus import bounded_sample, text_or_empty
from fiberbooks.operators.ordered import with_sorted_count
from fiberbooks.operators.skew import get_shuffle_partitions

_BLOCKS_PER_TASK = 16


def with_next_document(docs: DataFrame, **values: Column) -> DataFrame:
    """Return `doc_id`, `text`, the `values` derived from them, and the next document's text and values as `next`.

    Documents are ordered by id and then text, both descending. The order wraps around, so a single document is its
    own successor. Null text is treated as empty and a null id as the smallest; if all ids are null, the last document
    has a null `next`.

    Rows are range-partitioned into blocks using sampled ids. Each block's boundary document is replicated to the
    following block with `guest = 1`, so texts are shuffled only once and each value is computed once, after the
    shuffle.
    """
    ids = docs.select("doc_id").dropna()
    sampled_ids = bounded_sample(
        ids, _BLOCKS_PER_TASK * get_shuffle_partitions(docs), "doc_id"
    ).union(ids.agg(F.max("doc_id")))
    boundaries = sorted({row.doc_id for row in sampled_ids.dropna().collect()})
    rows = docs.select(
        "doc_id",
        text_or_empty().alias("text"),
        lit(np.array(boundaries, np.int64)).alias("cuts"),
    )
    with_block = with_sorted_count(
        rows,
        "block",
        "cuts",
        lambda boundary: boundary < col("doc_id"),
        len(boundaries),
    )
    is_boundary = get("cuts", col("block")) == col("doc_id")
    replica_flag = explode(when(is_boundary, lit([0, 1])).otherwise(lit([0]))).alias(
        "guest"
    )
    replicated = with_block.select("doc_id", "text", "block", replica_flag)
    partitioned = replicated.withColumn(
        "block", (col("block") + col("guest")) % max(len(boundaries), 1)
    ).repartition("block")
    window = Window.partitionBy("block").orderBy(desc("guest"), "doc_id", "text")
    with_next = partitioned.withColumns(values).withColumn(
        "next", lag(struct("text", *values)).over(window)
    )
    return with_next.filter("guest = 0").select("doc_id", "text", *values, "next")
