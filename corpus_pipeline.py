"""Pipeline that converts raw documents into token IDs for a training data mix.

Each stage takes the Spark session, the previous stage's output and the input table directory.
Every stage except the last preserves its input columns, whatever their names. All stages accept an empty DataFrame.

    python corpus_pipeline.py SOURCE OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from fiberbooks.llm import byte_bpe
from fiberbooks.llm.corpus import read_table
from fiberbooks.llm.line_dedup import delete_repeated_runs, get_texts_before_deletion
from fiberbooks.llm.mixing import apply_mix
from fiberbooks.llm.near_dedup import drop_near_duplicates
from fiberbooks.llm.quality import MIN_WORDS, filter_by_quality
from fiberbooks.llm.queries import BPE_RANKS, plan_production_mix
from fiberbooks.llm.tasks import resolve_tokenizer_path
from fiberbooks.session import build_session
from fiberbooks.sources.files import Folder
from fiberbooks.sources.scratch import materialize

# Shuffles grow the executor heaps to their limit, leaving little memory for Arrow and the Python workers.
ARROW_BATCH_BYTES = 4 << 20
_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_MIN_WORDS_PATTERN = rf"\A(?:\s*+\S++){{{MIN_WORDS}}}"


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including null and empty texts. Duplicate rows get the same result."""
    _limit_arrow_batch_size(spark)
    return filter_by_quality(docs)


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove later occurrences of repeated line sequences, update `n_chars` and drop documents that become too short.

    Texts with no removed lines are kept unchanged, even if null, empty or short. Duplicate rows are treated as one
    document and are all retained.
    """
    deduped = delete_repeated_runs(
        docs.select("doc_id", "text", struct("*").dropFields("text").alias("rest"))
    )
    is_unchanged = col("n_removed_lines") == 0
    n_chars = when(is_unchanged, col("rest.n_chars")).otherwise(length("text"))
    updated_columns = {"text": col("text"), "n_chars": n_chars}
    columns = [
        updated_columns.get(name, col("rest")[name]).alias(name)
        for name in docs.columns
    ]
    return deduped.filter(is_unchanged | col("text").rlike(_MIN_WORDS_PATTERN)).select(
        *columns
    )


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest ID in each cluster of near duplicates.

    Line deduplication removes exactly the lines that a near duplicate shares with its original. Documents with removed
    lines are therefore also compared by their text in the input `documents` table, if it exists. Null and blank texts
    form one cluster, null IDs sort first, and duplicate rows are reduced to one.
    """
    _limit_arrow_batch_size(spark)
    if not Folder(spark, sf_dir).exists("documents.parquet"):
        return drop_near_duplicates(docs)
    original_texts = materialize(
        get_texts_before_deletion(docs, read_table(spark, sf_dir, "documents"))
    )
    return drop_near_duplicates(docs, earlier=original_texts)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target word count. Copies of a document keep its ID.

    A null source is treated as its own source, texts with no words are dropped, and duplicate rows get the same number
    of copies.
    """
    return apply_mix(docs, plan_production_mix(docs))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token `ids`, token count and round-trip decoding check for every row, including duplicates.

    A null or empty text has no tokens.
    """
    _limit_arrow_batch_size(spark)
    encoded = byte_bpe.encode_checked(
        docs, byte_bpe.load_vocabulary(resolve_tokenizer_path(BPE_RANKS))
    )
    return encoded.select("doc_id", "source", "n_tokens", "ids", "round_trips")


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    spark.conf.set(_ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", dedup_lines),
    ("near_dedup", dedup_documents),
    ("source_mix", mix_sources),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    original_batch_bytes = spark.conf.get(_ARROW_BATCH_SETTING)
    try:
        for _, stage in STAGES:
            docs = materialize(stage(spark, docs, sf_dir))
    finally:
        spark.conf.set(_ARROW_BATCH_SETTING, original_batch_bytes)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into the token ids of a training mix."
    )
    parser.add_argument("source", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new folder for the tokenized mix")
    options = parser.parse_args()
    run(build_session("corpus pipeline"), options.source).write.parquet(options.output)


if __name__ == "__main__":
    main()
