"""Queries that run each text operator with production settings on the full `documents` table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    sha2,
    size,
    transform,
    when,
)

from fiberbooks.llm import byte_bpe, mixing, pii, quality
from fiberbooks.llm.corpus import read_table
from fiberbooks.llm.line_dedup import delete_repeated_runs
from fiberbooks.llm.near_dedup import cluster_near_duplicates
from fiberbooks.llm.pair_index import index_pairs
from fiberbooks.llm.quality_classifier import fit_quality, score_quality
from fiberbooks.llm.spot_signatures import (
    match_fingerprints,
    assign_similarity_clusters,
    with_fingerprints,
)
from fiberbooks.llm.tasks import resolve_tokenizer_path
from fiberbooks.llm.token_alignment import align_tokens, load_tokenizer_pair
from fiberbooks.llm.token_counts import count_tokens, load_ranked_pieces
from fiberbooks.llm.toxicity import fit_toxicity, score_toxicity

BPE_RANKS = "byte_bpe_50k.tiktoken"
BPE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
MIX_WEIGHTS = (5, 2, 1)
MIX_SIZE_RATIO = 1.5
MIX_MAX_COPIES = 2
TOXICITY_THRESHOLD = 0.7
QUALITY_THRESHOLD = 0.7


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, whether it fails a base rule, and whether it passes all rules."""
    evaluated_df = quality.apply_quality_rules(
        _read_documents(spark, data_dir), measures=quality.METRICS
    )
    return evaluated_df.select(
        "doc_id",
        *quality.METRICS,
        quality.fails_base_rules(evaluated_df).alias("base_failed"),
        "kept",
    )


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document; return its token count and SHA-256 digests of the token ids and decoded bytes."""
    vocabulary = byte_bpe.load_vocabulary(
        resolve_tokenizer_path(BPE_RANKS, tokenizer_dir)
    )
    return byte_bpe.round_trip(_read_documents(spark, data_dir), vocabulary).select(
        "doc_id",
        (length("packed_ids") / 4).cast("bigint").alias("n_tokens"),
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def spot_signature_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match fingerprints at a similarity threshold of 0.8; return each document's cluster and match count."""
    return assign_similarity_clusters(
        *match_fingerprints(with_fingerprints(_read_documents(spark, data_dir)))
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size, its source's size and target, and the word count it contributes to the mix."""
    plan_df = plan_production_mix(read_table(spark, data_dir, "documents"))
    return plan_df.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def plan_production_mix(docs: DataFrame) -> DataFrame:
    """Plan a mix of 150% of the corpus word count, with cyclic source weights 5, 2, 1 and at most two copies per document."""
    return mixing.plan_mix(
        docs,
        mixing.assign_cyclic_weights(docs, MIX_WEIGHTS),
        MIX_SIZE_RATIO,
        MIX_MAX_COPIES,
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the pre-tokens and unigram tokens in each document."""
    model = load_ranked_pieces(resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir))
    return count_tokens(_read_documents(spark, data_dir), model).drop("text")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity. A third of the ids are flagged `held_out` and excluded from training."""
    held_out = _assign_fold(3) == 1
    docs = _read_documents(spark, data_dir)
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels").filter(~held_out))
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int")
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def pii_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base span counts by kind, a digest of its base spans, and all detected PII spans."""

    def serialize_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_base_spans(kind: str) -> Column:
        return size(
            F.filter("spans", lambda span: span.base & (span.kind == kind))
        ).cast("bigint")

    return pii.detect_pii(
        _read_documents(spark, data_dir), pii.default_span_model(spark)
    ).select(
        "doc_id",
        *(
            count_base_spans(kind).alias(f"n_{kind}")
            for kind in ("email", "ip", "card", "phone")
        ),
        sha2(serialize_spans(F.filter("spans", lambda span: span.base)), 256).alias(
            "base_sha256"
        ),
        serialize_spans(col("spans")).alias("spans"),
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate repeated runs of lines, keeping the first occurrence, and report each document's removed lines."""
    return delete_repeated_runs(_read_documents(spark, data_dir))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster and flag the one to keep in each cluster."""
    return cluster_near_duplicates(_read_documents(spark, data_dir))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for quality. A quarter of the ids are flagged `held_out` and excluded from training."""
    held_out = _assign_fold(4) == 2
    docs = _read_documents(spark, data_dir)
    weights = fit_quality(docs, read_table(spark, data_dir, "labels").filter(~held_out))
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int")
    return score_quality(docs, weights).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def token_alignment(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each document's tokens across two tokenizers and score the alignment links by document frequency."""
    tokenizer_pair = load_tokenizer_pair(
        resolve_tokenizer_path(BPE_TOKENIZER, tokenizer_dir),
        resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir),
    )
    digest = when(col("n_groups") > 0, sha2("groups", 256)).otherwise("")
    aligned_df = (
        align_tokens(_read_documents(spark, data_dir), tokenizer_pair)
        .withColumn("groups_sha256", digest)
        .drop("text", "groups")
    )
    count_columns = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    return (
        index_pairs(aligned_df)
        .scored_rows()
        .select("doc_id", *count_columns, "groups_sha256")
    )


def _assign_fold(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_folds


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")
