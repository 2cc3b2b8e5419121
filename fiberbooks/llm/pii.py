"""Detect and redact PII and secrets by classifying candidate spans with gradient-boosted trees.

Generators produce candidate spans, the trees score them by format and context, and a per-kind threshold calibrated on
held-out examples selects the spans to redact. The trees are trained with MLlib and evaluated with Spark SQL functions,
so detection is a single projection that needs no Python on the executors and no shuffle.
"""

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cache

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_max,
    array_position,
    coalesce,
    col,
    concat,
    desc,
    exists,
    exp,
    from_json,
    get,
    greatest,
    inline,
    lead,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    substr,
    transform,
    when,
)

from fiberbooks.llm.corpus import (
    bounded_sample,
    let,
    prefix_scan,
    deterministic_uniform,
    text_or_empty,
)
from fiberbooks.llm.pii_candidates import KINDS, candidates
from fiberbooks.llm.pii_examples import generate_synthetic_examples
from fiberbooks.sources.scratch import materialize, scratch_path

MAX_EXAMPLES = 100_000
CALIBRATION_FRACTION = 0.3
TREES, DEPTH, STEP_SIZE = 12, 6, 0.3
# Cost of a false positive (redacting harmless text) relative to a false negative (missing a span).
FALSE_POSITIVE_COST = 2.0
_DEFAULT_THRESHOLD = 0.5
_TREE_TYPE = (
    "array<array<struct<feature int, limit double, left int, right int, value double>>>"
)


@dataclass(frozen=True)
class SpanModel:
    """Boosted trees and per-kind redaction thresholds. Each tree is a node list in which leaves point to themselves."""

    trees: Sequence[Sequence[Mapping[str, float]]]
    thresholds: Mapping[str, float]

    def score(self, features: Column) -> Column:
        """Return the probability that a candidate span with these features is PII."""

        def select_child(tree: Column, node: Column) -> Column:
            return tree[
                when(features[node.feature] <= node.limit, node.left).otherwise(
                    node.right
                )
            ]

        def find_leaf(tree: Column) -> Column:
            return aggregate(
                sequence(lit(1), lit(DEPTH)),
                tree[0],
                lambda node, _: select_child(tree, node),
            )

        trees = from_json(lit(json.dumps(self.trees)), _TREE_TYPE)
        return 1 / (
            1
            + exp(
                -2
                * aggregate(
                    trees, lit(0.0), lambda margin, tree: margin + find_leaf(tree).value
                )
            )
        )

    def threshold(self, kind: Column) -> Column:
        """Return the minimum score required to redact a span of the given kind."""
        return coalesce(
            *(
                when(kind == name, self.thresholds.get(name, _DEFAULT_THRESHOLD))
                for name in KINDS
            )
        )


def fit_span_model(examples: DataFrame, max_examples: int = MAX_EXAMPLES) -> SpanModel:
    """Train on up to `max_examples` rows of `text` and `truth`, an array of (`kind`, `start`, `end`) spans.

    A candidate is labelled positive if it exactly matches a ground-truth span. Thresholds are calibrated on held-out
    texts.
    """
    candidate_spans = bounded_sample(
        materialize(examples.select("text", "truth")), max_examples, "text"
    ).select(
        (deterministic_uniform("text") < CALIBRATION_FRACTION).alias("held_out"),
        "truth",
        inline(candidates(text_or_empty())),
    )
    span = struct("kind", "start", "end")
    is_match = exists(
        "truth",
        lambda true_span: struct(
            *(true_span[field] for field in ("kind", "start", "end"))
        )
        == span,
    )
    labelled = materialize(
        candidate_spans.withColumn(
            "label", coalesce(is_match, lit(False)).cast("int")
        ).drop("truth")
    )
    training = labelled.filter(~col("held_out")).select(
        "label", array_to_vector("features").alias("features")
    )
    if training.isEmpty():
        raise ValueError("The examples hold no candidate span to learn from.")
    trees = extract_trees(
        GBTClassifier(maxIter=TREES, maxDepth=DEPTH, stepSize=STEP_SIZE, seed=0).fit(
            training
        )
    )
    scored = labelled.filter("held_out").withColumn(
        "score", SpanModel(trees, {}).score(col("features"))
    )
    return SpanModel(trees, _calibrate_thresholds(scored))


def extract_trees(gbt_model: GBTClassificationModel) -> list[list[dict[str, float]]]:
    """Convert an MLlib model's trees to the `SpanModel` format by saving the model and reading its node table."""
    spark = SparkSession.active()
    gbt_model.save(path := scratch_path(spark, "trees"))
    weights = gbt_model.treeWeights
    trees = [[] for _ in weights]
    for tree_id, node in (
        spark.read.parquet(f"{path}/data").orderBy("treeID", "nodeData.id").collect()
    ):
        if node.leftChild < 0:
            split = {"feature": 0, "limit": 0.0, "left": node.id, "right": node.id}
        else:
            feature, (threshold,) = (
                node.split.featureIndex,
                node.split.leftCategoriesOrThreshold,
            )
            split = {
                "feature": feature,
                "limit": threshold,
                "left": node.leftChild,
                "right": node.rightChild,
            }
        trees[tree_id].append({**split, "value": weights[tree_id] * node.prediction})
    return trees


@cache
def default_span_model(spark: SparkSession) -> SpanModel:
    """Return a model trained on synthetic examples. It is corpus-independent, so it is cached per session."""
    return fit_span_model(generate_synthetic_examples(spark))


def detect_pii(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Add a `spans` array of `kind`, `start` and `end` (in code points), `base` and `score`, sorted by kind and start.

    Base spans are always included, even if they overlap. Other candidates are included if they meet the threshold for
    their kind and are not nested in another span. Null or empty texts have no spans, and duplicate rows get identical
    spans.
    """

    def score_span(span: Column) -> Column:
        return span.withField("score", model.score(span.features)).dropFields(
            "features"
        )

    scored_spans = transform(candidates(text_or_empty()), score_span)
    accepted_spans = F.filter(
        scored_spans,
        lambda span: span.base | (span.score >= model.threshold(span.kind)),
    )
    kinds = lit(list(KINDS))
    sorted_spans = _sort_spans(
        _drop_nested_spans(accepted_spans),
        lambda span: [array_position(kinds, span.kind), span.start],
    )
    return docs.withColumn("spans", sorted_spans)


def redact(docs: DataFrame) -> DataFrame:
    """Replace the `spans` in each `text` with placeholders such as `<phone>`. Texts without spans are unchanged."""

    def build_redacted_text(chars: Column, spans: Column, max_ends: Column) -> Column:
        def build_segment(span: Column, index: Column) -> Column:
            prev_end = coalesce(get(max_ends, index - 1), lit(0))
            preceding_text = array_join(
                F.slice(chars, prev_end + 1, greatest(span.start - prev_end, lit(0))),
                "",
            )
            return when(
                span.end > prev_end,
                concat(preceding_text, lit("<"), span.kind, lit(">")),
            )

        return concat(
            array_join(transform(spans, build_segment), ""),
            substr("text", array_max(max_ends) + 1),
        )

    def redact_spans(spans: Column) -> Column:
        return let(
            _running_max_end(spans),
            lambda max_ends: let(
                F.split("text", ""),
                lambda chars: build_redacted_text(chars, spans, max_ends),
            ),
        )

    redacted = let(
        _sort_spans(col("spans"), lambda span: [span.start, -span.end]), redact_spans
    )
    return docs.withColumn(
        "text", when(size("spans") > 0, redacted).otherwise(col("text"))
    )


def _drop_nested_spans(spans: Column) -> Column:
    """Drop non-base spans nested in another span. For identical ranges, prefer base spans, then the highest score."""

    def filter_spans(sorted_spans: Column, max_ends: Column) -> Column:
        return F.filter(
            sorted_spans,
            lambda span, index: span.base
            | (index == 0)
            | (span.end > get(max_ends, index - 1)),
        )

    by_position = _sort_spans(
        spans, lambda span: [span.start, -span.end, ~span.base, -span.score]
    )
    return let(
        by_position,
        lambda sorted_spans: let(
            _running_max_end(sorted_spans),
            lambda max_ends: filter_spans(sorted_spans, max_ends),
        ),
    )


def _running_max_end(spans: Column) -> Column:
    return prefix_scan(spans["end"], greatest)


def _sort_spans(spans: Column, sort_keys: Callable[[Column], list[Column]]) -> Column:
    return sort_array(
        transform(
            spans, lambda span: struct(struct(*sort_keys(span)), span.alias("span"))
        )
    )["span"]


def _calibrate_thresholds(scored: DataFrame) -> dict[str, float]:
    """Choose per-kind thresholds that minimize held-out misclassification cost, midway between adjacent scores."""
    gain = F.sum(when(col("label") == 1, 1.0).otherwise(-FALSE_POSITIVE_COST))
    gain_by_score = (
        scored.filter(~col("base"))
        .groupBy("kind", F.round("score", 3).alias("score"))
        .agg(gain.alias("gain"))
    )
    window = Window.partitionBy("kind").orderBy(desc("score"))
    midpoint = (col("score") + lead("score", 1, 0.0).over(window)) / 2
    cutoffs = gain_by_score.select(
        "kind",
        struct(F.sum("gain").over(window).alias("gain"), midpoint.alias("at")).alias(
            "cut"
        ),
    )
    best_cutoffs = cutoffs.groupBy("kind").agg(F.max("cut").alias("cut")).collect()
    return {
        kind: cutoff.at if cutoff.gain > 0 else 1.0 for kind, cutoff in best_cutoffs
    }
