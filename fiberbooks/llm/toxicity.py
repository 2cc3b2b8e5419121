"""Toxicity scoring for deobfuscated text.

Text is deobfuscated before both training and scoring. The classifier has two stages. First, document frequencies in
the labelled data give each word and prefix a probability of being a toxicity marker. A logistic regression then
scores each document from the marker count and rate in its densest window, so surrounding clean text does not
dilute the score. The score depends only on the text.
"""

import math
import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    col,
    concat,
    count,
    count_if,
    every,
    explode,
    flatten,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    struct,
    substring,
    transform,
    when,
)

from fiberbooks.llm.corpus import bounded_sample, valid_utf8_text, with_fields
from fiberbooks.llm.deobfuscation import Deobfuscator, fit_character_model
from fiberbooks.llm.order_minhash import OrderMinHash, hash_words
from fiberbooks.llm.tasks import batch_column, python_column
from fiberbooks.operators.merge import deduplicate_by_order
from fiberbooks.sources.scratch import materialize

MAX_EXAMPLES = 20_000
# A term is a word prefix of one of these lengths, or the whole word followed by a space.
STEM_LENGTHS = (4, 5, 6, 8)
# Priors: one in TERMS_PER_MARKER terms is a marker, and MARKER_PRECISION of the texts containing a marker are toxic.
TERMS_PER_MARKER, MARKER_PRECISION = 10_000, 0.97
PASSAGE_WORDS = 200
_WORD = re.compile(r"[^\W_]+")
# Sized so that the decoder's arrays fit in the CPU cache.
_SLICE_BYTES = 64 << 10
_MIN_LOG_ODDS = -4.0
_RIDGE, _NEWTON_STEPS = 0.1, 50


@dataclass(frozen=True)
class ToxicityModel:
    """Fitted character model, per-term marker probabilities and logistic regression coefficients."""

    characters: np.ndarray
    markers: Mapping[str, float]
    coefficients: np.ndarray


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> ToxicityModel:
    """Fit the character model on all `docs` and the classifier on at most `max_examples` labelled documents.

    `labels` has `doc_id` and `toxic` (0 or 1). Label rows with nulls are dropped, and duplicate ids resolve to the
    maximum label and text. Near-duplicates are removed, since their rare words would otherwise look like markers.
    Unless both classes are present, no markers are learned and every text gets the same score.
    """
    char_model = fit_character_model(docs)
    doc_labels = (
        labels.select("doc_id", "toxic")
        .dropna()
        .groupBy("doc_id")
        .agg((F.max("toxic") > 0).alias("toxic"))
    )
    sampled = broadcast(bounded_sample(materialize(doc_labels), max_examples, "doc_id"))
    labelled = deduplicate_by_order(
        docs.select("doc_id", "text").join(sampled, "doc_id"), ["doc_id"], ["text"]
    )
    examples = _deduplicate_examples(labelled, char_model)
    rows = _compute_marker_log_odds(examples).collect()
    markers, loo_toxic_markers, loo_clean_markers = (
        {row.term: _sigmoid(row[column]) for row in rows}
        for column in ("log_odds", "less_toxic", "less_clean")
    )
    markers_bc = docs.sparkSession.sparkContext.broadcast(
        {True: loo_toxic_markers, False: loo_clean_markers}
    )

    def make_featurizer() -> Callable[[dict], list[float]]:
        # Use leave-one-out marker probabilities so that training features resemble those of unseen text.
        extractors = {
            toxic: _FeatureExtractor(marker_probs)
            for toxic, marker_probs in markers_bc.value.items()
        }
        return lambda example: extractors[example["toxic"]](example["words"].split())

    features = python_column(
        docs.sparkSession, make_featurizer, struct("words", "toxic"), "array<double>"
    )
    training_rows = sorted(examples.select(features, "toxic").collect())
    return ToxicityModel(char_model, markers, _fit_regression(training_rows))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score`, the probability that a text is toxic.

    Null or empty text scores the same as text without markers. Duplicate rows get equal scores. Requires no shuffle.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(model)

    def make_scorer() -> Callable[[list[str]], list[tuple[float]]]:
        restore = Deobfuscator(model_bc.value.characters)
        featurize = _FeatureExtractor(model_bc.value.markers)
        coefficients = model_bc.value.coefficients
        return lambda texts: [
            (_sigmoid(coefficients @ featurize(_WORD.findall(text))),)
            for text in restore(texts)
        ]

    return with_fields(docs, _map_texts(docs, make_scorer, "score double"))


def restore_texts(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `restored`, the deobfuscated text used for scoring, so that it can be reviewed."""
    char_model_bc = docs.sparkSession.sparkContext.broadcast(model.characters)
    return docs.withColumn(
        "restored",
        _map_texts(docs, lambda: Deobfuscator(char_model_bc.value), "string"),
    )


def _map_texts(
    docs: DataFrame,
    make_mapper: Callable[[], Callable[[list[str]], list]],
    return_type: str,
) -> Column:
    return batch_column(
        docs.sparkSession, make_mapper, valid_utf8_text(), return_type, _SLICE_BYTES
    )


class _FeatureExtractor:
    """Extracts regression features from words: a bias term and the densest window's log marker count and rate."""

    def __init__(self, markers: Mapping[str, float]):
        self._markers = markers
        self._openings = {term[: STEM_LENGTHS[0]].rstrip() for term in markers}

    def __call__(self, words: list[str]) -> list[float]:
        prefixes = self._openings
        get_prob = self._markers.get
        prefix_length = STEM_LENGTHS[0]
        positions = [
            position
            for position, word in enumerate(words)
            if word[:prefix_length] in prefixes
        ]
        if not positions:
            return [1.0, 0.0, 0.0]
        padded = (f"{words[position]} " for position in positions)
        totals = np.cumsum(
            [
                0.0,
                *(
                    max([get_prob(word[:n], 0.0) for n in (*STEM_LENGTHS, None)])
                    for word in padded
                ),
            ]
        )
        max_count = (
            totals[np.searchsorted(positions, np.add(positions, PASSAGE_WORDS))]
            - totals[:-1]
        ).max()
        return [
            1.0,
            math.log1p(max_count),
            math.log1p(max_count * max(1.0, PASSAGE_WORDS / len(words))),
        ]


def _deduplicate_examples(labelled: DataFrame, char_model: np.ndarray) -> DataFrame:
    """Return `toxic` and deobfuscated `words` for examples ranked first for their label in all their LSH buckets."""
    char_model_bc = labelled.sparkSession.sparkContext.broadcast(char_model)
    minhash = OrderMinHash(sketches=16)

    def make_sketcher() -> Callable[[list[str]], list[tuple]]:
        restore = Deobfuscator(char_model_bc.value)

        def restore_and_sketch(texts: list[str]) -> list[tuple]:
            restored = (" ".join(_WORD.findall(text)) for text in restore(texts))
            return [
                (words, minhash.buckets(hash_words(words.encode())))
                for words in restored
            ]

        return restore_and_sketch

    words_and_buckets = _map_texts(
        labelled, make_sketcher, "words string, buckets array<bigint>"
    )
    numbered = with_fields(labelled, words_and_buckets).withColumn(
        "number", monotonically_increasing_id()
    )
    examples = materialize(numbered.drop("text"))
    postings = examples.select(
        struct("doc_id", "number").alias("example"), "toxic", explode("buckets")
    )
    first_per_bucket = postings.groupBy("toxic", "col").agg(
        F.min("example")["number"].alias("number")
    )
    retained_ids = materialize(
        first_per_bucket.groupBy("number")
        .count()
        .filter(col("count") == minhash.sketches)
    )
    return examples.join(broadcast(retained_ids), "number", "left_semi").select(
        "toxic", "words"
    )


def _compute_marker_log_odds(examples: DataFrame) -> DataFrame:
    """Return candidate markers with their `log_odds` and the leave-one-out log odds for each class."""
    toxic_count, total_count = examples.agg(count_if("toxic"), count("*")).first()
    base_rate = min((toxic_count + 1) / (total_count + 2), MARKER_PRECISION)
    toxic_llr = math.log(MARKER_PRECISION / base_rate)
    clean_llr = math.log((1 - MARKER_PRECISION) / (1 - base_rate))

    def to_terms(word: Column) -> Column:
        return array(word, *(substring(word, 1, length) for length in STEM_LENGTHS))

    words = array_distinct(
        regexp_extract_all(concat("words", lit(" ")), lit("[^ ]+ "), 0)
    )
    terms = examples.select(
        "toxic",
        explode(array_distinct(flatten(transform(words, to_terms)))).alias("term"),
    )
    log_odds = (
        count_if("toxic") * toxic_llr
        + count_if(~col("toxic")) * clean_llr
        - math.log(TERMS_PER_MARKER)
    )
    term_log_odds = terms.groupBy("term").agg(
        log_odds.alias("log_odds"),
        (log_odds - toxic_llr).alias("less_toxic"),
        when(every("toxic"), log_odds)
        .otherwise(log_odds - clean_llr)
        .alias("less_clean"),
    )
    return term_log_odds.filter(col("less_clean") > _MIN_LOG_ODDS)


def _fit_regression(training_rows: list[tuple[list[float], bool]]) -> np.ndarray:
    """Fit a logistic regression with an L2 penalty using Newton's method."""
    features = np.array([row[0] for row in training_rows]).reshape(-1, 3)
    labels = np.array([row[1] for row in training_rows], float)
    coefficients = np.zeros(3)
    for _ in range(_NEWTON_STEPS):
        probs = _sigmoid(features @ coefficients)
        hessian = features.T @ (
            features * (probs * (1 - probs))[:, None]
        ) + _RIDGE * np.eye(3)
        coefficients += np.linalg.solve(
            hessian, features.T @ (labels - probs) - _RIDGE * coefficients
        )
    return coefficients


def _sigmoid(log_odds: float | np.ndarray) -> float | np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
