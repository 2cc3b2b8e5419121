"""Document quality classifier based on a byte-level convolutional network.

It needs no tokenizer or word lists, so it is language-agnostic. Training uses local SGD: in each round, a separate
task trains on each shard of the examples, and the resulting weights are averaged. Text stays on the executors.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit, pmod

from fiberbooks.llm.byte_network import ForwardPass, Weights, initialize_weights
from fiberbooks.llm.corpus import bounded_sample, text_or_empty, with_fields
from fiberbooks.llm.tasks import batch_column, ship_package
from fiberbooks.operators.merge import deduplicate_by_order
from fiberbooks.sources.scratch import materialize

# Adam's first and second moment decay rates (beta1, beta2), and the epsilon that prevents division by zero.
_MEAN_DECAY = 0.9
_SQUARE_DECAY = 0.99
_EPSILON = 1e-5


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training on up to `max_examples` untruncated texts, with `steps` batches per shard per round."""

    max_examples: int = 8000
    shards: int = 4
    rounds: int = 6
    steps: int = 50
    batch_size: int = 16
    learning_rate: float = 0.01
    seed: int = 0


def fit_quality(
    docs: DataFrame, labels: DataFrame, training: TrainingConfig = TrainingConfig()
) -> Weights:
    """Train the classifier on labeled documents, sampled by a hash of `doc_id`.

    `labels` has columns `doc_id` and `quality` (0 or 1). Label rows containing a null are dropped; duplicate ids
    resolve to the maximum label and text. The result is independent of input partitioning. With no examples, the
    network stays untrained and scores every text 0.5.
    """
    ship_package(docs.sparkSession.sparkContext)
    deduped_labels_df = (
        labels.select("doc_id", "quality")
        .dropna()
        .groupBy("doc_id")
        .agg((F.max("quality") > 0).alias("good"))
    )
    sampled_labels_df = broadcast(
        bounded_sample(materialize(deduped_labels_df), training.max_examples, "doc_id")
    )
    texts_df = docs.select("doc_id", text_or_empty().cast("binary").alias("text"))
    examples_df = materialize(
        deduplicate_by_order(
            texts_df.join(sampled_labels_df, "doc_id"), ["doc_id"], ["text"]
        )
    )
    sharded_df = examples_df.repartitionById(
        training.shards, pmod(F.hash("doc_id"), lit(training.shards))
    )

    weights = initialize_weights(training.seed)
    schema = ", ".join(
        ["examples bigint", *(f"{name} array<float>" for name in weights)]
    )
    for round_index in range(training.rounds):
        shard_results = sharded_df.mapInArrow(
            partial(_train_shard, weights, training, round_index), schema
        ).collect()
        if not shard_results:
            break
        shard_sizes = [row.examples for row in shard_results]
        avg_weights = {
            name: np.average(
                [row[name] for row in shard_results], axis=0, weights=shard_sizes
            )
            for name in weights
        }
        weights = {
            name: avg_weights[name].reshape(values.shape).astype(np.float32)
            for name, values in weights.items()
        }
    return weights


def score_quality(docs: DataFrame, weights: Weights) -> DataFrame:
    """Add `score`, the predicted probability that a text is high quality.

    Texts are never truncated, and nulls are scored as empty strings. Duplicate rows get the same score. Requires
    no shuffle.
    """

    def make_scorer() -> Callable[[list[bytes]], list[tuple[float]]]:
        return lambda texts: [
            (score,) for score in ForwardPass(weights, texts).probabilities.tolist()
        ]

    return with_fields(
        docs,
        batch_column(
            docs.sparkSession,
            make_scorer,
            text_or_empty().cast("binary"),
            "score double",
        ),
    )


def train_round(
    weights: Weights,
    texts: Sequence[bytes],
    labels: np.ndarray,
    training: TrainingConfig,
    number: int,
) -> Weights:
    """Return the weights after one round of Adam steps. The learning rate decays linearly with the round `number`."""
    rng = np.random.default_rng([training.seed, number])
    num_samples = training.steps * training.batch_size
    shuffled_indices = np.concatenate(
        [rng.permutation(len(texts)) for _ in range(-(-num_samples // len(texts)))]
    )
    learning_rate = training.learning_rate * (1 - number / training.rounds)
    weights = {name: values.copy() for name, values in weights.items()}
    first_moments = dict.fromkeys(weights, 0.0)
    second_moments = dict.fromkeys(weights, 0.0)
    for step, batch in enumerate(
        shuffled_indices[:num_samples].reshape(training.steps, -1), start=1
    ):
        gradients = ForwardPass(
            weights, [texts[index] for index in batch], to_learn=True
        ).gradients(labels[batch])
        for name, gradient in gradients.items():
            first_moments[name] = (
                _MEAN_DECAY * first_moments[name] + (1 - _MEAN_DECAY) * gradient
            )
            second_moments[name] = (
                _SQUARE_DECAY * second_moments[name] + (1 - _SQUARE_DECAY) * gradient**2
            )
            denominator = (
                np.sqrt(second_moments[name] / (1 - _SQUARE_DECAY**step)) + _EPSILON
            )
            weights[name] -= (
                learning_rate
                * first_moments[name]
                / (1 - _MEAN_DECAY**step)
                / denominator
            )
    return weights


def _train_shard(
    weights: Weights,
    training: TrainingConfig,
    number: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if non_empty_batches := list(filter(len, batches)):
        shard = pa.Table.from_batches(non_empty_batches).sort_by("doc_id")
        updated_weights = train_round(
            weights,
            shard["text"].to_pylist(),
            shard["good"].to_numpy(),
            training,
            number,
        )
        yield pa.record_batch(
            {
                "examples": [len(shard)],
                **{name: [values.ravel()] for name, values in updated_weights.items()},
            }
        )
