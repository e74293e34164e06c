"""Shared training utilities for the small text classifiers: bounded sampling and an optimiser."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycourse.functions.sql import lookup
from staycourse.llm.corpus import VALID_TEXT_BYTES, stored
from staycourse.operators.frames import summarise
from staycourse.runtime import collect_bounded, create_local_df

MAX_CLASSES = 1000

Weights = dict[str, np.ndarray]


def sample_training_data(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> tuple[pa.Array, list]:
    """Sample up to ``max_rows`` distinct, untruncated texts totalling at most ``max_bytes``, with their labels.

    ``labels`` has the columns ``doc_id`` and ``label``. Classes are roughly balanced, as far as their sizes allow.
    Sampling uses a hash of the text, so it is independent of partitioning. Null labels and empty texts are excluded.
    """
    texts = docs.selectExpr("doc_id", f"{VALID_TEXT_BYTES} AS text").filter(
        "length(text) > 0"
    )
    hashed_texts = texts.selectExpr(
        "doc_id", "text", "xxhash64(text) AS key", "length(text) AS size"
    )
    valid_labels = labels.select("doc_id", "label").filter("label IS NOT NULL")
    labelled = stored(
        hashed_texts.drop("text")
        .join(valid_labels, "doc_id")
        .select("key", "size", "label")
        .distinct()
    )
    class_counts = dict(
        collect_bounded(
            summarise(labelled, ["label"], n="count(*)"),
            "the list of classes",
            MAX_CLASSES,
        )
    )
    approx_rank_in_class = F.expr(
        f"shiftrightunsigned(key, 11) * double({lookup('label', class_counts, 0)})"
    )

    sampled_rows, remaining_bytes = [], max_bytes
    for row in labelled.orderBy(approx_rank_in_class, "key", "label").take(max_rows):
        if row.size <= remaining_bytes:
            sampled_rows.append(row)
            remaining_bytes -= row.size
    keys = create_local_df(
        docs.sparkSession, [(row.key,) for row in sampled_rows], "key long"
    )
    sampled_texts = summarise(
        hashed_texts.join(F.broadcast(keys), "key", "left_semi"),
        ["key"],
        text="min(text)",
    )
    text_by_key = dict(collect_bounded(sampled_texts, "the training sample", max_rows))
    return pa.array(
        [text_by_key[row.key] for row in sampled_rows], pa.large_binary()
    ), [row.label for row in sampled_rows]


def sigmoid(values: np.ndarray) -> np.ndarray:
    result = np.tanh(values * 0.5)
    result += 1
    result *= 0.5
    return result


def softmax(values: np.ndarray, axis: int) -> np.ndarray:
    exp_values = np.exp(values - values.max(axis=axis, keepdims=True))
    return exp_values / exp_values.sum(axis=axis, keepdims=True)


def random_weights(
    rng: np.random.Generator, **specs: tuple[float, tuple[int, ...]]
) -> Weights:
    """Initialise normally distributed weights, each specified as a (standard deviation, shape) pair."""
    return {
        name: rng.normal(0, scale, shape).astype(np.float32)
        for name, (scale, shape) in specs.items()
    }


def scatter_add_rows(indices: np.ndarray, rows: np.ndarray, size: int) -> np.ndarray:
    """Return ``size`` rows, where row ``i`` is the sum of the ``rows`` whose entry in ``indices`` is ``i``."""
    return np.stack(
        [np.bincount(indices, column, size) for column in rows.T], axis=1
    ).astype(rows.dtype)


class Adam:
    """Adam optimiser that updates weights in place. The learning rate decays linearly to zero over ``steps``."""

    def __init__(self, weights: Weights, learning_rates: dict[str, float], steps: int):
        self._weights = weights
        self._rates = learning_rates
        self._steps = steps
        self._done = 0
        self._moments = {
            name: (np.zeros_like(value), np.zeros_like(value))
            for name, value in weights.items()
        }

    def step(self, gradients: Weights) -> None:
        self._done += 1
        scale = (
            (1 - (self._done - 1) / self._steps)
            * (1 - 0.999**self._done) ** 0.5
            / (1 - 0.9**self._done)
        )
        for name, gradient in gradients.items():
            first_moment, second_moment = self._moments[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient * gradient - second_moment)
            self._weights[name] -= (
                scale
                * self._rates[name]
                * first_moment
                / (np.sqrt(second_moment) + 1e-6)
            )
