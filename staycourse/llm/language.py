"""Language identification with a byte-level convolutional neural network.

Each text is split into fixed-length windows. Filters of several widths are convolved with a window's byte embeddings,
max-pooled and passed to a softmax classifier. Probabilities are then averaged over all of the text's windows.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from staycourse.llm.corpus import VALID_TEXT_BYTES, apply_text_udf
from staycourse.llm.texts import Texts, enumerate_groups
from staycourse.llm.training import (
    Adam,
    Weights,
    random_weights,
    softmax,
    scatter_add_rows,
    sample_training_data,
)

UNDETERMINED = "und"
MAX_TRAINING_ROWS = 4000
MAX_TRAINING_BYTES = 16 << 20
WINDOW_SIZE = 128
FILTER_WIDTHS = (2, 3, 5)

_EMBEDDING_DIM = 8
_PADDING_ID = 256
# Windows overlap by a few bytes so that byte n-grams spanning a boundary aren't lost.
_WINDOW_READ_BYTES = WINDOW_SIZE + max(FILTER_WIDTHS) - 1
_TRAINING_BATCH_SIZE = 64
_INFERENCE_BATCH_SIZE = 32
_LETTER = regex.compile(r"\p{L}")


def _read(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return one row of byte values per window, right-padded to a fixed width."""
    offsets = np.arange(_WINDOW_READ_BYTES)
    return np.where(
        offsets < lengths[:, None],
        data.take(starts[:, None] + offsets, mode="clip"),
        np.int16(_PADDING_ID),
    )


def _convolve(weights: Weights, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return embedding patches at the widest filter's size and feature maps, both shaped (position, window, value)."""
    embedded = weights["bytes"].take(windows, axis=0).reshape(len(windows), -1)
    patch_size = len(weights["filters"])
    patches = np.ascontiguousarray(
        sliding_window_view(embedded, patch_size, axis=1)[:, ::_EMBEDDING_DIM].swapaxes(
            0, 1
        )
    )
    return patches, (patches.reshape(-1, patch_size) @ weights["filters"]).reshape(
        WINDOW_SIZE, len(windows), -1
    )


def _classify(
    weights: Weights, max_activations: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pooled = np.maximum(max_activations + weights["filter_bias"], 0)
    return pooled, softmax(pooled @ weights["output"] + weights["output_bias"], axis=1)


def window_probabilities(weights: Weights, windows: np.ndarray) -> np.ndarray:
    batches = (
        windows[i : i + _INFERENCE_BATCH_SIZE]
        for i in range(0, len(windows), _INFERENCE_BATCH_SIZE)
    )
    return _classify(
        weights,
        np.concatenate([_convolve(weights, batch)[1].max(axis=0) for batch in batches]),
    )[1]


def batch_gradients(
    weights: Weights, windows: np.ndarray, class_ids: np.ndarray
) -> Weights:
    """Compute gradients of the mean cross-entropy loss. They flow only through each filter's argmax position."""
    patches, feature_maps = _convolve(weights, windows)
    max_positions = feature_maps.argmax(axis=0)
    row_idx = np.arange(len(windows))
    pooled, grad_logits = _classify(weights, feature_maps.max(axis=0))
    grad_logits[row_idx, class_ids] -= 1
    grad_logits /= len(windows)
    grad_pooled = grad_logits @ weights["output"].T * (pooled > 0)
    argmax_bytes = sliding_window_view(windows, max(FILTER_WIDTHS), axis=1)[
        row_idx[:, None], max_positions
    ]
    grad_embedded = (grad_pooled[..., None] * weights["filters"].T).reshape(
        -1, _EMBEDDING_DIM
    )
    return {
        "bytes": scatter_add_rows(argmax_bytes.ravel(), grad_embedded, _PADDING_ID + 1),
        "filters": np.einsum(
            "bf,bft->tf", grad_pooled, patches[max_positions, row_idx[:, None]]
        ),
        "filter_bias": grad_pooled.sum(axis=0),
        "output": pooled.T @ grad_logits,
        "output_bias": grad_logits.sum(axis=0),
    }


@dataclass
class LanguageModel:
    languages: list[str]
    weights: Weights

    def identify(self, texts: Texts) -> pa.Array:
        sizes = np.diff(texts.offsets) * [
            _LETTER.search(text.decode()) is not None for text in texts
        ]
        # The last column represents UNDETERMINED and is selected only for texts with no scored windows.
        probs = np.zeros((len(texts), len(self.languages) + 1))
        if self.languages and sizes.any():
            text_idx, window_idx = enumerate_groups(-(-sizes // WINDOW_SIZE))
            remaining = sizes[text_idx] - window_idx * WINDOW_SIZE
            windows = _read(
                texts.data,
                texts.offsets[text_idx] + window_idx * WINDOW_SIZE,
                remaining,
            )
            weighted = (
                window_probabilities(self.weights, windows)
                * (np.minimum(remaining, WINDOW_SIZE) / sizes[text_idx])[:, None]
            )
            probs[:, :-1] = scatter_add_rows(text_idx, weighted, len(texts))
        labels = pa.array([*self.languages, UNDETERMINED])
        best_idx = np.where(
            probs.any(axis=1), probs.argmax(axis=1), len(self.languages)
        )
        return pa.StructArray.from_arrays(
            [labels.take(best_idx), probs.max(axis=1).clip(0, 1)], ["language", "score"]
        )


def train(
    texts: pa.Array,
    labels: list[str],
    filters_per_width: int,
    steps: int,
    seed: int = 0,
) -> LanguageModel:
    """Train on random windows of in-memory texts. About half are truncated so the model also handles short texts."""
    if not labels:
        return LanguageModel([], {})
    languages, class_ids = np.unique(labels, return_inverse=True)
    sample = Texts(texts)
    rng = np.random.default_rng(seed)
    widths = np.repeat(FILTER_WIDTHS, filters_per_width)
    # Filters are stored as columns of one matrix, with weights beyond each filter's width masked to zero.
    filter_mask = (
        np.arange(max(FILTER_WIDTHS) * _EMBEDDING_DIM)[:, None]
        < widths * _EMBEDDING_DIM
    )
    weights = random_weights(
        rng,
        bytes=(0.5, (_PADDING_ID + 1, _EMBEDDING_DIM)),
        filters=(0.2, filter_mask.shape),
        filter_bias=(0.0, widths.shape),
        output=(0.1, (len(widths), len(languages))),
        output_bias=(0.0, languages.shape),
    )
    weights["filters"] *= filter_mask
    optimizer = Adam(weights, dict.fromkeys(weights, 0.02), steps)
    sizes = np.diff(sample.offsets)
    for _ in range(steps):
        text_idx = rng.integers(len(sample), size=_TRAINING_BATCH_SIZE)
        lengths = np.where(
            rng.random(_TRAINING_BATCH_SIZE) < 0.5,
            rng.integers(4, 48, _TRAINING_BATCH_SIZE),
            _WINDOW_READ_BYTES,
        ).clip(max=sizes[text_idx])
        starts = sample.offsets[text_idx] + rng.integers(sizes[text_idx] - lengths + 1)
        gradients = batch_gradients(
            weights, _read(sample.data, starts, lengths), class_ids[text_idx]
        )
        gradients["filters"] *= filter_mask
        optimizer.step(gradients)
    return LanguageModel(languages.tolist(), weights)


def fit_language_model(
    docs: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    max_bytes: int = MAX_TRAINING_BYTES,
    filters_per_width: int = 16,
    steps: int = 1000,
) -> LanguageModel:
    """Train on a sample capped at ``max_rows`` texts and ``max_bytes`` in total, using ``lang`` as the label column.

    Rows with a null id, text or language are ignored, and duplicates are counted once. Increase ``filters_per_width``
    and ``steps`` when training on many languages.
    """
    texts, labels = sample_training_data(
        docs, docs.selectExpr("doc_id", "string(lang) AS label"), max_rows, max_bytes
    )
    return train(texts, labels, filters_per_width, steps)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``language`` and its probability ``score`` for each row, including duplicates and null ids.

    Texts are never truncated, and ties go to the language that sorts first. Texts that are null or have no letters get
    ``und`` with score 0, as do all texts if the model is untrained. Empty input returns an empty DataFrame.
    """
    prediction = apply_text_udf(
        model.identify, "struct<language: string, score: double>", VALID_TEXT_BYTES
    )
    return docs.select("doc_id", prediction.alias("verdict")).select(
        "doc_id", "verdict.*"
    )
