"""Toxicity scores from a bidirectional GRU with attention pooling over character and word inputs.

A text is read in overlapping windows of words, and scores as its worst window. Each word enters as its own embedding
beside the mean embedding of its character trigrams. Labels belong to documents, so training alternates between finding
each document's worst window and learning from those windows.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from staycourse.llm.corpus import VALID_TEXT_BYTES, apply_text_udf
from staycourse.llm.recurrent import Pass, initial_weights
from staycourse.llm.texts import (
    Texts,
    chunk_ranges,
    enumerate_groups,
    ngram_hashes,
    offsets_of,
    run_starts,
)
from staycourse.llm.training import (
    Adam,
    Weights,
    random_weights,
    sigmoid,
    scatter_add_rows,
    sample_training_data,
)

MAX_TRAINING_ROWS = 6000
MAX_TRAINING_BYTES = 24 << 20
MAX_VOCABULARY = 30_000
WINDOW, STRIDE = 32, 24
THRESHOLD = 0.5

_WORD_FEATURES = 8
_CHARACTER_FEATURES = 8
_HIDDEN = 12
_TRIGRAM_BITS = 13
_MIN_DOCUMENTS_PER_WORD = 2
_CANDIDATES_PER_DOCUMENT = 16
_PASSES, _STEPS_PER_PASS, _BATCH = 3, 150, 64
_WINDOWS_AT_ONCE, _WORDS_AT_ONCE = 512, 8192


class TextWindows:
    """All overlapping windows of some texts. Words are numbers into ``spellings``, the distinct lower-cased words."""

    def __init__(self, texts: pa.Array):
        parts, counts = [], []
        for start, stop in chunk_ranges(texts):
            words = Texts(texts[start:stop]).plain_words()
            codes, distinct = words.encode()
            lowered = pc.utf8_lower(distinct).dictionary_encode()
            parts.append(
                pa.DictionaryArray.from_arrays(
                    lowered.indices.take(codes), lowered.dictionary
                )
            )
            counts.append(np.diff(words.offsets))
        encoded = pa.chunked_array(parts).combine_chunks()
        counts = np.concatenate(counts)
        self.words = encoded.indices.to_numpy()
        self.spellings = encoded.dictionary
        self.offsets = offsets_of(counts)
        self.owner, place = enumerate_groups(
            np.where(counts > 0, 1 - np.minimum(WINDOW - counts, 0) // STRIDE, 0)
        )
        self._starts = self.offsets[self.owner] + place * STRIDE

    def __len__(self) -> int:
        return len(self.owner)

    def read(self, chosen: np.ndarray | slice) -> tuple[np.ndarray, np.ndarray]:
        """The words of some windows as (step, window), and which of them are there and not padding."""
        at = self._starts[chosen] + np.arange(WINDOW)[:, None]
        last = self.offsets[self.owner[chosen] + 1] - 1
        return self.words[np.minimum(at, last)], at <= last

    def batches(self) -> list[slice]:
        return [
            slice(at, at + _WINDOWS_AT_ONCE)
            for at in range(0, len(self), _WINDOWS_AT_ONCE)
        ]

    def worst(self, scores: np.ndarray) -> np.ndarray:
        """The highest-scoring window of each text that has words."""
        return np.lexsort((-scores, self.owner))[run_starts(self.owner)]


class _WordEncodings:
    """Distinct words as the network sees them: a row of the word table, and hashed trigrams of their bytes."""

    def __init__(self, spellings: pa.Array, rows: np.ndarray):
        space = pa.scalar(" ", spellings.type)
        nothing = pa.scalar("", spellings.type)
        padded = Texts(pc.binary_join_element_wise(space, spellings, space, nothing))
        self._rows = rows
        self._counts = np.diff(padded.offsets) - 2
        self._owner, place = enumerate_groups(self._counts)
        buckets = (ngram_hashes(padded.data, 3) >> np.uint64(64 - _TRIGRAM_BITS)).view(
            np.int64
        )
        self._trigrams = buckets[padded.offsets[self._owner] + place]

    def embed(self, weights: Weights) -> np.ndarray:
        trigrams = weights["trigrams"].T.take(self._trigrams, axis=1)
        sums = np.add.reduceat(trigrams, offsets_of(self._counts)[:-1], axis=1)
        return np.hstack(
            [weights["words"][self._rows], (sums / self._counts.astype(sums.dtype)).T]
        )

    def gradients(self, weights: Weights, of_embedded: np.ndarray) -> Weights:
        of_trigrams = (
            of_embedded[:, _WORD_FEATURES:]
            / self._counts[:, None].astype(of_embedded.dtype)
        )[self._owner]
        return {
            "words": scatter_add_rows(
                self._rows, of_embedded[:, :_WORD_FEATURES], len(weights["words"])
            ),
            "trigrams": scatter_add_rows(
                self._trigrams, of_trigrams, len(weights["trigrams"])
            ),
        }


@dataclass
class ToxicityModel:
    """Row 0 of the word table stands for words outside ``vocabulary``. Without weights, every text scores 0."""

    vocabulary: pa.Array
    weights: Weights

    def rows_of(self, spellings: pa.Array) -> np.ndarray:
        return (
            pc.index_in(spellings, value_set=self.vocabulary).fill_null(-1).to_numpy()
            + 1
        )

    def window_logits(self, windows: TextWindows) -> np.ndarray:
        rows = self.rows_of(windows.spellings)
        blocks = (
            slice(at, at + _WORDS_AT_ONCE) for at in range(0, len(rows), _WORDS_AT_ONCE)
        )
        embedded = np.vstack(
            [
                _WordEncodings(windows.spellings[some], rows[some]).embed(self.weights)
                for some in blocks
            ]
        )
        runs = (
            Pass(self.weights, embedded.take(words, axis=0).mT, present)
            for words, present in map(windows.read, windows.batches())
        )
        return np.concatenate([run.logits for run in runs])

    def score(self, texts: Texts) -> pa.Array:
        scores = np.zeros(len(texts))
        windows = TextWindows(texts.values)
        if self.weights and len(windows):
            np.maximum.at(
                scores,
                windows.owner,
                sigmoid(self.window_logits(windows).astype(np.float64)),
            )
        return pa.array(scores)


def _word_toxicity_stats(
    windows: TextWindows, toxic: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each word, its number of documents and how surely it marks toxic ones, from 0 to 1.

    The second is a lower confidence bound on the word's share of toxic documents, above that of an average word. A
    document doesn't count for a word if it holds a much stronger one, which keeps bystanders out. One with many equally
    strong words counts less for each: so near copies of a toxic text don't taint all its rare words.
    """
    held = [
        np.unique(words) for words in np.split(windows.words, windows.offsets[1:-1])
    ]
    word, document = np.concatenate(held), np.repeat(
        np.arange(len(held), dtype=np.int32), list(map(len, held))
    )
    seen = np.bincount(word)
    in_toxic = toxic[document]
    usual, word, document = in_toxic.mean(), word[in_toxic], document[in_toxic]

    def evidence(credit: np.ndarray | None, z: float = 2.5) -> np.ndarray:
        hits = np.bincount(word, credit, len(seen))
        lower = (
            hits + z * z / 2 - z * np.sqrt(hits * (seen - hits) / seen + z * z / 4)
        ) / (seen + z * z)
        return np.maximum(lower - usual, 0) / (1 - usual)

    first = evidence(None)[word]
    strongest = np.zeros(len(held))
    np.maximum.at(strongest, document, first)
    suspect = first >= 0.6 * strongest[document]
    return seen, evidence(
        suspect
        * np.minimum(
            _CANDIDATES_PER_DOCUMENT / np.bincount(document, suspect)[document], 1
        )
    )


def batch_gradients(
    weights: Weights,
    windows: TextWindows,
    rows: np.ndarray,
    chosen: np.ndarray,
    toxic: np.ndarray,
) -> Weights:
    """The gradients of the mean cross-entropy over the ``chosen`` windows."""
    words, present = windows.read(chosen)
    distinct, local = np.unique(words, return_inverse=True)
    spellings = _WordEncodings(windows.spellings.take(distinct), rows[distinct])
    run = Pass(weights, spellings.embed(weights)[local].mT, present, training=True)
    gradients, of_inputs = run.gradients(
        (sigmoid(run.logits) - toxic[windows.owner[chosen]]) / len(chosen)
    )
    of_embedded = scatter_add_rows(
        local.ravel(), of_inputs.mT.reshape(local.size, -1), len(distinct)
    )
    return gradients | spellings.gradients(weights, of_embedded)


def train(texts: pa.Array, toxic: np.ndarray, seed: int = 0) -> ToxicityModel:
    """Fit the network to texts in memory. Unless both classes have a text with words, the model has no weights."""
    windows = TextWindows(texts) if len(texts) else None
    if windows is None or len(set(toxic[windows.owner])) < 2:
        return ToxicityModel(pa.array([], pa.large_string()), {})
    seen, evidence = _word_toxicity_stats(windows, toxic)
    known = np.lexsort((-seen, -evidence))
    known = known[seen[known] >= _MIN_DOCUMENTS_PER_WORD][:MAX_VOCABULARY]

    random = np.random.default_rng(seed)
    weights = initial_weights(
        random, _WORD_FEATURES + _CHARACTER_FEATURES, _HIDDEN
    ) | random_weights(
        random,
        words=(0.02, (len(known) + 1, _WORD_FEATURES)),
        trigrams=(0.02, (1 << _TRIGRAM_BITS, _CHARACTER_FEATURES)),
    )
    # A toxic word is one in hundreds. Starting one feature from the counts lets attention find it in few steps.
    weights["words"][1:, 0] = 4 * evidence[known]
    model = ToxicityModel(windows.spellings.take(known), weights)
    rows = model.rows_of(windows.spellings)
    # The tables learn slowly, as they are large enough to memorise the sample.
    rates = dict.fromkeys(weights, 0.02) | {"words": 5e-4, "trigrams": 5e-4}
    optimiser = Adam(weights, rates, _PASSES * _STEPS_PER_PASS)

    harmless = np.flatnonzero(~toxic[windows.owner])
    suspicion = np.concatenate(
        [evidence[windows.read(batch)[0]].max(axis=0) for batch in windows.batches()]
    )
    strongest = suspicion[windows.worst(suspicion)]
    for done in range(_PASSES):
        worst = windows.worst(model.window_logits(windows) if done else suspicion)
        offending = worst[toxic[windows.owner[worst]]]
        hardest = worst[~toxic[windows.owner[worst]]]
        # A toxic document without any suspect word may be mislabelled, so it is drawn less often.
        trust = (strongest[toxic[windows.owner[worst]]] + 0.05) ** 2
        for _ in range(_STEPS_PER_PASS):
            chosen = [
                random.choice(offending, _BATCH // 4, p=trust / trust.sum()),
                random.choice(hardest, _BATCH // 2),
                random.choice(harmless, _BATCH // 4),
            ]
            optimiser.step(
                batch_gradients(weights, windows, rows, np.concatenate(chosen), toxic)
            )
    return model


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    max_bytes: int = MAX_TRAINING_BYTES,
) -> ToxicityModel:
    """Train on at most ``max_rows`` whole texts of ``max_bytes`` in all. ``labels`` has ``doc_id`` and ``toxic``.

    Null labels are ignored, and copies of a text count once. Without examples of both kinds, nothing is toxic.
    """
    texts, marks = sample_training_data(
        docs,
        labels.selectExpr("doc_id", "boolean(toxic) AS label"),
        max_rows,
        max_bytes,
    )
    return train(texts, np.array(marks, dtype=bool))


def _score(model: ToxicityModel) -> Column:
    return apply_text_udf(model.score, "double", VALID_TEXT_BYTES)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and a ``score`` from 0 to 1 for every row, repeated ones and those without an id included.

    Every window of a text is scored, however long it is. A null or wordless text scores 0. No rows give no rows.
    """
    return docs.select("doc_id", _score(model).alias("score"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """The rows, unchanged, that `score_toxicity` puts below ``threshold``. Nothing is shuffled."""
    return docs.filter(_score(model) < threshold)
