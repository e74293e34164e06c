"""Detect license texts and notices using the Dice coefficient over word bigrams.

A notice is a small part of a document, so templates are compared with *passages*: all spans of whole sentences or
lines, up to the full text. A passage of ``p`` bigrams can reach similarity ``t`` with a template of ``n`` bigrams only
if ``p`` is between ``n * t / (2 - t)`` and ``n * (2 - t) / t``. This length filter prunes most candidate passages.
"""

import math
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from staycourse.errors import SizeLimitError
from staycourse.llm.corpus import VALID_TEXT_BYTES, apply_text_udf
from staycourse.llm.license_templates import TEMPLATES
from staycourse.llm.texts import Texts, Words, enumerate_groups

MIN_SIMILARITY = 0.8
MAX_TEMPLATE_BYTES = 16 << 20

# Equivalent spellings, normalized before matching.
_SPELLING_VARIANTS = {
    "licence": "license",
    "licenced": "licensed",
    "sublicence": "sublicense",
    "https": "http",
}
_MATCH_TYPE = pa.struct(
    {
        "license": pa.string(),
        "similarity": pa.float64(),
        "start": pa.int64(),
        "stop": pa.int64(),
    }
)


def _sentence_starts(texts: Texts, words: Words) -> np.ndarray:
    """Return the indices of words that start a text, line or sentence, followed by the total word count."""
    data = texts.data
    terminators = np.flatnonzero(
        (data[:-1] == ord(".")) | (data[:-1] == ord("!")) | (data[:-1] == ord("?"))
    )
    breaks = np.concatenate(
        [
            terminators[data[terminators + 1] <= ord(" ")],
            np.flatnonzero(data == ord("\n")),
        ]
    )
    is_start = np.zeros(len(words.starts) + 1, dtype=bool)
    is_start[np.searchsorted(words.starts, breaks)] = is_start[words.offsets] = True
    return np.flatnonzero(is_start)


class LicenseScanner:
    """Matches texts against ``(license name, text)`` templates, which are stored as bags of bigram ids."""

    def __init__(self, templates: Iterable[tuple[str, str]], threshold: float):
        if not 0 < threshold <= 1:
            raise ValueError("the threshold lies above 0 and up to 1")
        templates = list(templates)
        texts = Texts(
            pa.array([text or "" for _, text in templates], pa.large_string())
        )
        if len(texts.data) > MAX_TEMPLATE_BYTES:
            raise SizeLimitError(
                f"the licence templates have more than {MAX_TEMPLATE_BYTES} bytes"
            )
        words = texts.plain_words()
        vocabulary = sorted(
            {
                *pc.utf8_lower(words.encode()[1]).to_pylist(),
                *_SPELLING_VARIANTS,
                *_SPELLING_VARIANTS.values(),
            }
        )
        word_to_id = {word: word_id for word_id, word in enumerate(vocabulary)}
        self._spellings = pa.array(vocabulary, pa.large_string())
        self._normal_form = np.array(
            [
                *(
                    word_to_id[_SPELLING_VARIANTS.get(word, word)]
                    for word in vocabulary
                ),
                -1,
            ]
        )
        self._threshold = threshold

        positions, bigram_keys = self._word_pairs(words)
        self._bigrams, bigram_ids = np.unique(bigram_keys, return_inverse=True)
        bags = np.split(bigram_ids, np.searchsorted(positions, words.offsets[1:-1]))
        self._templates = [
            (name, bag) for (name, _), bag in zip(templates, bags) if len(bag)
        ]

    def _word_pairs(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and keys of bigrams whose words are both in the template vocabulary."""
        codes, distinct_words = words.encode()
        vocab_indices = (
            pc.index_in(pc.utf8_lower(distinct_words), value_set=self._spellings)
            .fill_null(-1)
            .to_numpy()
        )
        word_ids = self._normal_form[vocab_indices][codes]
        positions = np.flatnonzero((word_ids[:-1] >= 0) & (word_ids[1:] >= 0))
        positions = positions[words.owner[positions] == words.owner[positions + 1]]
        return (
            positions,
            word_ids[positions] * len(self._spellings) + word_ids[positions + 1],
        )

    def _passages(
        self,
        bag: np.ndarray,
        positions: np.ndarray,
        bigram_ids: np.ndarray,
        words: Words,
        sentence_starts: np.ndarray,
    ) -> Iterator[tuple[float, int, int]]:
        """Yield the Dice coefficient and word range of each passage that matches the template ``bag``.

        ``positions`` and ``bigram_ids`` give the word index and id of each occurrence of a template bigram.
        """
        ratio = self._threshold / (2 - self._threshold)
        min_len = max(1, math.ceil(len(bag) * ratio - 1e-9))
        max_len = math.floor(len(bag) / ratio + 1e-9)
        if len(positions) < min_len:
            return
        # A match contains ``min_len`` consecutive occurrences. It must start after the preceding occurrence, and close
        # enough to cover them within ``max_len`` bigrams.
        earliest = np.maximum(
            positions[min_len - 1 :] + 1 - max_len,
            np.concatenate([[0], positions + 1])[: len(positions) - min_len + 1],
        )
        dense_runs = np.flatnonzero(earliest <= positions[: len(earliest)])
        low, high = np.searchsorted(
            sentence_starts, [earliest[dense_runs], positions[dense_runs] + 1]
        )
        group, offset = enumerate_groups(high - low)
        starts = sentence_starts[low[group] + offset]

        limits = np.minimum(
            starts + max_len + 1, words.offsets[words.owner[starts] + 1]
        )
        low, high = np.searchsorted(sentence_starts, [starts + min_len + 1, limits + 1])
        group, offset = enumerate_groups(np.maximum(high - low, 0))
        starts = starts[group]
        stops = sentence_starts[low[group] + offset]
        first, last = np.searchsorted(positions, [starts, stops - 1])
        sizes = stops - starts - 1 + len(bag)
        candidates = np.flatnonzero(2 * (last - first) / sizes >= self._threshold)
        template_counts = Counter(bag.tolist()) if len(candidates) else None
        for i in candidates:
            dice = (
                2
                * (
                    Counter(bigram_ids[first[i] : last[i]].tolist()) & template_counts
                ).total()
                / int(sizes[i])
            )
            if dice >= self._threshold:
                yield dice, int(starts[i]), int(stops[i])

    def scan(self, texts: Texts) -> pa.Array:
        words = texts.plain_words()
        sentence_starts = _sentence_starts(texts, words)
        positions, bigram_keys = self._word_pairs(words)
        is_known = np.isin(bigram_keys, self._bigrams)
        positions = positions[is_known]
        bigram_ids = np.searchsorted(self._bigrams, bigram_keys[is_known])

        candidates = []
        for name, bag in self._templates:
            in_template = np.bincount(bag, minlength=len(self._bigrams))[bigram_ids] > 0
            for dice, start, stop in self._passages(
                bag,
                positions[in_template],
                bigram_ids[in_template],
                words,
                sentence_starts,
            ):
                # Score by matched minus unmatched bigrams, so a full license outranks an exact match of one clause.
                score = round((2 * dice - 1) * (stop - start - 1 + len(bag)))
                candidates.append((-score, -dice, name, start, stop))

        matches = [[] for _ in range(len(texts))]
        covered = np.zeros(len(words.starts), dtype=bool)
        for _, neg_dice, name, start, stop in sorted(candidates):
            if not covered[start:stop].any():
                covered[start:stop] = True
                text_index = words.owner[start]
                base = texts.offsets[text_index]
                matches[text_index].append(
                    (
                        name,
                        -neg_dice,
                        words.starts[start] - base,
                        words.stops[stop - 1] - base,
                    )
                )
        return pa.array(matches, pa.list_(_MATCH_TYPE))


def scan_licenses(
    docs: DataFrame,
    templates: Iterable[tuple[str, str]] = TEMPLATES,
    threshold: float = MIN_SIMILARITY,
) -> DataFrame:
    """Return each row's ``doc_id``, best ``license`` with its ``similarity``, and all ``matches`` with byte ranges.

    Case, punctuation and a few spellings are normalized, and bigrams are counted with multiplicity. Among overlapping
    matches, the one with the highest count of matched minus unmatched bigrams is kept; ties are broken by similarity,
    then by license name. Texts of any length are scanned in full, without a shuffle. A text with no match, including a
    null or empty one, gets a null license and similarity 0. Duplicate rows and rows with a null id are scanned like any
    other. Empty input returns an empty DataFrame.
    """
    return_type = (
        "array<struct<license: string, similarity: double, start: long, stop: long>>"
    )
    matches = apply_text_udf(
        LicenseScanner(templates, threshold).scan, return_type, VALID_TEXT_BYTES
    )
    return docs.select("doc_id", matches.alias("matches")).selectExpr(
        "doc_id",
        "get(matches, 0).license AS license",
        "coalesce(get(matches, 0).similarity, 0D) AS similarity",
        "matches",
    )
