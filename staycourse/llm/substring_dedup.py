"""Substring deduplication: remove word sequences that appear in an earlier document, using seed-and-extend matching.

Winnowing selects a *seed*, a short word n-gram, in every window. Each occurrence of a seed is joined only to its
earliest occurrence, so the number of pairs is linear in the number of copies. Adjacent seeds on the same alignment
diagonal form a chain, which is extended in both directions by comparing the actual words.

Two later documents may still match after the earliest one diverges. To avoid missing these duplicates, the windows of a
chain that no match covers become full-length seeds and are compared by a 128-bit digest.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycourse.llm.corpus import (
    TEXT_BYTES,
    map_texts,
    merge_spans,
    deduplicate_by_id,
    stored,
    with_excerpts,
    with_spans,
)
from staycourse.llm.skew import count_by_key, salted_join
from staycourse.llm.texts import Texts, chunk_ranges, ngram_hashes, run_starts, winnow
from staycourse.operators.frames import with_columns, summarise

MIN_REPEAT_WORDS = 13

_CHUNK_BYTES = 1 << 18
_MATCH_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int32(),
        "stop": pa.int32(),
        "source_id": pa.int64(),
        "digest": pa.binary(),
    }
)


def _extract_seeds(ids: np.ndarray, texts: Texts, length: int) -> list[np.ndarray]:
    """Return each seed's hash, document id and word index, and the index and byte ranges of the windows selecting it."""
    words = texts.words()
    winnow_width = length // 2 + 1
    hashes = ngram_hashes(words.hashes(), length - winnow_width + 1)
    windows = words.window_starts(length)
    selected = winnow(hashes, winnow_width)[windows]
    runs = run_starts(selected)
    seed_idx = selected[runs]
    first = windows[runs]
    count = np.diff(runs, append=len(selected))
    doc_idx = words.owner[seed_idx]
    positions = np.array([seed_idx, first, first + count]) - words.offsets[doc_idx]
    byte_range = (
        np.array([words.starts[first], words.stops[first + count + length - 2]])
        - texts.offsets[doc_idx]
    )
    return [hashes[seed_idx].view(np.int64), ids[doc_idx], *positions, *byte_range]


def _build_seed_chains(texts: DataFrame, length: int) -> DataFrame:
    """Chain adjacent seeds with the same source and alignment, and compute the byte ranges to compare on both sides."""
    extract_seeds = partial(_extract_seeds, length=length)
    # Most seeds occur once, so counting only the hashes and winnowing again is cheaper than persisting every seed.
    anchors = map_texts(
        texts,
        lambda ids, chunk: extract_seeds(ids, chunk)[:1],
        "anchor long",
        _CHUNK_BYTES,
    )
    anchor_counts = stored(count_by_key(anchors, ["anchor"]).filter("n > 1"))
    schema = "anchor long, doc_id long, at int, start int, stop int, low int, high int"
    hits = stored(
        salted_join(
            map_texts(texts, extract_seeds, schema, _CHUNK_BYTES),
            anchor_counts,
            ["anchor"],
            anchor_counts,
            "left_semi",
        )
    )

    earliest = summarise(
        hits,
        ["anchor"],
        source="min(struct(doc_id, at, start, low, high))",
        last_id="max(doc_id)",
    )
    pairs = salted_join(
        hits,
        stored(earliest.filter("last_id > source.doc_id").drop("last_id")),
        ["anchor"],
        anchor_counts,
    )
    candidates = pairs.filter("doc_id != source.doc_id OR at != source.at")
    chains = merge_spans(
        with_columns(candidates, source_id="source.doc_id", shift="source.at - at"),
        ["source_id", "shift"],
        seeds="sort_array(collect_list(at))",
        low="min(low)",
        high="max(high)",
        source_start="min(source.start)",
        source_low="min(source.low)",
        source_high="max(source.high)",
    )
    return stored(chains)


def extend_seeds(
    words: list[bytes], source_words: list[bytes], seeds: list[int], shift: int
) -> Iterator[tuple[int, int]]:
    """Yield the maximal range around each seed in which ``words[i]`` equals ``source_words[i + shift]``."""
    lower_bound = max(0, -shift)
    upper_bound = min(len(words), len(source_words) - shift)
    right = -1
    for seed in seeds:
        if seed <= right:
            continue
        left = right = seed
        while left > lower_bound and words[left - 1] == source_words[left - 1 + shift]:
            left -= 1
        while right < upper_bound and words[right] == source_words[right + shift]:
            right += 1
        yield left, right


def _find_chain_matches(chain: dict, length: int) -> Iterator[tuple]:
    """Yield a chain's matches of at least ``length`` words, then a digest for each window that no match covers."""
    words = chain["excerpt"].split()
    offset = chain["start"]
    source_offset = chain["source_start"]
    seeds = [seed - offset for seed in chain["seeds"]]
    unmatched_windows, next_window = [], 0
    for left, right in extend_seeds(
        words,
        chain["source_excerpt"].split(),
        seeds,
        chain["shift"] + offset - source_offset,
    ):
        if right - left >= length:
            unmatched_windows += range(next_window, left)
            next_window = right - length + 1
            if chain["source_id"] != chain["doc_id"]:
                yield chain["doc_id"], offset + left, offset + right, chain[
                    "source_id"
                ], None
    for start in [*unmatched_windows, *range(next_window, len(words) - length + 1)]:
        digest = xxhash.xxh3_128_digest(b" ".join(words[start : start + length]))
        yield chain["doc_id"], offset + start, offset + start + length, None, digest


def _extend_chains(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, stop in chunk_ranges(batch["excerpt"], _CHUNK_BYTES):
            if rows := [
                row
                for chain in batch[start:stop].to_pylist()
                for row in _find_chain_matches(chain, length)
            ]:
                yield pa.record_batch(list(zip(*rows)), schema=_MATCH_SCHEMA)


def _with_excerpt_pairs(chains: DataFrame, texts: DataFrame) -> DataFrame:
    """Add ``excerpt`` and ``source_excerpt`` to each chain, reusing one shuffle of the texts for both.

    Each source passage is extracted once, regardless of how many documents duplicate it.
    """
    passage_keys = ["source_id", "source_low", "source_high"]
    passage_counts = stored(count_by_key(chains, passage_keys))
    source_excerpts = with_excerpts(
        texts,
        passage_counts.drop("n"),
        "source_id",
        "source_excerpt",
        "source_low",
        "source_high",
    )
    chains_with_source = salted_join(
        chains, source_excerpts, passage_keys, counts=passage_counts
    )
    return with_excerpts(texts, chains_with_source, "doc_id", "excerpt", "low", "high")


def _passages(docs: DataFrame, length: int) -> DataFrame:
    if length < 1:
        raise ValueError("a repeat is at least one word long")
    texts = docs.filter("doc_id IS NOT NULL").selectExpr(
        "CAST(doc_id AS LONG) AS doc_id", f"{TEXT_BYTES} AS text"
    )
    excerpt_pairs = _with_excerpt_pairs(
        _build_seed_chains(texts, length), texts
    ).select(
        "doc_id",
        "start",
        "seeds",
        "excerpt",
        "source_id",
        "source_start",
        "shift",
        "source_excerpt",
    )
    schema = "doc_id long, start int, stop int, source_id long, digest binary"
    extended = stored(
        excerpt_pairs.mapInArrow(partial(_extend_chains, length=length), schema)
    )

    windows = extended.filter("digest IS NOT NULL").drop("source_id")
    digest_stats = summarise(
        windows,
        ["digest"],
        source_id="min(doc_id)",
        last_id="max(doc_id)",
        n="count(*)",
    )
    duplicate_digests = stored(
        digest_stats.filter("last_id > source_id").drop("last_id")
    )
    digest_matches = salted_join(
        windows, duplicate_digests.drop("n"), ["digest"], counts=duplicate_digests
    )
    repeats = extended.filter("digest IS NULL").unionByName(
        digest_matches.filter("doc_id > source_id")
    )
    return merge_spans(repeats, source_id="min(source_id)")


def find_repeated_passages(
    docs: DataFrame, length: int = MIN_REPEAT_WORDS
) -> DataFrame:
    """Find maximal word ranges covered by ``length``-word sequences that also occur in a document with a smaller id.

    Returns ``doc_id``, ``start``, ``stop`` and ``source_id``, the earliest document that matches part of the range.
    Words are split on ASCII whitespace and compared without normalisation.
    """
    return _passages(deduplicate_by_id(docs.select("doc_id", "text")), length)


def _remove_word_spans(texts: pa.Array, cuts: pa.Array) -> pa.Array:
    def remove_spans(text: pa.Scalar, boundaries: list[int]) -> tuple:
        words = text.as_py().split()
        segments = [
            words[start:stop]
            for start, stop in zip([0, *boundaries[1::2]], [*boundaries[::2], None])
        ]
        return (
            len(words),
            len(words) - sum(map(len, segments)),
            b" ".join(map(b" ".join, filter(None, segments))),
        )

    result_type = pa.struct(
        {"n_words": pa.int64(), "n_removed": pa.int64(), "kept": pa.binary()}
    )
    return pa.array(map(remove_spans, texts, cuts.to_pylist()), result_type)


def remove_repeated_words(docs: DataFrame, length: int = MIN_REPEAT_WORDS) -> DataFrame:
    """Remove the passages found by `find_repeated_passages`, keeping each only in its earliest document.

    Returns ``doc_id``, ``n_words``, ``n_removed``, ``kept_text`` (the remaining words joined by single spaces) and the
    document's other columns in the struct ``rest``.

    Null texts have zero words, and long texts are never truncated. Rows are deduplicated by id, keeping the maximum
    text. Rows with a null id keep all their words and are excluded from matching. Empty input gives empty output.
    """
    docs = deduplicate_by_id(docs)
    deduped_col = F.arrow_udf(
        _remove_word_spans, "struct<n_words: long, n_removed: long, kept: binary>"
    )("text", "cuts")
    result = with_spans(docs, _passages(docs, length)).withColumn("cut", deduped_col)
    return result.selectExpr(
        "doc_id",
        "cut.n_words",
        "cut.n_removed",
        "string(cut.kept) AS kept_text",
        "rest",
    )
