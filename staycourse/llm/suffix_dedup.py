"""Exact substring deduplication: remove all repeated byte strings of a given length, using a sharded suffix array.

Suffixes are partitioned into shards by an *anchor*, the winnowed hash of an n-gram within their first ``length``
bytes. Suffixes with the same prefix have the same anchor and go to the same shard. Consecutive suffixes usually share
a shard and are sent as one text segment, so the shuffle costs about one byte per suffix. A suffix with a unique anchor
cannot have a duplicate and is filtered out. Each shard is sorted with the difference cover algorithm (DC3), and
adjacent prefixes are compared byte for byte.

A skewed anchor is salted across several shards. Each of these forwards one suffix per distinct prefix, and cross-shard
duplicates are found by sorting those again with longer, and therefore rarer, anchors.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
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
from staycourse.llm.skew import salted_join
from staycourse.llm.suffix_array import equal_to_next, suffix_array
from staycourse.llm.texts import (
    Texts,
    enumerate_groups,
    ngram_hashes,
    offsets_of,
    run_starts,
    winnow,
)
from staycourse.operators.frames import with_columns, summarise

MIN_REPEAT_BYTES = 200
# An anchor is split across shards when its segments exceed this many bytes.
SHARD_BYTES = 1 << 15

# Long documents are partitioned in blocks of this many suffixes, so shard size is independent of document size.
_BLOCK_SIZE = 2048
_CHUNK_BYTES = 1 << 16


def _anchor_runs(
    ids: np.ndarray, texts: Texts, length: int, gram: int
) -> list[np.ndarray]:
    """Return runs of suffixes that share an anchor, with the number of n-gram occurrences each run selected."""
    hashes = ngram_hashes(texts.data, gram)
    selected = winnow(hashes, length - gram + 1)
    limits = texts.offsets[1:] - length + 1
    block_doc_idx, block_idx = enumerate_groups(
        -((texts.offsets[:-1] - limits) // _BLOCK_SIZE)
    )
    boundaries = np.unique(
        np.concatenate(
            [
                run_starts(selected),
                limits,
                texts.offsets[block_doc_idx] + block_idx * _BLOCK_SIZE,
            ]
        )
    )

    doc_idx = np.searchsorted(texts.offsets, boundaries[:-1], side="right") - 1
    in_bounds = boundaries[:-1] < limits[doc_idx]
    doc_idx = doc_idx[in_bounds]
    anchors = hashes[selected[boundaries[:-1][in_bounds]]].view(np.int64)
    starts = boundaries[:-1][in_bounds] - texts.offsets[doc_idx]
    stops = boundaries[1:][in_bounds] - texts.offsets[doc_idx]
    first = run_starts(anchors, doc_idx, starts // _BLOCK_SIZE)
    occurrences = np.diff(first, append=len(anchors))
    return [
        anchors[first],
        ids[doc_idx[first]],
        starts[first],
        stops[first + occurrences - 1],
        occurrences,
    ]


def _build_shard_segments(
    texts: DataFrame, length: int, gram: int, shard_bytes: int
) -> DataFrame:
    """Build the text segments for each shard. ``split`` flags shards that hold only some of an anchor's suffixes."""
    schema = "anchor long, doc_id long, start int, stop int, occurrences int"
    runs = stored(
        map_texts(
            texts, partial(_anchor_runs, length=length, gram=gram), schema, _CHUNK_BYTES
        )
    )
    anchor_stats = summarise(
        runs,
        ["anchor"],
        n="sum(occurrences)",
        size=f"sum(stop - start + {length})",
        # Anchors from the same passage get the same ``home`` key, which keeps the passage in one segment.
        home=f"min(xxhash64(doc_id, start div {_BLOCK_SIZE}))",
    )
    # An n-gram as long as the prefix is forwarded at most once per split shard, so it needs no salting.
    salts_expr = (
        f"shiftleft(1L, int(ceil(log2(greatest(size / {shard_bytes}, 1)))))"
        if gram < length
        else "1L"
    )
    repeated_anchors = stored(
        anchor_stats.filter("n > 1").selectExpr(
            "anchor", "n", "home", f"{salts_expr} AS salts"
        )
    )
    shard_expr = (
        f"xxhash64(home, pmod(hash(doc_id, start div {_BLOCK_SIZE}), salts), salts)"
    )
    sharded_runs = salted_join(
        runs.drop("occurrences"), repeated_anchors, ["anchor"], counts=repeated_anchors
    ).selectExpr(
        "doc_id", "start", "stop", f"{shard_expr} AS shard", "salts > 1 AS split"
    )
    spans = stored(merge_spans(sharded_runs, ["shard", "split"]))
    segments = with_excerpts(
        texts, spans, "doc_id", "piece", "start", f"stop + {length - 1}"
    )
    return segments.selectExpr("shard", "split", "doc_id", "start", "piece AS text")


def _rebatch_by_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch shard-ordered segments so that small shards are sorted together and no shard spans two batches."""
    buffer, buffered_bytes, last_shard = [], 0, None
    for batch in filter(len, batches):
        shards = batch["shard"].to_numpy()
        offsets = offsets_of(pc.binary_length(batch["text"]).to_numpy()).tolist()
        start = 0
        for boundary in run_starts(shards)[int(shards[0] == last_shard) :].tolist():
            if buffered_bytes + offsets[boundary] - offsets[start] >= _CHUNK_BYTES:
                yield pa.concat_batches([*buffer, batch[start:boundary]])
                buffer, buffered_bytes, start = [], 0, boundary
        buffer.append(batch[start:])
        buffered_bytes = buffered_bytes + offsets[-1] - offsets[start]
        last_shard = shards[-1]
    if buffer:
        yield pa.concat_batches(buffer)


def _marked_runs(
    mask: np.ndarray, segment_idx: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    starts = run_starts(mask, segment_idx)
    return starts[mask[starts]], np.diff(starts, append=len(mask))[mask[starts]]


def _compare_adjacent_suffixes(segments: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """Return the ranges covered by repeated prefixes, then the ranges that split shards forward, with their ``text``."""
    texts = Texts(segments["text"])
    segment_idx, positions = enumerate_groups(np.diff(texts.offsets))
    in_bounds = positions + length <= np.diff(texts.offsets)[segment_idx]
    order = suffix_array(texts.data.astype(np.int64) + 1)
    order = order.compress(in_bounds[order])
    matches_next = equal_to_next(texts.data, order, length)
    matches_previous = np.roll(matches_next, 1)

    is_repeated, is_forwarded = np.zeros((2, len(in_bounds)), dtype=bool)
    is_repeated[order] = matches_next | matches_previous
    if segments["split"][0].as_py():
        is_forwarded[np.minimum.reduceat(order, np.flatnonzero(~matches_previous))] = (
            True
        )
    repeated_runs = _marked_runs(is_repeated, segment_idx)
    forwarded_runs = _marked_runs(is_forwarded, segment_idx)
    excerpts = [
        texts.data[start : start + count + length - 1].tobytes()
        for start, count in zip(*forwarded_runs)
    ]

    run_offsets, run_lengths = map(np.concatenate, zip(repeated_runs, forwarded_runs))
    starts = (
        segments["start"].to_numpy()[segment_idx[run_offsets]] + positions[run_offsets]
    )
    return pa.record_batch(
        {
            "doc_id": segments["doc_id"].take(segment_idx[run_offsets]),
            "start": pa.array(starts, pa.int32()),
            "stop": pa.array(starts + run_lengths + length - 1, pa.int32()),
            "text": pa.array([None] * len(repeated_runs[0]) + excerpts, pa.binary()),
        }
    )


def _find_repeated_ranges(
    texts: DataFrame, length: int, gram_sizes: Sequence[int], shard_bytes: int
) -> DataFrame:
    """Find repeated byte ranges, which may overlap. Recurses with the next n-gram size to handle split anchors."""

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_shard(batches):
            for segments in (
                batch.filter(batch["split"]),
                batch.filter(pc.invert(batch["split"])),
            ):
                if len(segments):
                    yield _compare_adjacent_suffixes(segments, length)

    sharded = (
        _build_shard_segments(texts, length, gram_sizes[0], shard_bytes)
        .repartition("shard")
        .sortWithinPartitions("shard")
    )
    compared = sharded.mapInArrow(
        compare_batches, "doc_id long, start int, stop int, text binary"
    )
    ranges = stored(with_columns(compared, piece_id="monotonically_increasing_id()"))
    repeats = ranges.filter("text IS NULL").select("doc_id", "start", "stop")
    forwarded = ranges.filter("text IS NOT NULL")
    if forwarded.isEmpty():
        return repeats
    cross_shard_repeats = stored(
        _find_repeated_ranges(
            forwarded.selectExpr("piece_id AS doc_id", "text"),
            length,
            gram_sizes[1:],
            shard_bytes,
        )
    )
    repeats_with_offsets = forwarded.selectExpr(
        "piece_id", "doc_id", "start AS base"
    ).join(cross_shard_repeats.withColumnRenamed("doc_id", "piece_id"), "piece_id")
    return repeats.union(
        repeats_with_offsets.selectExpr("doc_id", "base + start", "base + stop")
    )


def _find_merged_spans(docs: DataFrame, length: int, shard_bytes: int) -> DataFrame:
    if length < 1:
        raise ValueError("a repeat is at least one byte long")
    texts = docs.selectExpr("CAST(doc_id AS LONG) AS doc_id", f"{TEXT_BYTES} AS text")
    eligible_texts = texts.filter(f"doc_id IS NOT NULL AND length(text) >= {length}")
    return merge_spans(
        _find_repeated_ranges(
            eligible_texts,
            length,
            (max(1, length // 3), length - length // 12, length),
            shard_bytes,
        )
    )


def find_repeated_spans(
    docs: DataFrame, length: int = MIN_REPEAT_BYTES, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``start`` and ``stop`` of each maximal byte range covered by repeated ``length``-byte strings.

    A string is repeated if it also occurs at another position in any document, including the same one. Occurrences may
    overlap but never span documents. ``shard_bytes`` only controls when an anchor is split and doesn't affect the result.
    """
    return _find_merged_spans(
        deduplicate_by_id(docs.select("doc_id", "text")), length, shard_bytes
    )


def _iter_retained_segments(texts: pa.Array, cuts: pa.Array) -> Iterator[list[bytes]]:
    for text, boundaries in zip(texts, cuts.to_pylist()):
        raw = text.as_py()
        yield [
            raw[start:stop]
            for start, stop in zip([0, *boundaries[1::2]], [*boundaries[::2], None])
        ]


def _remove_byte_spans(texts: pa.Array, cuts: pa.Array) -> pa.Array:
    return pa.array(map(b"".join, _iter_retained_segments(texts, cuts)), pa.binary())


def _remove_text_spans(texts: pa.Array, cuts: pa.Array) -> pa.Array:
    decoded = (
        "".join(segment.decode(errors="ignore") for segment in segments)
        for segments in _iter_retained_segments(texts, cuts)
    )
    return pa.array(decoded, pa.string())


def remove_repeated_bytes(
    docs: DataFrame, length: int = MIN_REPEAT_BYTES, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove the spans found by `find_repeated_spans` from every document, including their first occurrence.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``, the remaining ``kept_bytes``, ``kept_text`` (those bytes
    decoded, dropping characters split by a span boundary) and the document's other columns in the struct ``rest``.

    Null texts have zero bytes and stay null, and long texts are never truncated. Rows are deduplicated by id, keeping
    the maximum text. Rows with a null id keep their full text and are excluded from matching. Empty input gives empty
    output.
    """
    docs = deduplicate_by_id(docs)
    n_removed_expr = "aggregate(transform(cuts, (edge, i) -> if(i % 2 = 0, -edge, edge)), 0L, (total, edge) -> total + edge)"
    return with_spans(docs, _find_merged_spans(docs, length, shard_bytes)).select(
        "doc_id",
        F.expr("bigint(length(text)) AS n_bytes"),
        F.expr(f"{n_removed_expr} AS n_removed"),
        F.expr("size(cuts) div 2 AS n_spans"),
        F.arrow_udf(_remove_byte_spans, "binary")("text", "cuts").alias("kept_bytes"),
        F.when(
            F.col("has_text"), F.arrow_udf(_remove_text_spans, "string")("text", "cuts")
        ).alias("kept_text"),
        "rest",
    )
