"""Byte-level BPE encoding and decoding, with merges ordered by a hierarchical-bitmap priority queue."""

import base64
import os
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import cached_property
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staycourse.llm.corpus import VALID_TEXT_BYTES
from staycourse.llm.texts import chunk_ranges, offsets_of

MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
# Pre-tokenization pattern for the 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

MAX_RANKS = 64**3
_MAX_CACHE_ENTRIES = 1 << 19
_MAX_CACHED_CHARS = 64
_MERGE_BATCH_SIZE = 2048


def _lowest_set_bit(word: int) -> int:
    return (word & -word).bit_length() - 1


class RankQueue:
    """Priority queue of merge positions, ordered by rank and then by position.

    Each rank has a bucket of positions. A three-level bitmap of 64-bit words tracks the non-empty buckets, so finding
    the lowest rank takes three find-first-set operations regardless of queue size.
    """

    def __init__(self):
        self._top = 0
        self._middle = [0] * 64
        self._leaves = [0] * 64**2
        self._buckets: dict[int, list[int]] = {}
        self._serving = -1

    def push(self, rank: int, position: int) -> None:
        if rank in self._buckets:
            self._buckets[rank].append(position)
            return
        self._buckets[rank] = [position]
        self._leaves[rank >> 6] |= 1 << (rank & 63)
        self._middle[rank >> 12] |= 1 << (rank >> 6 & 63)
        self._top |= 1 << (rank >> 12)
        self._serving = min(self._serving, rank)

    def _lowest(self) -> int:
        branch = _lowest_set_bit(self._top)
        leaf = branch << 6 | _lowest_set_bit(self._middle[branch])
        return leaf << 6 | _lowest_set_bit(self._leaves[leaf])

    def _release(self, rank: int) -> None:
        del self._buckets[rank]
        self._leaves[rank >> 6] ^= 1 << (rank & 63)
        if not self._leaves[rank >> 6]:
            self._middle[rank >> 12] ^= 1 << (rank >> 6 & 63)
            if not self._middle[rank >> 12]:
                self._top ^= 1 << (rank >> 12)

    def drain(self) -> Iterator[tuple[int, int]]:
        """Yield (rank, position) pairs until the queue is empty. Lower ranks pushed during iteration take priority.

        A merge only enables merges into longer tokens, so a partially drained bucket never grows and is sorted once.
        """
        sorted_ranks = set()
        while self._top:
            self._serving = rank = self._lowest()
            bucket = self._buckets[rank]
            if rank not in sorted_ranks:
                bucket.sort(reverse=True)
            while bucket and self._serving == rank:
                yield rank, bucket.pop()
            if bucket:
                sorted_ranks.add(rank)
            else:
                sorted_ranks.discard(rank)
                self._release(rank)


def merge(pieces: Sequence[bytes], ranks: Mapping[bytes, int]) -> list[bytes]:
    """Apply BPE merges and return each pre-token's token ids, packed as 32-bit integers.

    Segments of all pre-tokens are stored in one linked list of start positions, so each merge takes constant time.
    Sharing one queue does not affect the merge order within a pre-token.
    """
    data = b"".join(pieces)
    offsets = offsets_of(list(map(len, pieces)))
    queue = RankQueue()
    get_rank = ranks.get
    push = queue.push
    boundaries = set(offsets.tolist())
    next_pos = list(range(1, len(data) + 1))
    prev_pos = list(range(-1, len(data)))
    ids = np.array([ranks[bytes([byte])] for byte in range(256)])[
        np.frombuffer(data, np.uint8)
    ].tolist()
    # Rank of merging each segment with the next. Queue entries with a different rank are stale.
    pair_ranks = [
        None if stop in boundaries else get_rank(data[stop - 1 : stop + 1])
        for stop in next_pos
    ]
    for pos, rank in enumerate(pair_ranks):
        if rank is not None:
            push(rank, pos)

    for rank, pos in queue.drain():
        if pair_ranks[pos] != rank:
            continue
        right_pos = next_pos[pos]
        next_pos[pos] = stop = next_pos[right_pos]
        ids[pos], ids[right_pos] = rank, -1
        pair_ranks[right_pos] = pair_ranks[pos] = None
        if stop not in boundaries:
            prev_pos[stop] = pos
            pair_ranks[pos] = rank = get_rank(data[pos : next_pos[stop]])
            if rank is not None:
                push(rank, pos)
        if pos not in boundaries:
            pos = prev_pos[pos]
            pair_ranks[pos] = rank = get_rank(data[pos:stop])
            if rank is not None:
                push(rank, pos)

    id_array = np.array(ids, "<i4")
    starts = np.flatnonzero(id_array >= 0)
    packed = id_array[starts].tobytes()
    merged = (
        packed[start:stop]
        for start, stop in pairwise((4 * starts.searchsorted(offsets)).tolist())
    )
    # A pre-token found in the vocabulary is encoded as a single token, even if merges would not produce it.
    return [
        ranks[piece].to_bytes(4, "little") if piece in ranks else piece_ids
        for piece, piece_ids in zip(pieces, merged)
    ]


class Vocabulary:
    """A token-to-rank mapping and its pre-tokenization pattern. Ranks are also the token ids.

    Letter and digit classes depend on the Unicode version of the installed ``regex`` package.
    """

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        if (
            len(set(ranks.values())) < len(ranks)
            or not 0 <= min(ranks.values()) <= max(ranks.values()) < MAX_RANKS
        ):
            raise ValueError(
                f"ranks must be distinct and lie from 0 to below {MAX_RANKS}"
            )
        self.ranks = dict(ranks)
        self.pattern = regex.compile(pattern)
        self._known: dict[str, bytes] = {}

    @classmethod
    def load(
        cls, path: str | None = None, pattern: str = SPLIT_PATTERN
    ) -> "Vocabulary":
        """Load one Base64 token and rank per line. Defaults to the multilingual file in ``TOKENIZER_DIR``."""
        with open(
            path or os.path.join(os.environ["TOKENIZER_DIR"], MULTILINGUAL_RANKS), "rb"
        ) as lines:
            entries = [line.split() for line in lines if line.strip()]
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )

    @cached_property
    def _tokens(self) -> pa.Array:
        tokens_by_rank = {rank: token for token, rank in self.ranks.items()}
        return pa.array(
            map(tokens_by_rank.get, range(max(tokens_by_rank) + 1)), pa.binary()
        )

    def encode(self, texts: Iterable[bytes]) -> pa.Array:
        """Encode each UTF-8 text as a list of token ids. Short pre-tokens are kept in a bounded cache."""
        pretokenized = [self.pattern.findall(text.decode()) for text in texts]
        cache = self._known
        if len(cache) > _MAX_CACHE_ENTRIES:
            cache.clear()
        cache_misses = set().union(*pretokenized).difference(cache)
        for pieces in batched(cache_misses, _MERGE_BATCH_SIZE):
            cache.update(zip(pieces, merge(list(map(str.encode, pieces)), self.ranks)))
        packed = [b"".join(map(cache.__getitem__, pieces)) for pieces in pretokenized]
        for piece in cache_misses:
            if len(piece) > _MAX_CACHED_CHARS:
                del cache[piece]
        offsets = offsets_of([len(ids) // 4 for ids in packed])
        return pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), np.frombuffer(b"".join(packed), "<i4")
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes, or to null if the list is null or contains an unknown id."""
        flat_ids = ids.flatten()
        valid_ids = pc.if_else(
            pc.and_(
                pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._tokens))
            ),
            flat_ids,
            None,
        )
        offsets = pa.array(
            offsets_of(pc.list_value_length(ids).fill_null(0).to_numpy()), pa.int32()
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(
                offsets, self._tokens.take(valid_ids), mask=ids.is_null()
            ),
            b"",
        )


def _pack_token_ids(ids: pa.Array) -> pa.Array:
    """Pack each list of token ids as little-endian 32-bit integers, the format that training jobs read."""
    offsets = (4 * offsets_of(pc.list_value_length(ids).to_numpy())).astype(np.int32)
    data = ids.flatten().to_numpy().astype("<i4", copy=False)
    return pa.Array.from_buffers(
        pa.binary(), len(ids), [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )


class Tokenizer:
    """BPE tokenizer for Spark. The vocabulary is broadcast, so each worker's pre-token cache persists across tasks."""

    def __init__(self, spark: SparkSession, vocabulary: Vocabulary):
        self._shared = spark.sparkContext.broadcast(vocabulary)

    def encode(
        self, docs: DataFrame, *, round_trip: bool = False, **extra_columns: str
    ) -> DataFrame:
        """Tokenize each row, returning ``doc_id``, any ``extra_columns`` SQL expressions, ``ids`` and ``n_tokens``.

        With ``round_trip``, the same task also outputs ``packed_ids`` and the ``decoded`` bytes.

        Null and empty texts produce no ids, and special tokens are not recognized. Texts and pre-tokens are never
        truncated. Rank ties are merged left to right. Duplicate rows and rows with a null id are encoded normally.
        Empty input returns an empty DataFrame.
        """
        broadcast_vocab = self._shared

        def encode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start, stop in chunk_ranges(batch["text"]):
                    ids = broadcast_vocab.value.encode(
                        batch["text"][start:stop].to_pylist()
                    )
                    output_batch = (
                        batch[start:stop].drop_columns("text").append_column("ids", ids)
                    )
                    if round_trip:
                        output_batch = output_batch.append_column(
                            "packed_ids", _pack_token_ids(ids)
                        )
                        output_batch = output_batch.append_column(
                            "decoded", broadcast_vocab.value.decode(ids)
                        )
                    yield output_batch

        select_exprs = [
            "doc_id",
            *(f"{sql} AS {name}" for name, sql in extra_columns.items()),
        ]
        token_fields = (
            "ids array<int>, packed_ids binary, decoded binary"
            if round_trip
            else "ids array<int>"
        )
        schema = f"{docs.selectExpr(*select_exprs).schema.toDDL()}, {token_fields}"
        encoded = docs.selectExpr(
            *select_exprs, f"{VALID_TEXT_BYTES} AS text"
        ).mapInArrow(encode_batches, schema)
        return encoded.selectExpr("*", "bigint(size(ids)) AS n_tokens")

    def decode(self, ids: Column | str) -> Column:
        """Decode each array of token ids to bytes, or to null if the array is null or contains an unknown id."""
        broadcast_vocab = self._shared

        def kernel(id_lists: pa.Array) -> pa.Array:
            chunks = [
                broadcast_vocab.value.decode(id_lists[i : i + 256])
                for i in range(0, max(len(id_lists), 1), 256)
            ]
            return pa.concat_arrays(chunks)

        return F.arrow_udf(kernel, "binary")(ids)
