"""Near-duplicate detection with SimHash, using an exact, tiled comparison of the fingerprints.

Distinct fingerprints are ordered by popcount and split into tiles. Hamming distances between two tiles are computed
with XOR and popcount. Tile pairs whose popcounts differ by more than the radius are skipped.

Tiles are built within buckets to keep the number of tile pairs proportional to the size of a large corpus. Two
fingerprints within the radius match on at least ``k`` of any ``radius + k`` bit blocks, so bucketing once for each
combination of ``k`` blocks produces no false negatives.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from staycourse.functions.sql import over
from staycourse.llm.components import connected_components, to_star_edges
from staycourse.llm.corpus import (
    deduplicate_by_id,
    stored,
    apply_text_udf,
    exclude_documents,
)
from staycourse.llm.skew import salted_join
from staycourse.llm.texts import Texts
from staycourse.operators.frames import with_columns, summarise

SHINGLE_SIZE = 4
HAMMING_RADIUS = 4
TILE_SIZE = 512
TILES_PER_BUCKET = 16

_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15
_EDGE_BATCH_SIZE = 1 << 19


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    digests = map(xxhash.xxh64_digest, shingles, repeat(_SEED))
    bit_counts = np.zeros(64, dtype=np.int64)
    num_shingles = 0
    while batch := b"".join(islice(digests, _SHINGLE_BATCH_SIZE)):
        bit_counts += (
            np.unpackbits(np.frombuffer(batch, np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(batch) // 8
    return int.from_bytes(np.packbits(2 * bit_counts > num_shingles), signed=True)


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_SIZE
) -> DataFrame:
    """Return ``doc_id`` and a 64-bit ``fingerprint`` made of the bits set in over half of the shingles' XXH64 hashes.

    ASCII letters are lowercased and words are split on ASCII whitespace. A text with too few words forms one shingle.
    """

    def fingerprint_batch(texts: Texts) -> pa.Array:
        return pa.array(
            [_fingerprint(text, shingle_words) for text in texts], pa.int64()
        )

    return docs.select(
        "doc_id", apply_text_udf(fingerprint_batch, "long").alias("fingerprint")
    )


def bucket_masks(num_fingerprints: int, radius: int, bucket_size: int) -> list[int]:
    """Return bit masks such that any two fingerprints within ``radius`` are equal under at least one of them.

    The masks have just enough bits to split ``num_fingerprints`` uniform fingerprints into buckets of ``bucket_size``.
    """
    bits = math.ceil(math.log2(max(1, num_fingerprints / bucket_size)))
    for key_blocks in range(1, 65 - radius):
        width = math.ceil(bits / key_blocks)
        if (
            width * (radius + key_blocks) <= 64
            and math.comb(radius + key_blocks, key_blocks) < 2**bits
        ):
            blocks = [
                (1 << width) - 1 << block * width
                for block in range(radius + key_blocks)
            ]
            return [sum(subset) for subset in combinations(blocks, key_blocks)]
    return [0]


def _build_tiles(distinct_df: DataFrame, radius: int, tile_size: int) -> DataFrame:
    """Build tiles of about ``tile_size`` fingerprints. ``reach`` is the last tile in the bucket to compare against."""
    masks = np.array(
        bucket_masks(distinct_df.count(), radius, tile_size * TILES_PER_BUCKET),
        np.uint64,
    ).view(np.int64)
    bucket_exprs = ", ".join(f"fingerprint & {mask}L" for mask in masks.tolist())
    bucketed_df = distinct_df.selectExpr(
        "fingerprint",
        "bit_count(fingerprint) AS ones",
        f"posexplode(array({bucket_exprs})) AS (mask_no, bucket)",
    )
    bucket_keys = ["mask_no", "bucket"]
    radius_window = f"PARTITION BY mask_no, bucket ORDER BY ones RANGE BETWEEN UNBOUNDED PRECEDING AND {radius} FOLLOWING"
    histogram = with_columns(
        summarise(bucketed_df, [*bucket_keys, "ones"], n="count(*)"),
        before=f"sum(n) {over(bucket_keys, ['ones'])} - n",
        reach=f"(sum(n) OVER ({radius_window}) - 1) div {tile_size}",
    )
    popcount_groups = stored(histogram)
    joined_df = salted_join(
        bucketed_df, popcount_groups, [*bucket_keys, "ones"], counts=popcount_groups
    )
    tiled_df = with_columns(
        joined_df, tile=f"(before + pmod(xxhash64(fingerprint), n)) div {tile_size}"
    )
    return summarise(
        tiled_df,
        [*bucket_keys, "tile"],
        members="collect_list(fingerprint)",
        reach="max(reach)",
    )


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Yield the near-duplicate edges for each batch of tile pairs, reduced to at most one edge per fingerprint."""
    for batch in batches:
        edges = [np.empty((2, 0), dtype=np.int64)]
        num_buffered = 0
        for left_tile, right_tile in zip(batch["members"], batch["others"]):
            left = left_tile.values.to_numpy()
            right = right_tile.values.to_numpy()
            matches = np.flatnonzero(
                np.bitwise_count((left[:, None] ^ right).view(np.uint64)) <= radius
            )
            edges.append(
                np.stack([left[matches // len(right)], right[matches % len(right)]])
            )
            if (num_buffered := num_buffered + len(matches)) > _EDGE_BATCH_SIZE:
                edges = [to_star_edges(np.hstack(edges))]
                num_buffered = 0
        yield pa.record_batch(list(to_star_edges(np.hstack(edges))), names=["a", "b"])


def _find_near_duplicate_edges(
    distinct_df: DataFrame, radius: int, tile_size: int
) -> DataFrame:
    tiles = stored(_build_tiles(distinct_df, radius, tile_size))
    probe_df = tiles.selectExpr(
        "mask_no", "bucket", "members", "explode(sequence(tile, reach)) AS tile"
    )
    tile_pairs = probe_df.join(
        tiles.withColumnRenamed("members", "others"), ["mask_no", "bucket", "tile"]
    )
    return tile_pairs.select("members", "others").mapInArrow(
        partial(_compare_tiles, radius=radius), "a long, b long"
    )


def group_fingerprints(
    fingerprints: DataFrame, radius: int = HAMMING_RADIUS, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Add ``component_id``, the minimum ``doc_id`` reachable through edges of Hamming distance at most ``radius``."""
    fingerprints = stored(fingerprints.select("doc_id", "fingerprint"))
    distinct_df = stored(
        summarise(fingerprints, ["fingerprint"], first_id="min(doc_id)", n="count(*)")
    )
    roots = connected_components(
        _find_near_duplicate_edges(distinct_df, radius, tile_size)
    ).withColumnRenamed("node", "fingerprint")
    nodes = stored(
        with_columns(
            distinct_df.drop("n").join(roots, "fingerprint", "left"),
            root="coalesce(root, fingerprint)",
        )
    )
    components = stored(
        summarise(nodes, ["root"], component_id="min(first_id)", n="count(*)")
    )
    labeled_nodes = salted_join(
        nodes.drop("first_id"), components, ["root"], counts=components
    )
    return salted_join(
        fingerprints, labeled_nodes, ["fingerprint"], counts=distinct_df
    ).select("doc_id", "fingerprint", "component_id")


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = SHINGLE_SIZE, radius: int = HAMMING_RADIUS
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row, including duplicate rows.

    Texts are never truncated. Null texts and texts with no words get fingerprint zero, which is matched like any other.
    A bit set in exactly half of the hashes is zero. A row with a null id can connect other rows, but never supplies the
    component id. Empty input returns an empty DataFrame.
    """
    return group_fingerprints(compute_fingerprints(docs, shingle_words), radius)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_SIZE, radius: int = HAMMING_RADIUS
) -> DataFrame:
    """Deduplicate by id, then keep the lowest-id document of each near-duplicate group. Null-id rows are kept."""
    docs = deduplicate_by_id(docs)
    return exclude_documents(
        docs,
        near_duplicate_groups(docs, shingle_words, radius).filter(
            "doc_id != component_id"
        ),
    )
