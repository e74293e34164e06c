"""Shard documents along a Hilbert curve over several metadata dimensions, so a filter on any of them can skip files.

Each dimension is bucketed into cells with roughly equal row counts. Rows are sorted by the Hilbert index of their cells
and split into equal ranges. The curve preserves locality, so each shard covers a small range in every dimension.
"""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staycourse.functions.sql import is_in_sql
from staycourse.llm.corpus import TEXT_BYTES, deduplicate_by_id, stored
from staycourse.operators.cumulative import running_totals
from staycourse.operators.frames import with_columns, summarise
from staycourse.runtime import MAX_COLLECTED_ROWS, collect_bounded

# Per-row storage overhead in a shard, in addition to the text.
ROW_OVERHEAD_BYTES = 8
ROW_SIZE_SQL = f"bigint(length({TEXT_BYTES})) + {ROW_OVERHEAD_BYTES}"
# Maps dimension names to SQL expressions over the documents. Any orderable type is supported.
DIMENSIONS = {"lang": "lang", "source": "source", "size": ROW_SIZE_SQL}
CELL_BITS = 8


def hilbert_index(cells: Sequence[np.ndarray], bits: int) -> np.ndarray:
    """Compute the Hilbert index of points whose coordinates are below ``2 ** bits`` (Skilling, 2004)."""
    axes = [axis.astype(np.int64) for axis in cells]
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            in_upper_half = axis >> level & 1 == 1
            swap_bits = np.where(in_upper_half, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(in_upper_half, low_mask, swap_bits)
            axis ^= swap_bits

    index = np.zeros_like(axes[0])
    parity = np.zeros_like(axes[0])
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            parity ^= axis >> level & 1
            index = index << 1 | parity
    return index


def _cell_edges(metadata_df: DataFrame, axis: str, bits: int) -> pa.Table:
    """Return the minimum ``value`` of each non-empty ``cell``. Values are bucketed by midrank, using exact counts."""
    counts = summarise(
        metadata_df.selectExpr(f"{axis} AS value").filter("value IS NOT NULL"),
        ["value"],
        n="count(*)",
    )
    ranked_df = running_totals(counts, [], ["value"], ["n"])
    bucketed_df = with_columns(
        ranked_df, cell=f"1 + (2 * cum_n - n) * {(1 << bits) - 1} div (2 * total_n)"
    )
    return (
        summarise(bucketed_df, ["cell"], value="min(value)").toArrow().sort_by("cell")
    )


def _curve_index(edges: Mapping[str, pa.Table], bits: int) -> Column:
    def quantize(values: pa.Array, cells: pa.Table) -> np.ndarray:
        indices = np.searchsorted(
            cells["value"].to_numpy(),
            values.drop_null().to_numpy(zero_copy_only=False),
            "right",
        )
        result = np.zeros(len(values), dtype=np.int64)
        result[values.is_valid().to_numpy(zero_copy_only=False)] = cells[
            "cell"
        ].to_numpy()[indices - 1]
        return result

    def compute_index(point: pa.Array) -> pa.Array:
        return pa.array(
            hilbert_index(
                [quantize(point.field(axis), cells) for axis, cells in edges.items()],
                bits,
            )
        )

    return F.arrow_udf(compute_index, "long")(F.struct(*edges))


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    dimensions: Mapping[str, str] = DIMENSIONS,
    balance: str = "rows",
    bits: int = CELL_BITS,
) -> DataFrame:
    """Return each row's ``doc_id``, ``size``, ``text_crc32``, ``curve_index``, and zero-based ``shard`` and ``slot``.

    With ``balance="rows"``, shard row counts differ by at most one. With ``"bytes"``, each shard is within one document
    of the average size. Only metadata is sorted, using range partitioning, so heavily skewed cells are supported.

    The lowest cell of each dimension is reserved for nulls. A null text is treated as empty, and a long one just has a
    larger size. Ties on the curve are broken by checksum, which keeps identical texts adjacent, and then by id.
    Duplicate rows and rows with a null id each get their own slot. Some shards stay empty if there are too few rows,
    and empty input returns an empty DataFrame.
    """
    if balance not in ("rows", "bytes") or not 1 <= num_shards <= MAX_COLLECTED_ROWS:
        raise ValueError(
            f"balance either rows or bytes, over 1 to {MAX_COLLECTED_ROWS} shards"
        )
    if not 1 <= bits <= 16 or not 1 <= bits * len(dimensions) <= 63:
        raise ValueError("a dimension has 1 to 16 bits, and all together have 1 to 63")
    axes = {f"axis_{i}": sql for i, sql in enumerate(dimensions.values())}
    metadata_exprs = {
        "size": ROW_SIZE_SQL,
        "text_crc32": f"crc32({TEXT_BYTES})",
        "row_no": "monotonically_increasing_id()",
    } | axes
    metadata_df = stored(
        docs.selectExpr(
            "doc_id", *(f"{sql} AS {name}" for name, sql in metadata_exprs.items())
        )
    )
    edges = {axis: _cell_edges(metadata_df, axis, bits) for axis in axes}
    indexed_df = with_columns(
        metadata_df.withColumn("curve_index", _curve_index(edges, bits)).drop(*axes),
        rows="1L",
        bytes="size",
    )

    cumulative_df = running_totals(
        indexed_df,
        [],
        ["curve_index", "text_crc32", "doc_id", "row_no"],
        ["rows", "bytes"],
    )
    sharded_df = with_columns(
        cumulative_df,
        shard=f"int(CAST(cum_{balance} - {balance} AS DECIMAL(20)) * {num_shards} div total_{balance})",
    )
    shard_offsets = F.broadcast(
        summarise(sharded_df, ["shard"], opening="min(cum_rows)")
    )
    return sharded_df.join(shard_offsets, "shard").selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "curve_index",
        "shard",
        "cum_rows - opening AS slot",
    )


def write_shards(
    docs: DataFrame,
    path: str,
    num_shards: int,
    dimensions: Mapping[str, str] = DIMENSIONS,
    balance: str = "bytes",
) -> DataFrame:
    """Write one Parquet partition per shard and a manifest under ``path``, which must be new. Return the manifest.

    The manifest has each shard's ``n_rows`` and ``n_bytes``, and the ``least`` and ``greatest`` value of each
    dimension. Rows are deduplicated by id, keeping the greatest text.
    """
    docs = deduplicate_by_id(docs)
    point = F.struct(*(F.expr(sql).alias(name) for name, sql in dimensions.items()))
    nested_df = docs.select(
        "doc_id",
        F.struct("*").alias("document"),
        point.alias("point"),
        F.expr(ROW_SIZE_SQL).alias("size"),
    )
    # Use a content hash as the join key for documents with a null id.
    keyed_df = with_columns(
        nested_df,
        doc_id="struct(doc_id, if(doc_id IS NULL, sha2(to_json(document), 256), NULL) AS content)",
    )
    axes = {name: f"point.`{name}`" for name in dimensions}
    assignments = assign_shards(
        with_columns(keyed_df, text="document.text"), num_shards, axes, balance
    )
    unique_assignments = summarise(
        assignments, ["doc_id"], place="min(struct(shard, slot))"
    ).select("doc_id", "place.*")
    sharded_df = keyed_df.join(unique_assignments, "doc_id").drop("doc_id")
    sharded_df.repartitionById(num_shards, "shard").sortWithinPartitions(
        "shard", "slot"
    ).write.parquet(f"{path}/shards", partitionBy="shard")

    def build_bound_sql(aggregate: str) -> str:
        return f"struct({', '.join(f'{aggregate}({axis}) AS `{name}`' for name, axis in axes.items())})"

    spark = docs.sparkSession
    written_df = spark.read.schema(sharded_df.schema).parquet(f"{path}/shards")
    manifest_aggs = {
        "n_rows": "count(*)",
        "n_bytes": "sum(size)",
        "least": build_bound_sql("min"),
        "greatest": build_bound_sql("max"),
    }
    sharded_df.limit(0).write.parquet(f"{path}/schema")
    summarise(written_df, ["shard"], **manifest_aggs).write.parquet(f"{path}/manifest")
    return spark.read.parquet(f"{path}/manifest")


def prune_shards(manifest: DataFrame, **ranges: tuple) -> list[int]:
    """Return the ids of the shards whose min/max bounds overlap all the given inclusive ranges."""
    for name, (low, high) in ranges.items():
        manifest = manifest.filter(
            (F.col("greatest")[name] >= low) & (F.col("least")[name] <= high)
        )
    return sorted(
        row.shard
        for row in collect_bounded(manifest.select("shard"), "the list of shards")
    )


def read_shards(spark: SparkSession, path: str, **ranges: tuple) -> DataFrame:
    """Read the output of `write_shards`, filtered to the given inclusive ranges. Pruned shards aren't opened."""
    shard_ids = prune_shards(spark.read.parquet(f"{path}/manifest"), **ranges)
    schema = spark.read.parquet(f"{path}/schema").schema
    df = (
        spark.read.schema(schema)
        .parquet(f"{path}/shards")
        .filter(is_in_sql("shard", shard_ids))
    )
    for name, (low, high) in ranges.items():
        df = df.filter(F.col("point")[name].between(low, high))
    return df.select("document.*")
