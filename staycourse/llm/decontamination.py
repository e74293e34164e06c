"""Benchmark contamination detection using size-partitioned MinHash containment search in pure Spark SQL.

Each benchmark item is sketched by its ``k`` smallest shingle hashes. A short item inside a long document has very low
Jaccard similarity, so instead of comparing sketches, containment is estimated directly as the fraction of the item's
sketch found in the document.

Items are partitioned by size in powers of two. Each partition's maximum size determines ``k``, which just exceeds the
number of shingles a match may be missing, so there are no false negatives. Its minimum size prunes documents that are
too short, and its maximum sketch value prunes document hashes. Candidates are verified against the exact shingles.
"""

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from staycourse.functions.sql import literal
from staycourse.llm.corpus import (
    broadcast_ids_if_small,
    deduplicate_by_id,
    stored,
    exclude_documents,
)
from staycourse.llm.skew import count_by_key, salted_join
from staycourse.operators.frames import with_columns, summarise
from staycourse.runtime import collect_bounded

SHINGLE_SIZE = 5
MIN_CONTAINMENT = 0.8
MAX_BROADCAST_BYTES = 32 << 20

# Extra sketch values beyond the allowed misses. Candidates must match this many, so one chance match isn't enough.
_WITNESSES = 3
# Shingles shared by more items than this go into sketches last, to avoid pairing a document with all of those items.
_COMMON_SHINGLE_ITEM_THRESHOLD = 16
_SKETCH_ROW_BYTES = 64
_WORDS = rf"regexp_extract_all(lower(coalesce(text, '')), {literal(r'[\p{L}\p{M}\p{N}]+')}, 0)"


def _shingle_hash(width: int, start_expr: str) -> str:
    return f"xxhash64({', '.join(f'words[{start_expr} + {offset}]' for offset in range(width))})"


def _case_by_width_sql(exprs_by_width: dict[int, str]) -> str:
    return f"CASE width {' '.join(f'WHEN {width} THEN {expr}' for width, expr in exprs_by_width.items())} END"


def _transform_shingles_sql(expr: str) -> str:
    return f"transform(sequence(0, size(words) - width), at -> {expr})"


_SHINGLES = _transform_shingles_sql("concat_ws(' ', slice(words, at + 1, width))")


def _with_common_shingles(items: DataFrame) -> DataFrame:
    """Add a ``stock`` column with the subset of each item's ``hashes`` that is shared by many items."""
    item_hashes = items.selectExpr("item_key", "explode(hashes) AS minhash")
    common_hashes = summarise(item_hashes, ["minhash"], n="count(*)").filter(
        f"n > {_COMMON_SHINGLE_ITEM_THRESHOLD}"
    )
    matches = salted_join(
        item_hashes, common_hashes.select("minhash"), ["minhash"], counts=common_hashes
    )
    common_by_item = summarise(
        matches, ["item_key"], stock="sort_array(collect_list(minhash))"
    )
    return with_columns(
        items.join(common_by_item, "item_key", "left"), stock="coalesce(stock, array())"
    )


def _prepare_benchmark_items(
    benchmark: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    """Deduplicate items and compute their shingles, size partition, sketch and required match count (``needs``)."""
    tokenized = benchmark.selectExpr("item_id", f"{_WORDS} AS words").filter(
        "size(words) > 0"
    )
    items = with_columns(
        summarise(tokenized, ["words"], item_id="min(item_id)"),
        item_key="unhex(sha2(concat_ws(' ', words), 256))",
        width=f"least(size(words), {shingle_words})",
    )
    shingle_hash = _case_by_width_sql(
        {width: _shingle_hash(width, "at") for width in range(1, shingle_words + 1)}
    )
    items = with_columns(
        items,
        shingles=f"array_distinct({_SHINGLES})",
        hashes=_transform_shingles_sql(shingle_hash),
    )
    items = _with_common_shingles(
        with_columns(items, hashes="sort_array(array_distinct(hashes))")
    )
    items = with_columns(
        items, n_shingles="size(shingles)", size_class="int(ceil(log2(size(shingles))))"
    )

    def max_missing_sql(size_expr: str) -> str:
        return f"int(floor({size_expr} * {literal(1.0 - threshold)} + 1E-6))"

    sketch_size = f"{max_missing_sql('pow(2, size_class)')} + {_WITNESSES}"
    items = with_columns(
        items,
        sketch=f"slice(concat(array_except(hashes, stock), stock), 1, {sketch_size})",
    )
    return with_columns(
        items, needs=f"size(sketch) - {max_missing_sql('n_shingles')}"
    ).drop("words", "hashes", "stock")


def _collect_size_partitions(items: DataFrame) -> list[Row]:
    aggs = {
        "least_size": "min(n_shingles)",
        "largest_hash": "max(array_max(sketch))",
        "sketch_bytes": f"sum(size(sketch)) * {_SKETCH_ROW_BYTES}",
        "shingle_bytes": "sum(octet_length(concat_ws('', shingles)) + 16L * n_shingles + 128)",
    }
    return collect_bounded(
        summarise(items, ["width", "size_class"], **aggs), "the list of size partitions"
    )


def _document_sketches(
    texts: DataFrame, partitions: list[Row], threshold: float
) -> DataFrame:
    """Return each document's shingle hashes up to the maximum sketch value of partitions it is long enough to match."""
    widths = sorted({partition.width for partition in partitions}) or [1]

    def max_hash_sql(width: int) -> str:
        partition_bounds = (
            f"if(size(words) - {width - 1} >= {max(1, int(p.least_size * threshold))}, {p.largest_hash}L, NULL)"
            for p in partitions
            if p.width == width
        )
        return f"array_max(array({', '.join(['bigint(NULL)', *partition_bounds])}))"

    bounds = ", ".join(
        f"named_struct('width', {width}, 'bound', {max_hash_sql(width)})"
        for width in widths
    )
    tokenized = texts.selectExpr("doc_id", f"{_WORDS} AS words").selectExpr(
        "*", f"inline(array({bounds}))"
    )
    exploded = tokenized.selectExpr(
        "*",
        "explode(if(bound IS NULL, array(), sequence(0, size(words) - width))) AS at",
    )
    hashed = with_columns(
        exploded,
        minhash=_case_by_width_sql(
            {width: _shingle_hash(width, "at") for width in widths}
        ),
    )
    return hashed.filter("minhash <= bound").select("doc_id", "minhash")


def _find_verified_leaks(
    texts: DataFrame,
    benchmark: DataFrame,
    shingle_words: int,
    threshold: float,
    max_broadcast_bytes: int,
) -> DataFrame:
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "the threshold lies above 0 and up to 1, and a shingle has at least one word"
        )
    items = stored(_prepare_benchmark_items(benchmark, shingle_words, threshold))
    partitions = _collect_size_partitions(items)

    def join_benchmark(
        df: DataFrame, lookup: DataFrame, join_key: str, size_field: str
    ) -> DataFrame:
        if (
            sum(partition[size_field] for partition in partitions)
            <= max_broadcast_bytes
        ):
            return df.join(F.broadcast(lookup), join_key)
        return salted_join(df, lookup, [join_key], count_by_key(df, [join_key]))

    index = items.selectExpr("item_key", "needs", "explode(sketch) AS minhash")
    matches = join_benchmark(
        _document_sketches(texts, partitions, threshold),
        index,
        "minhash",
        "sketch_bytes",
    )
    match_counts = summarise(
        matches, ["doc_id", "item_key", "needs"], n="count(DISTINCT minhash)"
    )
    candidates = stored(match_counts.filter("n >= needs").select("doc_id", "item_key"))

    # Verify exact containment: shingle each document once for all its candidates, then join to the item shingles.
    item_shingles = items.select(
        "item_key", "item_id", "width", "n_shingles", "shingles"
    )
    pairs = join_benchmark(candidates, item_shingles, "item_key", "shingle_bytes")
    candidate_docs = texts.join(
        broadcast_ids_if_small(pairs.select("doc_id", "width")), "doc_id"
    )
    doc_shingles = with_columns(candidate_docs, words=_WORDS).selectExpr(
        "doc_id", f"explode_outer(array_distinct({_SHINGLES})) AS shingle"
    )
    pair_shingles = pairs.selectExpr(
        "doc_id", "item_key", "item_id", "n_shingles", "explode(shingles) AS shingle"
    )
    overlap = pair_shingles.join(
        doc_shingles.hint("merge"), ["doc_id", "shingle"], "left_semi"
    )
    scores = summarise(
        overlap,
        ["doc_id", "item_key", "item_id"],
        containment="count(*) / max(n_shingles)",
    )
    return scores.filter(f"containment >= {literal(float(threshold))}").drop("item_key")


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = SHINGLE_SIZE,
    threshold: float = MIN_CONTAINMENT,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Find documents that contain at least a ``threshold`` fraction of a benchmark item's distinct shingles.

    Returns ``doc_id``, ``item_id`` and ``containment``. ``benchmark`` must have ``item_id`` and ``text`` columns.
    Words are lowercased runs of letters and digits, and texts are never truncated. An item shorter than
    ``shingle_words`` forms a single shingle, and items with identical words are deduplicated to their smallest id.

    Texts that are null or have no words never match, on either side, nor do documents with a null id. Documents are
    deduplicated by ``doc_id``, keeping the text that sorts last. A benchmark too large to broadcast falls back to a
    shuffle join, with frequent shingles and items salted.
    """
    texts = deduplicate_by_id(docs.select("doc_id", "text")).filter(
        "doc_id IS NOT NULL"
    )
    return _find_verified_leaks(
        texts, benchmark, shingle_words, threshold, max_broadcast_bytes
    )


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Summarize `find_leaks` per input row as ``doc_id``, ``contaminated``, ``n_items`` and maximum ``containment``.

    Both metrics are 0 for clean documents or if the benchmark is empty. Empty ``docs`` returns an empty DataFrame.
    """
    stats = summarise(
        find_leaks(docs, benchmark, **options),
        ["doc_id"],
        n="count(*)",
        highest="max(containment)",
    )
    joined = docs.select("doc_id").join(stats, "doc_id", "left")
    return joined.selectExpr(
        "doc_id",
        "n IS NOT NULL AS contaminated",
        "coalesce(n, 0) AS n_items",
        "coalesce(highest, 0D) AS containment",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Drop documents in which `find_leaks` detects a benchmark item, leaving other rows unchanged."""
    return exclude_documents(docs, find_leaks(docs, benchmark, **options))
