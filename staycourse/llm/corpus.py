"""Shared Spark helpers for document ids, Arrow UDFs, materialization and text spans."""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from staycourse.functions.sql import over
from staycourse.llm.texts import Texts, chunk_ranges
from staycourse.operators.frames import with_columns, summarise
from staycourse.runtime import materialize

TEXT_BYTES = "CAST(coalesce(text, '') AS BINARY)"
VALID_TEXT_BYTES = "CAST(make_valid_utf8(coalesce(text, '')) AS BINARY)"
MAX_BROADCAST_IDS = 2_000_000

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame to shared scratch storage and let Spark clean up its upstream shuffle files."""
    conf = df.sparkSession.conf
    # Only the caller that enables cleanup disables it again, so concurrent callers can't leave it enabled.
    if conf.get(_SHUFFLE_CLEANUP) == "true":
        return materialize(df)
    conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP, "false")


def broadcast_ids_if_small(ids: DataFrame) -> DataFrame:
    """Return the distinct ids, with a broadcast hint if there are few enough, to avoid shuffling document text."""
    distinct_ids = stored(ids.distinct())
    return (
        F.broadcast(distinct_ids)
        if distinct_ids.count() <= MAX_BROADCAST_IDS
        else distinct_ids
    )


def exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``doc_id`` is not in ``excluded_docs``."""
    ids = broadcast_ids_if_small(excluded_docs.select("doc_id"))
    return docs.join(ids, docs["doc_id"] == ids["doc_id"], "left_anti")


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Deduplicate by ``doc_id``, keeping the row whose text sorts last. All rows with a null id are kept.

    Checks the ids for duplicates first, to avoid shuffling text when they are already unique.
    """
    docs_with_id = docs.where("doc_id IS NOT NULL")
    if (
        summarise(docs_with_id.select("doc_id"), ["doc_id"], n="count(*)")
        .where("n > 1")
        .isEmpty()
    ):
        return docs
    packed = docs_with_id.select("doc_id", F.struct("*").alias("row"))
    deduplicated = summarise(
        packed, ["doc_id"], row="max_by(row, struct(row.text, to_json(row)))"
    )
    return deduplicated.select("row.*").union(docs.where("doc_id IS NULL"))


def apply_text_udf(
    kernel: Callable[[Texts], pa.Array], return_type: str, source: str = TEXT_BYTES
) -> Column:
    """Return a column that applies ``kernel`` to size-limited chunks of texts as an Arrow UDF."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(texts: pa.Array) -> pa.Array:
        chunks = [
            kernel(Texts(texts[start:stop])).cast(arrow_type)
            for start, stop in chunk_ranges(texts)
        ]
        return pa.concat_arrays(chunks or [pa.array([], arrow_type)])

    # Mark as nondeterministic so the optimizer doesn't duplicate the UDF call in filters on its result.
    return F.arrow_udf(apply, spark_type).asNondeterministic()(F.expr(source))


def map_texts(
    texts: DataFrame, kernel: Callable[..., Sequence], schema: str, chunk_bytes: int
) -> DataFrame:
    """Apply ``kernel(ids, texts)`` to each chunk of ``doc_id`` and binary ``text`` to produce the output columns."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["doc_id"].to_numpy()
            for start, stop in chunk_ranges(batch["text"], chunk_bytes):
                columns = kernel(ids[start:stop], Texts(batch["text"][start:stop]))
                yield pa.record_batch(list(columns), schema=arrow_schema)

    return texts.select("doc_id", "text").mapInArrow(map_batches, schema)


def with_excerpts(
    texts: DataFrame,
    requests: DataFrame,
    id_column: str,
    name: str,
    start: str,
    stop: str,
) -> DataFrame:
    """Add column ``name`` to each request, holding bytes ``[start, stop)`` of the text referenced by ``id_column``.

    A sort-merge join deserializes each text once, whereas a broadcast join would copy it for every excerpt.
    """
    keyed_requests = requests.select(
        F.col(id_column).alias("wanted_id"), F.struct("*").alias("request")
    ).hint("merge")
    joined = texts.join(keyed_requests, F.expr("doc_id = wanted_id")).select(
        "request.*", "text"
    )
    return with_columns(
        joined, **{name: f"substring(text, {start} + 1, {stop} - {start})"}
    ).drop("text")


def merge_spans(
    spans: DataFrame, group_by: Sequence[str] = (), **aggs: str
) -> DataFrame:
    """Merge overlapping or adjacent ``[start, stop)`` spans within each document and ``group_by`` group.

    The result is partitioned by ``doc_id`` only, so it can be joined to the documents without being reshuffled.
    """
    keys = ["doc_id", *group_by]
    window_spec = f"PARTITION BY {', '.join(keys)} ORDER BY start, stop"
    prev_max_stop = f"max(stop) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    flagged = with_columns(
        spans.repartition("doc_id"), opens=f"if(start <= {prev_max_stop}, 0, 1)"
    )
    numbered = with_columns(
        flagged, span_no=f"sum(opens) {over(keys, ['start', 'stop'])}"
    )
    return summarise(
        numbered, [*keys, "span_no"], start="min(start)", stop="max(stop)", **aggs
    ).drop("span_no")


def with_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Return each document's ``doc_id``, binary ``text``, other columns in a ``rest`` struct, and span offsets.

    ``cuts`` holds the alternating start and stop offsets of its disjoint spans. ``has_text`` is false for null text.
    """
    span_offsets = summarise(
        spans, ["doc_id"], cuts="sort_array(flatten(collect_list(array(start, stop))))"
    )
    metadata = F.struct("*").dropFields("text").alias("rest")
    packed = docs.select(
        "doc_id",
        F.expr(f"{TEXT_BYTES} AS text"),
        F.expr("text IS NOT NULL AS has_text"),
        metadata,
    )
    # Force a sort-merge join: spans grow with the corpus, but Spark underestimates them 10x and may broadcast them.
    return with_columns(
        packed.join(span_offsets.hint("merge"), "doc_id", "left"),
        cuts="coalesce(cuts, array())",
    )
