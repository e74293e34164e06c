"""Utilities for Spark sessions, shared scratch storage, bounded collects and concurrent jobs."""

import tempfile
import uuid
from collections.abc import Callable, Hashable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from staycourse.errors import StaycourseError, SizeLimitError
from staycourse.sources.files import HadoopFileSystem

MAX_COLLECTED_ROWS = 200_000
MAX_CONCURRENT_JOBS = 12


def build_session(
    master: str | None = None, settings: Mapping[str, Any] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the library's default configuration, overridden by ``settings``."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    builder = SparkSession.builder.appName("staycourse").config(
        map={**defaults, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """A fresh path under ``spark.checkpoint.dir``, the folder that every executor can reach."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise StaycourseError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="staycourse-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/staycourse-{sc.applicationId}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared scratch storage and read it back. The files survive executor loss and are deleted on exit."""
    spark = df.sparkSession
    path = new_scratch_path(spark, "table")
    df.write.parquet(path)
    HadoopFileSystem(spark, path).remove_at_exit(path)
    return spark.read.schema(df.schema).parquet(path)


def observed(df: DataFrame, /, **metrics: str) -> tuple[DataFrame, Observation]:
    """Return ``df`` and an Observation that computes ``metrics`` during an action, avoiding an extra scan."""
    observation = Observation()
    return (
        df.observe(
            observation,
            *(F.expr(f"{sql} AS `{name}`") for name, sql in metrics.items()),
        ),
        observation,
    )


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a stored table to the default parallelism if it has too few partitions to use every core."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def collect_bounded(
    df: DataFrame, description: str, limit: int = MAX_COLLECTED_ROWS
) -> list[Row]:
    """Collect a summary or model table to the driver, raising instead of truncating if it exceeds ``limit`` rows."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise SizeLimitError(f"{description} has more than {limit} rows")
    return rows


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame as a local relation in the query plan, so that reading it starts no Python worker."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def records_to_df(
    spark: SparkSession, records: Iterable[Mapping], schema: str
) -> DataFrame:
    """Convert ``records`` to a DataFrame with `create_local_df`, keeping only the fields in ``schema``."""
    struct = StructType.fromDDL(schema)
    return create_local_df(
        spark, ([record[name] for name in struct.names] for record in records), struct
    )


def snapshot(summary: DataFrame) -> DataFrame:
    """Collect ``summary`` into a local DataFrame for reuse. Its size must not grow with the number of learners."""
    return create_local_df(
        summary.sparkSession, collect_bounded(summary, "a summary"), summary.schema
    )


def run_concurrently(
    spark: SparkSession, jobs: Mapping[Hashable, Callable[[], Any]]
) -> dict:
    """Run independent Spark actions in a thread pool and return their results under the same keys."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(job))
            for name, job in jobs.items()
        }
        return {name: future.result() for name, future in futures.items()}
