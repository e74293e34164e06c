"""Shared file source and exactly-once micro-batch processing for the streaming jobs.

Spark may replay a micro-batch after a restart. The sinks are idempotent: each writes under the batch's
load ID and skips IDs it has already applied, so a replay has no effect.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from staycourse.sources.schemas import SourceTable


@dataclass(frozen=True)
class Arrivals:
    """A streaming source that reads Parquet files from a landing directory.

    With a trigger ``interval`` such as '5 minutes', the job keeps polling for new files. Without one, it processes
    all available files and stops, then resumes from its checkpoint on the next run.
    """

    spark: SparkSession
    folder: str
    files_per_batch: int = 1_000
    interval: str | None = None

    def with_state_partitions(self, num_partitions: int) -> "Arrivals":
        """Return a copy of this source in a new session with ``num_partitions`` shuffle partitions, for jobs with small state.

        Spark keeps one state store per shuffle partition and commits each of them after every micro-batch.
        """
        session = self.spark.newSession()
        for key, value in self.spark.conf.getAll.items():
            if session.conf.isModifiable(key):
                session.conf.set(key, value)
        session.conf.set("spark.sql.shuffle.partitions", num_partitions)
        return replace(self, spark=session)

    def read(self, source: SourceTable) -> DataFrame:
        reader = self.spark.readStream.schema(source.ddl).option(
            "maxFilesPerTrigger", self.files_per_batch
        )
        return reader.parquet(self.folder)

    def drive(
        self,
        stream_df: DataFrame,
        output_dir: str,
        process_batch: Callable[[DataFrame, str], None],
        mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that passes each micro-batch and its load ID to ``process_batch``, checkpointing in ``output_dir``."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            stream_df.writeStream.outputMode(mode)
            .option("checkpointLocation", f"{output_dir}/checkpoint")
            .foreachBatch(
                lambda batch_df, batch_id: process_batch(batch_df, f"batch-{batch_id}")
            )
            .trigger(**trigger)
            .start()
        )
