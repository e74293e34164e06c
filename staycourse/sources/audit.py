"""Privacy audit log that records which datasets a run accessed, but never their values."""

import json
import uuid
from collections.abc import Mapping, Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from staycourse.columns import DIRECT_IDENTIFIERS, SENSITIVE_ATTRIBUTES
from staycourse.sources.files import HadoopFileSystem

EVENT_SCHEMA = (
    "event_utc timestamp, run_id string, actor string, stage string, event_action string, dataset string,"
    " path string, content_hash string, n_rows bigint, n_columns int, sensitive_columns array<string>,"
    " direct_identifiers array<string>, details map<string, string>"
)


class AuditLog:
    """A directory of JSON Lines files. Each append creates a new file, so earlier events are never modified."""

    def __init__(self, spark: SparkSession, folder: str, actor: str | None = None):
        self.spark = spark
        self.folder = folder
        self.run_id = uuid.uuid4().hex
        self.actor = actor or spark.sparkContext.sparkUser()

    def event(
        self,
        stage: str,
        action: str,
        dataset: str,
        *,
        columns: Sequence[str] = (),
        rows: int | None = None,
        path: str | None = None,
        content_hash: str | None = None,
        details: Mapping[str, object] | None = None,
    ) -> dict:
        return {
            "event_utc": datetime.now(timezone.utc).isoformat(timespec="seconds"),
            "run_id": self.run_id,
            "actor": self.actor,
            "stage": stage,
            "event_action": action,
            "dataset": dataset,
            "path": path,
            "content_hash": content_hash,
            "n_rows": rows,
            "n_columns": len(columns) or None,
            "sensitive_columns": sorted(
                column for column in columns if column in SENSITIVE_ATTRIBUTES
            ),
            "direct_identifiers": sorted(
                column for column in columns if column in DIRECT_IDENTIFIERS
            ),
            "details": {name: str(value) for name, value in (details or {}).items()},
        }

    def append(self, events: Sequence[dict]) -> None:
        if events:
            lines = "".join(json.dumps(event) + "\n" for event in events)
            HadoopFileSystem(self.spark, self.folder).write_text(
                f"{self.folder}/{self.run_id}-{uuid.uuid4().hex}.jsonl", lines
            )

    def read(self, run_id: str = "*") -> DataFrame:
        """Read the events for one run, or for all runs by default."""
        return self.spark.read.schema(EVENT_SCHEMA).json(
            self.folder, pathGlobFilter=f"{run_id}-*.jsonl"
        )
