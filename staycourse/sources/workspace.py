"""The layered output directory for jobs, and the audited stages that read from and write to it."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from staycourse.runtime import new_scratch_path
from staycourse.sources.audit import AuditLog
from staycourse.sources.files import HadoopFileSystem
from staycourse.sources.reports import as_csv, to_report_json
from staycourse.sources.tables import Part, Table


class Workspace:
    """Per-run access to an output directory and its layers: interim, quarantine, published, models, reports and logs.

    If ``root`` is omitted, the run uses a new directory in shared scratch space.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, actor: str | None = None
    ):
        self.spark = spark
        self.root = (
            str(root).rstrip("/") if root else new_scratch_path(spark, "workspace")
        )
        self.files = HadoopFileSystem(spark, self.root)
        self.audit = AuditLog(spark, self.path("logs/audit"), actor)

    def path(self, relative_path: str) -> str:
        return f"{self.root}/{relative_path}"

    def table(self, relative_path: str) -> Table:
        return Table(self.spark, self.path(relative_path))

    def write_report(self, name: str, content: Any) -> str:
        path = self.path(f"reports/{name}.json")
        self.files.write_text(path, to_report_json(content))
        return path

    def write_csv_report(self, name: str, rows: Sequence[dict]) -> None:
        self.files.write_text(self.path(f"reports/{name}.csv"), as_csv(rows))

    def read_report(self, name: str) -> Any | None:
        path = self.path(f"reports/{name}.json")
        return self.files.read_json(path) if self.files.exists(path) else None

    @contextmanager
    def stage(self, name: str) -> Iterator["Stage"]:
        """Yield a job stage and flush its events to the audit log on exit, even if the stage fails."""
        stage = Stage(self, name)
        try:
            yield stage
        finally:
            self.audit.append(stage.events)


class Stage:
    """A job step that records an audit event for each read or write of a workspace table."""

    def __init__(self, workspace: Workspace, name: str):
        self.workspace = workspace
        self.name = name
        self.events: list[dict] = []

    def record(self, action: str, dataset: str, **event_fields: Any) -> None:
        self.events.append(
            self.workspace.audit.event(self.name, action, dataset, **event_fields)
        )

    def record_part(
        self, action: str, dataset: str, part: Part, **details: object
    ) -> None:
        self.record(
            action,
            dataset,
            columns=part.schema.names,
            rows=part.rows,
            path=part.path,
            content_hash=part.fingerprint,
            details={**part.tallies, **details},
        )

    def open(self, table_path: str) -> Part:
        part = self.workspace.table(table_path).latest()
        self.record_part("read", table_path.rpartition("/")[2], part)
        return part

    def read(self, table_path: str) -> DataFrame:
        return self.open(table_path).read(self.workspace.spark)

    def write(
        self, table_path: str, df: DataFrame, tallies: Mapping[str, str] | None = None
    ) -> Part:
        part = self.workspace.table(table_path).write(df, tallies=tallies)
        action = "quarantine" if table_path.startswith("quarantine/") else "write"
        self.record_part(action, table_path.rpartition("/")[2], part)
        return part
