"""Load the datasets and metrics that downstream jobs need from upstream jobs."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from staycourse.columns import PROTECTED_ATTRIBUTES, WINDOW_DAYS
from staycourse.errors import BadData
from staycourse.modelling.registry import ModelVersion
from staycourse.modelling.splits import HOLDOUT_FILTER, TRAINING_FILTER, with_folds
from staycourse.preparation.publication import join_audit_attributes
from staycourse.runtime import new_scratch_path
from staycourse.sources.files import HadoopFileSystem
from staycourse.sources.releases import ReleaseStore
from staycourse.sources.tables import Part
from staycourse.sources.workspace import Workspace

ATTRIBUTES = (*PROTECTED_ATTRIBUTES, "highest_education")


@dataclass(frozen=True)
class ModellingData:
    """A materialized modelling DataFrame with its content fingerprint and any failed checks (``objections``)."""

    frame: DataFrame
    rows: int
    fingerprint: str
    window_days: int = WINDOW_DAYS
    objections: Sequence[str] = ()

    @classmethod
    def of(cls, df: DataFrame, **lineage: object) -> "ModellingData":
        spark = df.sparkSession
        path = new_scratch_path(spark, "frame")
        fs = HadoopFileSystem(spark, path)
        part = Part.write(df, path, fs)
        fs.remove_at_exit(path)
        return cls(part.read(spark), part.rows, part.fingerprint, **lineage)

    @classmethod
    def from_tables(
        cls, workspace: Workspace, tables: Mapping[str, Part], **lineage: object
    ) -> "ModellingData":
        parts = {name: tables[name] for name in ("model_ready", "audit_attributes")}
        with workspace.stage("load") as stage:
            for name, part in parts.items():
                stage.record_part("read", name, part)
        model_ready_df, audit_df = (
            part.read(workspace.spark) for part in parts.values()
        )
        data = cls.of(
            join_audit_attributes(model_ready_df, audit_df, ATTRIBUTES), **lineage
        )
        if data.rows != parts["model_ready"].rows:
            raise BadData("joining the audit attributes changed the number of rows")
        return data

    @classmethod
    def from_release(cls, workspace: Workspace) -> "ModellingData":
        """Load modelling data from the published tables of the workspace's current release."""
        with workspace.stage("load") as stage:
            release_store = ReleaseStore(stage)
        if not (published_tables := release_store.current()):
            raise FileNotFoundError(f"nothing has been published in {workspace.root}")
        return cls.from_tables(
            workspace, published_tables, window_days=release_store.window_days()
        )

    def origin(self) -> dict:
        """Return the data lineage metadata recorded with models and reports."""
        return {
            "data_fingerprint": self.fingerprint,
            "window_days": self.window_days,
            "objections": self.objections,
        }

    def as_seen_by(
        self, model_version: ModelVersion
    ) -> tuple[DataFrame, DataFrame | None]:
        """Return the holdout and training splits, or all rows and ``None`` if the model was trained on other data."""
        if model_version.metadata.get("data_fingerprint") != self.fingerprint:
            return self.frame, None
        folds_df = with_folds(self.frame, seed=model_version.metadata["recipe"]["seed"])
        return folds_df.filter(HOLDOUT_FILTER), folds_df.filter(TRAINING_FILTER)


def load_validation_metrics(
    workspace: Workspace, model_version: ModelVersion
) -> dict | None:
    """Return validation metrics from the training report, or ``None`` if it is missing or for a different model."""
    metrics = workspace.read_report("metrics")
    if (
        not metrics
        or metrics.get("model", {}).get("sha256") != model_version.identity()["sha256"]
    ):
        return None
    return {
        "holdout": metrics["holdout"],
        "out_of_time": metrics["sensitivity"]["out_of_time"],
        "baselines": metrics["baselines"],
    }
