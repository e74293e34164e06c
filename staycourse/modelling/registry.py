"""Registry of model versions, thresholds and stages. Promotion to Production requires passing the fairness gate."""

import hashlib
import json
from collections.abc import Iterable, Mapping
from dataclasses import asdict, dataclass, field
from datetime import datetime, timezone

from pyspark.sql import DataFrame

from staycourse.columns import MODEL_INPUTS, PROTECTED_ATTRIBUTES, WINDOW_DAYS
from staycourse.errors import ReleaseBlocked
from staycourse.modelling.linear import LinearModel
from staycourse.modelling.scoring import RiskModel
from staycourse.modelling.trees import Node, TreeEnsemble
from staycourse.policy import DEPLOYED_THRESHOLDS, Thresholds
from staycourse.runtime import collect_bounded
from staycourse.sources.workspace import Workspace

STAGING = "Staging"
PRODUCTION = "Production"
ARCHIVED = "Archived"
# Models are serialised to every task, so their size is checked up front.
MAX_NODES = 2_000_000

_METADATA_FILE = "metadata.json"
_STAGE_FILE = "stage.json"


@dataclass(frozen=True)
class ModelVersion:
    """A model with the thresholds and metadata needed for scoring and lineage tracking."""

    model: RiskModel
    thresholds: Thresholds
    version: int = 1
    stage: str = STAGING
    metadata: Mapping = field(default_factory=dict)

    @classmethod
    def from_nodes(
        cls, nodes_df: DataFrame, thresholds: Thresholds = DEPLOYED_THRESHOLDS
    ) -> "ModelVersion":
        """Build a model version from a table of boosted tree nodes."""
        return cls(
            TreeEnsemble(
                collect_bounded(nodes_df.select(*Node._fields), "the model", MAX_NODES)
            ),
            thresholds,
        )

    @property
    def window_days(self) -> int:
        """The length of the model's feature window in days."""
        return self.metadata.get("window_days", WINDOW_DAYS)

    def identity(self) -> dict:
        digest = hashlib.sha256(
            json.dumps(self.model.parameters()).encode()
        ).hexdigest()
        return {
            "algorithm": self.model.algorithm,
            "version": self.version,
            "stage": self.stage,
            "sha256": digest,
        }


def failing_attributes(gate_results: Iterable[Mapping]) -> list[str]:
    """Return the protected attributes that failed the fairness gate or were not evaluated."""
    passed = {row["attribute"] for row in gate_results if row["passed"]}
    return [attribute for attribute in PROTECTED_ATTRIBUTES if attribute not in passed]


class ModelRegistry:
    """Stores numbered model versions in a workspace. Stage transitions are append-only to preserve history.

    External models, for which only scores are available, use a name as their version and have only a stage history.
    """

    def __init__(self, workspace: Workspace):
        self._files = workspace.files
        self._folder = workspace.path("models/versions")

    def _path(self, version: int | str, name: str) -> str:
        return f"{self._folder}/{f'outside/{version}' if isinstance(version, str) else f'{version:06d}'}/{name}"

    def _set_stage(self, version: int | str, stage: str, **details: object) -> None:
        sequence_number = len(
            self._files.subfolders_with(self._path(version, "stages"), _STAGE_FILE)
        )
        record = {
            "stage": stage,
            "changed_utc": datetime.now(timezone.utc).isoformat(timespec="seconds"),
            **details,
        }
        self._files.commit_json(
            self._path(version, f"stages/{sequence_number:06d}/{_STAGE_FILE}"), record
        )

    def versions(self) -> list[int]:
        return list(map(int, self._files.subfolders_with(self._folder, _METADATA_FILE)))

    def stage_history(self, version: int | str) -> list[dict]:
        stages_dir = self._path(version, "stages")
        transitions = self._files.subfolders_with(stages_dir, _STAGE_FILE)
        return [
            self._files.read_json(f"{stages_dir}/{transition}/{_STAGE_FILE}")
            for transition in transitions
        ]

    def register(
        self, model: RiskModel, thresholds: Thresholds, **metadata: object
    ) -> ModelVersion:
        """Save a model as a new version, always in Staging."""
        # If a registration was interrupted before writing metadata, its version number is skipped, not reused.
        version = (
            max(
                map(int, self._files.subfolders_with(self._folder, "model.json")),
                default=0,
            )
            + 1
        )
        self._files.commit_json(self._path(version, "model.json"), model.parameters())
        self._set_stage(version, STAGING)
        version_metadata = {
            "thresholds": asdict(thresholds),
            "inputs": MODEL_INPUTS,
            **metadata,
        }
        self._files.commit_json(self._path(version, _METADATA_FILE), version_metadata)
        return self.load(version)

    def _require(self, version: int | str) -> None:
        if isinstance(version, int) and version not in self.versions():
            raise FileNotFoundError(f"{self._folder} holds no version {version}")

    def load(self, version: int) -> ModelVersion:
        self._require(version)
        parameters = self._files.read_json(self._path(version, "model.json"))
        algorithm = parameters.pop("algorithm")
        is_linear = algorithm == LinearModel.algorithm
        model = (
            LinearModel(**parameters)
            if is_linear
            else TreeEnsemble(parameters["nodes"], algorithm)
        )
        metadata = self._files.read_json(self._path(version, _METADATA_FILE))
        stage = self.stage_history(version)[-1]["stage"]
        return ModelVersion(
            model, Thresholds(**metadata.pop("thresholds")), version, stage, metadata
        )

    def champion(self) -> ModelVersion:
        """Return the latest Production version, falling back to the latest non-challenger version in Staging."""
        candidates = []
        for version in self.versions():
            stage = self.stage_history(version)[-1]["stage"]
            is_challenger = (
                self._files.read_json(self._path(version, _METADATA_FILE)).get("role")
                == "challenger"
            )
            if stage == PRODUCTION or (stage == STAGING and not is_challenger):
                candidates.append((stage == PRODUCTION, version))
        if not candidates:
            raise FileNotFoundError(f"{self._folder} holds no usable model")
        return self.load(max(candidates)[1])

    def record_gate(
        self, version: int | str, gate_results: Iterable[Mapping]
    ) -> list[str]:
        """Set the stage to Production if every attribute passed, otherwise Staging. Return the failing attributes.

        ``gate_results`` must come from evaluating this version. Archived versions are rejected regardless of results.
        """
        self._require(version)
        if any(
            transition["stage"] == ARCHIVED
            for transition in self.stage_history(version)
        ):
            raise ReleaseBlocked(f"version {version} is archived and stays so")
        failing = failing_attributes(gate_results)
        self._set_stage(
            version, STAGING if failing else PRODUCTION, failing_attributes=failing
        )
        return failing

    def release(self, version: int, gate_results: Iterable[Mapping]) -> None:
        if validation_failures := self.load(version).metadata.get("objections"):
            raise ReleaseBlocked(
                f"version {version} learned from tables that were refused: {', '.join(validation_failures)}"
            )
        if failing := self.record_gate(version, gate_results):
            raise ReleaseBlocked(
                f"version {version} stays in {STAGING}: the gate fails on {', '.join(failing)}"
            )

    def archive(self, version: int | str, reason: str) -> None:
        self._require(version)
        self._set_stage(version, ARCHIVED, reason=reason)
