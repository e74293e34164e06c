"""Publish multiple tables atomically using the write-audit-publish pattern."""

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from staycourse.columns import DIRECT_IDENTIFIERS, WINDOW_DAYS
from staycourse.errors import PrivacyViolationError
from staycourse.runtime import run_concurrently
from staycourse.sources.tables import Part
from staycourse.sources.workspace import Stage

# Each tier has its own directory, so storage permissions can enforce role-based access.
ACCESS_TIERS = {
    "model_ready": "analyst",
    "audit_attributes": "restricted",
    "early_leavers": "analyst",
}

_STAGED_MARKER = "_staged.json"
_APPROVED_MARKER = "_approved.json"


@dataclass(frozen=True)
class ReleaseCandidate:
    """Tables in a staging directory, pending validation."""

    folder: str
    parts: Mapping[str, Part]


class ReleaseStore:
    """The published layer of a workspace.

    Promotion moves each table to its access tier, then moves the staging directory, which still holds the manifest,
    into the release log. Readers use the latest manifest, so that final rename is the commit point.
    """

    def __init__(self, stage: Stage):
        self._stage = stage
        self._workspace = stage.workspace
        self._files = stage.workspace.files
        self._records = stage.workspace.path("published/releases")

    def _write(self, dataset: str, df: DataFrame, path: str) -> Part:
        part = Part.write(df, path, self._files)
        self._stage.record_part(
            "write", dataset, part, access_tier=ACCESS_TIERS[dataset]
        )
        return part

    def export(self, dataset: str, df: DataFrame) -> Part:
        """Export one table under its access tier without creating a release."""
        _require_no_direct_identifiers({dataset: df})
        part = self._workspace.table(
            f"exports/{ACCESS_TIERS[dataset]}/{dataset}"
        ).write(df)
        self._stage.record_part(
            "write", dataset, part, access_tier=ACCESS_TIERS[dataset]
        )
        return part

    def stage(self, tables: Mapping[str, DataFrame]) -> ReleaseCandidate:
        _require_no_direct_identifiers(tables)
        self.recover()
        staging_folder = self._workspace.path(f"staging-{uuid.uuid4().hex}")
        self._files.commit_json(
            f"{staging_folder}/{_STAGED_MARKER}",
            {"run_id": self._workspace.audit.run_id},
        )
        write_jobs = {
            name: partial(self._write, name, df, f"{staging_folder}/{name}")
            for name, df in tables.items()
        }
        return ReleaseCandidate(
            staging_folder, run_concurrently(self._workspace.spark, write_jobs)
        )

    def promote(
        self, candidate: ReleaseCandidate, window_days: int = WINDOW_DAYS
    ) -> dict[str, Part]:
        """Publish a validated candidate. No release is created if it is identical to the current one."""
        current_parts = self.current()
        if (
            _get_fingerprints(current_parts) == _get_fingerprints(candidate.parts)
            and window_days == self.window_days()
        ):
            self.set_aside(candidate, "unchanged")
            return current_parts
        release_id = f"{len(self._files.subfolders_with(self._records, _APPROVED_MARKER)) + 1:06d}"
        target_paths = {
            name: f"published/{ACCESS_TIERS[name]}/{name}/{release_id}"
            for name in candidate.parts
        }
        manifest = {
            "release": release_id,
            "tables": target_paths,
            "window_days": window_days,
        }
        self._files.commit_json(f"{candidate.folder}/{_APPROVED_MARKER}", manifest)
        return self._complete(candidate.folder)

    def _complete(self, staging_folder: str) -> dict[str, Part]:
        manifest = self._files.read_json(f"{staging_folder}/{_APPROVED_MARKER}")
        for name, target_path in manifest["tables"].items():
            if self._files.exists(f"{staging_folder}/{name}"):
                self._files.move(
                    f"{staging_folder}/{name}", self._workspace.path(target_path)
                )
        self._files.move(staging_folder, f"{self._records}/{manifest['release']}")
        published_parts = self.current()
        for name, part in published_parts.items():
            self._stage.record_part(
                "promote",
                name,
                part,
                access_tier=ACCESS_TIERS[name],
                release=manifest["release"],
            )
        return published_parts

    def set_aside(
        self,
        candidate: ReleaseCandidate,
        reason: str,
        failed_checks: Sequence[str] = (),
    ) -> dict[str, Part]:
        """Move a candidate to quarantine, where it can be inspected but is never served."""
        quarantine_path = self._workspace.path(
            f"quarantine/unreleased/{reason}-{uuid.uuid4().hex}"
        )
        self._files.move(candidate.folder, quarantine_path)
        details = {"reason": reason, "objections": ", ".join(failed_checks)}
        self._stage.record(
            "quarantine", "release_candidate", path=quarantine_path, details=details
        )
        return {
            name: Part.open(f"{quarantine_path}/{name}", self._files)
            for name in candidate.parts
        }

    def recover(self) -> None:
        """Complete interrupted promotions and quarantine unapproved candidates left by interrupted runs."""
        for name in self._files.subfolders_with(self._workspace.root, _STAGED_MARKER):
            staging_folder = self._workspace.path(name)
            if self._files.exists(f"{staging_folder}/{_APPROVED_MARKER}"):
                self._complete(staging_folder)
            else:
                self.set_aside(ReleaseCandidate(staging_folder, {}), "abandoned")

    def _approval(self) -> dict:
        release_ids = self._files.subfolders_with(self._records, _APPROVED_MARKER)
        return (
            self._files.read_json(
                f"{self._records}/{release_ids[-1]}/{_APPROVED_MARKER}"
            )
            if release_ids
            else {}
        )

    def current(self) -> dict[str, Part]:
        """Return the tables of the latest release, or an empty dict if nothing has been published."""
        table_paths = self._approval().get("tables", {})
        return {
            name: Part.open(self._workspace.path(path), self._files)
            for name, path in table_paths.items()
        }

    def window_days(self) -> int:
        """Return the length in days of the latest release's feature window."""
        return self._approval().get("window_days", WINDOW_DAYS)


def _get_fingerprints(parts: Mapping[str, Part]) -> dict[str, str]:
    return {name: part.fingerprint for name, part in parts.items()}


def _require_no_direct_identifiers(tables: Mapping[str, DataFrame]) -> None:
    for name, df in tables.items():
        if identifier_columns := [
            column for column in df.columns if column.lower() in DIRECT_IDENTIFIERS
        ]:
            raise PrivacyViolationError(
                f"{name} holds the direct identifier {', '.join(identifier_columns)}"
            )
