"""Output tables stored as directories of immutable Parquet parts.

Each write goes to a new subdirectory and is committed only once its manifest exists. Partial writes are
therefore invisible, nothing is overwritten, and readers can always access the last committed version.
Each table supports a single writer at a time.
"""

import re
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from staycourse.operators.fingerprint import fingerprint_sql
from staycourse.operators.frames import with_columns, summarise
from staycourse.runtime import observed
from staycourse.sources.files import HadoopFileSystem

MANIFEST_FILENAME = "_manifest.json"


@dataclass(frozen=True)
class Part:
    """A committed write and the metrics collected while it ran."""

    path: str
    schema: StructType
    rows: int
    fingerprint: str
    tallies: Mapping[str, int]

    @classmethod
    def write(
        cls,
        df: DataFrame,
        path: str,
        files: HadoopFileSystem,
        tallies: Mapping[str, str] | None = None,
    ) -> "Part":
        """Write ``df`` to a new directory, counting the rows that match each named SQL condition in ``tallies``."""
        metric_exprs = {
            name: f"count_if({condition})"
            for name, condition in (tallies or {}).items()
        }
        metric_exprs |= {"rows": "count(1)", "fingerprint": fingerprint_sql(df.columns)}
        observed_df, observation = observed(df, **metric_exprs)
        observed_df.write.parquet(path)
        metrics = dict(observation.get)
        stats = {
            "rows": metrics.pop("rows"),
            "fingerprint": metrics.pop("fingerprint"),
            "tallies": metrics,
        }
        files.commit_json(
            f"{path}/{MANIFEST_FILENAME}", {**stats, "schema": df.schema.jsonValue()}
        )
        return cls(path, df.schema, **stats)

    @classmethod
    def open(cls, path: str, files: HadoopFileSystem) -> "Part":
        manifest = files.read_json(f"{path}/{MANIFEST_FILENAME}")
        return cls(path, StructType.fromJson(manifest.pop("schema")), **manifest)

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(self.schema).parquet(self.path)


class Table:
    """A snapshot table in which each write supersedes the previous one.

    The table's sole writer can pass ``writer=True`` to list the parts once and update the cached list on each write.
    """

    def __init__(self, spark: SparkSession, table_dir: str, *, writer: bool = False):
        self.spark = spark
        self.folder = table_dir
        self._files = HadoopFileSystem(spark, table_dir)
        self._known = (
            self._files.subfolders_with(table_dir, MANIFEST_FILENAME)
            if writer
            else None
        )

    def _parts(self) -> list[str]:
        return (
            self._files.subfolders_with(self.folder, MANIFEST_FILENAME)
            if self._known is None
            else self._known
        )

    def _open(self, part: str) -> Part:
        return Part.open(f"{self.folder}/{part}", self._files)

    def _read(self, parts: Sequence[str]) -> DataFrame:
        if not parts:
            raise FileNotFoundError(f"nothing has been written to {self.folder}")
        return self.spark.read.schema(self._open(parts[-1]).schema).parquet(
            *(f"{self.folder}/{p}" for p in parts)
        )

    def _add(
        self,
        df: DataFrame,
        label: str,
        tallies: Mapping[str, str] | None = None,
        suffix: str = "",
    ) -> Part:
        if not re.fullmatch(r"[\w-]+", label):
            raise ValueError(
                f"a label may hold only letters, digits, '_' and '-', not {label!r}"
            )
        parts = self._parts()
        part_name = f"{len(parts):09d}.{label}.{uuid.uuid4().hex[:8]}{suffix}"
        part = Part.write(df, f"{self.folder}/{part_name}", self._files, tallies)
        parts.append(part_name)
        return part

    def labels(self) -> list[str]:
        """Return the labels of all committed writes, oldest first."""
        return list(map(_parse_part_label, self._parts()))

    def write(
        self,
        df: DataFrame,
        label: str = "full",
        tallies: Mapping[str, str] | None = None,
    ) -> Part:
        return self._add(df, label, tallies)

    def latest(self) -> Part:
        if not (parts := self._parts()):
            raise FileNotFoundError(f"nothing has been written to {self.folder}")
        return self._open(parts[-1])

    def read_load(self, load_id: str) -> DataFrame:
        """Read the most recent part labelled ``load_id``."""
        return self._read(
            [part for part in self._parts() if _parse_part_label(part) == load_id][-1:]
        )

    def read(self) -> DataFrame:
        return self.latest().read(self.spark)


def _parse_part_label(part: str) -> str:
    return part.split(".")[1]


def _parse_start_sequence(part: str) -> int:
    """Return the first sequence number a part covers. It supersedes all earlier parts from that number on."""
    sequence, _, _, *start_suffix = part.split(".")
    return int(start_suffix[0] if start_suffix else sequence)


class AppendTable(Table):
    """An append-only table with idempotent loads: each load ID is applied at most once."""

    def append(self, df: DataFrame, load_id: str) -> None:
        if load_id not in self.labels():
            self.write(df, load_id)

    def read(self) -> DataFrame:
        return self._read(self._parts())


class KeyedTable(Table):
    """A merge-on-read table that supports upserts by key. Each load writes only its own rows.

    Reads keep the row with the highest ``precedence`` values for each key, breaking ties by the latest load.
    """

    _COMPACTED = "_compacted"

    def __init__(
        self,
        spark: SparkSession,
        table_dir: str,
        key: Sequence[str],
        precedence: Sequence[str] = (),
        writer: bool = False,
    ):
        super().__init__(spark, table_dir, writer=writer)
        self.key = tuple(key)
        self._rank = f"struct({', '.join([*precedence, '_load'])})"

    def _winner(self, columns: Sequence[str], condition: str = "true") -> str:
        return (
            f"max_by(struct({', '.join(columns)}), if({condition}, {self._rank}, NULL))"
        )

    def _live(self, before: int | None = None) -> list[str]:
        """Return the parts that have not been superseded, optionally as of just before sequence number ``before``."""
        parts, active_parts = self._parts()[:before], []
        while parts:
            active_parts.insert(0, parts[-1])
            parts = parts[: _parse_start_sequence(parts[-1])]
        return active_parts

    def _winners(self, df: DataFrame) -> DataFrame:
        value_cols = [column for column in df.columns if column not in self.key]
        return (
            summarise(df, self.key, won=self._winner(value_cols))
            .select(*self.key, "won.*")
            .select(df.columns)
        )

    def loads(self) -> list[str]:
        """Return the load IDs from the last full refresh onwards, oldest first."""
        load_parts = [
            part for part in self._parts() if _parse_part_label(part) != self._COMPACTED
        ]
        start = max(
            (
                index
                for index, part in enumerate(load_parts)
                if _parse_start_sequence(part) == 0
            ),
            default=0,
        )
        return list(map(_parse_part_label, load_parts[start:]))

    def upsert(self, df: DataFrame, load_id: str) -> None:
        """Upsert ``df`` unless ``load_id`` has already been applied."""
        if load_id not in self.loads():
            self.write(with_columns(df, _load=str(len(self._parts()))), load_id)

    def start_over(
        self, df: DataFrame, load_id: str, carryover_df: DataFrame | None = None
    ) -> None:
        """Fully refresh the table with ``df`` as its first load. Rows in ``carryover_df`` count as applied just after it."""
        sequence = len(self._parts())
        snapshot_df = with_columns(df, _load=str(sequence))
        if carryover_df is not None:
            snapshot_df = snapshot_df.unionByName(
                with_columns(carryover_df, _load=str(sequence + 1))
            )
        self._add(snapshot_df, load_id, suffix=".0")

    def compact(self, max_parts: int = 1, sort_by: Sequence[str] = ()) -> None:
        """Merge the most recent parts into one if more than ``max_parts`` are active.

        An older part is included only if it has at most twice as many rows as all newer parts combined. This avoids
        rewriting a large table after every few small loads.
        """
        if len(active_parts := self._live()) <= max_parts:
            return
        row_counts = [self._open(part).rows for part in active_parts]
        start = len(active_parts) - 2
        while start and row_counts[start - 1] <= 2 * sum(row_counts[start:]):
            start -= 1
        compacted_df = self._winners(
            self._read(active_parts[start:])
        ).sortWithinPartitions(*sort_by or self.key)
        self._add(
            compacted_df,
            self._COMPACTED,
            suffix=f".{_parse_start_sequence(active_parts[start])}",
        )

    def read(self) -> DataFrame:
        return self._winners(self._read(self._live())).drop("_load")

    def read_with_actions(
        self, base_load_id: str, compare_cols: Sequence[str]
    ) -> DataFrame:
        """Return the current rows with a ``merge_action`` column: inserted, updated or unchanged since ``base_load_id``."""
        cutoff = max(
            sequence
            for sequence, label in enumerate(self.labels(), start=1)
            if label == base_load_id
        )
        history_df = self._read(sorted({*self._live(before=cutoff), *self._live()}))
        columns = [column for column in history_df.columns if column != "_load"]
        value_cols = [column for column in columns if column not in self.key]
        diff_df = summarise(
            history_df,
            self.key,
            new=self._winner(value_cols),
            old=self._winner(compare_cols, f"_load < {cutoff}"),
        )
        unchanged_expr = " AND ".join(
            f"new.{column} <=> old.{column}" for column in compare_cols
        )
        return diff_df.selectExpr(
            *(column if column in self.key else f"new.{column}" for column in columns),
            f"CASE WHEN old IS NULL THEN 'inserted' WHEN {unchanged_expr} THEN 'unchanged' ELSE 'updated' END AS merge_action",
        )
