"""Data retention policy: raw rows are retained for twelve months after their course run ends."""

import uuid
from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from staycourse.columns import COURSE_RUN_KEYS, RUN_START_DATE_SQL
from staycourse.operators.frames import with_columns
from staycourse.preparation.cleaning import clean_rows, typed_rows
from staycourse.runtime import run_concurrently, records_to_df, materialize, observed
from staycourse.sources.schemas import ASSESSMENTS, COURSES, SUBMISSIONS, SourceTable
from staycourse.sources.workspace import Stage, Workspace

RETENTION_MONTHS = 12
# Date of the latest annual data retention review.
REVIEW_DATE = date(2026, 10, 15)

_CURRENT_SNAPSHOT_POINTER = "raw/current.json"
_PURGE_SUMMARY_SCHEMA = "table_name string, rows_before bigint, rows_deleted bigint, rows_kept bigint, rows_undated bigint"


def with_expiry(
    raw_tables: Mapping[SourceTable, DataFrame], as_of: date
) -> dict[SourceTable, DataFrame]:
    """Add an ``expired`` column to each raw table. It is null if the row's course run or its end date is unknown."""
    courses, assessments = (
        clean_rows(typed_rows(raw_tables[source], source), source)
        for source in (COURSES, ASSESSMENTS)
    )
    # Clamp extreme lengths to avoid date overflow; this does not change whether a run has expired.
    length_sql = "if(module_presentation_length IS NULL, NULL, int(least(greatest(module_presentation_length, -1e7), 1e7)))"
    expired_sql = f"add_months(date_add({RUN_START_DATE_SQL}, {length_sql}), {RETENTION_MONTHS}) < DATE '{as_of.isoformat()}'"
    run_expiry = materialize(
        courses.selectExpr(*COURSE_RUN_KEYS, f"{expired_sql} AS expired")
    )
    assessment_expiry = materialize(
        assessments.join(run_expiry, list(COURSE_RUN_KEYS)).select(
            "id_assessment", "expired"
        )
    )

    def join_expiry(source: SourceTable, table: DataFrame) -> DataFrame:
        expiry_df = run_expiry
        join_keys = {f"_{column}": f"trim({column})" for column in COURSE_RUN_KEYS}
        if source is SUBMISSIONS:
            expiry_df = assessment_expiry
            join_keys = {"_task": "try_cast(id_assessment AS bigint)"}
        lookup_df = with_columns(expiry_df, **join_keys).select(*join_keys, "expired")
        return (
            with_columns(table, **join_keys)
            .join(lookup_df, list(join_keys), "left")
            .drop(*join_keys)
        )

    return {source: join_expiry(source, table) for source, table in raw_tables.items()}


def _read_retained_rows(
    workspace: Workspace, snapshot_dir: str, table_name: str, schema: str
) -> DataFrame:
    reader = workspace.spark.read.schema(f"{schema}, retention string")
    return reader.parquet(workspace.path(f"{snapshot_dir}/{table_name}")).drop(
        "retention"
    )


def read_current_snapshot(workspace: Workspace, table_name: str) -> DataFrame:
    """Read a raw table from the snapshot written by the last successful purge."""
    pointer = workspace.files.read_json(workspace.path(_CURRENT_SNAPSHOT_POINTER))
    return _read_retained_rows(
        workspace, pointer["copy"], table_name, pointer["schemas"][table_name]
    )


def store_and_purge(
    stage: Stage, raw_tables: Mapping[SourceTable, DataFrame], as_of: date
) -> DataFrame:
    """Write the raw tables to a new snapshot, purge expired rows, and return row counts per table.

    Expired rows go to a separate partition, so purging deletes directories without rewriting data. The snapshot becomes
    visible to readers only after the purge, and is removed if the purge fails. A run deletes only what it wrote: earlier
    snapshots are no longer served and are left for the storage lifecycle policy to remove.
    """
    workspace = stage.workspace
    snapshot_dir = f"raw/copy-{uuid.uuid4().hex}"
    schemas = {
        source.name: table.schema.toDDL() for source, table in raw_tables.items()
    }

    def purge_table(source: SourceTable, table: DataFrame) -> dict:
        path = workspace.path(f"{snapshot_dir}/{source.name}")
        observed_df, observation = observed(
            table,
            rows_before="count(1)",
            rows_deleted="count_if(expired)",
            rows_undated="count_if(expired IS NULL)",
        )
        # Two separate writes stream their rows, whereas one partitionBy write would first sort each task's rows.
        observed_df.filter("expired IS NOT TRUE").select(*source.columns).write.parquet(
            f"{path}/retention=kept"
        )
        table.filter("expired").select(*source.columns).write.parquet(
            f"{path}/retention=expired"
        )
        workspace.files.remove(f"{path}/retention=expired")
        counts = observation.get | {
            "rows_kept": _read_retained_rows(
                workspace, snapshot_dir, source.name, schemas[source.name]
            ).count()
        }
        stage.record(
            "purge",
            source.name,
            rows=counts["rows_deleted"],
            path=path,
            details=counts | {"as_of": as_of},
        )
        return {"table_name": source.name, **counts}

    try:
        jobs = {
            source: partial(purge_table, source, table)
            for source, table in with_expiry(raw_tables, as_of).items()
        }
        summaries = run_concurrently(workspace.spark, jobs)
    except BaseException:
        workspace.files.remove(workspace.path(snapshot_dir))
        raise
    workspace.files.write_json(
        workspace.path(_CURRENT_SNAPSHOT_POINTER),
        {"copy": snapshot_dir, "as_of": str(as_of), "schemas": schemas},
    )
    return records_to_df(workspace.spark, summaries.values(), _PURGE_SUMMARY_SCHEMA)
