"""Incremental ingestion of CSV deliveries. Each file is either loaded or rejected in full."""

from functools import partial

from pyspark.sql import DataFrame

from staycourse.columns import REGISTRATION_KEYS, REGISTRATION_JOIN_KEYS
from staycourse.functions.sql import literal, literals
from staycourse.functions.text import (
    LONG_INTEGER,
    clean_cell_sql,
    split_csv_fields,
    split_csv_records,
    matches,
)
from staycourse.operators.fingerprint import fingerprint_sql
from staycourse.operators.frames import with_columns, summarise
from staycourse.runtime import run_concurrently, materialize
from staycourse.sources.schemas import REGISTRATIONS, STUDENT_INFO, SourceTable
from staycourse.sources.tables import AppendTable, KeyedTable
from staycourse.sources.workspace import Workspace

DELIVERY_SOURCES = (STUDENT_INFO, REGISTRATIONS)
# In priority order: a file gets the first status that applies to any of its lines.
STATUSES = ("bad_header", "bad_row", "bad_number", "accepted")
# When lines share a key, the one that sorts highest on these columns is kept.
PRECEDENCE_COLUMNS = {
    "delivered_at": "timestamp",
    "file_id": "bigint",
    "line_no": "int",
}
REGISTRATION_DATES = ("date_registration", "date_unregistration")

_BAD_HEADER, _BAD_ROW, _BAD_NUMBER, _ACCEPTED = range(len(STATUSES))


def _line_status_sql(source: SourceTable) -> str:
    number_pattern = rf"\?| *+(?:{LONG_INTEGER})? *"
    numeric_checks = [
        matches(f"fields[{i}]", number_pattern)
        for i, dtype in enumerate(source.types.values())
        if dtype != "string"
    ]
    return (
        f"CASE WHEN line_no = 1 THEN if(fields = array({literals(source.columns)}), {_ACCEPTED}, {_BAD_HEADER})"
        f" WHEN size(fields) != {len(source.columns)} THEN {_BAD_ROW}"
        f" WHEN {' AND '.join(numeric_checks)} THEN {_ACCEPTED} ELSE {_BAD_NUMBER} END"
    )


def parse_lines(deliveries_df: DataFrame) -> DataFrame:
    """Parse files into one row per non-empty line, with its ``fields`` and a ``verdict`` that indexes `STATUSES`.

    A line break inside a quoted field belongs to the field, and doesn't start a new line.
    """
    lines_df = with_columns(
        deliveries_df, text="decode(file_bytes, 'ISO-8859-1')"
    ).selectExpr(
        "file_id",
        "delivered_at",
        "source_table",
        f"posexplode_outer({split_csv_records('text')}) AS (place, line)",
    )
    status_cases = " ".join(
        f"WHEN {literal(source.name)} THEN {_line_status_sql(source)}"
        for source in DELIVERY_SOURCES
    )
    return with_columns(
        lines_df,
        line_no="coalesce(place, 0) + 1",
        fields=split_csv_fields("line"),
        verdict=f"CASE source_table {status_cases} ELSE {_BAD_HEADER} END",
    ).drop("place", "line")


def _build_cast_expressions(source: SourceTable) -> dict[str, str]:
    field_exprs = {
        column: clean_cell_sql(f"get(fields, {i})")
        for i, column in enumerate(source.columns)
    }
    return {
        column: (
            field_exprs[column]
            if dtype == "string"
            else f"try_cast(nullif({field_exprs[column]}, '') AS {dtype})"
        )
        for column, dtype in source.types.items()
    }


def summarise_file_statuses(lines_df: DataFrame) -> DataFrame:
    """Return one row per file with its status and counts of loaded rows and null cells."""
    null_count_cases = " ".join(
        f"WHEN {literal(source.name)} THEN "
        + " + ".join(
            f"int({expr} IS NULL)" for expr in _build_cast_expressions(source).values()
        )
        for source in DELIVERY_SOURCES
    )
    is_accepted_sql = f"min(verdict) = {_ACCEPTED}"
    return summarise(
        lines_df,
        ["file_id", "source_table"],
        status=f"array({literals(STATUSES)})[min(verdict)]",
        rows_loaded=f"if({is_accepted_sql}, count(*) - 1, 0)",
        null_cells=f"if({is_accepted_sql}, sum(if(line_no = 1, 0, CASE source_table {null_count_cases} END)), 0)",
    )


def get_accepted_rows(lines_df: DataFrame, source: SourceTable) -> DataFrame:
    """Return the data rows from a source's accepted files, cast to its schema."""
    source_lines_df = lines_df.filter(f"source_table = {literal(source.name)}")
    rejected_files_df = (
        source_lines_df.filter(f"verdict != {_ACCEPTED}").select("file_id").distinct()
    )
    cast_exprs = (
        f"{sql} AS {column}" for column, sql in _build_cast_expressions(source).items()
    )
    accepted_df = source_lines_df.filter("line_no > 1").join(
        rejected_files_df, "file_id", "left_anti"
    )
    return accepted_df.selectExpr("file_id", "line_no", "delivered_at", *cast_exprs)


def parse_accepted_rows(deliveries_df: DataFrame, source: SourceTable) -> DataFrame:
    """Parse each of a source's files once and apply `get_accepted_rows` to the result."""
    return get_accepted_rows(
        materialize(
            parse_lines(deliveries_df.filter(f"source_table = {literal(source.name)}"))
        ),
        source,
    )


def ingest_deliveries(workspace: Workspace, deliveries_df: DataFrame) -> DataFrame:
    """Ingest unprocessed files and return the status of every file processed so far.

    Each load is recorded in the ledger first, so that after an interruption the next run completes the same load.
    """
    spark = workspace.spark
    ledger = AppendTable(spark, workspace.path("interim/deliveries/ledger"))

    def write_load(load_id: str, lines_df: DataFrame) -> None:
        rejected_files_df = (
            ledger.read_load(load_id)
            .filter("status != 'accepted'")
            .select("file_id", "status")
        )
        outputs = {
            f"interim/deliveries/{source.name}": get_accepted_rows(lines_df, source)
            for source in DELIVERY_SOURCES
        }
        outputs["quarantine/refused_files"] = deliveries_df.join(
            rejected_files_df, "file_id"
        )
        append_jobs = {
            name: partial(AppendTable(spark, workspace.path(name)).append, df, load_id)
            for name, df in outputs.items()
        }
        run_concurrently(spark, append_jobs)

    unprocessed_df = deliveries_df
    if load_ids := ledger.labels():
        write_load(
            load_ids[-1],
            parse_lines(
                deliveries_df.join(
                    ledger.read_load(load_ids[-1]), "file_id", "left_semi"
                )
            ),
        )
        unprocessed_df = deliveries_df.join(ledger.read(), "file_id", "left_anti")
    load_id = f"load-{len(load_ids)}"
    lines_df = materialize(parse_lines(unprocessed_df))
    ledger.append(summarise_file_statuses(lines_df), load_id)
    write_load(load_id, lines_df)
    return ledger.read()


def with_lowest_precedence(extract_df: DataFrame) -> DataFrame:
    """Add null precedence columns so that any delivered row overrides the extract row with the same key."""
    return with_columns(
        extract_df,
        **{column: f"{dtype}(NULL)" for column, dtype in PRECEDENCE_COLUMNS.items()},
    )


class RegistrationStore:
    """The registration table, upserted from deliveries. Keeps the latest record per key regardless of processing order."""

    def __init__(self, workspace: Workspace):
        self.table = KeyedTable(
            workspace.spark,
            workspace.path("interim/registrations"),
            REGISTRATION_JOIN_KEYS,
            PRECEDENCE_COLUMNS,
        )

    def start(self, registrations_df: DataFrame) -> None:
        """Store the cleaned extract, replacing the previous one if its content differs. Delivered rows are preserved."""
        extract_df = materialize(registrations_df)
        load_ids = self.table.loads()
        load_id = f"extract_{extract_df.selectExpr(fingerprint_sql(extract_df.columns)).first()[0]}"
        if load_ids[:1] != [load_id]:
            delivered_df = (
                self.table.read().filter("file_id IS NOT NULL") if load_ids else None
            )
            self.table.start_over(
                with_lowest_precedence(extract_df), load_id, delivered_df
            )

    def apply(self, deliveries_df: DataFrame) -> None:
        """Upsert accepted rows by key. Reapplying a file is idempotent."""
        updates_df = parse_accepted_rows(deliveries_df, REGISTRATIONS).dropna(
            subset=REGISTRATION_KEYS
        )
        self.table.upsert(updates_df, f"deliveries-{len(self.table.labels())}")

    def changes(self) -> DataFrame:
        """Return the full table with each registration's merge action relative to the extract."""
        return self.table.read_with_actions(
            self.table.loads()[0], REGISTRATION_DATES
        ).selectExpr(
            *REGISTRATIONS.columns, "file_id AS source_file_id", "merge_action"
        )
