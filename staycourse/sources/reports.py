"""Serialise summaries as deterministic JSON or CSV reports that are byte-identical across runs."""

import csv
import io
import json
import math
from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame

from staycourse.runtime import collect_bounded

DECIMALS = 6


def records(summary_df: DataFrame, *sort_keys: str) -> list[dict]:
    """Collect a summary's rows as dictionaries, sorted by ``sort_keys`` with nulls first."""
    rows = [
        row.asDict(recursive=True)
        for row in collect_bounded(summary_df, "a report table")
    ]
    return sorted(
        rows,
        key=lambda row: [
            (row[column] is not None, row[column]) for column in sort_keys
        ],
    )


def group_rows_by(rows: Iterable[dict], column: str) -> dict[Any, list[dict]]:
    """Group rows by ``column``, dropping that column from the grouped rows."""
    groups: dict[Any, list[dict]] = {}
    for row in rows:
        groups.setdefault(row[column], []).append(
            {name: value for name, value in row.items() if name != column}
        )
    return groups


def _normalise_json_value(value: Any) -> Any:
    match value:
        case float():
            # Adding zero turns a rounded -0.0 into 0.0.
            return round(value, DECIMALS) + 0.0 if math.isfinite(value) else None
        case Mapping():
            return {name: _normalise_json_value(item) for name, item in value.items()}
        case list() | tuple():
            return list(map(_normalise_json_value, value))
    return value


def to_report_json(content: Any) -> str:
    """Serialise to JSON, rounding floats to six decimal places and replacing NaN and infinity with null."""
    return (
        json.dumps(_normalise_json_value(content), indent=1, ensure_ascii=False) + "\n"
    )


def as_csv(rows: Sequence[dict]) -> str:
    buffer = io.StringIO()
    writer = csv.DictWriter(buffer, list(rows[0]) if rows else [], lineterminator="\n")
    writer.writeheader()
    writer.writerows(_normalise_json_value(rows))
    return buffer.getvalue()
