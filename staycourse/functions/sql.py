"""SQL fragment helpers. Wide projections are built as strings so that each needs only one JVM call."""

import math
from collections.abc import Iterable, Mapping


def literal(value: str | float | bool | None) -> str:
    """Format a Python value as a SQL literal. Floats are typed as doubles, or Spark would parse them as decimals."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        escaped = (
            value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        )
        return f"'{escaped}'"
    if isinstance(value, float):
        return f"{float(value)!r}D" if math.isfinite(value) else f"double('{value}')"
    return str(value)


def literals(values: Iterable) -> str:
    return ", ".join(map(literal, values))


def is_in_sql(column: str, values: Iterable) -> str:
    values_sql = literals(values)
    return f"{column} IN ({values_sql})" if values_sql else "false"


def lookup(key: str, mapping: Mapping, default: str | float | None = None) -> str:
    """Return SQL that looks up ``key`` in a small mapping, falling back to ``default``."""
    branches = " ".join(
        f"WHEN {literal(name)} THEN {literal(value)}" for name, value in mapping.items()
    )
    return (
        f"CASE {key} {branches} ELSE {literal(default)} END"
        if mapping
        else literal(default)
    )


def indicator_sql(condition: str) -> str:
    """Return SQL that is 1 if the condition is true and 0 otherwise, never null."""
    return f"if({condition}, 1, 0)"


def share(numerator: str, denominator: str) -> str:
    """Return SQL for ``numerator / denominator``, or 0 on division by zero or a null operand."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def bin_index_sql(
    value: str, edges: Iterable[float], *, cut_belongs_below: bool = False
) -> str:
    """Return SQL for the zero-based bin index of a value, given the bin edges."""
    comparison = ">" if cut_belongs_below else ">="
    return (
        "("
        + " + ".join(
            [
                "0",
                *(
                    indicator_sql(f"{value} {comparison} {literal(edge)}")
                    for edge in edges
                ),
            ]
        )
        + ")"
    )


def over(
    partition_by: Iterable[str], order_by: Iterable[str] = (), *, running: bool = False
) -> str:
    """Build a window clause. ``running`` sets the frame from the start of the partition to the current row."""
    clause = f"PARTITION BY {', '.join(partition_by)}"
    if ordering := ", ".join(order_by):
        clause += f" ORDER BY {ordering}"
    return f"OVER ({clause}{' ROWS UNBOUNDED PRECEDING' if running else ''})"
