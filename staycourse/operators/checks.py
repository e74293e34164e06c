"""Declarative data-quality checks. A suite runs in one scan, plus a key scan for each uniqueness check."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame

from staycourse.functions.sql import literal, is_in_sql
from staycourse.functions.text import matches
from staycourse.operators.frames import union_all

WHOLE_TABLE = "*"


@dataclass(frozen=True)
class Check:
    """A check defined by three SQL aggregates: the number of values checked, the observed value, and pass/fail.

    Checks with ``shuffles`` set run separately, so the other checks' partial aggregates aren't shuffled with every key.
    """

    kind: str
    column: str
    checked: str
    observed: str
    passed: str
    shuffles: bool = False


def _format_decimal(number: float) -> str:
    return f"{Decimal(str(number)):f}"


def value_check(kind: str, column: str, condition: str) -> Check:
    """Build a check that every non-null value in the column satisfies the SQL ``condition``."""
    violations = f"count_if({column} IS NOT NULL AND NOT ({condition}))"
    return Check(kind, column, f"count({column})", violations, f"{violations} = 0")


def between(column: str, low: float, high: float | None = None) -> Check:
    upper_bound_sql = "" if high is None else f" AND {column} <= {literal(high)}"
    return value_check(
        "between", column, f"{column} >= {literal(low)}{upper_bound_sql}"
    )


def in_set(column: str, values: Iterable) -> Check:
    return value_check("in_set", column, is_in_sql(column, values))


def pattern(column: str, regex: str) -> Check:
    return value_check("pattern", column, matches(column, regex))


def no_sentinel(column: str) -> Check:
    return value_check("no_sentinel", column, "NOT " + matches(column, r"\s*\?\s*"))


def not_null(column: str, allowance: float = 0) -> Check:
    null_count = f"count(*) - count({column})"
    return Check(
        "not_null",
        column,
        "count(*)",
        null_count,
        f"{null_count} <= {_format_decimal(allowance)} * count(*)",
    )


def sum_at_most(column: str, share_of_rows: float) -> Check:
    total = f"coalesce(sum({column}), 0)"
    return Check(
        "sum",
        column,
        "count(*)",
        total,
        f"{total} <= {_format_decimal(share_of_rows)} * count(*)",
    )


def mean_between(column: str, low: float, high: float) -> Check:
    mean = f"avg({column})"
    return Check(
        "mean",
        column,
        "count(*)",
        mean,
        f"{mean} BETWEEN {literal(low)} AND {literal(high)}",
    )


def row_count_equals(expected_count: int) -> Check:
    return Check(
        "row_count", WHOLE_TABLE, "count(*)", "count(*)", f"count(*) = {expected_count}"
    )


def row_count_at_least(min_fraction: float, reference_count: int) -> Check:
    return Check(
        "row_count",
        WHOLE_TABLE,
        "count(*)",
        "count(*)",
        f"count(*) >= {_format_decimal(min_fraction)} * {reference_count}",
    )


def unique(key_columns: Sequence[str]) -> Check:
    duplicate_count = f"count(*) - count(DISTINCT struct({', '.join(key_columns)}))"
    return Check(
        "unique",
        WHOLE_TABLE,
        "count(*)",
        duplicate_count,
        f"{duplicate_count} = 0",
        shuffles=True,
    )


def column_list(actual: Sequence[str], expected: Sequence[str]) -> Check:
    has_mismatch = list(actual) != list(expected)
    return Check(
        "column_list",
        WHOLE_TABLE,
        "count(*)",
        str(int(has_mismatch)),
        literal(not has_mismatch),
    )


def run_checks(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return one result row per check. A check that evaluates to null, such as a mean over no rows, fails."""

    def build_result_sql(check: Check) -> str:
        return (
            f"named_struct('check_kind', {literal(check.kind)}, 'column_name', {literal(check.column)},"
            f" 'checked', {check.checked}, 'observed', double({check.observed}),"
            f" 'passed', coalesce({check.passed}, false))"
        )

    scan_groups = [
        [check for check in checks if not check.shuffles],
        *([check] for check in checks if check.shuffles),
    ]
    return union_all(
        df.selectExpr(f"array({', '.join(map(build_result_sql, group))}) AS outcomes")
        for group in scan_groups
        if group
    ).selectExpr("inline(outcomes)")
