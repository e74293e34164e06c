"""Projection, aggregation and unpivoting with named SQL expressions."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycourse.functions.sql import literal


def with_columns(df: DataFrame, /, **columns: str) -> DataFrame:
    """Add or replace columns. An expression may reference a new column defined earlier in the same call."""
    aliased_exprs = {name: f"{sql} AS {name}" for name, sql in columns.items()}
    if aliased_exprs.keys().isdisjoint(df.columns):
        return df.selectExpr("*", *aliased_exprs.values())
    return df.selectExpr(
        *({name: f"`{name}`" for name in df.columns} | aliased_exprs).values()
    )


def summarise(
    df: DataFrame, group_by: Sequence[str], /, **aggregations: str
) -> DataFrame:
    """Compute the named aggregations per group, or over the whole DataFrame if ``group_by`` is empty."""
    return df.groupBy(*group_by).agg(
        *(F.expr(f"{sql} AS {name}") for name, sql in aggregations.items())
    )


def unpivot(
    df: DataFrame,
    id_columns: Sequence[str],
    key_column: str,
    value_columns: Sequence[str],
    exprs_by_key: Mapping[str | int, Sequence[str]],
) -> DataFrame:
    """Return one row per input row and key, with the key in ``key_column`` and its values in ``value_columns``."""
    stack_args = ", ".join(
        ", ".join([literal(key), *exprs]) for key, exprs in exprs_by_key.items()
    )
    return df.selectExpr(
        *id_columns,
        f"stack({len(exprs_by_key)}, {stack_args}) AS ({', '.join([key_column, *value_columns])})",
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)
