"""Exact column profiling for multiple tables in a single job."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycourse.functions.sql import literal
from staycourse.operators.frames import summarise, union_all
from staycourse.runtime import create_local_df

_INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")


def _unpivot_cells(df: DataFrame, exprs_by_index: Mapping[int, str]) -> DataFrame:
    """Unpivot the given SQL expressions into ``column_no`` and ``value`` rows."""
    structs_sql = ", ".join(
        f"named_struct('column_no', {index}, 'value', {sql})"
        for index, sql in exprs_by_index.items()
    )
    return df.selectExpr(f"inline(array({structs_sql}))")


def _compute_column_stats(cells_df: DataFrame, is_integer: bool) -> DataFrame:
    return summarise(
        summarise(cells_df, ["column_no", "value"], n="count(*)"),
        ["column_no"],
        n_rows="sum(n)",
        missing_cells="sum(if(value IS NULL, n, 0))",
        distinct_values="count(value)",
        least="min(value)" if is_integer else "bigint(NULL)",
        greatest="max(value)" if is_integer else "bigint(NULL)",
    )


def profile_columns(
    tables: Mapping[str, DataFrame], null_marker: str | None = None
) -> DataFrame:
    """Return row, missing and distinct counts for every column, plus the min and max of integer columns.

    Cells are aggregated into value counts before the shuffle. Integers and strings are processed separately, so
    each column is read once and integers are never cast to strings.
    """
    column_metadata, integer_dfs, string_dfs = [], [], []
    for table_name, df in tables.items():
        integer_exprs, string_exprs = {}, {}
        for column, dtype in df.dtypes:
            if dtype in _INTEGER_TYPES:
                integer_exprs[len(column_metadata)] = f"bigint(`{column}`)"
            elif dtype == "timestamp":
                integer_exprs[len(column_metadata)] = f"unix_micros(`{column}`)"
            else:
                string_exprs[len(column_metadata)] = (
                    f"nullif(string(`{column}`), {literal(null_marker)})"
                )
            column_metadata.append(
                (len(column_metadata), table_name, column, dtype in _INTEGER_TYPES)
            )
        integer_dfs += [_unpivot_cells(df, integer_exprs)] if integer_exprs else []
        string_dfs += [_unpivot_cells(df, string_exprs)] if string_exprs else []

    stats_df = union_all(
        _compute_column_stats(union_all(dfs), is_integer)
        for dfs, is_integer in ((integer_dfs, True), (string_dfs, False))
        if dfs
    )
    columns_df = create_local_df(
        stats_df.sparkSession,
        column_metadata,
        "column_no int, table_name string, column_name string, whole boolean",
    )
    return columns_df.join(F.broadcast(stats_df), "column_no", "left").selectExpr(
        "table_name",
        "column_name",
        *(
            f"coalesce({metric}, 0) AS {metric}"
            for metric in ("n_rows", "missing_cells", "distinct_values")
        ),
        "if(whole, least, NULL) AS min_value",
        "if(whole, greatest, NULL) AS max_value",
    )
