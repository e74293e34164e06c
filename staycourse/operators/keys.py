"""Key-based operators: deduplication, uniqueness checks and join cardinality profiling."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame

from staycourse.functions.hashing import row_hash
from staycourse.functions.sql import literal, over
from staycourse.operators.frames import with_columns, unpivot, summarise, union_all
from staycourse.runtime import run_concurrently, materialize

KEYS_PER_TASK = 250_000


def deduplicate_by_key(
    df: DataFrame, key_columns: Sequence[str], **aggregations: str
) -> DataFrame:
    """Return one row per key, with a ``consistent`` flag that is true if all rows for the key are identical.

    The value columns are only reliable when ``consistent`` is true. Rows are compared by hash, so aggregation
    buffers have a fixed size and are partially aggregated before the shuffle, regardless of the number of
    duplicates. Columns unused downstream are pruned from the shuffle.
    """
    value_columns = [column for column in df.columns if column not in key_columns]
    hashed_df = with_columns(df, _content=row_hash(value_columns))
    first_exprs = {column: f"first({column})" for column in value_columns}
    return summarise(
        hashed_df,
        key_columns,
        consistent="min(_content) = max(_content)",
        **first_exprs,
        **aggregations,
    )


def with_group_size(
    df: DataFrame, key_column: str, id_column: str, output_column: str
) -> DataFrame:
    """Add the row count for each non-null ``key_column`` value, using salting to spread skewed keys across tasks."""
    num_salts = 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_df = with_columns(df, _salt=f"pmod(xxhash64({id_column}), {num_salts})")
    sizes_df = summarise(salted_df, [key_column, "_salt"], _rows="count(*)").selectExpr(
        key_column, "_salt", f"sum(_rows) {over([key_column])} AS {output_column}"
    )
    joined_df = salted_df.join(
        sizes_df.filter(f"{output_column} > 1"), [key_column, "_salt"], "left"
    )
    return joined_df.selectExpr(
        *df.columns, f"coalesce({output_column}, 1) AS {output_column}"
    )


def profile_join_cardinality(
    base_df: DataFrame,
    right_dfs: Mapping[str, DataFrame],
    join_keys: Sequence[str],
    keys_per_task: int = KEYS_PER_TASK,
) -> DataFrame:
    """Report the fan-out and unmatched keys of a left join from ``base_df`` to each table, without running the joins.

    Key counts are materialized separately for each table, so a duplicate key costs no more than a unique one. The
    counts are then repartitioned to about ``keys_per_task`` per task, because keys compress so well that partitions
    sized by bytes would hold millions of them.
    """
    tables = [base_df, *right_dfs.values()]

    def count_keys(index: int) -> DataFrame:
        return materialize(
            with_columns(
                summarise(tables[index], join_keys, _copies="count(*)"), side=str(index)
            )
        )

    keys_df = union_all(
        run_concurrently(
            base_df.sparkSession,
            {i: partial(count_keys, i) for i in range(len(tables))},
        ).values()
    )
    repartitioned_df = keys_df.repartition(
        keys_df.count() // keys_per_task + 1, *join_keys
    )
    counts_df = summarise(
        repartitioned_df,
        join_keys,
        **{f"n{i}": f"sum(if(side = {i}, _copies, 0))" for i in range(len(tables))},
    )
    metric_templates = {
        "base_rows": "n0",
        "joined_rows": "n0 * greatest({n}, 1)",
        "unmatched_rows": "if({n} = 0, n0, 0)",
        "orphan_keys": "if({n} > 0 AND n0 = 0, 1, 0)",
        "repeated_keys": "if({n} > 1, 1, 0)",
    }
    table_indices = dict(zip(right_dfs, range(1, len(tables))))
    total_exprs = {
        f"{metric}_{index}": f"coalesce(sum({sql.format(n=f'n{index}')}), 0)"
        for index in table_indices.values()
        for metric, sql in metric_templates.items()
    }
    columns_by_table = {
        name: [f"{metric}_{index}" for metric in metric_templates]
        for name, index in table_indices.items()
    }
    report_df = unpivot(
        summarise(counts_df, [], **total_exprs),
        [],
        "joined_table",
        list(metric_templates),
        columns_by_table,
    )
    return with_columns(report_df, one_to_one="repeated_keys = 0")


def require_unique_key(
    df: DataFrame, key_columns: Sequence[str], table_name: str
) -> DataFrame:
    """Return ``df`` with a lazy uniqueness check that fails at execution time on a duplicate key.

    When placed before a join on the same key, the check shares that join's shuffle. Counts are partially
    aggregated before the shuffle.
    """
    error_message = literal(
        f"{table_name} has a repeated key, so joining it would multiply rows"
    )
    first_exprs = {
        column: f"first({column})" for column in df.columns if column not in key_columns
    }
    counts_df = summarise(df, key_columns, _copies="count(*)", **first_exprs)
    return counts_df.filter(
        f"assert_true(_copies = 1, {error_message}) IS NULL"
    ).select(*df.columns)
