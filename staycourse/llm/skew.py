"""Salted joins for arbitrarily skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycourse.operators.frames import with_columns, summarise

ROWS_PER_SALT = 1024
MAX_HOT_KEYS = 200_000

_PARTS_PER_TASK = 8


def count_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the row count ``n`` for each key."""
    return summarise(df, keys, n="count(*)")


def salted_join(
    left_df: DataFrame,
    right_df: DataFrame,
    join_keys: Sequence[str],
    counts: DataFrame,
    how: str = "inner",
) -> DataFrame:
    """Run an inner, left or semi join, salting the hot keys of ``left_df`` to spread their rows across tasks.

    ``counts`` has one row per key, with its row count in ``n``. It only affects partitioning, never the result.
    Only the most frequent keys are broadcast, eight per task, so any other key has at most an eighth of an average
    task's rows. The salt is a hash of the row, so partitioning is deterministic across task retries.
    """
    max_splits = min(
        _PARTS_PER_TASK
        * int(left_df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        MAX_HOT_KEYS,
    )
    hot_keys = (
        counts.filter(f"n > {ROWS_PER_SALT}")
        .orderBy(F.desc("n"), *join_keys)
        .limit(max_splits)
    )
    salt_counts = F.broadcast(
        hot_keys.selectExpr(
            *join_keys, f"int(least(ceil(n / {ROWS_PER_SALT}), {max_splits})) AS _salts"
        )
    )

    def with_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        return with_columns(
            df.join(salt_counts, list(join_keys), "left"), _salt=salt_expr
        ).drop("_salts")

    salted_df = with_salt(
        left_df,
        f"if(_salts IS NULL, 0, int(pmod(xxhash64({', '.join(left_df.columns)}), _salts)))",
    )
    replicated_df = with_salt(right_df, "explode(sequence(0, coalesce(_salts, 1) - 1))")
    return salted_df.join(replicated_df, [*join_keys, "_salt"], how).drop("_salt")
