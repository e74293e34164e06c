"""Skew-resistant running totals and row numbers that don't require a whole group in one partition."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycourse.functions.sql import literal, literals, over
from staycourse.operators.frames import with_columns, summarise
from staycourse.runtime import materialize, observed

_SAMPLES_PER_BUCKET = 400
_MAX_SAMPLES = 1_000_000


def _ascending_key_sql(key: str) -> str:
    name, _, direction = key.partition(" ")
    return f"-{name}" if direction == "DESC" else name


def with_range_buckets(
    materialized_df: DataFrame, keys: Sequence[str], num_buckets: int, row_count: int
) -> DataFrame:
    """Add ``_slice``, a zero-based ID that range-partitions rows by ``keys`` into buckets of roughly equal size.

    The bounds come from a sample, which affects only the bucket sizes. They are embedded in the plan as literals, so
    every consumer and every retried task assigns a row to the same bucket.
    """
    key = f"struct({', '.join(f'{sql} AS key_{i}' for i, sql in enumerate(keys))})"
    fraction = min(
        1.0, min(_SAMPLES_PER_BUCKET * num_buckets, _MAX_SAMPLES) / row_count
    )
    sample = materialized_df.selectExpr(f"{key} AS key").sample(
        fraction=fraction, seed=0
    )
    quantiles_sql = f"transform(sequence(1L, {num_buckets - 1}), step -> get(keys, int(step * size(keys) DIV {num_buckets})))"
    bounds_json = (
        summarise(sample, [], keys="sort_array(collect_list(key))")
        .selectExpr(f"to_json({quantiles_sql})")
        .first()[0]
    )
    bounds_sql = (
        f"from_json({literal(bounds_json)}, {literal(f'array<{sample.dtypes[0][1]}>')})"
    )
    strides = literals(
        1 << bit for bit in reversed(range((num_buckets - 1).bit_length()))
    )
    bisect_sql = f"(passed, stride) -> if(get({bounds_sql}, passed + stride - 1) <= {key}, passed + stride, passed)"
    return with_columns(
        materialized_df, _slice=f"aggregate(array({strides}), 0, {bisect_sql})"
    )


def running_totals(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    measures: Sequence[str],
) -> DataFrame:
    """Add ``cum_<measure>``, the running sum including the current row, and ``total_<measure>``, the group total.

    The ``order_by`` columns must uniquely identify a row within its group; a numeric one may be followed by ``DESC``.

    Rows are range-partitioned by group and sort key into buckets of similar size, so a large group spans several.
    One shuffle sends each bucket to its own task, where local sums are offset by the totals of the preceding buckets.
    """
    observed_df, observation = observed(df, rows="count(1)")
    materialized_df = materialize(observed_df)
    sort_keys = list(map(_ascending_key_sql, order_by))
    num_buckets = (
        materialized_df.rdd.getNumPartitions() if observation.get["rows"] else 1
    )
    bucketed_df = (
        with_range_buckets(
            materialized_df,
            [*partition_by, *sort_keys],
            num_buckets,
            observation.get["rows"],
        )
        if num_buckets > 1
        else with_columns(materialized_df, _slice="0")
    )
    # The optimiser would remove a constant partition key and then warn about an unpartitioned window.
    bucketed_df = (
        with_columns(bucketed_df, _everything="spark_partition_id() >= 0")
        if not partition_by
        else bucketed_df
    )
    group_keys = partition_by or ["_everything"]
    bucket_keys = ["_slice", *group_keys]

    window_exprs = {
        f"cum_{m}": f"sum({m}) {over(bucket_keys, sort_keys, running=True)}"
        for m in measures
    }
    window_exprs |= {f"total_{m}": f"sum({m}) {over(bucket_keys)}" for m in measures}
    if num_buckets == 1:
        return with_columns(bucketed_df, **window_exprs).drop("_slice", "_everything")
    local_sums = with_columns(
        bucketed_df.repartitionById(num_buckets, "_slice"), **window_exprs
    )

    offsets = summarise(
        bucketed_df, bucket_keys, **{m: f"sum({m})" for m in measures}
    ).selectExpr(
        *(f"{column} AS _of_{column}" for column in bucket_keys),
        *(
            f"sum({m}) {over(group_keys, ['_slice'])} - {m} AS _before_{m}"
            for m in measures
        ),
        *(f"sum({m}) {over(group_keys)} AS _all_{m}" for m in measures),
        f"count(*) {over(group_keys)} AS _slices",
    )
    # Safe to broadcast: only a bucket's first and last groups can span buckets, leaving at most two rows per bucket.
    spanning_offsets = F.broadcast(offsets.filter("_slices > 1"))

    join_condition = F.expr(
        " AND ".join(f"{column} <=> _of_{column}" for column in bucket_keys)
    )
    return local_sums.join(spanning_offsets, join_condition, "left").selectExpr(
        *df.columns,
        *(f"cum_{m} + coalesce(_before_{m}, 0) AS cum_{m}" for m in measures),
        *(f"coalesce(_all_{m}, total_{m}) AS total_{m}" for m in measures),
    )


def with_row_number(
    df: DataFrame, partition_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add ``position``, the one-based row number within the group, and ``group_size``."""
    running_counts = running_totals(
        with_columns(df, _one="1"), partition_by, order_by, ["_one"]
    )
    return running_counts.selectExpr(
        *df.columns, "cum__one AS position", "total__one AS group_size"
    )


def compute_running_totals(
    counts: DataFrame,
    partition_by: Sequence[str],
    group_column: str,
    period_column: str,
    measures: Sequence[str],
) -> DataFrame:
    """Convert counts per period and group into cumulative counts.

    A group's totals are forward-filled through later periods in which it has no rows.
    """
    group_keys = [*partition_by, group_column]
    ranked_df = with_columns(
        counts, _no=f"dense_rank() {over(partition_by, [period_column])}"
    )
    cumulative_df = ranked_df.selectExpr(
        *group_keys,
        period_column,
        *(f"sum({m}) {over(group_keys, ['_no'])} AS {m}" for m in measures),
        f"sequence(_no, coalesce(lead(_no) {over(group_keys, ['_no'])} - 1, max(_no) {over(partition_by)})) AS _valid",
    )
    filled_df = cumulative_df.selectExpr(
        *group_keys, period_column, *measures, "explode(_valid) AS _no"
    )
    return with_columns(
        filled_df,
        **{period_column: f"max({period_column}) {over([*partition_by, '_no'])}"},
    ).drop("_no")
