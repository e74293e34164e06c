"""Exact quantiles from value counts.

Spark's built-in ``percentile`` holds all distinct values of a group in one task. These operators keep the
values distributed and use cumulative counts to determine which quantiles each value contributes to.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame

from staycourse.operators.cumulative import running_totals
from staycourse.operators.frames import with_columns, summarise


def compute_cumulative_counts(
    df: DataFrame, group_by: Sequence[str], value_column: str, weight: str = "1"
) -> DataFrame:
    """Return one row per group and non-null value, with count ``n``, cumulative ``cum_n`` and group ``total_n``."""
    counts_df = summarise(
        df.filter(f"{value_column} IS NOT NULL"),
        [*group_by, value_column],
        n=f"sum({weight})",
    )
    return running_totals(counts_df, group_by, [value_column], ["n"])


def compute_quantile_grid(
    counts_df: DataFrame,
    group_by: Sequence[str],
    value_column: str,
    steps: range,
    denominator: int,
    count_column: str = "n",
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return one row per group and ``step``, with the ``quantile`` at ``step / denominator``.

    ``counts_df`` must hold running totals of ``count_column`` in ascending value order. Quantile q is linearly
    interpolated at position q(n - 1), which is computed with integer arithmetic. Columns in ``carry`` are taken
    from the row with the smallest value greater than or equal to the quantile.
    """
    preceding_count = f"(cum_{count_column} - {count_column})"
    max_index = f"(total_{count_column} - 1)"
    first_step = f"if({preceding_count} = 0, 0, ({preceding_count} - 1) * {denominator} DIV {max_index} + 1)"
    last_step = f"if({max_index} = 0, {denominator}, (cum_{count_column} * {denominator} - 1) DIV {max_index})"
    step_ranges_df = with_columns(
        counts_df.filter(f"{count_column} > 0"),
        _first=f"greatest({steps[0]}, {first_step})",
        _last=f"least({steps[-1]}, {last_step})",
    ).filter("_first <= _last")
    bounds_df = with_columns(
        step_ranges_df, step="explode(sequence(int(_first), int(_last)))"
    ).filter(f"(step - {steps.start}) % {steps.step} = 0")
    quantile_sql = f"min({value_column}) + (max({value_column}) - min({value_column})) * (step * max({max_index}) % {denominator} / {denominator})"
    carry_exprs = {
        c: f"if({quantile_sql} > min({value_column}), max_by({c}, {value_column}), min_by({c}, {value_column}))"
        for c in carry
    }
    return summarise(
        bounds_df, [*group_by, "step"], quantile=quantile_sql, **carry_exprs
    )


def quantile(
    counts_df: DataFrame,
    group_by: Sequence[str],
    value_column: str,
    probability: float,
    count_column: str = "n",
) -> DataFrame:
    """Return one row per group with its ``quantile`` at ``probability``; see `compute_quantile_grid`."""
    step, denominator = (
        Fraction(probability).limit_denominator(10_000).as_integer_ratio()
    )
    return compute_quantile_grid(
        counts_df,
        group_by,
        value_column,
        range(step, step + 1),
        denominator,
        count_column,
    ).drop("step")
