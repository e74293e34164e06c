"""Aggregates of the click log, the largest table by far."""

from pyspark.sql import DataFrame

from staycourse.columns import (
    COURSE_RUN_KEYS,
    REGISTRATION_KEYS,
    REGISTRATION_JOIN_KEYS,
    WEEK_DAY_RANGES,
    WINDOW_DAYS,
    WINDOW_FEATURES,
)
from staycourse.operators.frames import with_columns, summarise

_SKETCH_LOG2_SIZE = 14


def compute_click_partials(
    clicks_df: DataFrame, window_days: int = WINDOW_DAYS
) -> DataFrame:
    """Compute mergeable partial aggregates of clicks before the window ends, per registration and block of 64 site IDs.

    Days and sites are stored as two bitmaps, which gives exact distinct counts with fixed-size state. This also
    handles skew: even an account with a third of the log is reduced to a few rows before any shuffle.
    """
    if not 0 < window_days < 64:
        raise ValueError(
            f"the window must be from 1 to 63 days long, not {window_days}"
        )
    window_clicks_df = with_columns(
        clicks_df.filter(f"date_click < {window_days}"),
        site_block="shiftright(id_site, 6)",
    )
    period_filters = {"clicks_pre_start": "date_click < 0"}
    for week, (first_day, last_day) in WEEK_DAY_RANGES.items():
        period_filters[week] = f"date_click >= {first_day}" + (
            "" if last_day == WINDOW_DAYS - 1 else f" AND date_click <= {last_day}"
        )
    return summarise(
        window_clicks_df,
        [*REGISTRATION_JOIN_KEYS, "site_block"],
        **{
            name: f"sum(if({condition}, coalesce(sum_click, 0), 0))"
            for name, condition in period_filters.items()
        },
        day_bits="bit_or(if(date_click >= 0, shiftleft(1L, date_click), 0))",
        site_bits="bit_or(if(date_click >= 0 AND id_site IS NOT NULL, shiftleft(1L, int(id_site & 63)), 0))",
    )


def finalise_click_partials(partials_df: DataFrame) -> DataFrame:
    """Aggregate partials into one feature row per registration. The input must be unique by registration and site block."""
    aggregated_df = summarise(
        partials_df,
        REGISTRATION_JOIN_KEYS,
        **{name: f"sum({name})" for name in ("clicks_pre_start", *WEEK_DAY_RANGES)},
        days="bit_or(day_bits)",
        distinct_sites_0_29="sum(bit_count(site_bits))",
    )
    return with_columns(
        aggregated_df,
        clicks_0_29=" + ".join(WEEK_DAY_RANGES),
        active_days_0_29="bigint(bit_count(days))",
        first_active_day="if(days = 0, -1L, bit_count((days & -days) - 1))",
    ).selectExpr(*REGISTRATION_KEYS, *WINDOW_FEATURES)


def merge_partials(partials_df: DataFrame) -> DataFrame:
    """Merge partial aggregates from multiple loads without double-counting sites or days."""
    return summarise(
        partials_df,
        [*REGISTRATION_JOIN_KEYS, "site_block"],
        **{name: f"sum({name})" for name in ("clicks_pre_start", *WEEK_DAY_RANGES)},
        day_bits="bit_or(day_bits)",
        site_bits="bit_or(site_bits)",
    )


def early_window(clicks_df: DataFrame, window_days: int = WINDOW_DAYS) -> DataFrame:
    """Compute features per registration from clicks before day 30. Later clicks neither change values nor add rows."""
    return finalise_click_partials(compute_click_partials(clicks_df, window_days))


def profile_clicks(clicks_df: DataFrame) -> DataFrame:
    """Profile click volumes per course run, estimating distinct learners, sites and learner-days to about 1%.

    Theta sketches retain the smallest hashes of a set, so duplicates and row order do not affect the estimates.
    """

    def approx_distinct_sql(expr: str) -> str:
        return f"theta_sketch_estimate(theta_sketch_agg({expr}, {_SKETCH_LOG2_SIZE}))"

    return summarise(
        clicks_df,
        COURSE_RUN_KEYS,
        n_rows="count(*)",
        total_clicks="coalesce(sum(sum_click), 0)",
        incomplete_rows="count_if(id_site IS NULL OR date_click IS NULL OR sum_click IS NULL)",
        approx_learners=approx_distinct_sql("id_student"),
        approx_sites=approx_distinct_sql("id_site"),
        approx_learner_days=approx_distinct_sql(
            "if(date_click IS NULL, NULL, xxhash64(id_student, date_click))"
        ),
    )
