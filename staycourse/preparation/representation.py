"""Demographic representation and day-30 attrition, measured before model training."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame

from staycourse.columns import CATEGORY_LEVELS
from staycourse.errors import BadData
from staycourse.fairness.groups import aggregate_by_attribute
from staycourse.functions.sql import indicator_sql, literal, over
from staycourse.operators.frames import with_columns, unpivot, summarise
from staycourse.runtime import snapshot
from staycourse.sources.reports import group_rows_by, records
from staycourse.sources.workspace import Stage

AUDITED_ATTRIBUTES = (
    "imd_band",
    "disability",
    "gender",
    "age_band",
    "highest_education",
)
MIN_GROUP_SIZE = 300
MIN_RETENTION_RATIO = 0.8

_POPULATION_RATES = {
    "withdrew_after_30_rate": "label_withdrew_after_30 = 1",
    "non_completion_rate": "label_non_completion = 1",
    "no_vle_activity_rate": "no_vle_activity = 1",
    "no_early_score_rate": "mean_score_by_30 IS NULL",
}


def representation(
    integrated: DataFrame, attributes: Sequence[str] = AUDITED_ATTRIBUTES
) -> DataFrame:
    """Compute each demographic group's size and its retention, outcome and missing-data rates."""
    count_exprs = {
        "registrations": "count(*)",
        "population_n": "count_if(in_population = 1)",
    }
    count_exprs |= {
        rate: f"count_if(in_population = 1 AND {condition})"
        for rate, condition in _POPULATION_RATES.items()
    }
    attribute_window = over(["attribute"])
    return aggregate_by_attribute(
        integrated.filter("label_conflict = 0"), [], attributes, count_exprs
    ).selectExpr(
        "attribute",
        "group_name",
        "registrations",
        "population_n",
        "population_n / registrations AS retained_to_day_30",
        *(f"try_divide({rate}, population_n) AS {rate}" for rate in _POPULATION_RATES),
        f"registrations / sum(registrations) {attribute_window} AS share_of_registrations",
        f"try_divide(population_n, sum(population_n) {attribute_window}) AS share_of_population",
    )


def compute_representation_flags(
    group_stats: DataFrame,
    min_group_size: int = MIN_GROUP_SIZE,
    min_retention_ratio: float = MIN_RETENTION_RATIO,
) -> DataFrame:
    """Flag attributes in the `representation` output that have groups too small to audit or uneven retention."""
    attribute_stats = summarise(
        group_stats,
        ["attribute"],
        retention_ratio="try_divide(min(retained_to_day_30), max(retained_to_day_30))",
        withdrawal_gap="max(withdrew_after_30_rate) - min(withdrew_after_30_rate)",
        no_activity_gap="max(no_vle_activity_rate) - min(no_vle_activity_rate)",
        least_retained="min_by(group_name, struct(retained_to_day_30, group_name))",
        most_retained="min_by(group_name, struct(-retained_to_day_30, group_name))",
        small_groups=f"sort_array(collect_list(if(population_n < {min_group_size}, group_name, NULL)))",
    )
    return with_columns(
        attribute_stats,
        low_retention=f"coalesce(retention_ratio < {literal(min_retention_ratio)}, false)",
        flag_count=f"{indicator_sql('size(small_groups) > 0')} + {indicator_sql('low_retention')}",
    )


def compare_extreme_groups(integrated: DataFrame, attribute: str) -> DataFrame:
    """Compare retention, outcome and missing-data rates between the first and last levels of an ordinal attribute."""
    extreme_levels = (CATEGORY_LEVELS[attribute][0], CATEGORY_LEVELS[attribute][-1])
    rate_exprs = {
        rate: [
            f"max(if(group_name = {literal(level)}, {rate}, NULL))"
            for level in extreme_levels
        ]
        for rate in ("retained_to_day_30", *_POPULATION_RATES)
    }
    comparison_df = unpivot(
        representation(integrated, [attribute]),
        [],
        "measure",
        ["first_level", "last_level"],
        rate_exprs,
    )
    return with_columns(comparison_df, gap="first_level - last_level")


def require_no_flags(flags: Iterable[Mapping]) -> None:
    if flagged_attributes := sorted(
        row["attribute"] for row in flags if row["flag_count"]
    ):
        raise BadData(
            f"representation flags were raised for {', '.join(flagged_attributes)}"
        )


def report_representation(
    stage: Stage, integrated: DataFrame, fail_on_flag: bool = False
) -> DataFrame:
    """Write the representation report as JSON and CSV, and return its rows."""
    group_stats = snapshot(representation(integrated))
    rows = records(group_stats, "attribute", "group_name")
    flags = records(compute_representation_flags(group_stats), "attribute")
    rows_by_attribute = group_rows_by(rows, "attribute")
    total_flags = sum(flag_row["flag_count"] for flag_row in flags)
    attribute_reports = [
        {**flag_row, "groups": rows_by_attribute[flag_row["attribute"]]}
        for flag_row in flags
    ]
    path = stage.workspace.write_report(
        "representation", {"flags_raised": total_flags, "attributes": attribute_reports}
    )
    stage.workspace.write_csv_report("representation", rows)
    stage.record(
        "write",
        "representation",
        columns=AUDITED_ATTRIBUTES,
        path=path,
        details={"flags_raised": total_flags},
    )
    if fail_on_flag:
        require_no_flags(flags)
    return group_stats
