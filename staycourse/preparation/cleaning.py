"""Cast and clean the raw extracts. No values are imputed, and every rejected row gets a reason."""

from collections.abc import Collection

from pyspark.sql import DataFrame

from staycourse.columns import COURSE_RUN_KEYS, CATEGORY_LEVELS, REGISTRATION_KEYS
from staycourse.functions.sql import literal, literals, lookup, is_in_sql
from staycourse.functions.text import (
    DECIMAL,
    LONG_INTEGER,
    SHORT_INTEGER,
    clean_cell_sql,
    matches,
)
from staycourse.operators.frames import with_columns, unpivot, summarise
from staycourse.operators.keys import deduplicate_by_key
from staycourse.sources.schemas import SourceTable

INVALID_VALUE = "junk_value"
CONFLICTING_KEY = "conflicting_key"
UNKNOWN_LEVEL = "unknown_level"

RANK_COLUMNS = {
    "imd_band": "imd_rank",
    "age_band": "age_rank",
    "highest_education": "education_rank",
    "final_result": "result_rank",
}


def _get_number_pattern(source: SourceTable, column: str) -> str:
    if source.types[column] == "double":
        return DECIMAL
    return SHORT_INTEGER if column in source.numeric_text else LONG_INTEGER


def _is_invalid_sql(raw_df: DataFrame, source: SourceTable) -> str:
    """Return a SQL predicate matching rows with a malformed number, or a missing key or course code."""
    conditions = []
    for column, raw_type in raw_df.dtypes:
        is_required = column in source.key or column in COURSE_RUN_KEYS
        if raw_type != "string":
            conditions += [f"{column} IS NULL"] if is_required else []
        elif source.types[column] == "string":
            conditions += [f"coalesce({column}, '?') = '?'"] if is_required else []
        else:
            number_pattern = _get_number_pattern(source, column)
            valid_pattern = (
                f" *{number_pattern} *"
                if is_required
                else rf"\?| *+(?:{number_pattern})? *"
            )
            conditions.append(
                "NOT " + matches(f"coalesce({column}, '')", valid_pattern)
            )
    return " OR ".join(conditions)


def typed_rows(raw_df: DataFrame, source: SourceTable) -> DataFrame:
    """Drop invalid rows and cast the rest to the source schema. A bare '?' is the only null marker; 'NA' is a value."""

    def build_cast_sql(column: str, raw_type: str) -> str:
        if raw_type != "string":
            return column
        target_type = source.types[column]
        cleaned_sql = clean_cell_sql(column)
        return (
            cleaned_sql
            if target_type == "string"
            else f"try_cast(nullif({cleaned_sql}, '') AS {target_type})"
        )

    valid_df = raw_df.filter(f"NOT ({_is_invalid_sql(raw_df, source)})")
    return valid_df.selectExpr(
        *(
            f"{build_cast_sql(column, raw_type)} AS {column}"
            for column, raw_type in raw_df.dtypes
        )
    )


def junk_rows(raw_df: DataFrame, source: SourceTable) -> DataFrame:
    """Return the raw rows that `typed_rows` rejects, with a ``reason`` column."""
    return with_columns(
        raw_df.filter(_is_invalid_sql(raw_df, source)), reason=literal(INVALID_VALUE)
    )


def normalise_imd_band(df: DataFrame) -> DataFrame:
    """Restore the percent sign that the source system drops from the '10-20%' deprivation band."""
    return (
        with_columns(df, imd_band="if(imd_band = '10-20', '10-20%', imd_band)")
        if "imd_band" in df.columns
        else df
    )


def has_unknown_level_sql(columns: Collection[str]) -> str:
    """Return a SQL predicate matching normalised rows that contain an unknown category level."""
    return (
        " OR ".join(
            f"NOT {is_in_sql(name, levels)}"
            for name, levels in CATEGORY_LEVELS.items()
            if name in columns
        )
        or "false"
    )


def deduplicate_and_validate(typed_df: DataFrame, source: SourceTable) -> DataFrame:
    """Return one normalised row per key, with its input row count (``typed_rows``) and rejection ``reason``, if any."""
    reason_sql = (
        f"CASE WHEN NOT consistent THEN {literal(CONFLICTING_KEY)}"
        f" WHEN {has_unknown_level_sql(typed_df.columns)} THEN {literal(UNKNOWN_LEVEL)} END"
    )
    return with_columns(
        normalise_imd_band(
            deduplicate_by_key(typed_df, source.key, typed_rows="count(*)")
        ),
        reason=reason_sql,
    )


def filter_valid_rows(validated_df: DataFrame, source: SourceTable) -> DataFrame:
    return validated_df.filter("reason IS NULL").selectExpr(*source.columns)


def clean_rows(typed_df: DataFrame, source: SourceTable) -> DataFrame:
    """Deduplicate by key, dropping keys with conflicting rows or an unknown category level."""
    return filter_valid_rows(deduplicate_and_validate(typed_df, source), source)


def unusable_rows(
    typed_df: DataFrame, validated_df: DataFrame, source: SourceTable
) -> DataFrame:
    """Return the distinct rows `clean_rows` rejects, with the ``reason`` from the stored `deduplicate_and_validate` output."""
    rejected_keys_df = validated_df.filter("reason IS NOT NULL").select(
        *source.key, "reason"
    )
    return typed_df.join(rejected_keys_df, list(source.key)).distinct()


def to_quarantine_records(df: DataFrame, source: SourceTable) -> DataFrame:
    """Convert rows from any source to the common quarantine schema."""
    record_sql = f"to_json(struct({', '.join(source.columns)}), map({literals(['ignoreNullFields', 'false'])}))"
    return df.selectExpr(
        f"{literal(source.name)} AS table_name", "reason", f"{record_sql} AS record"
    )


def with_level_ranks(student_info_df: DataFrame) -> DataFrame:
    """Return the keys and ordinal columns of the cleaned demographics, with a 1-based rank for each ordinal column."""
    select_exprs = []
    for column, rank_column in RANK_COLUMNS.items():
        rank_by_level = {
            level: rank for rank, level in enumerate(CATEGORY_LEVELS[column], start=1)
        }
        select_exprs += [column, f"{lookup(column, rank_by_level)} AS {rank_column}"]
    return student_info_df.selectExpr(*REGISTRATION_KEYS, *select_exprs)


def find_unknown_labels(typed_df: DataFrame) -> DataFrame:
    """Count rows by column and label for category labels that are still unknown after normalisation."""
    label_exprs = {
        column: [column, f"NOT {is_in_sql(column, levels)}"]
        for column, levels in CATEGORY_LEVELS.items()
    }
    unknown_df = unpivot(
        normalise_imd_band(typed_df),
        [],
        "column_name",
        ["label", "unknown"],
        label_exprs,
    ).filter("unknown")
    return summarise(unknown_df, ["column_name", "label"], n_rows="count(*)")
