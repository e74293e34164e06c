"""Parse and validate scoring requests entered by coaches, and convert them to model inputs."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession

from staycourse.columns import (
    DERIVED_INPUTS,
    FRACTIONAL_FIELDS,
    MODULES,
    REQUEST_FIELDS,
    WEEK_DAY_RANGES,
    WINDOW_DAYS,
)
from staycourse.errors import SchemaMismatchError
from staycourse.functions.sql import literal, literals, is_in_sql
from staycourse.functions.text import DECIMAL, SHORT_INTEGER, matches, format_decimal
from staycourse.operators.cumulative import with_row_number
from staycourse.operators.frames import with_columns
from staycourse.preparation.validation import get_feature_ranges
from staycourse.runtime import materialize
from staycourse.sources.readers import create_csv_reader

NUMERIC_FIELDS = tuple(name for name in REQUEST_FIELDS if name != "code_module")
# Default values for fields that may be left blank.
OPTIONAL_FIELD_DEFAULTS = {
    "date_registration": None,
    "mean_score_by_30": None,
    "n_banked_by_30": 0.0,
}

_INTEGER_PATTERN = rf"{SHORT_INTEGER}(?:\.0+)?"

# (field name, error code, SQL failure condition). Rules are evaluated in order.
Rule = tuple[str, str, str]


def read_cohort_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read cohort CSV files in the uploads table layout. Each file is one upload; request IDs follow file order.

    Quoted fields may contain line breaks. Rows with too few or too many fields are kept and flagged as ``ragged``.
    """
    reader = create_csv_reader(spark, "UTF-8").options(
        multiLine=True, mode="PERMISSIVE", columnNameOfCorruptRecord="_line"
    )
    header_schema = reader.csv(path).schema
    if missing_columns := [
        name
        for name in REQUEST_FIELDS
        if name not in (*header_schema.names, *OPTIONAL_FIELD_DEFAULTS)
    ]:
        raise SchemaMismatchError(
            f"the cohort lacks the columns {', '.join(missing_columns)}"
        )
    fields = ["learner_ref", *REQUEST_FIELDS, "sex"]
    null_columns = {
        name: "string(NULL)" for name in fields if name not in header_schema.names
    }
    sort_keys = {
        "_file": "_metadata.file_path",
        "_row": "monotonically_increasing_id()",
    }
    # Materialize to prevent column pruning: the reader only checks a row's field count when all columns are read.
    raw_df = materialize(
        with_columns(
            reader.schema(header_schema.add("_line", "string")).csv(path),
            **sort_keys,
            **null_columns,
        )
    )
    numbered_df = with_row_number(
        raw_df.selectExpr(*sort_keys, *fields, "_line IS NOT NULL AS ragged"),
        [],
        list(sort_keys),
    )
    return numbered_df.selectExpr(
        "position AS request_id",
        "xxhash64(_file) AS upload_id",
        "substring_index(_file, '/', -1) AS file_name",
        *fields,
        "ragged",
    )


def _build_format_rules() -> list[Rule]:
    rules = [("code_module", "missing", "code_module IS NULL")]
    for name in NUMERIC_FIELDS:
        if name not in OPTIONAL_FIELD_DEFAULTS:
            rules.append((name, "missing", f"text_{name} IS NULL"))
        rules.append(
            (
                name,
                "not_a_number",
                f"{name} IS NULL AND NOT {matches(f'text_{name}', DECIMAL)}",
            )
        )
        rules.append((name, "not_whole", f"{name} IS NULL AND text_{name} IS NOT NULL"))
    return rules


def _build_value_rules(window_days: int) -> list[Rule]:
    rules = [
        ("code_module", "out_of_range", f"NOT {is_in_sql('code_module', MODULES)}")
    ]
    for name in NUMERIC_FIELDS:
        low, high = get_feature_ranges(window_days).get(name, (0, None))
        rules.append(
            (
                name,
                "out_of_range",
                f"{name} < {low}" + ("" if high is None else f" OR {name} > {high}"),
            )
        )
    rules.append(
        ("n_submitted_by_30", "exceeds_due", "n_submitted_by_30 > n_due_by_30")
    )
    rules.append(
        ("clicks_0_29", "weekly_sum", f"clicks_0_29 != {' + '.join(WEEK_DAY_RANGES)}")
    )
    return rules


def first_error_sql(window_days: int = WINDOW_DAYS) -> str:
    """Return SQL for the error code `validate_requests` would report on already-numeric fields, or null if valid."""
    rules = []
    for name in NUMERIC_FIELDS:
        rules.append((name, "not_a_number", f"abs({name}) >= 1E9"))
        if name not in FRACTIONAL_FIELDS:
            rules.append((name, "not_whole", f"{name} != rint({name})"))
    when_clauses = (
        f"WHEN {condition} THEN {literal(error_code)}"
        for _, error_code, condition in [*rules, *_build_value_rules(window_days)]
    )
    return f"CASE {' '.join(when_clauses)} END"


def validate_requests(
    uploads_df: DataFrame, window_days: int = WINDOW_DAYS
) -> DataFrame:
    """Parse every request and add the ``field_name`` and ``problem`` of its first validation error, if any."""
    passthrough_columns = [
        column for column in uploads_df.columns if column not in REQUEST_FIELDS
    ]
    normalised_df = uploads_df.selectExpr(
        *passthrough_columns,
        f"translate(nullif(trim(code_module), ''), '{ascii_lowercase}', '{ascii_uppercase}') AS code_module",
        *(f"nullif(trim({name}), '') AS text_{name}" for name in NUMERIC_FIELDS),
    )
    # One regex per field is enough for nearly every row; only fields that fail it need a second match.
    patterns = {
        name: DECIMAL if name in FRACTIONAL_FIELDS else _INTEGER_PATTERN
        for name in NUMERIC_FIELDS
    }
    parsed_df = with_columns(
        normalised_df,
        **{
            name: f"double(if({matches(f'text_{name}', pattern)}, text_{name}, NULL))"
            for name, pattern in patterns.items()
        },
    )
    field_count_rules = (
        [("*", "wrong_field_count", "ragged")]
        if "ragged" in passthrough_columns
        else []
    )
    fields, error_codes, conditions = zip(
        *field_count_rules, *_build_format_rules(), *_build_value_rules(window_days)
    )
    when_clauses = " ".join(
        f"WHEN {condition} THEN {rule_index}"
        for rule_index, condition in enumerate(conditions)
    )
    # The inline() generator blocks predicate pushdown, which would duplicate the parsing in downstream filters.
    validated_df = parsed_df.selectExpr(
        *passthrough_columns,
        f"inline(array(struct({', '.join(REQUEST_FIELDS)}, CASE {when_clauses} END AS fault)))",
    )
    return with_columns(
        validated_df,
        field_name=f"get(array({literals(fields)}), fault)",
        problem=f"get(array({literals(error_codes)}), fault)",
    ).drop("fault")


def get_valid_requests(validated_df: DataFrame) -> DataFrame:
    """Return the requests that passed validation, with defaults applied and all 20 model inputs."""
    defaults = {
        name: f"coalesce({name}, {literal(value)})"
        for name, value in OPTIONAL_FIELD_DEFAULTS.items()
    }
    return with_columns(
        validated_df.filter("problem IS NULL"), **defaults, **DERIVED_INPUTS
    ).drop("field_name", "problem")


def with_line_numbers(requests_df: DataFrame) -> DataFrame:
    """Add ``line_no``, each request's line number in the uploaded file. The header is line 1."""
    numbered_df = with_row_number(requests_df, ["upload_id"], ["request_id"])
    return numbered_df.selectExpr(*requests_df.columns, "position + 1 AS line_no")


def get_rejected_requests(validated_df: DataFrame) -> DataFrame:
    """Return the requests that failed validation, with their line numbers."""
    numbered_df = with_line_numbers(
        validated_df.select("request_id", "upload_id", "field_name", "problem")
    )
    return numbered_df.filter("problem IS NOT NULL").select(
        "request_id", "upload_id", "line_no", "field_name", "problem"
    )


def request_hash_sql() -> str:
    """Return SQL for the SHA-256 of a valid request's fields as canonical JSON, independent of input formatting."""

    def json_value_sql(name: str) -> str:
        if name == "code_module":
            return """concat('"', code_module, '"')"""
        return format_decimal(name) if name in FRACTIONAL_FIELDS else f"floor({name})"

    names = sorted(REQUEST_FIELDS)
    template = "{" + ", ".join(f'"{name}": %s' for name in names) + "}"
    return f"sha2(format_string({literal(template)}, {', '.join(map(json_value_sql, names))}), 256)"
