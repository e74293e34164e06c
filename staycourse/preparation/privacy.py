"""Pseudonymisation, PII detection and re-identification risk metrics."""

import os
import re
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame

from staycourse.columns import SENSITIVE_ATTRIBUTES
from staycourse.errors import PrivacyViolationError
from staycourse.functions.hashing import hmac_sha256
from staycourse.functions.sql import literal
from staycourse.functions.text import matches
from staycourse.operators.frames import with_columns, unpivot, summarise, union_all

SALT_ENV_VAR = "STAYCOURSE_SALT_SECRET"
NEXT_SALT_ENV_VAR = "STAYCOURSE_NEXT_SALT_SECRET"
MIN_SALT_LENGTH = 16
KEY_DIGITS = 16
MIN_CLASS_SIZE = 5
QUASI_IDENTIFIERS = {
    "all": SENSITIVE_ATTRIBUTES,
    "without_region": tuple(name for name in SENSITIVE_ATTRIBUTES if name != "region"),
}

# A column is treated as a direct identifier if its name contains one of these words.
PII_KEYWORDS = (
    "name firstname lastname fullname surname email e_mail phone mobile address ipaddress street"
    " postcode post_code zip dob date_of_birth birthdate birth_date ssn nin"
).split()
EMAIL_PATTERN = r"[^@\s]@[^@\s]+\.[A-Za-z]{2}"
PHONE_PATTERN = r"\+?[0-9][0-9\s().-]{8,}[0-9]"


def require_salt(salt: str | None, error_suffix: str = "") -> bytes:
    if salt is None or len(salt) < MIN_SALT_LENGTH:
        raise PrivacyViolationError(
            f"a secret salt of at least {MIN_SALT_LENGTH} characters is required{error_suffix}"
        )
    return salt.encode()


def get_salt_from_env(env_var: str = SALT_ENV_VAR) -> str:
    """Read the salt from the environment, since session config is copied into Spark's event log. There is no default."""
    return require_salt(os.environ.get(env_var), f" in {env_var}").decode()


def pseudonymise(df: DataFrame, salt: str | None) -> DataFrame:
    """Replace ``id_student`` with ``learner_key``, which is deterministic for a given salt and unlinkable across salts."""
    digest = hmac_sha256(df.sparkSession, "string(id_student)", require_salt(salt))
    return df.select(digest.substr(1, KEY_DIGITS).alias("learner_key"), "*").drop(
        "id_student"
    )


def _is_pii_column_name(column: str) -> bool:
    return (
        re.search(f"(?:^|_)(?:{'|'.join(PII_KEYWORDS)})(?:_|$)", column, re.IGNORECASE)
        is not None
    )


def _build_pii_expressions(
    column: str, dtype: str, allowed: Collection[str]
) -> list[str]:
    """Return SQL expressions that flag a PII column name and count the column's email and phone matches."""
    if column in allowed:
        return ["false", "0L", "0L"]
    quoted_column = f"`{column}`"
    email_count_sql = f"count_if(contains({quoted_column}, '@') AND {quoted_column} RLIKE {literal(EMAIL_PATTERN)})"
    phone_count_sql = f"count_if({quoted_column} < ':' AND octet_length({quoted_column}) >= 10 AND {matches(quoted_column, PHONE_PATTERN)})"
    return [
        literal(_is_pii_column_name(column)),
        *((email_count_sql, phone_count_sql) if dtype == "string" else ("0L", "0L")),
    ]


def scan_for_pii(
    tables: Mapping[str, DataFrame], allowed: Collection[str] = ()
) -> DataFrame:
    """Report whether each column's name or values look like a direct identifier, without exposing any values.

    Reviewed columns listed in ``allowed`` are never flagged.
    """
    metric_columns = ["name_hit", "email_cells", "phone_cells"]
    scan_dfs = (
        unpivot(
            df,
            [f"{literal(name)} AS table_name", "count(*) AS _rows"],
            "column_name",
            metric_columns,
            {
                column: _build_pii_expressions(column, dtype, allowed)
                for column, dtype in df.dtypes
            },
        )
        for name, df in tables.items()
    )
    return with_columns(
        union_all(scan_dfs).drop("_rows"),
        flagged="name_hit OR email_cells > 0 OR phone_cells > 0",
    )


def find_pii_columns_by_group(
    table: DataFrame, group_columns: Sequence[str], allowed: Collection[str] = ()
) -> DataFrame:
    """Return the ``pii_columns`` that `scan_for_pii` would flag in each group, sorted by name."""
    flagged_name_exprs = []
    for column, dtype in sorted(table.dtypes):
        name_match_sql, email_count_sql, phone_count_sql = _build_pii_expressions(
            column, dtype, allowed
        )
        flagged_name_exprs.append(
            f"if({name_match_sql} OR {email_count_sql} + {phone_count_sql} > 0, {literal(column)}, NULL)"
        )
    return summarise(
        table,
        group_columns,
        pii_columns=f"array_compact(array({', '.join(flagged_name_exprs)}))",
    )


def identifying_columns(table: DataFrame, allowed: Collection[str] = ()) -> list[str]:
    """Return the names of the columns that `scan_for_pii` would flag."""
    return find_pii_columns_by_group(table, [], allowed).first().pii_columns


def compute_k_anonymity(
    df: DataFrame,
    quasi_identifier_sets: Mapping[str, Sequence[str]] = QUASI_IDENTIFIERS,
    id_column: str = "id_student",
    k: int = MIN_CLASS_SIZE,
) -> DataFrame:
    """Compute k-anonymity metrics per quasi-identifier set, counting people in equivalence classes smaller than ``k``."""
    columns = list(
        dict.fromkeys(
            column
            for quasi_ids in quasi_identifier_sets.values()
            for column in quasi_ids
        )
    )
    # Prepend an empty grouping set: it yields a single class whose size is the total number of people.
    grouping_sets = dict(enumerate([(), *quasi_identifier_sets.values()]))
    masked_exprs = {
        set_no: [f"if({name in quasi_ids}, {name}, NULL)" for name in columns]
        for set_no, quasi_ids in grouping_sets.items()
    }
    class_sizes_df = summarise(
        unpivot(df, [id_column], "set_no", columns, masked_exprs),
        ["set_no", *columns],
        size=f"count(DISTINCT {id_column})",
    )
    metric_templates = {
        "equivalence_classes": "count_if(set_no = {number})",
        "min_k": "min(if(set_no = {number}, size, NULL))",
        "classes_below_k": "count_if(set_no = {number} AND size < {k})",
        "people_below_k": "coalesce(sum(if(set_no = {number} AND size < {k}, size, 0)), 0)",
        "people": "coalesce(max(if(set_no = 0, size, 0)), 0)",
    }
    metric_exprs = {
        name: [
            template.format(number=set_no, k=k)
            for template in metric_templates.values()
        ]
        for set_no, name in enumerate(quasi_identifier_sets, start=1)
    }
    report_df = unpivot(
        class_sizes_df, [], "quasi_set", list(metric_templates), metric_exprs
    )
    return with_columns(
        report_df, share_people_below_k="try_divide(people_below_k, people)"
    )
