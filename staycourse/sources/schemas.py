"""Schema definitions for the source tables."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from staycourse.columns import (
    COURSE_RUN_KEYS,
    FRACTIONAL_FIELDS,
    MODEL_INPUTS,
    REGISTRATION_JOIN_KEYS,
    REQUEST_FIELDS,
    WINDOW_FEATURES,
)


@dataclass(frozen=True, eq=False)
class SourceTable:
    """The schema and metadata of a source table.

    ``numeric_text`` gives the target types of numeric columns that arrive as strings because they can contain '?'.
    The source system's CSV export uses ``export_name`` as its file name and 'date' as the header of the
    ``export_date`` column.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    numeric_text: Mapping[str, str] = field(default_factory=dict)
    export_name: str | None = None
    export_date: str | None = None

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{column} {data_type}" for column, data_type in self.columns.items()
        )

    @property
    def types(self) -> dict[str, str]:
        """Column types after casting the ``numeric_text`` columns."""
        return {**self.columns, **self.numeric_text}


def _struct_ddl(fields: Mapping[str, str]) -> str:
    return f"struct<{', '.join(f'{name}: {data_type}' for name, data_type in fields.items())}>"


_COURSE_RUN_COLUMNS = {"code_module": "string", "code_presentation": "string"}
_REGISTRATION_COLUMNS = {**_COURSE_RUN_COLUMNS, "id_student": "bigint"}

COURSES = SourceTable(
    "courses",
    {**_COURSE_RUN_COLUMNS, "module_presentation_length": "bigint"},
    COURSE_RUN_KEYS,
)
ASSESSMENTS = SourceTable(
    "assessments",
    {
        **_COURSE_RUN_COLUMNS,
        "id_assessment": "bigint",
        "assessment_type": "string",
        "date_due": "string",
        "weight": "double",
    },
    ("id_assessment",),
    {"date_due": "bigint"},
    export_date="date_due",
)
SITES = SourceTable(
    "vle_sites",
    {
        "id_site": "bigint",
        **_COURSE_RUN_COLUMNS,
        "activity_type": "string",
        "week_from": "string",
        "week_to": "string",
    },
    ("id_site",),
    {"week_from": "bigint", "week_to": "bigint"},
    export_name="vle",
)
STUDENT_INFO = SourceTable(
    "student_info",
    {
        **_REGISTRATION_COLUMNS,
        "gender": "string",
        "region": "string",
        "highest_education": "string",
        "imd_band": "string",
        "age_band": "string",
        "num_of_prev_attempts": "bigint",
        "studied_credits": "bigint",
        "disability": "string",
        "final_result": "string",
    },
    REGISTRATION_JOIN_KEYS,
    export_name="studentInfo",
)
REGISTRATIONS = SourceTable(
    "student_registration",
    {
        **_REGISTRATION_COLUMNS,
        "date_registration": "string",
        "date_unregistration": "string",
    },
    REGISTRATION_JOIN_KEYS,
    {"date_registration": "bigint", "date_unregistration": "bigint"},
    export_name="studentRegistration",
)
SUBMISSIONS = SourceTable(
    "student_assessment",
    {
        "id_assessment": "bigint",
        "id_student": "bigint",
        "date_submitted": "bigint",
        "is_banked": "bigint",
        "score": "string",
    },
    ("id_student", "id_assessment"),
    {"score": "double"},
    export_name="studentAssessment",
)
CLICKS = SourceTable(
    "student_vle",
    {
        **_REGISTRATION_COLUMNS,
        "id_site": "bigint",
        "date_click": "int",
        "sum_click": "bigint",
        "loaded_at": "timestamp",
    },
    export_name="studentVle",
    export_date="date_click",
)
# Replaces the click log when only its early-window aggregates may be shared.
EARLY_WINDOW = SourceTable(
    "vle_early_agg",
    {**_REGISTRATION_COLUMNS, **dict.fromkeys(WINDOW_FEATURES, "bigint")},
    REGISTRATION_JOIN_KEYS,
)
EXTRACTS = (COURSES, ASSESSMENTS, SITES, STUDENT_INFO, REGISTRATIONS, SUBMISSIONS)
RAW_TABLES = (*EXTRACTS, CLICKS)

DELIVERIES = SourceTable(
    "extract_files",
    {
        "file_id": "bigint",
        "delivered_at": "timestamp",
        "source_table": "string",
        "file_bytes": "binary",
    },
)
UPLOADS = SourceTable(
    "cohort_uploads",
    {
        "request_id": "bigint",
        "upload_id": "bigint",
        "received_at": "timestamp",
        **dict.fromkeys(("file_name", "learner_ref", *REQUEST_FIELDS, "sex"), "string"),
    },
)
MODEL_NODES = SourceTable(
    "model_nodes",
    {
        "node_id": "bigint",
        **dict.fromkeys(("tree_no", "node_no", "left_no", "right_no"), "int"),
        "feature": "string",
        "split_value": "double",
        "missing_left": "boolean",
        "leaf_value": "double",
        "cover": "bigint",
    },
)
SCORE_HISTORY = SourceTable(
    "score_history",
    {
        "score_id": "bigint",
        "scored_at": "timestamp",
        **_COURSE_RUN_COLUMNS,
        "is_holdout": "boolean",
        "risk_score": "double",
        "challenger_score": "double",
        "non_completion": "boolean",
        "withdrew": "boolean",
        **dict.fromkeys(
            ("gender", "age_band", "disability", "imd_band", "highest_education"),
            "string",
        ),
    },
)

REQUEST_TYPES = {
    **dict.fromkeys(REQUEST_FIELDS, "bigint"),
    **dict.fromkeys(FRACTIONAL_FIELDS, "double"),
    "code_module": "string",
}
EXPLANATION_LOG = SourceTable(
    "explanation_log",
    {
        "explanation_id": "string",
        "schema_version": "int",
        "created_utc": "timestamp",
        "model_info": _struct_ddl(
            {
                "algorithm": "string",
                "version": "int",
                "stage": "string",
                "sha256": "string",
            }
        ),
        "request_sha256": "string",
        "inputs": _struct_ddl(REQUEST_TYPES),
        "risk_score": "double",
        "threshold": "double",
        "decision_rule": "string",
        "flagged": "boolean",
        "contributions": _struct_ddl(dict.fromkeys(MODEL_INPUTS, "double")),
    },
)
RESTORED_LOG = SourceTable(
    "explanation_restored", {"record_no": "bigint", **EXPLANATION_LOG.columns}
)
