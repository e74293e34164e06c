"""Build each coach's caseload lists: learners ranked by risk, and rows rejected by validation."""

from collections.abc import Collection, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from staycourse.evaluation.capacity import with_caseload
from staycourse.explain.contributions import reason_codes_sql
from staycourse.modelling.registry import ModelVersion
from staycourse.modelling.scoring import RiskModel, with_contributions
from staycourse.operators.frames import with_columns
from staycourse.policy import CAPACITY
from staycourse.preparation.privacy import find_pii_columns_by_group
from staycourse.runtime import run_concurrently, materialize
from staycourse.segments.model import SegmentModel
from staycourse.serving.requests import (
    validate_requests,
    get_valid_requests,
    with_line_numbers,
)
from staycourse.sources.workspace import Workspace

# Upload columns excluded from the PII scan.
ALLOWED_COLUMNS = ("file_name",)

_LINE_COLUMNS = {
    "request_id": "bigint",
    "upload_id": "bigint",
    "line_no": "bigint",
    "learner_ref": "string",
}
_RANKING_COLUMNS = {
    "code_module": "string",
    "risk_score": "double",
    "risk_rank": "bigint",
    "in_caseload": "boolean",
    "segment": "string",
    "top_reasons": "string",
}
_LIST_SCHEMAS = {
    "ranked": {**_LINE_COLUMNS, **_RANKING_COLUMNS, "pii_columns": "string"},
    "rejected": {
        **_LINE_COLUMNS,
        "field_name": "string",
        "problem": "string",
        "pii_columns": "string",
    },
}
_SORT_KEYS = {"ranked": "risk_rank", "rejected": "line_no"}
# These options let learner_ref round-trip unchanged, including whitespace, quotes and line breaks.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def rank_caseload(
    valid_df: DataFrame,
    model: RiskModel,
    segments: SegmentModel,
    capacity: float = CAPACITY,
    passthrough_columns: Sequence[str] = ("learner_ref",),
) -> DataFrame:
    """Rank valid requests by risk within each upload, adding segment, reason codes and a within-capacity flag."""
    base_columns = ["request_id", "upload_id", *passthrough_columns, "risk_score"]
    explained_df = segments.assign(with_contributions(valid_df, model))
    reasons_df = explained_df.selectExpr(
        *base_columns, "segment", f"{reason_codes_sql(3)} AS top_reasons"
    )
    ranked_df = with_caseload(
        reasons_df, ["upload_id"], ["risk_score DESC", "request_id"], capacity
    )
    return ranked_df.selectExpr(
        *base_columns, "position AS risk_rank", "in_caseload", "segment", "top_reasons"
    )


class CaseloadLists:
    """The ranked and rejected rows of one or more uploads, stored as CSV files under one directory."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @classmethod
    def of_run(cls, workspace: Workspace) -> "CaseloadLists":
        return cls(
            workspace.spark, workspace.path(f"caseloads/{workspace.audit.run_id}")
        )

    def write(self, name: str, lines: DataFrame) -> None:
        sorted_df = lines.select(*_LIST_SCHEMAS[name]).sortWithinPartitions(
            "upload_id", _SORT_KEYS[name]
        )
        sorted_df.write.options(**_CSV_OPTIONS).csv(
            f"{self.folder}/{name}", quoteAll=True
        )

    def read(self, name: str) -> DataFrame:
        schema = ", ".join(
            f"{column} {data_type}" for column, data_type in _LIST_SCHEMAS[name].items()
        )
        return self.spark.read.options(**_CSV_OPTIONS).csv(
            f"{self.folder}/{name}", schema, multiLine=True, mode="FAILFAST"
        )

    def read_both(self) -> DataFrame:
        """Union both lists, tagging each row with ``list_name``. Columns specific to the other list are null."""
        ranked_df, rejected_df = (
            with_columns(self.read(name), list_name=f"'{name}'")
            for name in _LIST_SCHEMAS
        )
        combined_df = ranked_df.unionByName(rejected_df, allowMissingColumns=True)
        return with_columns(
            combined_df,
            pii_columns="array_remove(split(coalesce(pii_columns, ''), '; '), '')",
        )

    def hand_over(self, upload_id: int, folder: str) -> "CaseloadLists":
        """Export both lists for one upload to a new directory, so that no other coach's rows are exposed."""
        upload_lists = CaseloadLists(self.spark, folder)
        for name, sort_key in _SORT_KEYS.items():
            upload_lists.write(
                name,
                self.read(name)
                .filter(f"upload_id = {upload_id}L")
                .repartitionByRange(sort_key),
            )
        return upload_lists


def prepare_caseloads(
    workspace: Workspace,
    uploads_df: DataFrame,
    deployed: ModelVersion,
    segments: SegmentModel,
    capacity: float = CAPACITY,
    allowed: Collection[str] = ALLOWED_COLUMNS,
) -> DataFrame:
    """Write the run's `CaseloadLists` and return the result of `rank_caseload`.

    In the output files, a missing ``learner_ref`` falls back to the line number, and ``pii_columns`` lists the
    upload's columns with suspected PII.
    """
    spark = workspace.spark
    caseload_lists = CaseloadLists.of_run(workspace)
    jobs = {
        "lines": lambda: materialize(
            with_line_numbers(validate_requests(uploads_df, deployed.window_days))
        ),
        "warnings": lambda: materialize(
            find_pii_columns_by_group(uploads_df, ["upload_id"], allowed)
        ),
    }
    validated_df, pii_df = run_concurrently(spark, jobs).values()
    extra_columns = ("line_no", "code_module")
    ranked_df = rank_caseload(
        get_valid_requests(validated_df),
        deployed.model,
        segments,
        capacity,
        ["learner_ref", *extra_columns],
    )

    def write_list(name: str, df: DataFrame) -> None:
        filled_df = with_columns(
            df, learner_ref="coalesce(nullif(learner_ref, ''), concat('row ', line_no))"
        )
        caseload_lists.write(
            name,
            with_columns(
                filled_df.join(pii_df, "upload_id"),
                pii_columns="array_join(pii_columns, '; ')",
            ),
        )

    outputs = {
        "ranked": with_columns(ranked_df, top_reasons="array_join(top_reasons, '; ')"),
        "rejected": validated_df.filter("problem IS NOT NULL"),
    }
    run_concurrently(
        spark, {name: partial(write_list, name, df) for name, df in outputs.items()}
    )
    return ranked_df.drop(*extra_columns)
