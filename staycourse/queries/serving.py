"""Queries that validate, score, store and rank the cohorts uploaded by coaches."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from staycourse.columns import MODEL_INPUTS
from staycourse.explain.contributions import top_contributions_sql
from staycourse.monitoring.drift import compute_drift_between
from staycourse.operators.keys import with_group_size
from staycourse.queries.common import load_deployed_model, frame, load_weekly_activity
from staycourse.runtime import run_concurrently, materialize
from staycourse.segments.model import SegmentModel
from staycourse.serving import requests
from staycourse.serving.caseload import (
    ALLOWED_COLUMNS,
    CaseloadLists,
    prepare_caseloads,
)
from staycourse.serving.store import (
    STORE_FOLDER,
    ExplanationStore,
    rescore,
    check_store_integrity,
    validate_restored_records,
)
from staycourse.sources.readers import read_source
from staycourse.sources.schemas import EXPLANATION_LOG, RESTORED_LOG, UPLOADS
from staycourse.sources.workspace import Workspace


def _load_validated_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.validate_requests(read_source(spark, data_dir, UPLOADS))


def rejected_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first validation error for each uploaded row that can't be scored."""
    return requests.get_rejected_requests(_load_validated_requests(spark, data_dir))


def request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the model's 20 features for each valid request, using the same logic as training."""
    return requests.get_valid_requests(
        _load_validated_requests(spark, data_dir)
    ).select("request_id", *MODEL_INPUTS)


def request_hashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the canonical hash of each valid request and the number of requests that share it."""
    valid_df = requests.get_valid_requests(_load_validated_requests(spark, data_dir))
    hashed_df = materialize(
        valid_df.selectExpr(
            "request_id", f"{requests.request_hash_sql()} AS request_sha256"
        )
    )
    return with_group_size(hashed_df, "request_sha256", "request_id", "equal_requests")


def score_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score the valid requests, append a record of each to the explanation store, and return the decisions."""
    workspace = Workspace(spark, output_dir)
    store = ExplanationStore(spark, workspace.path(STORE_FOLDER))
    load_id = workspace.audit.run_id
    store.score(
        read_source(spark, data_dir, UPLOADS),
        load_deployed_model(spark, data_dir),
        load_id,
    )
    return store.records.read_load(load_id).selectExpr(
        "request_id",
        "risk_score",
        "threshold",
        "decision_rule",
        "flagged",
        f"{top_contributions_sql(3)}.feature AS top_factors",
        "explanation_id",
    )


def explanation_store_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the stored predictions for duplicates, hash mismatches and inconsistent flags."""
    return check_store_integrity(read_source(spark, data_dir, EXPLANATION_LOG))


def restored_store_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate records restored from backups, reporting which can be served again and why the rest are invalid."""
    return validate_restored_records(read_source(spark, data_dir, RESTORED_LOG))


def request_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect feature drift between the uploaded requests and the reference population."""
    return compute_drift_between(
        frame(spark, data_dir), request_features(spark, data_dir)
    )


def _build_caseloads(
    workspace: Workspace,
    data_dir: str,
    allowed_columns: Collection[str] = ALLOWED_COLUMNS,
) -> DataFrame:
    spark = workspace.spark
    jobs = {
        "segments": lambda: SegmentModel.from_history(
            load_weekly_activity(spark, data_dir)
        ),
        "deployed": lambda: load_deployed_model(spark, data_dir),
    }
    uploads = read_source(spark, data_dir, UPLOADS)
    return prepare_caseloads(
        workspace, uploads, **run_concurrently(spark, jobs), allowed=allowed_columns
    )


def rank_caseload(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank each upload by risk, adding the segment, reasons and whether each row is within the coach's capacity."""
    return _build_caseloads(Workspace(spark, output_dir), data_dir)


def caseload_handover(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    allowed_columns: Collection[str] = ALLOWED_COLUMNS,
) -> DataFrame:
    """Return the coach-facing output: every uploaded row, ranked or rejected, with the coach's learner reference."""
    workspace = Workspace(spark, output_dir)
    _build_caseloads(workspace, data_dir, allowed_columns)
    handover_df = CaseloadLists.of_run(workspace).read_both()
    return handover_df.select(
        *("request_id", "upload_id", "line_no", "list_name", "learner_ref"),
        *("code_module", "risk_score", "risk_rank", "in_caseload"),
        *("field_name", "problem", "pii_columns"),
    )


def rescore_stored_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore stored predictions with the deployed model for incident review: changed flags and the most changed reason."""
    return rescore(
        read_source(spark, data_dir, EXPLANATION_LOG),
        load_deployed_model(spark, data_dir),
    )
