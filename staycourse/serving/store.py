"""Append-only store of every prediction, used to explain later why a learner was flagged."""

import secrets
from collections.abc import Iterable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staycourse.columns import DERIVED_INPUTS, MODEL_INPUTS, REQUEST_FIELDS
from staycourse.explain.contributions import top_contributions_sql
from staycourse.functions.sql import literal, lookup, is_in_sql
from staycourse.modelling.registry import ModelVersion
from staycourse.modelling.scoring import contribution_unit, with_contributions
from staycourse.operators.frames import with_columns, summarise
from staycourse.runtime import run_concurrently, create_local_df
from staycourse.serving.requests import (
    validate_requests,
    request_hash_sql,
    get_valid_requests,
)
from staycourse.sources.schemas import EXPLANATION_LOG, REQUEST_TYPES
from staycourse.sources.tables import AppendTable

STORE_FOLDER = "explanations"
SCHEMA_VERSION = 1
ID_LENGTH = 32
SEXES = ("F", "M")

# Maximum number of IDs to push down as a scan filter, where file statistics allow most data to be skipped.
_MAX_PUSHDOWN_IDS = 1_000


def build_explanation_records(valid_df: DataFrame, deployed: ModelVersion) -> DataFrame:
    """Score and explain valid requests. Sex only selects the threshold; neither it nor ``learner_ref`` is stored."""
    thresholds_by_sex = {
        sex: threshold
        for sex, threshold in deployed.thresholds.by_group.items()
        if sex in SEXES
    }
    model_info_sql = ", ".join(
        f"{literal(value)} AS {name}" for name, value in deployed.identity().items()
    )
    inputs_sql = ", ".join(
        f"CAST({name} AS {data_type}) AS {name}"
        for name, data_type in REQUEST_TYPES.items()
    )
    # A random salt generated on the driver makes IDs unguessable but stable across task retries.
    explanation_id_sql = f"left(sha2(concat({literal(secrets.token_hex(16))}, string(request_id)), 256), {ID_LENGTH})"
    return with_contributions(valid_df, deployed.model).selectExpr(
        f"{explanation_id_sql} AS explanation_id",
        f"{SCHEMA_VERSION} AS schema_version",
        "current_timestamp() AS created_utc",
        f"struct({model_info_sql}) AS model_info",
        f"{request_hash_sql()} AS request_sha256",
        f"struct({inputs_sql}) AS inputs",
        "risk_score",
        f"{lookup('sex', thresholds_by_sex, deployed.thresholds.single)} AS threshold",
        f"if({is_in_sql('sex', thresholds_by_sex)}, 'by_sex', 'single') AS decision_rule",
        "risk_score >= threshold AS flagged",
        "contributions",
        f"{literal(contribution_unit(deployed.model))} AS contribution_unit",
        "request_id",
    )


class ExplanationStore:
    """Append-only tables of explanation records and rejected requests."""

    def __init__(self, spark: SparkSession, folder: str):
        self.records = AppendTable(spark, f"{folder}/records")
        self.rejections = AppendTable(spark, f"{folder}/rejections")

    def score(
        self, uploads_df: DataFrame, deployed: ModelVersion, load_id: str
    ) -> None:
        """Append exactly one record or rejection per request. Idempotent: rerunning a load adds only what is missing."""
        requests_df = uploads_df.drop("learner_ref", "file_name", "received_at")
        validated_df = validate_requests(requests_df, deployed.window_days).persist()
        # Sorting by ID lets a lookup skip all but one page of each file.
        records_df = build_explanation_records(
            get_valid_requests(validated_df), deployed
        ).sortWithinPartitions("explanation_id")
        rejections_df = validated_df.filter("problem IS NOT NULL").select(
            "request_id", "upload_id", "field_name", "problem"
        )
        append_jobs = {
            "records": partial(self.records.append, records_df, load_id),
            "rejections": partial(self.rejections.append, rejections_df, load_id),
        }
        try:
            run_concurrently(uploads_df.sparkSession, append_jobs)
        finally:
            validated_df.unpersist()

    def outcomes(self) -> DataFrame:
        """Return the outcome of each request: stored or rejected."""
        stored_df = self.records.read().selectExpr(
            "request_id",
            "'stored' AS outcome",
            "string(NULL) AS problem",
            "round(risk_score, 6) AS risk_score",
            "threshold",
            "flagged",
        )
        rejected_df = self.rejections.read().selectExpr(
            "request_id", "'rejected' AS outcome", "problem"
        )
        return stored_df.unionByName(rejected_df, allowMissingColumns=True)


def read_json_records(spark: SparkSession, path: str) -> DataFrame:
    """Read explanation records stored as JSON Lines."""
    return spark.read.schema(EXPLANATION_LOG.ddl).json(path, mode="FAILFAST")


def get_records_by_id(records_df: DataFrame, ids: Iterable[str]) -> DataFrame:
    """Look up records by exact ID and add the store's total record count. Listing and searching are not supported."""
    unique_ids = list(dict.fromkeys(ids))
    requested_ids_df = create_local_df(
        records_df.sparkSession, [(id_,) for id_ in unique_ids], "requested_id string"
    )
    candidates_df = (
        records_df.filter(is_in_sql("explanation_id", unique_ids))
        if len(unique_ids) <= _MAX_PUSHDOWN_IDS
        else records_df
    )
    matched_df = (
        candidates_df.filter(f"length(explanation_id) = {ID_LENGTH}")
        .selectExpr(
            "explanation_id AS requested_id",
            "true AS found",
            "model_info.version AS model_version",
            "inputs.code_module",
            "risk_score",
            "threshold",
            "decision_rule",
            "flagged",
        )
        .join(requested_ids_df, "requested_id", "left_semi")
        .distinct()
    )
    results_df = with_columns(
        requested_ids_df.join(matched_df, "requested_id", "left"),
        found="found IS NOT NULL",
    )
    return results_df.withColumn(
        "store_records", records_df.select(F.count("*")).scalar()
    )


def _build_integrity_rules() -> dict[str, str]:
    """Return SQL conditions that detect inconsistent records. They expect ``inputs`` to be flattened into columns."""
    # Allow a tolerance: a score that was rounded before storage can fall on the wrong side of a very close threshold.
    return {
        "wrong_hash": f"NOT request_sha256 <=> {request_hash_sql()}",
        "wrong_flag": "flagged != (risk_score >= threshold) AND abs(risk_score - threshold) > 5e-7",
    }


def check_store_integrity(records_df: DataFrame) -> DataFrame:
    """Count duplicates, hash mismatches, inconsistent flags and missing contributions per model version."""
    flattened_df = records_df.selectExpr(
        "*", "inputs.*", "model_info.version AS model_version"
    )
    rules = _build_integrity_rules()
    error_conditions = {
        "wrong_hashes": rules["wrong_hash"],
        "wrong_flags": rules["wrong_flag"],
        "unexplained": "contributions IS NULL",
    }
    error_flags = {
        name: f"bool_or({condition})" for name, condition in error_conditions.items()
    }
    per_id_df = summarise(
        flattened_df,
        ["model_version", "explanation_id"],
        copies="count(*)",
        **error_flags,
    )
    error_counts = {name: f"count_if({name})" for name in error_conditions}
    return summarise(
        per_id_df,
        ["model_version"],
        n_records="count(*)",
        surplus_copies="sum(copies - 1)",
        **error_counts,
    )


def validate_restored_records(records_df: DataFrame) -> DataFrame:
    """Check whether each ID in a store restored from backups can be served again.

    ``record_no`` gives each input row's position. A record is valid if it is complete and its hash and flag match its
    content. An ID is 'sound' if all its rows are copies of one valid record, and 'recovered' if it also has corrupt
    rows; in both cases the output ``record_no`` identifies the row to keep. An ID is 'ambiguous' if it has
    conflicting valid records, and 'lost' if it has no valid record.
    """
    required_columns = [
        name for name in EXPLANATION_LOG.columns if name != "contributions"
    ]
    rules = {
        "incomplete": " OR ".join(f"{name} IS NULL" for name in required_columns),
        **_build_integrity_rules(),
    }
    validated_df = with_columns(
        records_df.selectExpr("*", "inputs.*"),
        **{
            error_code: f"coalesce({condition}, false)"
            for error_code, condition in rules.items()
        },
        content=f"if({' OR '.join(rules)}, NULL, xxhash64(to_json(struct({', '.join(EXPLANATION_LOG.columns)}))))",
    )
    verdict_sql = (
        "CASE WHEN count(content) = 0 THEN 'lost' WHEN min(content) != max(content) THEN 'ambiguous'"
        " WHEN count(content) < count(*) THEN 'recovered' ELSE 'sound' END"
    )
    error_codes_sql = ", ".join(
        f"if(bool_or({error_code}), {literal(error_code)}, NULL)"
        for error_code in sorted(rules)
    )
    return summarise(
        validated_df,
        ["explanation_id"],
        n_rows="count(*)",
        verdict=verdict_sql,
        record_no="if(min(content) = max(content), min(if(content IS NULL, NULL, record_no)), NULL)",
        faults=f"array_compact(array({error_codes_sql}))",
    )


def to_explained_rows(
    records_df: DataFrame, passthrough_columns: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate stored records and return rows with ``model_version``, contributions and all 20 model inputs."""
    effect_columns = {name: f"effect_{name}" for name in MODEL_INPUTS}
    # With structs flattened to numbers and all string columns in the key, deduplication runs as a hash aggregate.
    deduplicated_df = records_df.selectExpr(
        "explanation_id",
        "model_info.version AS model_version",
        *passthrough_columns,
        "inputs.*",
        *(
            f"contributions.{name} AS {effect_column}"
            for name, effect_column in effect_columns.items()
        ),
    ).dropDuplicates(["explanation_id", "code_module"])
    contributions_sql = ", ".join(
        f"{effect_column} AS {name}" for name, effect_column in effect_columns.items()
    )
    explained_df = deduplicated_df.selectExpr(
        "explanation_id",
        "model_version",
        *passthrough_columns,
        *REQUEST_FIELDS,
        f"struct({contributions_sql}) AS contributions",
    )
    return with_columns(explained_df, **DERIVED_INPUTS)


def rescore(records_df: DataFrame, deployed: ModelVersion) -> DataFrame:
    """Rescore stored records with ``deployed``, returning both predictions and the largest contribution change.

    Sex is never stored, so the new flag uses the single threshold. Contributions in different units aren't compared.
    """
    unit_sql = (
        "contribution_unit"
        if "contribution_unit" in records_df.columns
        else "'log_odds'"
    )
    unit_checked_df = with_columns(
        records_df,
        comparable=f"{unit_sql} = {literal(contribution_unit(deployed.model))}",
    )
    stored_df = to_explained_rows(
        unit_checked_df, ["risk_score", "flagged", "comparable"]
    ).withColumnsRenamed(
        {
            "risk_score": "stored_risk",
            "flagged": "stored_flagged",
            "contributions": "stored",
        }
    )
    deltas_sql = ", ".join(
        f"if(comparable, contributions.{name} - stored.{name}, NULL) AS {name}"
        for name in MODEL_INPUTS
    )
    deltas_df = with_columns(
        with_contributions(stored_df, deployed.model),
        contributions=f"struct({deltas_sql})",
    )
    return with_columns(
        deltas_df,
        new_flagged=deployed.thresholds.single_flag(),
        most=f"{top_contributions_sql(1)}[0]",
    ).selectExpr(
        "explanation_id",
        "model_version",
        "stored_risk",
        "stored_flagged",
        "risk_score AS new_risk",
        "new_flagged",
        "if(new_flagged = stored_flagged, 'same', if(new_flagged, 'raised', 'cleared')) AS flag_change",
        "if(most.effect IS NULL, NULL, most.feature) AS moved_feature",
        "most.effect AS moved_by",
    )
