"""Corrections job: apply late-arriving deliveries, publish a new release and compare it with the uncorrected data."""

from functools import partial

from pyspark.sql import DataFrame

from staycourse.columns import (
    FEATURES,
    LABELS,
    LEARNER_RUN_KEYS,
    REGISTRATION_KEYS,
    REGISTRATION_JOIN_KEYS,
)
from staycourse.functions.sql import literal
from staycourse.modelling.scoring import RiskModel, with_scores
from staycourse.operators.frames import with_columns, summarise, union_all
from staycourse.plans import preparation as steps
from staycourse.preparation import cleaning, deliveries, integration
from staycourse.preparation.publication import model_ready
from staycourse.runtime import run_concurrently, materialize
from staycourse.sources.readers import read_source
from staycourse.sources.schemas import DELIVERIES, SourceTable
from staycourse.sources.workspace import Stage, Workspace

MISSING_KEY = "missing_key"


def _validate_correction_lines(lines_df: DataFrame, source: SourceTable) -> DataFrame:
    """Return normalised rows from accepted files, with a rejection ``reason`` that is null for valid rows."""
    reason_sql = (
        f"CASE WHEN {' OR '.join(f'{column} IS NULL' for column in REGISTRATION_KEYS)} THEN {literal(MISSING_KEY)}"
        f" WHEN {cleaning.has_unknown_level_sql(source.columns)} THEN {literal(cleaning.UNKNOWN_LEVEL)} END"
    )
    return with_columns(
        cleaning.normalise_imd_band(deliveries.get_accepted_rows(lines_df, source)),
        reason=reason_sql,
    )


def upsert_corrections(cleaned_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Upsert the latest correction for each key into a cleaned table, replacing matched rows in full."""
    value_columns = [
        column for column in cleaned_df.columns if column not in REGISTRATION_KEYS
    ]
    latest_sql = f"max_by(struct({', '.join(value_columns)}), struct({', '.join(deliveries.PRECEDENCE_COLUMNS)}))"
    latest_df = summarise(
        deliveries.with_lowest_precedence(cleaned_df).unionByName(changes_df),
        REGISTRATION_JOIN_KEYS,
        newest=latest_sql,
    )
    return latest_df.select(*REGISTRATION_KEYS, "newest.*").select(cleaned_df.columns)


def correct_cleaned_tables(stage: Stage, files_df: DataFrame) -> None:
    """Apply correction files to the cleaned layer, and quarantine rejected files and lines with their reasons."""
    spark = stage.workspace.spark
    lines_df = materialize(deliveries.parse_lines(files_df))
    validated_dfs = {
        source: _validate_correction_lines(lines_df, source)
        for source in deliveries.DELIVERY_SOURCES
    }

    def apply_corrections(source: SourceTable) -> DataFrame:
        table_name = f"interim/cleaned/{source.name}"
        changes_df = validated_dfs[source].filter("reason IS NULL").drop("reason")
        return stage.write(
            table_name, upsert_corrections(stage.read(table_name), changes_df)
        ).read(spark)

    rejected_files_df = (
        deliveries.summarise_file_statuses(lines_df)
        .filter("status != 'accepted'")
        .select("file_id", "status")
    )
    invalid_dfs = (
        cleaning.to_quarantine_records(df.filter("reason IS NOT NULL"), s)
        for s, df in validated_dfs.items()
    )
    jobs = {
        "files": partial(
            stage.write,
            "quarantine/refused_corrections",
            files_df.join(rejected_files_df, "file_id"),
        ),
        "lines": partial(
            stage.write, "quarantine/unusable_corrections", union_all(invalid_dfs)
        ),
    }
    results = run_concurrently(
        spark,
        jobs
        | {source.name: partial(apply_corrections, source) for source in validated_dfs},
    )
    steps.quarantine_conflicts(
        stage,
        integration.enrolments(
            results["student_registration"], results["student_info"]
        ),
    )


def compare_versions(
    old_df: DataFrame, new_df: DataFrame, model: RiskModel
) -> DataFrame:
    """Diff two versions of the model table, returning the changes and both risk scores for each registration."""
    compared_columns = sorted([*FEATURES, *LABELS])
    old_df, new_df = (
        with_scores(df, model).selectExpr(
            *LEARNER_RUN_KEYS,
            f"struct({', '.join(compared_columns)}, risk_score) AS {alias}",
        )
        for alias, df in (("old", old_df), ("new", new_df))
    )
    diff_sql = ", ".join(
        f"if(old.{column} <=> new.{column}, NULL, {literal(column)})"
        for column in compared_columns
    )
    joined_df = with_columns(
        old_df.join(new_df, list(LEARNER_RUN_KEYS), "full"),
        changed_columns=f"if(old IS NULL OR new IS NULL, array(), array_compact(array({diff_sql})))",
    )
    return joined_df.selectExpr(
        *LEARNER_RUN_KEYS,
        "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed'"
        " WHEN size(changed_columns) > 0 THEN 'updated' ELSE 'unchanged' END AS change_kind",
        "changed_columns",
        "old.risk_score AS old_risk",
        "new.risk_score AS new_risk",
    )


def run_corrections(
    workspace: Workspace, data_dir: str, salt: str, model: RiskModel
) -> DataFrame:
    """Publish the corrected tables if all checks pass, and return the `compare_versions` diff either way.

    The uncorrected version is computed but never published, so rerunning the job leaves the release unchanged.
    """
    spark = workspace.spark
    run = steps.PreparationRun(workspace, data_dir, salt)
    run.up_to_integration()
    with workspace.stage("correct") as stage:
        uncorrected_df = model_ready(stage.read("interim/integrated"), salt)
        steps.record_sources(stage, data_dir, [DELIVERIES])
        correct_cleaned_tables(stage, read_source(spark, data_dir, DELIVERIES))
    run.integrate()
    return compare_versions(
        uncorrected_df, run.publish().tables["model_ready"].read(spark), model
    )
