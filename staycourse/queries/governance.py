"""Data governance queries: publishing pseudonymised tables and their privacy, representation and audit reports."""

from collections.abc import Collection, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from staycourse.operators.fingerprint import compute_fingerprints
from staycourse.operators.frames import summarise, union_all
from staycourse.plans import preparation as steps
from staycourse.preparation import publication, representation
from staycourse.preparation.lineage import LazyPreparation
from staycourse.preparation.privacy import (
    NEXT_SALT_ENV_VAR,
    get_salt_from_env,
    pseudonymise,
    scan_for_pii,
)
from staycourse.preparation.retention import REVIEW_DATE, store_and_purge
from staycourse.runtime import run_concurrently
from staycourse.sources.readers import read_source
from staycourse.sources.releases import ReleaseStore
from staycourse.sources.schemas import RAW_TABLES, REGISTRATIONS, STUDENT_INFO, UPLOADS
from staycourse.sources.workspace import Workspace


def publish_model_ready(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the preparation pipeline and return the staged model-ready table, even if a check blocked publication."""
    pipeline = steps.PreparationRun(
        Workspace(spark, output_dir), data_dir, get_salt_from_env()
    )
    return pipeline.run().tables["model_ready"].read(spark)


def publish_audit_attributes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export sensitive attributes for fairness audits, keyed by pseudonym and separate from the features."""
    table = publication.audit_attributes(
        LazyPreparation(spark, data_dir).enrolments(), get_salt_from_env()
    )
    with Workspace(spark, output_dir).stage("publish") as stage:
        return ReleaseStore(stage).export("audit_attributes", table).read(spark)


def publish_early_leavers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export registrations that ended by day 30 for analysts. These rows are excluded from modelling."""
    table = publication.early_leavers(
        LazyPreparation(spark, data_dir).enrolments(), get_salt_from_env()
    )
    with Workspace(spark, output_dir).stage("publish") as stage:
        return ReleaseStore(stage).export("early_leavers", table).read(spark)


def pseudonymise_learners(
    spark: SparkSession, data_dir: str, salts: Sequence[str] = ()
) -> DataFrame:
    """Return each learner's pseudonym per data cycle. Rotating the salt makes the cycles unlinkable.

    ``salts`` defaults to the current and next salts configured in the environment.
    """
    salts = salts or (get_salt_from_env(), get_salt_from_env(NEXT_SALT_ENV_VAR))
    learners = summarise(
        read_source(spark, data_dir, REGISTRATIONS),
        ["id_student"],
        source_rows="count(*)",
    )
    return union_all(
        pseudonymise(learners, salt).selectExpr(f"{cycle} AS salt_cycle", "*")
        for cycle, salt in enumerate(salts, start=1)
    )


def pii_guard(
    spark: SparkSession, data_dir: str, allowlist: Collection[str] = ()
) -> DataFrame:
    """Detect likely PII columns by column name or by values containing e-mail addresses or phone numbers."""
    tables = {
        source.name: read_source(spark, data_dir, source)
        for source in (STUDENT_INFO, REGISTRATIONS, UPLOADS)
    }
    return scan_for_pii(tables, allowlist)


def privacy_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report the population's re-identification risk as k-anonymity over distinct learners, with and without region."""
    with Workspace(spark, output_dir).stage("report") as stage:
        return steps.report_privacy(
            stage, LazyPreparation(spark, data_dir).enrolments()
        )


def representation_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report each demographic group's size and its day-30 retention, outcome and missing-data rates."""
    with Workspace(spark, output_dir).stage("report") as stage:
        return representation.report_representation(
            stage, LazyPreparation(spark, data_dir).integrated()
        )


def representation_flags(
    spark: SparkSession, data_dir: str, fail_on_flag: bool = False
) -> DataFrame:
    """Flag attributes that have groups too small to audit or uneven day-30 retention."""
    flags = representation.compute_representation_flags(
        representation.representation(LazyPreparation(spark, data_dir).integrated())
    )
    if fail_on_flag:
        representation.require_no_flags(flags.collect())
    return flags


def deprivation_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare retention, outcome and missing-data rates between the most and least deprived deciles."""
    gaps = representation.compare_extreme_groups(
        LazyPreparation(spark, data_dir).integrated(), "imd_band"
    )
    return gaps.withColumnsRenamed(
        {"first_level": "most_deprived", "last_level": "least_deprived"}
    )


def dataset_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a content fingerprint for each raw table to identify exactly which data a run used."""
    return compute_fingerprints(
        {source.name: read_source(spark, data_dir, source) for source in RAW_TABLES}
    )


def audit_trail(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Derive the main datasets from the sources, and return the run's events from the audit log."""
    workspace = Workspace(spark, output_dir)
    preparation = LazyPreparation(spark, data_dir)
    salt = get_salt_from_env()

    def derive_datasets() -> None:
        *cleaned_tables, early_window = preparation.integration_inputs()
        stored_window = stage.write("interim/early_window", early_window).read(spark)
        tables = publication.build_published_tables(
            steps.integrate(stage, *cleaned_tables, stored_window).read(spark), salt
        )
        run_concurrently(
            spark,
            {
                name: partial(ReleaseStore(stage).export, name, table)
                for name, table in tables.items()
            },
        )

    with workspace.stage("prepare") as stage:
        jobs = {
            "datasets": derive_datasets,
            "sources": partial(steps.record_sources, stage, data_dir, RAW_TABLES),
            "conflicts": lambda: steps.quarantine_conflicts(
                stage, preparation.enrolments()
            ),
        }
        run_concurrently(spark, jobs)
    return workspace.audit.read(workspace.audit.run_id).select(
        "dataset",
        "event_action",
        "n_rows",
        "n_columns",
        "sensitive_columns",
        "direct_identifiers",
        "run_id",
    )


def retention_purge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = REVIEW_DATE,
) -> DataFrame:
    """Snapshot the raw tables, purge course runs that ended over 12 months ago from the copy, and return row counts."""
    with Workspace(spark, output_dir).stage("purge") as stage:
        return store_and_purge(
            stage,
            {source: read_source(spark, data_dir, source) for source in RAW_TABLES},
            as_of,
        )
