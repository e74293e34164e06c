"""Queries that ingest, clean, aggregate, integrate and validate the raw tables."""

from pyspark.sql import DataFrame, SparkSession

from staycourse.columns import REGISTRATION_KEYS, REGISTRATION_JOIN_KEYS
from staycourse.functions.sql import lookup
from staycourse.operators.keys import profile_join_cardinality
from staycourse.operators.profiling import profile_columns
from staycourse.plans import preparation as steps
from staycourse.plans.corrections import run_corrections
from staycourse.preparation import deliveries, integration, publication
from staycourse.preparation.assessments import with_assessment_features
from staycourse.preparation.cleaning import find_unknown_labels, with_level_ranks
from staycourse.preparation.click_store import EarlyWindowStore
from staycourse.preparation.clicks import profile_clicks
from staycourse.preparation.lineage import LazyPreparation
from staycourse.preparation.privacy import get_salt_from_env
from staycourse.preparation.validation import (
    build_integrated_suite,
    build_model_ready_suite,
)
from staycourse.queries.common import load_deployed_model
from staycourse.runtime import records_to_df
from staycourse.sources.readers import read_source
from staycourse.sources.schemas import (
    CLICKS,
    DELIVERIES,
    EXTRACTS,
    RAW_TABLES,
    REGISTRATIONS,
    STUDENT_INFO,
)
from staycourse.sources.workspace import Workspace


def source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every raw column for the data dictionary: row, missing and distinct counts, and value range."""
    return profile_columns(
        {source.name: read_source(spark, data_dir, source) for source in RAW_TABLES},
        "?",
    )


def approx_click_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the full click log per course run: exact volumes and approximate learner, page and learner-day counts."""
    return profile_clicks(read_source(spark, data_dir, CLICKS))


def ingest_source_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the six extracts as typed tables and profile their columns."""
    with Workspace(spark, output_dir).stage("ingest") as stage:
        typed_tables, malformed_counts = steps.ingest(stage, data_dir)
    return profile_columns(
        {name: table.read(spark) for name, table in typed_tables.items()}
    ).selectExpr(
        "table_name",
        "column_name",
        "n_rows AS rows_typed",
        f"bigint({lookup('table_name', malformed_counts)}) AS rows_junk",
        "missing_cells AS null_cells",
        "distinct_values",
    )


def clean_source_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the six cleaned tables and reconcile typed row counts against duplicate, quarantined and clean rows."""
    lineage = LazyPreparation(spark, data_dir)
    with Workspace(spark, output_dir).stage("clean") as stage:
        row_counts = steps.clean(
            stage, {source.name: lineage.typed(source) for source in EXTRACTS}
        )
    count_columns = (
        "rows_typed",
        "exact_repeats",
        "conflicting_rows",
        "unknown_level_rows",
        "rows_clean",
    )
    return records_to_df(
        spark,
        row_counts,
        ", ".join(
            ["table_name string", *(f"{column} bigint" for column in count_columns)]
        ),
    )


def unknown_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unrecognised demographic labels so that they can be corrected at the source."""
    return find_unknown_labels(LazyPreparation(spark, data_dir).typed(STUDENT_INFO))


def ordered_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned demographic labels with ordinal ranks, so that bands sort by level rather than alphabetically."""
    return with_level_ranks(LazyPreparation(spark, data_dir).cleaned(STUDENT_INFO))


def label_conflicts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine the registrations whose final result and exit date contradict each other."""
    with Workspace(spark, output_dir).stage("clean") as stage:
        return steps.quarantine_conflicts(
            stage, LazyPreparation(spark, data_dir).enrolments()
        ).read(spark)


def aggregate_early_window(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate the click log to one row per registration, using only activity observable before day 30."""
    with Workspace(spark, output_dir).stage("aggregate_clicks") as stage:
        return steps.aggregate_clicks(stage, data_dir).read(spark)


def merge_late_clicks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the day-30 aggregates, merge in late-arriving clicks and return the changes.

    Reruns with the same ``output_dir`` are incremental and merge only newly arrived rows.
    """
    store = EarlyWindowStore(
        spark,
        Workspace(spark, output_dir).path("interim/early_window_store"),
        writer=True,
    )
    store.catch_up(read_source(spark, data_dir, CLICKS))
    return store.changes()


def assessment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the assessments due and submitted by day 30, and their mean score, for each registration."""
    lineage = LazyPreparation(spark, data_dir)
    return with_assessment_features(
        lineage.cleaned(REGISTRATIONS).select(*REGISTRATION_KEYS), *lineage.early_work()
    )


def join_cardinality_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each table joins one-to-one to the registrations and report the effect of a naive join."""
    lineage = LazyPreparation(spark, data_dir)
    right_tables = {
        "info_typed": lineage.typed(STUDENT_INFO),
        "info_clean": lineage.cleaned(STUDENT_INFO),
        "early_window": lineage.early_window(),
        "label_conflicts": integration.label_conflicts(lineage.enrolments()),
    }
    return profile_join_cardinality(
        lineage.cleaned(REGISTRATIONS), right_tables, REGISTRATION_JOIN_KEYS
    )


def integrate_registrations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build one row per registration with demographics, features, labels and the day-30 population flag."""
    with Workspace(spark, output_dir).stage("integrate") as stage:
        return steps.integrate(
            stage, *LazyPreparation(spark, data_dir).integration_inputs()
        ).read(spark)


def validate_integrated(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the data quality checks that the integrated table must pass before anything is published."""
    lineage = LazyPreparation(spark, data_dir)
    suite = build_integrated_suite(lineage.cleaned(REGISTRATIONS).count())
    with Workspace(spark, output_dir).stage("validate") as stage:
        return steps.validate(stage, "integrated", lineage.integrated(), suite)


def validate_model_ready(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the model-ready table, including the column check that prevents target leakage."""
    lineage = LazyPreparation(spark, data_dir)
    salt = get_salt_from_env()
    model_ready_df = publication.model_ready(lineage.integrated(), salt)
    suite = build_model_ready_suite(
        model_ready_df.columns,
        lineage.enrolments().filter("left_by_day_30 = 0").count(),
    )
    with Workspace(spark, output_dir).stage("validate") as stage:
        return steps.validate(stage, "model_ready", model_ready_df, suite)


def ingest_extract_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load valid CSV deliveries, reject invalid files in full and return one row per file."""
    return deliveries.ingest_deliveries(
        Workspace(spark, output_dir), read_source(spark, data_dir, DELIVERIES)
    )


def ingest_demographic_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid demographic deliveries into typed rows, preserving accents, quoted commas and 'NA'."""
    return deliveries.parse_accepted_rows(
        read_source(spark, data_dir, DELIVERIES), STUDENT_INFO
    ).drop("delivered_at")


def upsert_registration_extracts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the deliveries into the registration table, keeping the latest record for each key."""
    store = deliveries.RegistrationStore(Workspace(spark, output_dir))
    store.start(LazyPreparation(spark, data_dir).cleaned(REGISTRATIONS))
    store.apply(read_source(spark, data_dir, DELIVERIES))
    return store.changes()


def apply_corrections(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Propagate the deliveries to a new release and return the learners whose records and risk scores change."""
    salt = get_salt_from_env()
    model = load_deployed_model(spark, data_dir).model
    return run_corrections(Workspace(spark, output_dir), data_dir, salt, model)
