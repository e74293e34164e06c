"""Data preparation job: ingest, clean, aggregate clicks, integrate, publish and report.

Each step is a function that takes input tables and writes output tables. `PreparationRun` chains the steps
through the workspace, so any stage can be rerun independently from the previous layer.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame

from staycourse.columns import REGISTRATION_KEYS, REGISTRATION_JOIN_KEYS, WINDOW_DAYS
from staycourse.errors import BadData
from staycourse.functions.sql import literal
from staycourse.operators.checks import Check, run_checks
from staycourse.operators.fingerprint import fingerprint_sql, compute_fingerprints
from staycourse.operators.frames import summarise, union_all
from staycourse.operators.keys import require_unique_key
from staycourse.preparation import cleaning, integration
from staycourse.preparation.clicks import early_window
from staycourse.preparation.privacy import (
    MIN_CLASS_SIZE,
    identifying_columns,
    compute_k_anonymity,
    require_salt,
)
from staycourse.preparation.publication import build_published_tables
from staycourse.preparation.representation import report_representation
from staycourse.preparation.validation import (
    build_integrated_suite,
    build_model_ready_suite,
    summarise_validation,
)
from staycourse.runtime import run_concurrently, materialize, observed, snapshot
from staycourse.sources.readers import resolve_source_path, read_source
from staycourse.sources.releases import ReleaseStore
from staycourse.sources.reports import records
from staycourse.sources.schemas import (
    ASSESSMENTS,
    CLICKS,
    EARLY_WINDOW,
    EXTRACTS,
    REGISTRATIONS,
    STUDENT_INFO,
    SUBMISSIONS,
    SourceTable,
)
from staycourse.sources.tables import Part
from staycourse.sources.workspace import Stage, Workspace


@dataclass(frozen=True)
class PublishResult:
    """The result of a publish attempt. ``tables`` points to the staged tables at their final location."""

    tables: Mapping[str, Part]
    validation: Mapping
    objections: Sequence[str]

    @property
    def promoted(self) -> bool:
        return not self.objections


def record_sources(stage: Stage, data_dir: str, sources: Sequence[SourceTable]) -> None:
    """Record an audit event for each raw source, including its row count and content fingerprint."""
    spark = stage.workspace.spark
    tables = {source.name: read_source(spark, data_dir, source) for source in sources}
    fingerprints = {
        row.table_name: row for row in compute_fingerprints(tables).collect()
    }
    for source in sources:
        stage.record(
            "read",
            source.name,
            columns=tables[source.name].columns,
            rows=fingerprints[source.name].n_rows,
            path=resolve_source_path(spark, data_dir, source),
            content_hash=fingerprints[source.name].fingerprint,
        )


def ingest(
    stage: Stage, data_dir: str, strict: bool = False
) -> tuple[dict[str, Part], Mapping[str, int]]:
    """Cast the six extracts to their schemas and quarantine malformed rows.

    Returns the typed tables and the number of malformed rows per table.
    """
    spark = stage.workspace.spark
    raw_dfs = run_concurrently(
        spark,
        {
            s.name: partial(read_source, spark, data_dir, s, verify=True)
            for s in EXTRACTS
        },
    )

    def write_quarantine() -> Part:
        malformed_df = union_all(
            cleaning.to_quarantine_records(cleaning.junk_rows(raw_dfs[s.name], s), s)
            for s in EXTRACTS
        )
        return stage.write(
            "quarantine/junk_rows",
            malformed_df,
            {name: f"table_name = {literal(name)}" for name in raw_dfs},
        )

    def write_typed(source: SourceTable) -> Part:
        columns = list(source.columns)
        path = resolve_source_path(spark, data_dir, source)
        observed_df, observation = observed(
            raw_dfs[source.name], rows="count(1)", content_hash=fingerprint_sql(columns)
        )
        part = stage.write(
            f"interim/typed/{source.name}", cleaning.typed_rows(observed_df, source)
        )
        stage.record("read", source.name, columns=columns, path=path, **observation.get)
        return part

    quarantine_part, typed_parts = _run_with_quarantine(
        stage,
        write_quarantine,
        {s.name: partial(write_typed, s) for s in EXTRACTS},
        strict,
    )
    return typed_parts, quarantine_part.tallies


def _run_with_quarantine(
    stage: Stage, write_quarantine: Callable[[], Part], jobs: dict, strict: bool
) -> tuple[Part, dict]:
    """Run the quarantine write concurrently with ``jobs``.

    In strict mode, run it first and raise `BadData` if any rows are quarantined.
    """
    spark = stage.workspace.spark
    if not strict:
        results = run_concurrently(spark, {"quarantine": write_quarantine, **jobs})
        return results.pop("quarantine"), results
    if (quarantine_part := write_quarantine()).rows:
        counts = ", ".join(
            f"{name}: {count}"
            for name, count in quarantine_part.tallies.items()
            if count
        )
        raise BadData(f"unusable rows ({counts}) are listed in {quarantine_part.path}")
    return quarantine_part, run_concurrently(spark, jobs)


def clean(
    stage: Stage, typed_dfs: Mapping[str, DataFrame], strict: bool = False
) -> list[dict]:
    """Write the six cleaned tables and the label conflicts, and return a row count reconciliation per table."""
    spark = stage.workspace.spark
    reason_by_metric = {
        "conflicting_rows": cleaning.CONFLICTING_KEY,
        "unknown_level_rows": cleaning.UNKNOWN_LEVEL,
    }
    input_counts = {}

    def validate_source(source: SourceTable) -> DataFrame:
        observed_df, observation = observed(
            cleaning.deduplicate_and_validate(typed_dfs[source.name], source),
            rows="coalesce(sum(typed_rows), 0)",
        )
        validated_df = materialize(observed_df)
        input_counts[source.name] = observation.get["rows"]
        return validated_df

    validated_dfs = run_concurrently(
        spark, {source: partial(validate_source, source) for source in EXTRACTS}
    )
    cleaned_dfs = {
        source.name: cleaning.filter_valid_rows(df, source)
        for source, df in validated_dfs.items()
    }

    def write_quarantine() -> Part:
        invalid_dfs = {
            source: cleaning.unusable_rows(typed_dfs[source.name], df, source)
            for source, df in validated_dfs.items()
        }
        quarantine_df = union_all(
            cleaning.to_quarantine_records(df, source)
            for source, df in invalid_dfs.items()
        )
        count_conditions = {
            f"{name} {metric}": f"table_name = {literal(name)} AND reason = {literal(reason)}"
            for name in typed_dfs
            for metric, reason in reason_by_metric.items()
        }
        return stage.write("quarantine/unusable_rows", quarantine_df, count_conditions)

    def write_cleaned(name: str) -> Part:
        return stage.workspace.table(f"interim/cleaned/{name}").write(cleaned_dfs[name])

    def write_conflicts() -> Part:
        enrolled = integration.enrolments(
            cleaned_dfs[REGISTRATIONS.name], cleaned_dfs[STUDENT_INFO.name]
        )
        return quarantine_conflicts(stage, enrolled)

    jobs = {
        "conflicts": write_conflicts,
        **{name: partial(write_cleaned, name) for name in cleaned_dfs},
    }
    quarantine_part, parts = _run_with_quarantine(stage, write_quarantine, jobs, strict)
    reconciliation = []
    for name in cleaned_dfs:
        quarantined_counts = {
            metric: quarantine_part.tallies[f"{name} {metric}"]
            for metric in reason_by_metric
        }
        removed_counts = {
            "exact_repeats": input_counts[name]
            - parts[name].rows
            - sum(quarantined_counts.values()),
            **quarantined_counts,
        }
        stage.record_part("write", name, parts[name], **removed_counts)
        reconciliation.append(
            {
                "table_name": name,
                "rows_typed": input_counts[name],
                **removed_counts,
                "rows_clean": parts[name].rows,
            }
        )
    return reconciliation


def quarantine_conflicts(stage: Stage, enrolled: DataFrame) -> Part:
    count_conditions = {
        reason: f"reason = {literal(reason)}" for reason in integration.CONFLICT_REASONS
    }
    return stage.write(
        "quarantine/label_conflicts",
        integration.label_conflicts(enrolled),
        count_conditions,
    )


def aggregate_clicks(
    stage: Stage, data_dir: str, window_days: int = WINDOW_DAYS
) -> Part:
    """Write the early-window table sorted by key, using the click log or falling back to a pre-aggregated file.

    The log is scanned once. The audit event counts all its rows but hashes only those before the end of the window.
    """
    spark = stage.workspace.spark
    try:
        source, path = CLICKS, resolve_source_path(spark, data_dir, CLICKS)
    except FileNotFoundError:
        source, path = EARLY_WINDOW, resolve_source_path(spark, data_dir, EARLY_WINDOW)
    raw_df = read_source(spark, data_dir, source, verify=True)
    window_filter = f"date_click < {window_days}" if source is CLICKS else "true"
    # Parquet skips later clicks via predicate pushdown and stores row counts in its footers. CSV needs a full scan.
    is_csv = path.endswith(".csv")
    input_df = (raw_df if is_csv else raw_df.filter(window_filter)).drop("loaded_at")
    metric_exprs = {
        "rows": "count(1)",
        "content_hash": fingerprint_sql(input_df.columns, window_filter),
    }
    observed_df, observation = observed(input_df, **metric_exprs)
    window_df = (
        early_window(observed_df, window_days)
        if source is CLICKS
        else materialize(observed_df)
    )
    write_window = partial(
        stage.write, "interim/early_window", window_df.orderBy(*REGISTRATION_KEYS)
    )
    results = run_concurrently(
        spark, {"written": write_window} | ({} if is_csv else {"rows": raw_df.count})
    )
    part = results.pop("written")
    # Spark drops observed metrics for plan branches that turn out to be empty, so recompute them in that case.
    metrics = (
        observation.get
        if part.rows
        else summarise(input_df, [], **metric_exprs).first().asDict()
    )
    stage.record(
        "read", source.name, columns=raw_df.columns, path=path, **metrics | results
    )
    return part


def integrate(
    stage: Stage,
    registrations_df: DataFrame,
    student_info_df: DataFrame,
    assessments_df: DataFrame,
    submissions_df: DataFrame,
    window_df: DataFrame,
    window_days: int = WINDOW_DAYS,
) -> Part:
    """Join the cleaned tables and write the integrated table, failing on duplicate keys or a row count mismatch."""
    base_df, observation = observed(
        require_unique_key(
            registrations_df, REGISTRATION_JOIN_KEYS, REGISTRATIONS.name
        ),
        rows="count(1)",
    )
    enrolled = integration.enrolments(
        base_df,
        require_unique_key(student_info_df, REGISTRATION_JOIN_KEYS, STUDENT_INFO.name),
        window_days,
    )
    checked_window_df = require_unique_key(
        window_df, REGISTRATION_JOIN_KEYS, "early_window"
    )
    integrated_df = integration.integrate(
        enrolled, assessments_df, submissions_df, checked_window_df, window_days
    )
    count_conditions = {
        "population": "in_population = 1",
        "leavers": "left_by_day_30 = 1",
        "conflicts": "label_conflict = 1",
    }
    part = stage.write("interim/integrated", integrated_df, count_conditions)
    if part.rows != (
        expected_count := (
            observation.get["rows"] if part.rows else registrations_df.count()
        )
    ):
        raise BadData(
            f"integration turned {expected_count} registrations into {part.rows} rows"
        )
    return part


def write_check_results(
    stage: Stage, results: Mapping[str, tuple[DataFrame, DataFrame]]
) -> dict:
    """Write the validation report and return its summary. ``results`` maps names to (table, check results) pairs."""
    checks_by_table = {
        name: records(results_df) for name, (_, results_df) in results.items()
    }
    summary = summarise_validation(checks_by_table)
    path = stage.workspace.write_report(
        "validation", {**summary, "checks": checks_by_table}
    )
    for name, (df, _) in results.items():
        stage.record(
            "validate",
            name,
            columns=df.columns,
            path=path,
            details=summary["suites"][name],
        )
    return summary


def validate(
    stage: Stage, table_name: str, df: DataFrame, suite: Sequence[Check]
) -> DataFrame:
    """Run every check in a suite, write the report, and return the results."""
    results_df = snapshot(run_checks(df, suite))
    write_check_results(stage, {table_name: (df, results_df)})
    return results_df


def publish(
    stage: Stage,
    tables: Mapping[str, DataFrame],
    integrated_part: Part,
    registration_count: int,
    window_days: int = WINDOW_DAYS,
    allowed_columns: Sequence[str] = (),
) -> PublishResult:
    """Stage the tables, validate the staged copy, and promote all of them, or none if any check fails.

    A suspected direct identifier in the integrated table also blocks the release, unless it is in ``allowed_columns``.
    """
    spark = stage.workspace.spark
    release_store = ReleaseStore(stage)
    integrated_df = integrated_part.read(spark)
    job_results = run_concurrently(
        spark,
        {
            "integrated": lambda: snapshot(
                run_checks(
                    integrated_df,
                    build_integrated_suite(registration_count, window_days),
                )
            ),
            "exposed": partial(identifying_columns, integrated_df, allowed_columns),
            "candidate": partial(release_store.stage, tables),
        },
    )
    candidate = job_results["candidate"]
    model_ready_df = candidate.parts["model_ready"].read(spark)
    suite = build_model_ready_suite(
        model_ready_df.columns,
        integrated_part.rows - integrated_part.tallies["leavers"],
        window_days,
    )
    check_results = {
        "integrated": (integrated_df, job_results["integrated"]),
        "model_ready": (model_ready_df, run_checks(model_ready_df, suite)),
    }
    summary = write_check_results(stage, check_results)
    failed_checks = [
        f"direct_identifier({column})" for column in job_results["exposed"]
    ]
    failed_checks += [
        check for suite in summary["suites"].values() for check in suite["failed"]
    ]
    if failed_checks:
        return PublishResult(
            release_store.set_aside(candidate, "refused", failed_checks),
            summary,
            failed_checks,
        )
    return PublishResult(
        release_store.promote(candidate, window_days), summary, failed_checks
    )


def report_privacy(stage: Stage, enrolled: DataFrame) -> DataFrame:
    """Write and return the k-anonymity report for the population."""
    report_df = snapshot(compute_k_anonymity(integration.population(enrolled)))
    path = stage.workspace.write_report(
        "privacy", {"k": MIN_CLASS_SIZE, "quasi_identifier_sets": records(report_df)}
    )
    stage.record("write", "privacy", path=path)
    return report_df


@dataclass(frozen=True)
class PreparationRun:
    """Pipeline that turns a directory of raw sources into a published release.

    ``strict`` fails the run on invalid rows instead of continuing without them. ``fail_on_flag`` fails the run
    on a representation flag. ``window_days`` sets the prediction day without changing any column names.
    ``allowed_columns`` is an allowlist of reviewed columns that are exempt from the direct identifier check.
    """

    workspace: Workspace
    data_dir: str
    salt: str | None = field(repr=False)
    strict: bool = False
    fail_on_flag: bool = False
    window_days: int = WINDOW_DAYS
    allowed_columns: Sequence[str] = ()

    STAGES = ("ingest", "clean", "aggregate_clicks", "integrate", "publish", "report")

    def __post_init__(self):
        require_salt(self.salt)

    def ingest(self) -> None:
        with self.workspace.stage("ingest") as stage:
            ingest(stage, self.data_dir, self.strict)

    def clean(self) -> None:
        with self.workspace.stage("clean") as stage:
            clean(
                stage,
                {
                    source.name: stage.read(f"interim/typed/{source.name}")
                    for source in EXTRACTS
                },
                self.strict,
            )

    def aggregate_clicks(self) -> None:
        with self.workspace.stage("aggregate_clicks") as stage:
            aggregate_clicks(stage, self.data_dir, self.window_days)

    def integrate(self) -> None:
        with self.workspace.stage("integrate") as stage:
            sources = (REGISTRATIONS, STUDENT_INFO, ASSESSMENTS, SUBMISSIONS)
            cleaned_dfs = (
                stage.read(f"interim/cleaned/{source.name}") for source in sources
            )
            integrate(
                stage,
                *cleaned_dfs,
                stage.read("interim/early_window"),
                self.window_days,
            )

    def publish(self) -> PublishResult:
        with self.workspace.stage("publish") as stage:
            part = stage.open("interim/integrated")
            tables = build_published_tables(part.read(self.workspace.spark), self.salt)
            registration_count = (
                self.workspace.table(f"interim/cleaned/{REGISTRATIONS.name}")
                .latest()
                .rows
            )
            return publish(
                stage,
                tables,
                part,
                registration_count,
                self.window_days,
                self.allowed_columns,
            )

    def report(self) -> None:
        with self.workspace.stage("report") as stage:
            integrated_df = stage.read("interim/integrated")
            jobs = {
                "representation": partial(
                    report_representation, stage, integrated_df, self.fail_on_flag
                ),
                "privacy": partial(report_privacy, stage, integrated_df),
            }
            run_concurrently(self.workspace.spark, jobs)

    def up_to_integration(self) -> None:
        def prepare_extracts() -> None:
            self.ingest()
            self.clean()

        run_concurrently(
            self.workspace.spark,
            {"extracts": prepare_extracts, "clicks": self.aggregate_clicks},
        )
        self.integrate()

    def run(self) -> PublishResult:
        self.up_to_integration()
        return run_concurrently(
            self.workspace.spark, {"published": self.publish, "reports": self.report}
        )["published"]
