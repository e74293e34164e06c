"""Run the jobs from the command line. They hand their results to each other through one workspace folder."""

import argparse
import inspect
import pkgutil
import sys
from collections.abc import Callable, Sequence
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from staycourse import queries
from staycourse.columns import WINDOW_DAYS
from staycourse.errors import BadData, ReleaseBlocked, StaycourseError
from staycourse.explain.scenarios import simulate_changes
from staycourse.modelling.fitting import MAX_FIT_ROWS
from staycourse.modelling.registry import ModelRegistry
from staycourse.modelling.search import QUICK_TRIAL_COUNTS, FULL_TRIAL_COUNTS
from staycourse.modelling.splits import before_last_presentation_sql
from staycourse.plans.dashboard import build_dashboard
from staycourse.plans.inputs import ModellingData
from staycourse.plans.monitoring import run_monitoring
from staycourse.plans.preparation import PreparationRun
from staycourse.plans.retraining import run_retraining
from staycourse.plans.training import run_training
from staycourse.policy import CAPACITY
from staycourse.preparation.privacy import get_salt_from_env
from staycourse.runtime import build_session
from staycourse.segments.clustering import fit_segments
from staycourse.segments.model import SEGMENT_MODEL_PATH, SegmentModel
from staycourse.serving.caseload import prepare_caseloads
from staycourse.serving.requests import (
    validate_requests,
    read_cohort_csv,
    get_valid_requests,
)
from staycourse.serving.store import STORE_FOLDER, ExplanationStore, get_records_by_id
from staycourse.sources.readers import create_csv_reader
from staycourse.sources.workspace import Workspace

Options = argparse.Namespace


def available_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    module_names = {
        module.name for module in pkgutil.iter_modules(queries.__path__)
    } - {"common", "statements"}
    return {
        name: function
        for module in (
            import_module(f"{queries.__name__}.{module_name}")
            for module_name in sorted(module_names)
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _build_segment_model(workspace: Workspace) -> SegmentModel:
    if workspace.files.exists(workspace.path(SEGMENT_MODEL_PATH)):
        return SegmentModel.load(workspace.files, workspace.path(SEGMENT_MODEL_PATH))
    return SegmentModel.from_history(ModellingData.from_release(workspace).frame)


def _get_explanation_store(workspace: Workspace) -> ExplanationStore:
    return ExplanationStore(workspace.spark, workspace.path(STORE_FOLDER))


def prepare(workspace: Workspace, options: Options) -> None:
    """Turn raw sources into a published release."""
    settings = (
        options.strict,
        options.fail_on_flag,
        options.days,
        options.allow_column,
    )
    run = PreparationRun(workspace, options.data, get_salt_from_env(), *settings)
    publication = getattr(run, options.stage or "run")()
    if publication and not publication.promoted:
        raise ReleaseBlocked(
            f"nothing was published, because these checks failed: {', '.join(publication.objections)}"
        )


def train(workspace: Workspace, options: Options) -> None:
    """Tune, audit and register a model from the current release."""
    data = ModellingData.from_release(workspace)
    trial_counts = FULL_TRIAL_COUNTS if options.full_search else QUICK_TRIAL_COUNTS
    print(
        run_training(
            workspace,
            data,
            trial_counts,
            options.capacity,
            max_fit_rows=options.max_fit_rows,
        ).version.identity()
    )


def retrain(workspace: Workspace, options: Options) -> DataFrame:
    """Compare the champion with the same recipe refitted on the current release."""
    data = ModellingData.from_release(workspace)
    champion = ModelRegistry(workspace).champion()
    return run_retraining(workspace, data, champion, options.reason, options.capacity)


def release(workspace: Workspace, options: Options) -> None:
    """Move a version to Production, if it passed the fairness gate."""
    registry = ModelRegistry(workspace)
    registry.release(
        options.version, registry.load(options.version).metadata.get("gate", ())
    )


def retire(workspace: Workspace, options: Options) -> None:
    """Archive a version, so that it scores nobody any more."""
    ModelRegistry(workspace).archive(options.version, options.reason)


def segment(workspace: Workspace, options: Options) -> None:
    """Fit and save the four engagement segments."""
    df = ModellingData.from_release(workspace).frame
    if not fit_segments(
        workspace, df.filter(before_last_presentation_sql(df))
    ).accepted:
        raise BadData(
            "the clusters don't have the four expected shapes, so they weren't saved"
        )


def monitor(workspace: Workspace, options: Options) -> DataFrame:
    """Write the monitoring report for the champion."""
    return run_monitoring(
        workspace,
        ModellingData.from_release(workspace),
        ModelRegistry(workspace).champion(),
    )


def dashboard(workspace: Workspace, options: Options) -> DataFrame:
    """Write the dashboard files for the champion."""
    data = ModellingData.from_release(workspace)
    champion = ModelRegistry(workspace).champion()
    return build_dashboard(workspace, data, champion, _build_segment_model(workspace))


def score(workspace: Workspace, options: Options) -> DataFrame:
    """Score a cohort file and record every prediction."""
    store = _get_explanation_store(workspace)
    load_id = workspace.audit.run_id
    store.score(
        read_cohort_csv(workspace.spark, options.cohort),
        ModelRegistry(workspace).champion(),
        load_id,
    )
    return store.records.read_load(load_id).select(
        "request_id", "explanation_id", "risk_score", "flagged"
    )


def caseload(workspace: Workspace, options: Options) -> DataFrame:
    """Rank a cohort file by risk, and list its rejected lines."""
    cohort_df = read_cohort_csv(workspace.spark, options.cohort)
    champion = ModelRegistry(workspace).champion()
    return prepare_caseloads(
        workspace,
        cohort_df,
        champion,
        _build_segment_model(workspace),
        options.capacity,
    )


def whatif(workspace: Workspace, options: Options) -> DataFrame:
    """Score a cohort file with the values that a second file chooses for its learners."""
    spark = workspace.spark
    champion = ModelRegistry(workspace).champion()
    learners_df = get_valid_requests(
        validate_requests(read_cohort_csv(spark, options.cohort), champion.window_days)
    )
    changes_df = create_csv_reader(spark, "UTF-8").csv(options.changes, multiLine=True)
    with workspace.stage("what_if") as stage:
        simulated_df = simulate_changes(
            learners_df,
            changes_df,
            ["learner_ref"],
            champion,
            _build_segment_model(workspace),
        )
        return stage.write("results/what_if", simulated_df).read(spark)


def lookup(workspace: Workspace, options: Options) -> DataFrame:
    """Fetch recorded predictions by their exact ids."""
    return get_records_by_id(
        _get_explanation_store(workspace).records.read(), options.ids
    )


def query(workspace: Workspace, options: Options) -> DataFrame:
    """Run one ready-made query over a folder of delivered tables, and store its result."""
    query_fn = available_queries()[options.name]
    query_kwargs = (
        {"output_dir": workspace.root}
        if "output_dir" in inspect.signature(query_fn).parameters
        else {}
    )
    result_df = query_fn(workspace.spark, options.data, **query_kwargs)
    with workspace.stage("query") as stage:
        return stage.write(f"results/{options.name}", result_df).read(workspace.spark)


def _build_parser() -> argparse.ArgumentParser:
    arg_specs = {
        "--data": {
            "required": True,
            "help": "folder of delivered tables, as Parquet or CSV",
        },
        "--stage": {
            "choices": PreparationRun.STAGES,
            "help": "run only this stage, from the layer before it",
        },
        "--strict": {
            "action": "store_true",
            "help": "stop at unusable rows and don't just quarantine them",
        },
        "--fail-on-flag": {
            "action": "store_true",
            "help": "fail if a representation flag is raised",
        },
        "--days": {
            "type": int,
            "default": WINDOW_DAYS,
            "help": "length of the window before the prediction",
        },
        "--allow-column": {
            "action": "append",
            "default": [],
            "help": "a column that only looks like an identifier",
        },
        "--max-fit-rows": {
            "type": int,
            "default": MAX_FIT_ROWS,
            "help": "rows that one fit learns from, at most",
        },
        "--changes": {
            "required": True,
            "help": "CSV file with learner_ref and the inputs to change",
        },
        "--full-search": {"action": "store_true", "help": "draw 44 settings and not 6"},
        "--capacity": {
            "type": float,
            "default": CAPACITY,
            "help": "share of learners that coaches can see",
        },
        "--reason": {"required": True, "help": "recorded with the decision"},
        "--cohort": {"required": True, "help": "CSV file, or a folder of them"},
        "version": {"type": int},
        "ids": {"nargs": "+"},
        "name": {"choices": sorted(available_queries())},
    }
    commands = {
        prepare: (
            "--data",
            "--stage",
            "--strict",
            "--fail-on-flag",
            "--days",
            "--allow-column",
        ),
        train: ("--full-search", "--capacity", "--max-fit-rows"),
        retrain: ("--reason", "--capacity"),
        release: ("version",),
        retire: ("version", "--reason"),
        segment: (),
        monitor: (),
        dashboard: (),
        score: ("--cohort",),
        caseload: ("--cohort", "--capacity"),
        whatif: ("--cohort", "--changes"),
        lookup: ("ids",),
        query: ("name", "--data"),
    }
    parser = argparse.ArgumentParser("staycourse", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    for command, arg_names in commands.items():
        subparser = subparsers.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        subparser.add_argument(
            "--workspace",
            required=True,
            help="folder for tables, models, reports and logs",
        )
        for name in arg_names:
            subparser.add_argument(name, **arg_specs[name])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    try:
        result_df = options.command(Workspace(spark, options.workspace), options)
    except (StaycourseError, FileNotFoundError) as error:
        print(f"staycourse: {error}", file=sys.stderr)
        return 1
    if result_df is not None:
        result_df.show(40, truncate=False)
    return 0
