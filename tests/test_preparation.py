"""Test the preparation pipeline on a small synthetic dataset whose expected values can be calculated by hand."""

import hmac
import json
import math
from dataclasses import replace
from datetime import date, datetime

import pandas as pd
import pytest

from staycourse.columns import COURSE_RUN_KEYS, REGISTRATION_KEYS
from staycourse.errors import BadData, PrivacyViolationError, SchemaMismatchError
from staycourse.modelling.trees import TreeEnsemble
from staycourse.operators.frames import with_columns
from staycourse.plans.corrections import run_corrections
from staycourse.plans.inputs import ModellingData
from staycourse.plans.preparation import PreparationRun
from staycourse.preparation.click_store import LATE_ARRIVAL_FILTER, EarlyWindowStore
from staycourse.preparation.clicks import profile_clicks, early_window
from staycourse.preparation.deliveries import RegistrationStore, ingest_deliveries
from staycourse.preparation.lineage import LazyPreparation
from staycourse.preparation.privacy import SALT_ENV_VAR, compute_k_anonymity
from staycourse.preparation.retention import read_current_snapshot
from staycourse.queries.governance import (
    audit_trail,
    pseudonymise_learners,
    publish_model_ready,
    retention_purge,
)
from staycourse.queries.modelling import modelling_frame
from staycourse.queries.preparation import merge_late_clicks
from staycourse.runtime import create_local_df
from staycourse.serving.requests import validate_requests
from staycourse.sources import schemas
from staycourse.sources.readers import read_source
from staycourse.sources.releases import ReleaseStore
from staycourse.sources.tables import AppendTable
from staycourse.sources.workspace import Workspace
from tests.odd_rows import VALID_REQUEST
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_data_dir,
    run_duckdb_query,
)

SALT = "made-up-salt-for-tests"
DEMOGRAPHICS_CSV = 'F,"Côte, Upper",HE Qualification,10-20,0-35,0,60,N'
FINAL_RESULTS = {
    1: "Pass",
    2: "Withdrawn",
    3: "Withdrawn",
    4: "Fail",
    5: "Pass",
    6: "Distinction",
    7: "Absent",
}
UNREGISTRATION_DAYS = {1: "?", 2: "30", 3: "31", 4: "?", 5: "", 6: "?", 8: "soon"}
CLICK_ROWS = [
    (1, 100, -5, 3),
    (1, 100, 0, 4),
    (1, 101, 2, 6),
    (1, 100, 29, 2),
    (3, 100, -1, 1),
    (4, 100, 30, 9),
]
CSV_LINES_BY_SOURCE = {
    schemas.COURSES: ["AAA,2024J,260"],
    schemas.ASSESSMENTS: [
        "AAA,2024J,1,TMA,20,10",
        "AAA,2024J,2,CMA,30,5.5",
        "AAA,2024J,3,Exam,?,100",
    ],
    schemas.SITES: ["100,AAA,2024J,NA,?,", "101,AAA,2024J,,1,2"],
    schemas.STUDENT_INFO: [
        f"AAA,2024J,90000000{n},{DEMOGRAPHICS_CSV},{result}"
        for n, result in FINAL_RESULTS.items()
    ],
    schemas.REGISTRATIONS: 2
    * [f"AAA,2024J,90000000{n},-20,{day}" for n, day in UNREGISTRATION_DAYS.items()],
    schemas.SUBMISSIONS: [
        "1,900000001,18,0,78",
        "2,900000001,-1,1,?",
        "1,900000003,31,0,60",
    ],
    schemas.CLICKS: [
        f"AAA,2024J,90000000{n},{site},{day},{clicks}"
        for n, site, day, clicks in CLICK_ROWS
    ],
}


def key(learner_no):
    return hmac.new(
        SALT.encode(), f"90000000{learner_no}".encode(), "sha256"
    ).hexdigest()[:16]


def write_export(directory, source, lines):
    header = [
        "date" if name == source.export_date else name
        for name in source.columns
        if name != "loaded_at"
    ]
    (directory / f"{source.export_name or source.name}.csv").write_text(
        "\n".join([",".join(header), *lines]), "latin-1"
    )


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    raw_dir = tmp_path_factory.mktemp("raw")
    for source, lines in CSV_LINES_BY_SOURCE.items():
        write_export(raw_dir, source, lines)
    return PreparationRun(
        Workspace(spark, tmp_path_factory.mktemp("workspace")), str(raw_dir), SALT
    )


@pytest.fixture(scope="module")
def publication(run):
    return run.run()


def test_published_tables_match_expected_values(spark, publication):
    common_values = ("AAA", "2024J", 0, 60, -20, 0)
    no_submissions = (2, 0, 0, 0.0, None)
    no_clicks = (0, 0, 0, 0, 0, 0, 0, -1)
    expected = [
        (
            key(1),
            *common_values,
            2,
            2,
            1,
            1.0,
            78.0,
            3,
            12,
            10,
            0,
            0,
            2,
            3,
            2,
            0,
            0,
            0,
            0,
        ),
        (key(3), *common_values, *no_submissions, 1, *no_clicks, 0, 1, 1),
        (key(4), *common_values, *no_submissions, 0, *no_clicks, 1, 0, 1),
        *(
            (key(n), *common_values, *no_submissions, 0, *no_clicks, 1, 0, 0)
            for n in (5, 6)
        ),
    ]
    tables = {
        name: part.read(spark).collect() for name, part in publication.tables.items()
    }
    assert publication.promoted
    assert [
        suite["evaluated"] for suite in publication.validation["suites"].values()
    ] == [53, 39]
    assert_same_rows(tables["model_ready"], expected)
    assert_same_rows(tables["early_leavers"], [(key(2), *common_values, 30)])
    assert {(row.region, row.imd_band) for row in tables["audit_attributes"]} == {
        ("Côte, Upper", "10-20%")
    }
    assert "/restricted/" in publication.tables["audit_attributes"].path


def test_question_mark_is_only_null_marker_and_invalid_rows_are_quarantined(
    run, publication
):
    table = run.workspace.table
    sites_df = (
        table("interim/typed/vle_sites")
        .read()
        .select("activity_type", "week_from", "week_to")
    )
    assert_same_rows(sites_df.collect(), [("NA", None, None), ("", 1, 2)])
    malformed_rows = table("quarantine/junk_rows").read().collect()
    assert [
        json.loads(row.record)["date_unregistration"] for row in malformed_rows
    ] == ["soon", "soon"]
    assert [
        row.reason for row in table("quarantine/unusable_rows").read().collect()
    ] == ["unknown_level"]


def test_audit_log_covers_all_stages_without_leaking_sensitive_values(run, publication):
    events = run.workspace.audit.read().collect()
    assert {event.stage for event in events} == set(PreparationRun.STAGES)
    assert {source.name for source in CSV_LINES_BY_SOURCE} <= {
        event.dataset for event in events if event.event_action == "read"
    }
    assert all(
        len(event.content_hash) == 64
        for event in events
        if event.event_action == "read"
    )
    csv_row_counts = {
        event.dataset: event.n_rows
        for event in events
        if (event.path or "").endswith(".csv")
    }
    assert csv_row_counts == {
        source.name: len(lines) for source, lines in CSV_LINES_BY_SOURCE.items()
    }
    assert sum(event.event_action == "promote" for event in events) == 3
    assert not any(
        secret in repr(events) + repr(run)
        for secret in (SALT, "900000001", "Côte", key(1))
    )


def test_rerunning_stages_leaves_release_unchanged(run, publication):
    run.integrate()
    assert run.publish().tables == publication.tables
    with pytest.raises(BadData, match="representation flags"):
        replace(run, fail_on_flag=True).report()


def test_strict_mode_raises_on_invalid_rows(run, publication):
    with pytest.raises(BadData, match="student_registration: 2"):
        replace(run, strict=True).ingest()
    with pytest.raises(BadData, match="unknown_level_rows: 1"):
        replace(run, strict=True).clean()


def test_missing_salt_raises_before_reading_data(spark):
    with pytest.raises(PrivacyViolationError):
        PreparationRun(Workspace(spark), "no/such/folder", None)


@pytest.mark.parametrize(
    "query", [publish_model_ready, pseudonymise_learners, audit_trail, modelling_frame]
)
@pytest.mark.parametrize("salt", [None, "too short"])
def test_pseudonymising_queries_reject_missing_or_short_salt(
    spark, monkeypatch, query, salt
):
    monkeypatch.delenv(SALT_ENV_VAR)
    if salt:
        monkeypatch.setenv(SALT_ENV_VAR, salt)
    with pytest.raises(PrivacyViolationError, match=SALT_ENV_VAR):
        query(spark, "no/such/folder")


def test_pseudonyms_use_the_configured_salt(spark, run, monkeypatch):
    monkeypatch.setenv(SALT_ENV_VAR, SALT)
    salt_cycles = {
        row.learner_key: row.salt_cycle
        for row in pseudonymise_learners(spark, run.data_dir).collect()
    }
    assert len(salt_cycles) == 2 * len(UNREGISTRATION_DAYS) and {
        salt_cycles[key(n)] for n in UNREGISTRATION_DAYS
    } == {1}


def test_mismatched_column_names_or_order_are_rejected(spark, tmp_path):
    (tmp_path / "courses.csv").write_text(
        "code_presentation,code_module,module_presentation_length\n"
    )
    spark.range(1).write.parquet(str(tmp_path / "assessments.parquet"))
    for source in (schemas.COURSES, schemas.ASSESSMENTS):
        with pytest.raises(SchemaMismatchError):
            read_source(spark, str(tmp_path), source, verify=True)


def test_aggregate_clicks_falls_back_to_pre_aggregated_file(spark, tmp_path):
    run = PreparationRun(Workspace(spark), str(tmp_path), SALT)
    with pytest.raises(FileNotFoundError):
        run.aggregate_clicks()
    write_export(tmp_path, schemas.EARLY_WINDOW, ["AAA,2024J,1,0,4,1,1,1,1,4,2,0"])
    run.aggregate_clicks()
    assert run.workspace.table("interim/early_window").read().first().clicks_0_29 == 4


def test_early_window_table_is_sorted_by_key(sliced_spark, data_dir, tmp_path):
    PreparationRun(Workspace(sliced_spark, tmp_path), data_dir, SALT).aggregate_clicks()
    files = sorted(tmp_path.glob("interim/early_window/*/*.parquet"))
    keys = (
        pd.concat(map(pd.read_parquet, files)).set_index(list(REGISTRATION_KEYS)).index
    )
    assert len(files) > 1 and keys.is_monotonic_increasing


def test_pii_blocks_promotion_and_preserves_previous_release(run, publication):
    integrated_table = run.workspace.table("interim/integrated")
    pii_df = with_columns(
        integrated_table.read(), region="'write to nobody@example.org'"
    )
    integrated_table.write(pii_df, tallies={"leavers": "left_by_day_30 = 1"})
    rejected = run.publish()
    assert (
        rejected.objections == ["direct_identifier(region)"]
        and rejected.tables["model_ready"].rows == 5
    )
    with run.workspace.stage("publish") as stage:
        assert ReleaseStore(stage).current() == publication.tables
    assert replace(run, allowed_columns=["region"]).publish().promoted


def test_longer_window_applies_to_clicks_submissions_and_withdrawals(run, publication):
    extended_run = replace(run, window_days=31)
    extended_run.aggregate_clicks()
    extended_run.integrate()
    rows = {
        row.id_student % 10: row
        for row in run.workspace.table("interim/integrated").read().collect()
    }
    run.aggregate_clicks()
    assert (rows[4].clicks_wk4, rows[3].n_submitted_by_30, rows[3].left_by_day_30) == (
        9,
        1,
        1,
    )


def test_publishing_and_request_validation_support_42_day_window(spark, data_dir):
    workspace = Workspace(spark)
    assert (
        PreparationRun(workspace, data_dir, SALT, window_days=42).run().objections == []
    )
    data = ModellingData.from_release(workspace)
    assert (
        data.window_days == 42
        and not data.frame.where("first_active_day > 29").isEmpty()
    )
    request_df = spark.createDataFrame(
        pd.DataFrame([VALID_REQUEST | {"first_active_day": "41"}]).fillna("")
    )
    assert [
        validate_requests(request_df, days).first().problem for days in (42, 30)
    ] == [None, "out_of_range"]


def test_k_anonymity_counts_distinct_learners_and_handles_empty_input(spark):
    df = create_local_df(
        spark,
        [(1, "F"), (1, "F"), (2, None), (3, None)],
        "id_student int, gender string",
    )
    assert tuple(compute_k_anonymity(df, {"sex": ["gender"]}, k=2).first()) == (
        "sex",
        2,
        1,
        1,
        1,
        3,
        1 / 3,
    )
    assert tuple(compute_k_anonymity(df.limit(0), {"sex": ["gender"]}).first()) == (
        "sex",
        0,
        None,
        0,
        0,
        0,
        None,
    )


def test_deliveries_are_ingested_exactly_once_after_interruption(
    spark, odd_dir, tmp_path, monkeypatch
):
    deliveries_df = read_source(spark, odd_dir, schemas.DELIVERIES)
    original_append = AppendTable.append

    def fail_on_student_info(table, df, load_id):
        if table.folder.endswith("student_info"):
            raise InterruptedError
        original_append(table, df, load_id)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(AppendTable, "append", fail_on_student_info)
        ingest_deliveries(
            Workspace(spark, tmp_path), deliveries_df.where("file_id % 2 = 0")
        )
    assert_matches_sql(
        ingest_deliveries(Workspace(spark, tmp_path), deliveries_df),
        "ingest_extract_files",
        odd_dir,
    )
    loaded_df = AppendTable(spark, f"{tmp_path}/interim/deliveries/student_info").read()
    assert_matches_sql(
        loaded_df.drop("delivered_at"), "ingest_demographic_files", odd_dir
    )


def test_upsert_handles_out_of_order_and_duplicate_deliveries(spark, odd_dir):
    store = RegistrationStore(Workspace(spark))
    deliveries_df = read_source(spark, odd_dir, schemas.DELIVERIES)
    store.start(LazyPreparation(spark, odd_dir).cleaned(schemas.REGISTRATIONS))
    store.apply(deliveries_df.where("delivered_at >= '2026-07-01'"))
    store.apply(deliveries_df.where("delivered_at < '2026-08-01'"))
    assert_matches_sql(store.changes(), "upsert_registration_extracts", odd_dir)


def test_click_loads_are_idempotent_and_deduplicate_days_and_sites(
    spark, run, tmp_path
):
    clicks_df = read_source(spark, run.data_dir, schemas.CLICKS)
    store = EarlyWindowStore(spark, str(tmp_path))
    for load_id, df in [
        ("none", clicks_df.limit(0)),
        ("first", clicks_df),
        ("late", clicks_df),
        ("late", clicks_df),
    ]:
        store.apply(df, load_id)
    assert_same_rows(
        store.read().collect(), early_window(clicks_df.union(clicks_df)).collect()
    )


def test_changed_extract_replaces_base_snapshot_and_preserves_deliveries(
    spark, odd_dir
):
    store = RegistrationStore(Workspace(spark))
    extract_df = LazyPreparation(spark, odd_dir).cleaned(schemas.REGISTRATIONS)
    store.start(
        with_columns(extract_df, id_student="id_student + 1", date_registration="0L")
    )
    store.apply(read_source(spark, odd_dir, schemas.DELIVERIES))
    store.start(extract_df)
    assert_matches_sql(store.changes(), "upsert_registration_extracts", odd_dir)


@pytest.mark.parametrize(
    "known_at_first, loads",
    [("loaded_at < '2025-01-01'", 3), ("id_student % 2 = 0", 2)],
)
def test_incremental_merge_includes_newly_arrived_rows(
    spark, data_dir, tmp_path, known_at_first, loads
):
    initial_df = read_source(spark, data_dir, schemas.CLICKS).where(
        f"NOT {LATE_ARRIVAL_FILTER} OR {known_at_first}"
    )
    output_dir = str(tmp_path / "out")
    for input_dir in (
        make_data_dir(tmp_path / "earlier", student_vle=initial_df),
        data_dir,
        data_dir,
    ):
        merged_df = merge_late_clicks(spark, input_dir, output_dir)
    assert_matches_sql(merged_df, "merge_late_clicks", data_dir)
    assert_matches_sql(
        merged_df.drop("merge_action"), "aggregate_early_window", data_dir
    )
    assert (
        len(
            EarlyWindowStore(
                spark, f"{output_dir}/interim/early_window_store"
            ).figures.loads()
        )
        == loads
    )


def test_parts_read_per_load_stay_within_max_parts(spark, tmp_path):
    clicks_df = spark.range(400).selectExpr(
        "'AAA' AS code_module",
        "if(id % 5 = 0, '2024B', '2024J') AS code_presentation",
        "id % 97 AS id_student",
        "id * 13 % 150 AS id_site",
        "int(id % 30) AS date_click",
        "id AS sum_click",
    )
    store = EarlyWindowStore(spark, str(tmp_path), max_parts=5, writer=True)
    parts_per_batch = []
    for batch_id in range(20):
        store.apply(
            clicks_df.where(f"if(sum_click < 40, sum_click DIV 2, 0) = {batch_id}"),
            f"batch-{batch_id}",
        )
        parts_per_batch.append(
            {path.rpartition("/")[0] for path in store.partials.read().inputFiles()}
        )
    assert (
        max(map(len, parts_per_batch)) <= 5 and parts_per_batch[0] < parts_per_batch[-1]
    )
    assert_same_rows(
        EarlyWindowStore(spark, str(tmp_path)).read().collect(),
        early_window(clicks_df).collect(),
    )


def test_approximate_distinct_counts_are_within_tolerance_and_ignore_duplicates(spark):
    clicks_df = spark.range(150_000).selectExpr(
        "'AAA' AS code_module",
        "'2024J' AS code_presentation",
        "id DIV 3 AS id_student",
        "nullif(id % 700, 0) AS id_site",
        "nullif(id % 3, 0) AS date_click",
        "2L AS sum_click",
    )
    profile, duplicated_profile = (
        profile_clicks(df).first()
        for df in (clicks_df, clicks_df.union(clicks_df).repartition(3))
    )
    assert profile[2:4] == (150_000, 300_000)
    assert (
        profile[5:]
        == duplicated_profile[5:]
        == pytest.approx((50_000, 699, 100_000), rel=0.03)
    )


def test_audit_trail_has_one_event_per_dataset(spark, data_dir):
    events = {event.dataset: event for event in audit_trail(spark, data_dir).collect()}
    assert len(events) == 13 and len({event.run_id for event in events.values()}) == 1
    assert [(events["student_vle"].n_rows,)] == run_duckdb_query(
        "SELECT count(*) FROM student_vle", data_dir
    )
    assert events["label_conflicts"].event_action == "quarantine"
    assert events["model_ready"][3:6] == (24, [], [])
    assert events["integrated"].direct_identifiers == ["id_student"]
    assert len(events["audit_attributes"].sensitive_columns) == 6


def test_corrections_are_published_once_and_report_changes_per_learner(spark, tmp_path):
    def make_delivery(file_id, day, source, *lines):
        content = "\n".join([",".join(source.columns), *lines]).encode("latin-1")
        return file_id, datetime(2026, 7, day), source.name, content

    info = schemas.STUDENT_INFO
    registrations = schemas.REGISTRATIONS
    updated_demographics = DEMOGRAPHICS_CSV.replace(",60,", ",120,")
    deliveries = [
        make_delivery(
            1,
            2,
            info,
            f"AAA,2024J,900000001,{updated_demographics},Fail",
            f"AAA,2024J,900000004,{DEMOGRAPHICS_CSV},Absent",
        ),
        make_delivery(
            2,
            1,
            info,
            f"AAA,2024J,900000001,{DEMOGRAPHICS_CSV},Distinction",
            f"AAA,2024J,900000002,{DEMOGRAPHICS_CSV},Pass",
        ),
        make_delivery(
            3,
            1,
            info,
            f"AAA,2024J,900000005,{DEMOGRAPHICS_CSV},Withdrawn",
            f"AAA,2024J,?,{DEMOGRAPHICS_CSV},Pass",
        ),
        make_delivery(
            4,
            1,
            registrations,
            "AAA,2024J,900000002,-20,?",
            "AAA,2024J,900000005,-20,3",
        ),
        make_delivery(
            5,
            3,
            registrations,
            "AAA,2024J,900000006,-20,1",
            "AAA,2024J,900000003,-20,never",
        ),
    ]
    for source, lines in CSV_LINES_BY_SOURCE.items():
        write_export(tmp_path, source, lines)
    input_dir = make_data_dir(
        tmp_path,
        extract_files=create_local_df(spark, deliveries, schemas.DELIVERIES.ddl),
    )
    leaves = [
        (0, node_id, -1, -1, "leaf", 0.0, False, value, 1)
        for node_id, value in ((1, 0.0), (2, math.log(3)))
    ]
    model = TreeEnsemble(
        [(0, 0, 1, 2, "studied_credits", 100.0, True, 0.0, 2), *leaves]
    )
    expected = [
        (key(1), "updated", ["label_non_completion", "studied_credits"], 0.5, 0.75),
        (key(2), "added", [], None, 0.5),
        (key(5), "removed", [], 0.5, None),
        *((key(n), "unchanged", [], 0.5, 0.5) for n in (3, 4, 6)),
    ]
    workspace = Workspace(spark, tmp_path / "out")
    for _ in range(2):
        assert_same_rows(
            run_corrections(workspace, input_dir, SALT, model)
            .drop(*COURSE_RUN_KEYS)
            .collect(),
            expected,
        )
    assert len(list(tmp_path.glob("out/published/releases/0*"))) == 1
    assert [
        row.status
        for row in workspace.table("quarantine/refused_corrections").read().collect()
    ] == ["bad_number"]
    quarantined_rows = (
        workspace.table("quarantine/unusable_corrections").read().collect()
    )
    assert sorted(row.reason for row in quarantined_rows) == [
        "missing_key",
        "unknown_level",
    ]


@pytest.mark.parametrize("day, deleted", [(18, 0), (19, 1)])
def test_course_run_is_purged_the_day_after_twelve_month_retention_ends(
    spark, tmp_path, day, deleted
):
    """The course run starts on 1 October 2024 and lasts 260 days, so it ends on 18 June 2025."""
    dirty_lines = {
        schemas.CLICKS: [" AAA ,2024J,1,1,1,1", "aaa,2024J,1,1,1,1"],
        schemas.SUBMISSIONS: ["99,1,1,0,junk"],
    }
    for source, lines in CSV_LINES_BY_SOURCE.items():
        write_export(tmp_path, source, lines + dirty_lines.get(source, []))
    purge_summary = retention_purge(
        spark, str(tmp_path), str(tmp_path / "out"), date(2026, 6, day)
    ).collect()
    counts_by_table = {row.table_name: row[1:] for row in purge_summary}
    assert counts_by_table["student_vle"] == (8, 7 * deleted, 8 - 7 * deleted, 1)
    assert counts_by_table["student_assessment"] == (4, 3 * deleted, 4 - 3 * deleted, 1)
    assert counts_by_table["student_registration"] == (
        14,
        14 * deleted,
        14 - 14 * deleted,
        0,
    )
    stored_row_count = sum(
        len(pd.read_parquet(path)) for path in tmp_path.glob("out/raw/**/*.parquet")
    )
    assert stored_row_count == sum(row.rows_kept for row in purge_summary)
    retained_rows = read_current_snapshot(
        Workspace(spark, tmp_path / "out"), "student_assessment"
    ).collect()
    assert ("99", "1", "1", "0", "junk") in map(tuple, retained_rows)
