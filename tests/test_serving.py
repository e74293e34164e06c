import csv
from dataclasses import replace

import pytest

from staycourse.columns import REQUEST_FIELDS
from staycourse.errors import SchemaMismatchError
from staycourse.evaluation.capacity import with_caseload
from staycourse.modelling.trees import TreeEnsemble
from staycourse.queries.serving import explanation_store_integrity, score_requests
from staycourse.runtime import records_to_df, create_local_df
from staycourse.segments.model import SegmentModel
from staycourse.serving.caseload import CaseloadLists, prepare_caseloads
from staycourse.serving.requests import (
    OPTIONAL_FIELD_DEFAULTS,
    validate_requests,
    read_cohort_csv,
    get_valid_requests,
)
from staycourse.serving.store import (
    STORE_FOLDER,
    ExplanationStore,
    build_explanation_records,
    get_records_by_id,
    read_json_records,
    rescore,
    check_store_integrity,
    validate_restored_records,
)
from staycourse.sources.readers import read_source
from staycourse.sources.schemas import EXPLANATION_LOG, RESTORED_LOG, UPLOADS
from staycourse.sources.workspace import Workspace
from tests.odd_rows import VALID_REQUEST
from tests.support import assert_matches_sql, assert_same_rows, write_cohort


def read_csv(directory, pattern):
    return [
        row
        for path in directory.glob(pattern)
        for row in csv.DictReader(path.read_text().splitlines(True))
    ]


def test_requests_are_scored_stored_and_retrievable_by_id(spark, odd_dir, tmp_path):
    scored_df = score_requests(spark, odd_dir, str(tmp_path))
    store = ExplanationStore(spark, str(tmp_path / STORE_FOLDER))
    records_df = store.records.read()
    assert_matches_sql(
        scored_df.drop("top_factors", "explanation_id"), "request_decisions", odd_dir
    )
    assert_matches_sql(
        scored_df.select("request_id", "top_factors"), "request_top_factors", odd_dir
    )
    assert_matches_sql(store.outcomes(), "request_outcomes", odd_dir)
    assert not any(
        name in records_df.schema.simpleString() for name in ("sex", "learner_ref")
    )
    assert check_store_integrity(records_df).first()[1:] == (
        scored_df.count(),
        0,
        0,
        0,
        0,
    )

    records_df.write.json(str(tmp_path / "lines"))
    sample = scored_df.first()
    ids = [
        sample.explanation_id,
        sample.explanation_id,
        sample.explanation_id[:-1],
        sample.explanation_id.upper(),
        "' OR true",
    ]
    expected = [
        (sample.explanation_id, True, sample.risk_score),
        *((id_, False, None) for id_ in ids[2:]),
    ]
    for stored_df in (
        records_df.union(records_df),
        read_json_records(spark, str(tmp_path / "lines")),
    ):
        assert_same_rows(
            get_records_by_id(stored_df, ids)
            .select("requested_id", "found", "risk_score")
            .collect(),
            expected,
        )
    retrieved_df = get_records_by_id(
        records_df, [row.explanation_id for row in scored_df.collect()]
    )
    assert retrieved_df.filter("found").count() == retrieved_df.first().store_records


def test_integrity_check_counts_tampered_and_duplicate_records(spark, odd_dir):
    counts_by_version = {
        row[0]: row[1:] for row in explanation_store_integrity(spark, odd_dir).collect()
    }
    assert counts_by_version.pop(None) == (4, 8, 4, 4, 1)
    assert {counts[2:4] for counts in counts_by_version.values()} == {(0, 0)}


def test_cohort_file_produces_ranked_list_and_rejections_with_line_numbers(
    spark, deployed, tmp_path
):
    overrides = [
        {"learner_ref": 'Zoë, "group 2"', "mean_score_by_30": "95"},
        {"learner_ref": "typo", "clicks_wk1": "five"},
        {"learner_ref": "struggling", "mean_score_by_30": "20"},
        {"learner_ref": "sum", "clicks_0_29": "19"},
    ]
    cohort_df = read_cohort_csv(
        spark,
        write_cohort(tmp_path, [VALID_REQUEST | override for override in overrides]),
    )
    prepare_caseloads(Workspace(spark, tmp_path), cohort_df, deployed, SegmentModel({}))
    ranked = [
        (r["risk_rank"], r["learner_ref"], r["in_caseload"])
        for r in read_csv(tmp_path, "*/*/ranked/*.csv")
    ]
    rejected = [
        (r["line_no"], r["problem"]) for r in read_csv(tmp_path, "*/*/rejected/*.csv")
    ]
    assert ranked == [("1", "struggling", "true"), ("2", 'Zoë, "group 2"', "false")]
    assert sorted(rejected) == [("3", "not_a_number"), ("5", "weekly_sum")]


def test_rows_with_wrong_field_count_are_rejected_and_valid_rows_ranked(
    spark, deployed, tmp_path
):
    # The learner references are synthetic; the email address triggers the PII warning.
    fields = {
        name: value for name, value in VALID_REQUEST.items() if name != "learner_ref"
    }
    header = ",".join(["learner_ref", *fields])
    valid_csv = ",".join(value or "" for value in fields.values())
    lines = [
        "short,AAA,0",
        f'"two\nlines",{valid_csv}',
        f"long,{valid_csv},1",
        f",{valid_csv}",
        f"nobody@example.org,{valid_csv}",
    ]
    (tmp_path / "cohort.csv").write_text("\r\n".join([header, *lines]))
    workspace = Workspace(spark, tmp_path)
    prepare_caseloads(
        workspace,
        read_cohort_csv(spark, str(tmp_path / "cohort.csv")),
        deployed,
        SegmentModel({}),
    )
    ranked, rejected = (
        read_csv(tmp_path, f"caseloads/*/{name}/*.csv")
        for name in ("ranked", "rejected")
    )
    assert [row["learner_ref"] for row in ranked] == [
        "two\nlines",
        "row 5",
        "nobody@example.org",
    ]
    assert {(row["code_module"], row["pii_columns"]) for row in ranked} == {
        (fields["code_module"], "learner_ref")
    }
    actual = [(row["line_no"], row["learner_ref"], row["problem"]) for row in rejected]
    assert actual == [
        ("2", "short", "wrong_field_count"),
        ("4", "long", "wrong_field_count"),
    ]


def test_caseload_export_filters_by_upload_and_preserves_learner_refs(
    spark, deployed, tmp_path
):
    learner_refs = [
        " padded ",
        'a "quote", a comma',
        "back\\slash\\",
        "cr\rlf\r\nend\n",
        "#1",
        "雪",
        '"',
    ]
    valid_values = [VALID_REQUEST.get(name) for name in REQUEST_FIELDS]
    rows = [
        (2 * n + upload_id, upload_id, ref, *valid_values)
        for n, ref in enumerate(learner_refs)
        for upload_id in (0, 1)
    ]
    schema = "request_id long, upload_id long, " + ", ".join(
        f"{n} string" for n in ("learner_ref", *REQUEST_FIELDS)
    )
    workspace = Workspace(spark, tmp_path)
    prepare_caseloads(
        workspace, create_local_df(spark, rows, schema), deployed, SegmentModel({})
    )
    exported_df = (
        CaseloadLists.of_run(workspace)
        .hand_over(1, str(tmp_path / "coach"))
        .read_both()
    )
    assert_same_rows(
        exported_df.select("upload_id", "learner_ref").collect(),
        [(1, ref) for ref in learner_refs],
    )


def test_contribution_unit_is_stored_and_rescore_compares_only_matching_units(
    spark, data_dir, deployed
):
    forest = replace(
        deployed,
        model=TreeEnsemble(
            [(0, 0, -1, -1, "leaf", 0.0, False, 0.4, 1)], "random_forest"
        ),
    )
    valid_df = get_valid_requests(
        validate_requests(read_source(spark, data_dir, UPLOADS))
    ).limit(1)
    boosted_df, forest_df = (
        build_explanation_records(valid_df, version) for version in (deployed, forest)
    )
    assert [df.first().contribution_unit for df in (boosted_df, forest_df)] == [
        "log_odds",
        "probability",
    ]
    assert [
        rescore(df, deployed).first().moved_by for df in (boosted_df, forest_df)
    ] == [0, None]


def test_restored_records_are_classified_as_valid_recovered_ambiguous_or_lost(
    spark, data_dir
):
    record = (
        read_source(spark, data_dir, EXPLANATION_LOG)
        .filter("flagged")
        .first()
        .asDict(recursive=True)
    )
    # Deliberately introduce duplicate and corrupt records.
    overrides = [
        ("copied", {}),
        ("copied", {}),
        ("on the line", {"risk_score": record["threshold"]}),
        ("mixed", {"inputs": record["inputs"] | {"studied_credits": 1}}),
        ("mixed", {}),
        ("twins", {}),
        ("twins", {"risk_score": 1.0}),
        ("gone", {"flagged": False}),
        ("gone", {"model_info": None}),
    ]
    rows = (
        record | {"record_no": n, "explanation_id": id_} | override
        for n, (id_, override) in enumerate(overrides)
    )
    expected = [
        ("copied", 2, "sound", 0, []),
        ("on the line", 1, "sound", 2, []),
        ("mixed", 2, "recovered", 4, ["wrong_hash"]),
        ("twins", 2, "ambiguous", None, []),
        ("gone", 2, "lost", None, ["incomplete", "wrong_flag"]),
    ]
    assert_same_rows(
        validate_restored_records(
            records_to_df(spark, rows, RESTORED_LOG.ddl)
        ).collect(),
        expected,
    )


def test_cohort_file_may_omit_only_optional_columns(spark, tmp_path):
    required = {
        name: value
        for name, value in VALID_REQUEST.items()
        if name not in OPTIONAL_FIELD_DEFAULTS
    }
    assert (
        validate_requests(read_cohort_csv(spark, write_cohort(tmp_path, [required])))
        .first()
        .problem
        is None
    )
    del required["clicks_wk2"]
    with pytest.raises(SchemaMismatchError, match="clicks_wk2"):
        read_cohort_csv(spark, write_cohort(tmp_path, [required]))


@pytest.mark.parametrize("capacity, places", [(0.07, 7), (0.001, 1), (1.0, 100)])
def test_capacity_is_rounded_up_without_float_error(spark, capacity, places):
    assert (
        with_caseload(spark.range(100), [], ["id"], capacity)
        .filter("in_caseload")
        .count()
        == places
    )
