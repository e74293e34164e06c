"""Boundary-case tests with hand-calculated expected values. All learner data is synthetic."""

import math

from staycourse.columns import (
    FEATURES,
    MODEL_INPUTS,
    PROTECTED_ATTRIBUTES,
    TARGET,
    WEEK_DAY_RANGES,
)
from staycourse.evaluation.bands import cohort_breakdowns
from staycourse.explain.cases import example_cases
from staycourse.explain.contributions import course_effects, effect_curves, importance
from staycourse.explain.scenarios import simulate_changes, what_if
from staycourse.fairness.histograms import recall_by_capacity, score_histograms
from staycourse.modelling.preprocessing import fit_preprocessing
from staycourse.modelling.registry import ModelVersion
from staycourse.modelling.sensitivity import missing_evidence
from staycourse.modelling.trees import TreeEnsemble
from staycourse.monitoring.batches import (
    compute_batch_counts,
    batch_fairness,
    batch_group_rates,
    running_fairness,
)
from staycourse.operators.keys import profile_join_cardinality
from staycourse.policy import Thresholds
from staycourse.preparation.cleaning import find_unknown_labels
from staycourse.preparation.integration import enrolments, label_conflicts
from staycourse.preparation.representation import (
    compare_extreme_groups,
    representation,
    compute_representation_flags,
)
from staycourse.segments.model import SegmentModel, summarise_segments
from tests.support import assert_same_rows, make_df_from_records

COURSE_RUN = {"code_module": "AAA", "code_presentation": "2024J"}
INACTIVE_STUDENT = (
    COURSE_RUN
    | dict.fromkeys(FEATURES, 0.0)
    | {"studied_credits": 60.0, "first_active_day": -1.0}
)


def assert_selected_rows(df, columns, expected):
    assert_same_rows(df.select(columns.split()).collect(), expected)


def make_step_model(feature, split_value):
    """Build a model that predicts 0.75 if the feature is null or below `split_value`, and 0.25 otherwise."""
    leaves = [
        (0, n, -1, -1, "leaf", 0.0, False, sign * math.log(3), 1)
        for n, sign in ((1, 1), (2, -1))
    ]
    return TreeEnsemble([(0, 0, 1, 2, feature, split_value, True, 0.0, 2), *leaves])


def make_explanation_record(inputs=None, **contributions):
    return (
        INACTIVE_STUDENT
        | (inputs or {})
        | {"contributions": dict.fromkeys(MODEL_INPUTS, 0.0) | contributions}
    )


def test_importance_and_course_effects_skip_nulls_and_break_ties_by_name(spark):
    df = make_df_from_records(
        spark,
        make_explanation_record(code_module=0.3, clicks_wk2=-0.5, clicks_wk1=0.25),
        make_explanation_record(code_module=-0.1, clicks_wk2=None, clicks_wk1=-0.75),
        make_explanation_record(
            {"code_module": "BBB"}, code_module=None, clicks_wk2=0.5, clicks_wk1=0.5
        ),
    )
    expected = [
        ("clicks_wk1", 3, 0.5, 1),
        ("clicks_wk2", 2, 0.5, 2),
        ("code_module", 2, 0.2, 3),
    ]
    assert_same_rows(importance(df, top=3).collect(), expected)
    assert_same_rows(course_effects(df).collect(), [("AAA", 2, 0.1)])


def test_effect_curves_drop_bands_with_fewer_than_ten_records(spark):
    rates = [
        (None, 0.1, 10),
        (0.0, 0.9, 10),
        (0.5, 0.2, 9),
        (1.0, -0.4, 6),
        (1.0, -0.9, 4),
    ]
    rows = [
        make_explanation_record({"submit_rate_by_30": x}, submit_rate_by_30=effect)
        for x, effect, n in rates
        for _ in range(n)
    ]
    expected = [(0, None, 10, 0.1), (1, 0.0, 10, 0.9), (2, 1.0, 10, -0.6)]
    assert_selected_rows(
        effect_curves(make_df_from_records(spark, *rows), top=1),
        "band_no low_value n_records effect",
        expected,
    )

    increasing_df = make_df_from_records(
        spark,
        *(
            make_explanation_record({"clicks_wk1": float(x)}, clicks_wk1=x / 10)
            for x in range(21)
        ),
    )
    expected_bands = [(1, 0.0, 10.0, 0.5), (2, 11.0, 20.0, 1.55)]
    assert_selected_rows(
        effect_curves(increasing_df, top=1, bands=2),
        "band_no low_value high_value effect",
        expected_bands,
    )


def test_scenarios_keep_features_consistent(spark):
    learner = INACTIVE_STUDENT | {"n_due_by_30": 2.0, "distinct_sites_0_29": 5.0}
    null_score_df = make_df_from_records(
        spark, learner, learner | {"mean_score_by_30": None}
    ).filter("mean_score_by_30 IS NULL")
    feature_columns = "mean_score_by_30 submit_rate_by_30 active_days_0_29 distinct_sites_0_29 first_active_day"
    expected = [
        ("hand_in_all", 60.0, 1.0, 0.0, 0.0, -1.0, 0.75),
        ("more_activity", None, 0.0, 4.0, 5.0, 14.0, 0.25),
        ("go_quiet", None, 0.0, 0.0, 0.0, -1.0, 0.75),
    ]
    assert_selected_rows(
        what_if(null_score_df, make_step_model("clicks_0_29", 100.0)),
        f"scenario {feature_columns} new_risk",
        expected,
    )


def test_simulate_changes_rejects_invalid_values(spark):
    learners_df = make_df_from_records(
        spark, *(INACTIVE_STUDENT | {"id": n, "n_due_by_30": 2.0} for n in range(6))
    )
    changes_df = make_df_from_records(
        spark,
        *(
            {"id": n, "n_submitted_by_30": x}
            for n, x in enumerate([2.0, 3.0, 1.5, -1.0, None])
        ),
    )
    deployed = ModelVersion(make_step_model("submit_rate_by_30", 1.0), Thresholds(0.5))
    expected = [(0, None, 0.25, False), (4, None, 0.75, True), (5, None, 0.75, True)]
    expected += [
        (1, "exceeds_due", None, None),
        (2, "not_whole", None, None),
        (3, "out_of_range", None, None),
    ]
    simulated_df = simulate_changes(
        learners_df, changes_df, ["id"], deployed, SegmentModel({})
    )
    assert_selected_rows(simulated_df, "id problem new_risk new_flagged", expected)


def test_example_cases_select_upper_quartile_first_borderline_and_median_false_negative(
    spark,
):
    risks = dict(
        zip("abcdefghijk", [0.9, 0.8, 0.7, 0.65, 0.58, 0.61, 0.1, 0.2, 0.3, 0.35, 0.36])
    )
    base = COURSE_RUN | {TARGET: 1, "n_due_by_30": 1.0, "clicks_0_29": 1.0}
    rows = [
        base | {"learner_key": key, "risk_score": risk} for key, risk in risks.items()
    ]
    nothing_due = base | {"learner_key": "A", "risk_score": 0.6, "n_due_by_30": 0.0}
    expected = [
        ("flagged", 5, "b", "flagged"),
        ("borderline", 2, "e", "just below"),
        ("missed", 4, "i", "not flagged"),
    ]
    assert_selected_rows(
        example_cases(make_df_from_records(spark, nothing_due, *rows), 0.6),
        "case_name pool_size learner_key side",
        expected,
    )


def test_score_bins_are_left_inclusive_and_last_bin_includes_one(spark):
    scores = [0.0, 0.2899999, 0.29, 0.57, 0.999, 1.0]
    df = make_df_from_records(
        spark,
        *({"gender": "F", "positive": True, "risk_score": score} for score in scores),
    )
    assert_selected_rows(
        score_histograms(df, ["gender"]),
        "bin_no learners",
        [(0, 1), (289, 1), (290, 1), (570, 1), (999, 2)],
    )


def test_recall_by_capacity_breaks_ties_by_lowest_bin(spark):
    bin_counts = [
        ("F", True, 900, 60),
        ("F", True, 100, 40),
        ("M", True, 900, 30),
        ("M", True, 100, 70),
    ]
    bin_counts += [("M", False, 900, 10), ("M", False, 100, 91), ("X", True, 100, 99)]
    columns = ("attribute", "group_name", "non_completion", "bin_no", "learners")
    result_df = recall_by_capacity(
        make_df_from_records(
            spark, *(dict(zip(columns, ("gender", *row))) for row in bin_counts)
        ),
        range(25, 26),
    )
    expected = [
        ("F", 101, 0.6, True, 0.3),
        ("M", 101, 0.3, True, 0.3),
        ("X", 101, 0.0, False, 0.3),
    ]
    assert_selected_rows(
        result_df, "group_name cut_bin recall gated recall_gap", expected
    )


def test_group_evaluation_requires_50_positives_per_batch_and_100_cumulatively(spark):
    groups = [
        ("p1", "F", 50, 30),
        ("p1", "M", 50, 20),
        ("p2", "F", 50, 30),
        ("p2", "M", 49, 20),
        ("p3", "M", 1, 0),
    ]
    base = dict.fromkeys(PROTECTED_ATTRIBUTES, "same") | {"positive": True}
    rows = [
        base | {"code_presentation": batch, "gender": gender, "hit": n < true_positives}
        for batch, gender, size, true_positives in groups
        for n in range(size)
    ]
    counts_df = compute_batch_counts(
        make_df_from_records(spark, *rows), {"rule": "hit"}
    ).filter("attribute = 'gender'")
    # With Yates's correction, the chi-square statistics are 4 * 4.5^2 / 25 and 4 * 9.5^2 / 50.
    columns = "code_presentation gated_groups recall_gap flag_rate_ratio p_value"
    null_metrics = (None, None, None)
    assert_selected_rows(
        batch_fairness(counts_df),
        columns,
        [
            ("p1", 2, 0.2, 2 / 3, 0.071861),
            ("p2", 1, *null_metrics),
            ("p3", 0, *null_metrics),
        ],
    )
    assert_selected_rows(
        running_fairness(counts_df),
        columns,
        [
            ("p1", 0, *null_metrics),
            ("p2", 1, *null_metrics),
            ("p3", 2, 0.2, 2 / 3, 0.00721),
        ],
    )
    assert_selected_rows(
        batch_group_rates(counts_df).filter("least_reached"),
        "code_presentation group_name recall",
        [("p1", "M", 0.4)],
    )


def test_representation_excludes_conflicts_and_flags_only_below_thresholds(spark):
    def make_group_records(band, retained, early_exits, withdrawn, conflict=0):
        outcome = {
            TARGET: 0,
            "no_vle_activity": 0,
            "mean_score_by_30": 50.0,
            "label_conflict": conflict,
        }
        return [
            outcome
            | {
                "imd_band": band,
                "in_population": int(n < retained),
                "label_withdrew_after_30": int(n < withdrawn),
            }
            for n in range(retained + early_exits)
        ]

    df = make_df_from_records(
        spark,
        *make_group_records("0-10%", 4, 1, 2),
        *make_group_records("90-100%", 3, 0, 0),
        *make_group_records(None, 2, 0, 1),
    )
    df = df.union(
        make_df_from_records(spark, *make_group_records("0-10%", 0, 7, 0, conflict=1))
    )
    groups_df = representation(df, ["imd_band"])
    expected = [
        ("0-10%", 0.8, 0.5, 0.5, 4 / 9),
        ("90-100%", 1.0, 0.0, 0.3, 3 / 9),
        ("Missing", 1.0, 0.5, 0.2, 2 / 9),
    ]
    share_columns = "share_of_registrations share_of_population"
    assert_selected_rows(
        groups_df,
        f"group_name retained_to_day_30 withdrew_after_30_rate {share_columns}",
        expected,
    )
    columns = "retention_ratio least_retained most_retained small_groups low_retention flag_count"
    assert_selected_rows(
        compute_representation_flags(groups_df, min_group_size=3),
        columns,
        [(0.8, "0-10%", "90-100%", ["Missing"], False, 1)],
    )
    gaps = compare_extreme_groups(df, "imd_band").filter("gap != 0").collect()
    assert_same_rows(
        gaps,
        [
            ("retained_to_day_30", 0.8, 1.0, -0.2),
            ("withdrew_after_30_rate", 0.5, 0.0, 0.5),
        ],
    )


def test_cohort_breakdowns_suppress_cells_smaller_than_ten(spark):
    base = COURSE_RUN | {"highest_education": "same"}
    rows = [
        base
        | {
            "imd_band": band,
            "positive": n < 4,
            "withdrew": n < 1 if n < 5 else None,
            "risk_score": n / 10,
        }
        for band, size in (("ten", 10), ("nine", 9))
        for n in range(size)
    ]
    result_df = (
        cohort_breakdowns(make_df_from_records(spark, *rows), 0.7)
        .filter("breakdown = 'imd_band'")
        .drop("breakdown")
    )
    assert_same_rows(
        result_df.collect(),
        [("ten", 10, 0.4, 0.2, 0.45, 0.3, False), ("nine", 9, *4 * [None], True)],
    )


def test_segment_summary_excludes_learners_with_null_segment(spark):
    members = [
        ("Steady", 1, 0.5, 10.0),
        ("Steady", 1, 0.1, 20.0),
        ("Steady", 0, 0.9, 50.0),
        ("Steady", 0, 0.1, 90.0),
    ]
    rows = [
        dict.fromkeys(["clicks_0_29", "submit_rate_by_30", *WEEK_DAY_RANGES], clicks)
        | {"segment": name, "z_wk1": name and 0.0, TARGET: label, "risk_score": risk}
        for name, label, risk, clicks in [
            *members,
            ("Disengaged", 0, 0.7, 0.0),
            (None, 1, 0.9, 5.0),
        ]
    ]
    expected = [
        ("Steady", 1, 0.8, 0.5, 0.4, 0.5, 0.5, 35.0),
        ("Disengaged", 4, 0.2, 0.0, 0.7, 1.0, None, 0.0),
    ]
    columns = "segment segment_order learner_share non_completion_rate mean_risk flag_rate recall median_clicks"
    assert_selected_rows(
        summarise_segments(make_df_from_records(spark, *rows), 0.5), columns, expected
    )


def test_join_cardinality_profile_reports_fan_out_and_unmatched_keys(spark):
    base_df, other_df = (
        make_df_from_records(spark, *({"k": k} for k in keys))
        for keys in ([1, 2, 3], [1, 1, 1, 2, 8, 8, 9])
    )
    result_df = profile_join_cardinality(
        base_df, {"other": other_df, "itself": base_df}, ["k"]
    )
    assert_same_rows(
        result_df.collect(),
        [("other", 3, 5, 1, 2, 2, False), ("itself", 3, 3, 0, 0, 0, True)],
    )


def test_detects_both_label_conflict_types(spark):
    unregistration_days = [None, 40, 40, None, 0, 40]
    final_results = ["Withdrawn", "Pass", "Withdrawn", "Fail", None]
    registrations = [
        COURSE_RUN | {"id_student": n, "date_registration": 0, "date_unregistration": x}
        for n, x in enumerate(unregistration_days)
    ]
    student_info = [
        COURSE_RUN | {"id_student": n, "final_result": result}
        for n, result in enumerate(final_results)
    ]
    not_withdrawn_reason = "unregistration_date_but_not_withdrawn"
    missing_date_reason = "withdrawn_without_unregistration_date"
    conflicts_df = label_conflicts(
        enrolments(
            make_df_from_records(spark, *registrations),
            make_df_from_records(spark, *student_info),
        )
    )
    assert_selected_rows(
        conflicts_df,
        "id_student reason",
        [
            (0, missing_date_reason),
            (1, not_withdrawn_reason),
            (4, not_withdrawn_reason),
        ],
    )


def test_find_unknown_labels_ignores_repaired_and_null_labels(spark):
    known_labels = {
        "imd_band": "10-20",
        "age_band": "0-35",
        "highest_education": "HE Qualification",
        "final_result": "Pass",
    }
    overrides = [
        {},
        {"age_band": None},
        {"imd_band": "20-30"},
        {"imd_band": "20-30", "final_result": "pass"},
    ]
    unknown_df = find_unknown_labels(
        make_df_from_records(spark, *(known_labels | row for row in overrides))
    )
    assert_same_rows(
        unknown_df.collect(), [("imd_band", "20-30", 2), ("final_result", "pass", 1)]
    )


def test_imputation_and_scaling_are_fitted_on_training_rows_only(spark):
    training_rows = [
        INACTIVE_STUDENT | {"id": n, "mean_score_by_30": mark}
        for n, mark in enumerate([40.0, 80.0, None, None])
    ]
    holdout_rows = [
        {"id": 4, "mean_score_by_30": 100.0, "code_module": "NEW"},
        {"id": 5, "mean_score_by_30": None},
    ]
    df = make_df_from_records(
        spark, *training_rows, *(INACTIVE_STUDENT | row for row in holdout_rows)
    )
    result_df = fit_preprocessing(df, ["id < 4"])["id < 4"].transform(
        df.filter("id >= 4"), ["id"]
    )
    # After imputing the median (60), the training marks have a variance of 200.
    expected = [
        (4, "mean_score_by_30", 40 / math.sqrt(200)),
        (4, "missingindicator_mean_score_by_30", -1.0),
    ]
    expected += [
        (5, "missingindicator_mean_score_by_30", 1.0),
        (5, "code_module_AAA", 1.0),
    ]
    assert_same_rows(result_df.filter("feature_value != 0").collect(), expected)


def test_marks_only_model_flags_all_learners_when_assessments_are_missing(spark):
    marks = [(30.0, 1), (40.0, 1), (70.0, 1), (80.0, 0)]
    df = make_df_from_records(
        spark,
        *(
            INACTIVE_STUDENT | {"mean_score_by_30": mark, TARGET: label}
            for mark, label in marks
        ),
    )
    expected = [
        ("as_is", 4, 0.5, 2 / 3, 1.0, 5 / 6),
        ("no_assessments", 4, 1.0, 1.0, 0.75, 0.5),
    ]
    assert_same_rows(
        missing_evidence(df, make_step_model("mean_score_by_30", 50.0), 0.5).collect(),
        expected,
    )
