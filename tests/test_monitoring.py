import random
from fractions import Fraction

import pytest

from staycourse.evaluation.bands import calibration, risk_bands
from staycourse.evaluation.capacity import (
    approximate_thresholds,
    capacity_curve,
    threshold_curve,
)
from staycourse.evaluation.curves import capacity_threshold, curve_metrics, score_curve
from staycourse.monitoring.alerts import find_consecutive_breaches, build_alerts
from staycourse.monitoring.challenger import decide
from staycourse.monitoring.drift import (
    ScoreBaseline,
    compute_drift_between,
    input_drift,
    compute_score_psi,
)
from staycourse.operators.frames import with_columns
from staycourse.runtime import create_local_df
from tests.support import assert_same_rows

SCORED_SCHEMA = "id int, code_presentation string, risk_score double, positive boolean"
FAIRNESS_SCHEMA = "code_presentation string, decision_rule string, attribute string, recall_gap double, p_value double"


def test_metrics_on_empty_input_are_zero_or_null(spark):
    empty_df = create_local_df(spark, [], SCORED_SCHEMA)
    curve = score_curve(empty_df)
    metrics = curve_metrics(curve, capacity_threshold(curve)).first()
    assert (metrics.threshold, metrics.tp, metrics.recall, metrics.roc_auc) == (
        None,
        0,
        0.0,
        None,
    )
    assert calibration(curve).isEmpty()
    assert [row.n_flagged for row in threshold_curve(curve).collect()] == 23 * [0]
    assert [row[1:] for row in capacity_curve(empty_df, ["id"]).collect()] == 56 * [
        (0, 0, None, None)
    ]
    assert [row[2:5] for row in risk_bands(empty_df, 0.6).collect()] == 5 * [
        (0, None, 0.0)
    ]
    single_row_df = create_local_df(spark, [(1, "p", 0.5, True)], SCORED_SCHEMA)
    assert tuple(
        compute_score_psi(single_row_df, ScoreBaseline.fit(empty_df)).first()
    ) == ("p", 1, None, None)


def test_tied_scores_form_one_bin_and_capacity_rounds_half_to_even(spark):
    tied_df = create_local_df(
        spark, [(n, "p", 0.5, n < 2) for n in range(5)], SCORED_SCHEMA
    )
    assert [tuple(row) for row in calibration(score_curve(tied_df)).collect()] == [
        (1, 5, 0.5, 0.4)
    ]
    metrics_by_percent = {
        row[0]: row[1:] for row in capacity_curve(tied_df, ["id"]).collect()
    }
    assert [metrics_by_percent[percent] for percent in (10, 30, 50)] == [
        (0, 0, 0.0, None),
        (2, 2, 1.0, 1.0),
        (2, 2, 1.0, 1.0),
    ]
    assert compute_score_psi(tied_df, ScoreBaseline.fit(tied_df)).first().psi == 0


def test_capacity_curve_matches_global_ranking(sliced_spark):
    rng = random.Random(2)
    rows = [
        (n, "p", rng.choice([0.5, round(rng.random(), 2)]), rng.random() < 0.4)
        for n in range(250)
    ]
    outcomes = [row[3] for row in sorted(rows, key=lambda row: (-row[2], row[0]))]
    sizes = {
        percent: round(Fraction(percent * len(rows), 100)) for percent in range(5, 61)
    }
    actual = capacity_curve(
        create_local_df(sliced_spark, rows, SCORED_SCHEMA), ["id"]
    ).collect()
    assert [row[:3] for row in actual] == [
        (percent, size, sum(outcomes[:size])) for percent, size in sizes.items()
    ]


def test_drift_score_is_in_standard_deviations_and_null_for_all_null_column(
    sliced_spark,
):
    rows = [("a", float(n), 1.0) for n in range(7)] + [
        ("b", n + 3.0, None) for n in range(7)
    ]
    df = create_local_df(
        sliced_spark, rows, "code_presentation string, x double, y double"
    )
    drift_df = (
        input_drift(df, ["x", "y"], [])
        .where("code_presentation = 'b'")
        .drop("code_presentation")
    )
    assert_same_rows(
        drift_df.collect(),
        [
            ("x", "wasserstein", 1.5, True, 0.5),
            ("y", "jensen_shannon", None, False, 0.5),
        ],
    )


def test_drift_between_tables_is_detected_only_for_changed_feature(frame):
    rows = compute_drift_between(
        frame, with_columns(frame, studied_credits="studied_credits + 30")
    ).collect()
    assert len(rows) == 20 and [row.feature for row in rows if row.drift_score > 0] == [
        "studied_credits"
    ]


def test_alert_severities(spark):
    performance = create_local_df(
        spark,
        [
            ("fine", 0.7, 0.5, 0.35, 500, 500),
            ("poor", 0.69, 0.3, 0.1, 30, 70),
            ("unknown", None, 0.5, 0.2, 5, 5),
        ],
        "code_presentation string, roc_auc double, recall double, flag_rate double, tp int, fn int",
    )
    stability = create_local_df(
        spark, [("fine", 0.1), ("poor", 0.25)], "code_presentation string, psi double"
    )
    gaps = [
        ("fine", "gender", 0.08, 0.3),
        ("poor", "gender", 0.08, 0.01),
        ("poor", "imd_band", None, 0.05),
    ]
    fairness = create_local_df(
        spark,
        [(batch, "mitigated", *values) for batch, *values in gaps],
        FAIRNESS_SCHEMA,
    )
    alerts = build_alerts(performance, stability, fairness, fairness)
    expected = [
        *(("fine", rule, "low", "warning") for rule in ("score_psi", "gender_gap")),
        *(
            ("poor", rule, "high", "alert")
            for rule in ("auc_floor", "score_psi", "gender_gap")
        ),
        *(
            ("poor", rule, "medium", "alert")
            for rule in ("recall_drop", "flag_rate_band")
        ),
        ("running_total", "gender_gap", "high", "alert"),
    ]
    assert_same_rows(
        alerts.select("alert_scope", "rule_name", "severity", "scope_status").collect(),
        expected,
    )


def test_consecutive_breach_counts_increment_and_reset(spark):
    aucs = [0.6, 0.6, None, 0.6, 0.7, 0.6, 0.6]
    gaps = [0.1, 0.2, 0.3, 0.3, None, 0.1, 0.2]
    performance = create_local_df(
        spark, zip("abcdefg", aucs), "code_presentation string, roc_auc double"
    )
    fairness = create_local_df(
        spark,
        [(batch, "mitigated", "gender", gap) for batch, gap in zip("abcdefg", gaps)],
        FAIRNESS_SCHEMA,
    )
    rows = (
        find_consecutive_breaches(performance, fairness)
        .orderBy("signal_name", "code_presentation")
        .collect()
    )
    assert [row.streak for row in rows] == [1, 2, 0, 1, 0, 1, 2, 1, 2, 3, 1, 0, 1, 2]
    assert [row.code_presentation for row in rows if row.escalate] == ["b", "g", "c"]


@pytest.mark.parametrize(
    "challenger, verdict",
    [
        ((0.755, 0.44, True), ([], True, True)),
        ((0.8, 0.5, False), (["fairness"], True, False)),
        ((0.74, 0.4, True), (["auc", "recall"], False, False)),
        ((None, 0.45, True), ([], True, True)),
    ],
)
def test_challenger_promotion_decision(spark, challenger, verdict):
    metrics_schema = "champion_auc double, champion_recall double, challenger_auc double, challenger_recall double"
    comparison = create_local_df(
        spark, [(0.76, 0.45, *challenger)], f"{metrics_schema}, gate_pass boolean"
    )
    assert decide(comparison).first()[5:] == verdict


def test_approximate_thresholds_are_within_rank_error_tolerance(spark):
    scores = spark.range(200_000).selectExpr(
        "id < 3 AS tiny", "if(id % 3 = 0, 0.5D, abs(sin(id))) AS risk_score"
    )
    groups = scores.toPandas().groupby("tiny")["risk_score"]
    rows = approximate_thresholds(scores, ["tiny"]).collect()
    assert len(rows) == 6
    for is_tiny, percent, num_learners, threshold in rows:
        values = groups.get_group(is_tiny)
        target_rank = num_learners * percent / 100
        tolerance = num_learners / 1000 + 1
        assert num_learners == len(values)
        assert (
            (values > threshold).sum() - tolerance
            <= target_rank
            <= (values >= threshold).sum() + tolerance
        )
