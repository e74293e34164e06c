import numpy as np
import pandas as pd
import pytest

from staycourse.columns import LEARNER_RUN_KEYS, TARGET, WEEK_DAY_RANGES
from staycourse.errors import SchemaMismatchError
from staycourse.explain.cases import find_illustrative_case
from staycourse.explain.counterfactuals import (
    ACTIONABLE,
    find_counterfactuals,
    compute_feature_caps,
)
from staycourse.explain.scenarios import (
    EDITABLE_FEATURES,
    max_active_days_sql,
    reconcile_features,
    simulate_changes,
)
from staycourse.explain.surrogate import (
    Background,
    compute_surrogate_agreement,
    surrogate_rules,
)
from staycourse.modelling.scoring import with_contributions
from staycourse.modelling.trees import TreeEnsemble
from staycourse.operators.frames import with_columns
from staycourse.queries.explanations import counterfactual_search, top_reasons
from staycourse.queries.serving import request_features
from staycourse.runtime import materialize
from staycourse.segments.model import SegmentModel
from tests.support import assert_matches_sql, assert_same_rows, predict_risk_scores

CAPPED_FEATURES = ["distinct_sites_0_29", "clicks_wk3", "clicks_wk4"]


@pytest.fixture(scope="module")
def explained(frame, deployed):
    return materialize(with_contributions(frame, deployed.model))


@pytest.fixture(scope="module")
def background(frame):
    return Background.measure(frame)


def make_stump(tree_id, feature, split_value, left_value):
    leaves = [
        (tree_id, n, -1, -1, "leaf", 0.0, False, value, 1)
        for n, value in ((1, left_value), (2, 0.0))
    ]
    return [(tree_id, 0, 1, 2, feature, split_value, True, 0.0, 2), *leaves]


def max_added_active_days(new, old):
    return (new["clicks_wk3"] - old["clicks_wk3"]).clip(upper=7) + (
        new["clicks_wk4"] - old["clicks_wk4"]
    ).clip(upper=9)


def recompute_derived_features(features):
    submit_rate = features["n_submitted_by_30"] / features["n_due_by_30"]
    return features.assign(
        clicks_0_29=features[list(WEEK_DAY_RANGES)].sum(axis=1),
        submit_rate_by_30=submit_rate,
    )


def is_feasible(new, old):
    active_days = new["active_days_0_29"]
    return (
        (active_days - old["active_days_0_29"] <= max_added_active_days(new, old))
        & active_days.between(
            (new[list(WEEK_DAY_RANGES)] > 0).sum(axis=1), new["clicks_0_29"]
        )
        & new["distinct_sites_0_29"].between(1, new["clicks_0_29"])
        & (new[list(ACTIONABLE)] >= old[list(ACTIONABLE)]).all(axis=1)
    )


def maximize_actionable_features(old, caps):
    """Set each actionable feature to its highest feasible value."""
    new = old.assign(
        n_submitted_by_30=old["n_due_by_30"],
        **old[CAPPED_FEATURES].clip(lower=caps, axis=1),
    )
    new = recompute_derived_features(
        new.assign(
            clicks_wk3=new["clicks_wk3"].where(
                old["first_active_day"] <= 20, old["clicks_wk3"]
            )
        )
    )
    active_days = (old["active_days_0_29"] + max_added_active_days(new, old)).clip(
        upper=new["clicks_0_29"].clip(upper=30)
    )
    sites = new["distinct_sites_0_29"].clip(upper=new["clicks_0_29"])
    return new.assign(active_days_0_29=active_days, distinct_sites_0_29=sites)


def test_counterfactuals_are_feasible_effective_and_found_for_solvable_requests(
    spark, odd_dir, deployed
):
    model = deployed.model
    threshold = deployed.thresholds.single
    requests = request_features(spark, odd_dir).toPandas().set_index("request_id")
    flagged = requests[
        (predict_risk_scores(model, requests) >= threshold)
        & (requests["clicks_0_29"] > 0)
    ]
    caps = np.floor(requests[CAPPED_FEATURES].quantile(0.95))
    options = (
        counterfactual_search(spark, odd_dir)
        .orderBy("request_id", "option_no")
        .toPandas()
    )

    old = flagged.loc[options["request_id"]].reset_index()
    new = recompute_derived_features(old.assign(**options[list(ACTIONABLE)]))
    assert is_feasible(new, old).all()
    assert (
        new[list(ACTIONABLE)]
        <= maximize_actionable_features(old, caps)[list(ACTIONABLE)]
    ).all(axis=None)
    assert (
        options["new_risk"].to_numpy() == pytest.approx(predict_risk_scores(model, new))
        and options["new_risk"].max() < threshold
    )

    per_request = options.groupby("request_id")
    assert (
        not options.duplicated(["request_id", *ACTIONABLE]).any()
        and options["option_no"].max() == 3
    )
    assert (per_request.cumcount() + 1 == options["option_no"]).all()
    assert per_request["new_risk"].is_monotonic_increasing.all()

    maximized = maximize_actionable_features(flagged, caps)
    solvable_ids = set(
        flagged.index[
            is_feasible(maximized, flagged)
            & (predict_risk_scores(model, maximized) < threshold)
        ]
    )
    assert solvable_ids and solvable_ids <= set(options["request_id"])


def test_illustrative_case_is_first_with_counterfactual_from_upper_quartile(
    explained, deployed
):
    model, threshold = deployed.model, 0.45
    candidates_df = explained.where(
        f"{TARGET} = 1 AND n_due_by_30 > 0 AND clicks_0_29 > 0 AND risk_score >= {threshold}"
    )
    options_df = find_counterfactuals(
        candidates_df,
        LEARNER_RUN_KEYS,
        model,
        threshold,
        compute_feature_caps(explained),
    )
    solvable_keys = {row[:3] for row in options_df.collect()}
    ranked_keys = [
        row[:3]
        for row in candidates_df.orderBy(
            candidates_df.risk_score.desc(), *LEARNER_RUN_KEYS
        ).collect()
    ]
    attempts, first_key = next(
        (n, key)
        for n, key in enumerate(ranked_keys[len(ranked_keys) // 4 :], start=1)
        if key in solvable_keys
    )
    assert find_illustrative_case(explained, model, threshold).first()[:6] == (
        len(ranked_keys),
        attempts,
        True,
        *first_key,
    )

    constant_model = TreeEnsemble(make_stump(0, "studied_credits", 1e9, 5.0))
    assert find_illustrative_case(explained, constant_model, threshold).first()[
        1:6
    ] == (25, False, *ranked_keys[len(ranked_keys) // 4])


def test_surrogate_recovers_rules_of_known_model(frame, background):
    bin_edge = background.deciles("clicks_wk2")[1]
    model = TreeEnsemble(
        [
            *make_stump(0, "clicks_wk2", bin_edge + 0.5, 1.0),
            *make_stump(1, "mean_score_by_30", -1.0, -0.4),
        ]
    )
    cases_df = frame.where(f"clicks_wk2 <= {bin_edge} AND mean_score_by_30 IS NULL")
    rules_df = surrogate_rules(cases_df, LEARNER_RUN_KEYS, model, background)
    rows = rules_df.collect()
    assert (
        len(rows) == 6 * cases_df.count() > 0
        and min(row.fidelity for row in rows) > 0.95
    )
    assert {
        (row.rule_rank, row.rule, row.weight > 0) for row in rows if row.rule_rank <= 2
    } == {
        (1, f"Online activity in week 2: at most {bin_edge:g}", True),
        (2, "Average mark so far: not known", False),
    }
    assert_same_rows(
        surrogate_rules(
            cases_df.repartition(3), LEARNER_RUN_KEYS, model, background
        ).collect(),
        rows,
    )


def test_reported_fidelity_matches_returned_rules(explained, deployed, background):
    """Parse the rules from their text alone and evaluate them on neighbours not used to fit the surrogate."""
    cases_df = materialize(
        explained.where(deployed.thresholds.single_flag())
        .orderBy(*LEARNER_RUN_KEYS)
        .limit(40)
    )
    rules_by_case = (
        surrogate_rules(cases_df, LEARNER_RUN_KEYS, deployed.model, background)
        .toPandas()
        .groupby(list(LEARNER_RUN_KEYS))
    )
    rng = np.random.default_rng(8)
    samples = pd.DataFrame(background.draw(2_000, rng))
    reported_fidelity = []
    measured_fidelity = []

    def evaluate_condition(values, condition):
        operator, _, operand = condition.rpartition(" ")
        if operand == "known":
            return values.isna() if operator else values.notna()
        return (
            values == operand
            if not operator
            else (
                values > float(operand)
                if operator == "above"
                else values <= float(operand)
            )
        )

    for case in cases_df.toPandas().to_dict("records"):
        neighbours = samples.apply(
            lambda column: column.where(
                rng.random(len(samples)) < 0.5, case[column.name]
            )
        )
        case_rules = rules_by_case.get_group(
            tuple(case[name] for name in LEARNER_RUN_KEYS)
        )
        surrogate_scores = sum(
            r.weight
            * evaluate_condition(neighbours[r.feature], r.rule.partition(": ")[2])
            for r in case_rules.itertuples()
        )
        risk_scores = predict_risk_scores(deployed.model, neighbours)
        reported_fidelity.append(case_rules["fidelity"].iloc[0])
        measured_fidelity.append(
            1 - np.var(risk_scores - surrogate_scores) / np.var(risk_scores)
        )
    assert (
        0.55
        < np.median(reported_fidelity)
        == pytest.approx(np.median(measured_fidelity), abs=0.05)
    )


def test_simulating_counterfactual_reproduces_its_risk(spark, data_dir, deployed):
    requests_df = materialize(
        request_features(spark, data_dir).where(
            "mean_score_by_30 > 0 AND n_submitted_by_30 > 0"
        )
    )
    consistent_df = reconcile_features(requests_df).intersect(requests_df)
    steps = {"distinct_sites_0_29": [0.0]}
    caps = compute_feature_caps(requests_df)
    key_columns = ["request_id", "clicks_wk1", "clicks_wk2"]
    proposed_df = find_counterfactuals(
        consistent_df, key_columns, deployed.model, 0.3, caps, 1, steps
    )
    options_df = materialize(
        proposed_df.where(f"active_days_0_29 <= {max_active_days_sql()}")
    )
    changes_df = options_df.select(
        "request_id", *set(ACTIONABLE) & set(EDITABLE_FEATURES)
    )
    simulated_df = simulate_changes(
        requests_df, changes_df, ["request_id"], deployed, SegmentModel({})
    )
    joined = simulated_df.join(
        options_df.selectExpr("request_id", "new_risk AS promised"), "request_id"
    ).toPandas()
    assert (joined["new_risk"] < joined["actual_risk"]).sum() > 50
    assert joined["new_risk"].to_numpy() == pytest.approx(joined["promised"].to_numpy())
    with pytest.raises(SchemaMismatchError, match="distinct_sites_0_29"):
        simulate_changes(
            requests_df,
            options_df.select("request_id", *ACTIONABLE),
            ["request_id"],
            deployed,
            SegmentModel({}),
        )


def test_counterfactual_proposes_minimum_required_submissions(frame):
    model = TreeEnsemble(make_stump(0, "n_submitted_by_30", 2.5, 3.0))
    case_df = with_columns(
        frame.where("distinct_sites_0_29 > 3").limit(1),
        n_due_by_30="7D",
        n_submitted_by_30="0D",
    )
    option = find_counterfactuals(
        case_df,
        LEARNER_RUN_KEYS,
        model,
        0.6,
        dict.fromkeys(CAPPED_FEATURES, 0),
        options=1,
    ).first()
    assert option.n_submitted_by_30 == 3


def test_surrogate_and_contributions_mostly_agree_on_deployed_model(
    explained, deployed, background
):
    flagged_df = explained.where(deployed.thresholds.single_flag())
    agreement = compute_surrogate_agreement(
        flagged_df, LEARNER_RUN_KEYS, deployed.model, background
    ).toPandas()
    assert len(agreement) == flagged_df.count() and agreement["shared"].mean() > 1.5
    assert agreement["same_direction"].sum() > 0.95 * agreement["shared"].sum()


def test_top_reasons_are_largest_contributions_with_unique_labels(spark, odd_dir):
    reasons_df = top_reasons(spark, odd_dir)
    assert_matches_sql(reasons_df.drop("reason"), "strongest_effects", odd_dir)
    features, labels = zip(*reasons_df.select("feature", "reason").distinct().collect())
    assert len(features) == len(set(features)) == len(set(filter(None, labels)))
