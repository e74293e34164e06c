import math
import re
import threading
import time
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from staycourse.columns import (
    LEARNER_RUN_KEYS,
    MODEL_INPUTS,
    PROTECTED_ATTRIBUTES,
    TARGET,
    WITHDRAWAL_LABEL,
)
from staycourse.errors import BadData, PrivacyViolationError, ReleaseBlocked
from staycourse.modelling import fitting, validation
from staycourse.modelling.baselines import baseline_scores
from staycourse.modelling.fair_training import reweighted_scores
from staycourse.modelling.fitting import ModelSpec, Trainer
from staycourse.modelling.preprocessing import Preprocessing
from staycourse.modelling.registry import ModelRegistry
from staycourse.modelling.scoring import with_contributions
from staycourse.modelling.search import (
    QUICK_TRIAL_COUNTS,
    FULL_TRIAL_COUNTS,
    sample_model_configs,
    search,
)
from staycourse.modelling.sensitivity import (
    ACTIVITY_COUNT_COLUMNS,
    compute_noise_sensitivity,
)
from staycourse.modelling.splits import (
    TRAINING_FILTER,
    require_disjoint_learners,
    with_folds,
    with_temporal_split,
)
from staycourse.modelling.trees import Node, TreeEnsemble
from staycourse.operators.frames import with_columns
from staycourse.policy import Thresholds
from staycourse.runtime import create_local_df, materialize
from staycourse.sources.workspace import Workspace
from tests.support import assert_same_rows, pairwise_auc, predict_risk_scores

SHAPLEY_FEATURES = ("a", "b", "c", "code_module_X", "code_module_Y")


def make_random_tree(tree_id, depth, rng):
    nodes = {}

    def build_subtree(levels):
        node_id = len(nodes)
        nodes[node_id] = Node(
            tree_id,
            node_id,
            -1,
            -1,
            "leaf",
            0.0,
            False,
            rng.normal(),
            int(rng.integers(1, 50)),
        )
        if levels:
            left, right = (
                build_subtree(n)
                for n in rng.permutation([levels - 1, min(levels - 1, 1)])
            )
            split_rule = (
                str(rng.choice(SHAPLEY_FEATURES)),
                rng.random(),
                rng.random() < 0.5,
            )
            nodes[node_id] = Node(
                tree_id,
                node_id,
                left,
                right,
                *split_rule,
                0.0,
                nodes[left].cover + nodes[right].cover,
            )
        return node_id

    build_subtree(depth)
    return nodes


def expected_leaf_value(tree, node, row, known_features):
    if node.left_no == -1:
        return node.leaf_value
    children = [tree[node.left_no], tree[node.right_no]]
    if node.feature not in known_features:
        return (
            sum(
                child.cover * expected_leaf_value(tree, child, row, known_features)
                for child in children
            )
            / node.cover
        )
    go_left = (
        node.missing_left
        if math.isnan(row[node.feature])
        else row[node.feature] < node.split_value
    )
    return expected_leaf_value(tree, children[not go_left], row, known_features)


def test_contributions_match_exact_shapley_values_for_shallow_and_deep_trees():
    rng = np.random.default_rng(5)
    trees = [
        make_random_tree(tree_id, depth, rng)
        for tree_id, depth in enumerate([0, 1, 4, 8, 11])
    ]
    model = TreeEnsemble(node for tree in trees for node in tree.values())
    batch = {
        name: np.where(rng.random(12) < 0.3, np.nan, rng.random(12)) for name in "abc"
    }
    batch["code_module"] = np.resize([-1.0, 0.0, 1.0], 12)
    margins = model.margins(batch)
    effects = model.effects(batch)

    for i in range(12):
        row = {name: batch[name][i] for name in "abc"} | {
            SHAPLEY_FEATURES[3 + n]: batch["code_module"][i] == n for n in (0, 1)
        }
        payoffs = {
            frozenset(subset): sum(
                expected_leaf_value(tree, tree[0], row, subset) for tree in trees
            )
            for size in range(6)
            for subset in combinations(SHAPLEY_FEATURES, size)
        }
        a, b, c, x, y = (
            sum(
                (payoffs[subset | {f}] - payoffs[subset])
                / 5
                / math.comb(4, len(subset))
                for subset in payoffs
                if f not in subset
            )
            for f in SHAPLEY_FEATURES
        )
        assert [
            effects[name][i] for name in ("a", "b", "c", "code_module")
        ] == pytest.approx([a, b, c, x + y])
        assert (margins[i], model.base_value) == pytest.approx(
            (payoffs[frozenset(SHAPLEY_FEATURES)], payoffs[frozenset()])
        )


@pytest.fixture(scope="module")
def trainer(split):
    return Trainer(split)


@pytest.fixture(scope="module")
def fitted(trainer):
    hyperparams = {
        "logistic_regression": {"regParam": 0.01},
        "random_forest": {"numTrees": 4, "maxDepth": 9},
        "boosted_trees": {"maxIter": 3, "maxDepth": 4},
    }
    return trainer.fit_many(
        {
            name: (ModelSpec(name, params), TRAINING_FILTER)
            for name, params in hyperparams.items()
        }
    )


@pytest.mark.parametrize(
    "algorithm", ["logistic_regression", "random_forest", "boosted_trees"]
)
def test_reloaded_model_reproduces_scores_and_contributions_sum_to_margin(
    spark, split, fitted, algorithm
):
    registry = ModelRegistry(Workspace(spark))
    version = registry.register(
        fitted[algorithm].portable(spark), Thresholds(0.5, {"F": 0.4})
    ).version
    reloaded = registry.load(version)
    scored_df = (
        fitted[algorithm]
        .score(split, MODEL_INPUTS)
        .withColumnRenamed("risk_score", "direct")
    )
    rows = with_contributions(scored_df, reloaded.model).collect()
    assert (reloaded.stage, reloaded.thresholds) == (
        "Staging",
        Thresholds(0.5, {"F": 0.4}),
    )
    assert max(abs(row.risk_score - row.direct) for row in rows) < 1e-9
    assert (
        max(
            abs(reloaded.model.base_value + sum(row.contributions) - row.margin)
            for row in rows
        )
        < 1e-9
    )


def test_preprocessing_round_trips_through_save_and_load(spark, fitted):
    workspace = Workspace(spark)
    preprocessing = fitted["boosted_trees"].preprocessing
    preprocessing.save(workspace.files, workspace.path("statistics.json"))
    assert (
        Preprocessing.load(workspace.files, workspace.path("statistics.json"))
        == preprocessing
    )


def test_release_to_production_requires_passing_fairness_gate(spark, deployed):
    registry = ModelRegistry(Workspace(spark))
    registry.register(deployed.model, deployed.thresholds)
    registry.register(deployed.model, deployed.thresholds, role="challenger")
    gate_results = [
        {"attribute": name, "passed": True} for name in PROTECTED_ATTRIBUTES
    ]
    with pytest.raises(ReleaseBlocked, match="imd_band"):
        registry.release(2, gate_results[:-1])
    assert (registry.load(2).stage, registry.champion().version) == ("Staging", 1)
    registry.release(2, gate_results)
    assert (registry.load(2).stage, registry.champion().version) == ("Production", 2)
    registry.archive(2, "superseded")
    assert registry.champion().version == 1
    with pytest.raises(ReleaseBlocked, match="archived"):
        registry.release(2, gate_results)
    with pytest.raises(FileNotFoundError):
        registry.record_gate(3, gate_results)
    assert registry.load(2).stage == "Archived"


def test_failed_data_quality_checks_block_release(spark, deployed):
    registry = ModelRegistry(Workspace(spark))
    registry.register(deployed.model, deployed.thresholds, objections=["unique(*)"])
    with pytest.raises(ReleaseBlocked, match="refused"):
        registry.release(
            1, [{"attribute": name, "passed": True} for name in PROTECTED_ATTRIBUTES]
        )


@pytest.mark.parametrize(
    "column", [TARGET, "final_result", "date_unregistration", "id_student", "gender"]
)
def test_outcomes_and_protected_attributes_are_rejected_as_features(column):
    with pytest.raises(PrivacyViolationError):
        ModelSpec("boosted_trees", inputs=("clicks_wk1", column))


def test_full_search_samples_distinct_configs_deterministically():
    specs = sample_model_configs(FULL_TRIAL_COUNTS)
    assert len(
        {spec.describe() for spec in specs}
    ) == 44 and specs == sample_model_configs(FULL_TRIAL_COUNTS)


def test_quick_search_samples_full_size_ensembles():
    ensembles = [
        spec.settings
        for spec in sample_model_configs(QUICK_TRIAL_COUNTS)
        if spec.algorithm != "logistic_regression"
    ]
    assert (
        len(ensembles) == 4
        and min(params.get("numTrees") or params["maxIter"] for params in ensembles)
        >= 200
    )


def test_holdout_auc_is_stable_across_partition_counts(split):
    specs = {
        "forest": ModelSpec("random_forest", {"numTrees": 30}),
        "regression": validation.DEFAULT_LOGISTIC_REGRESSION,
    }
    aucs = {}
    for num_partitions in (1, 4):
        repartitioned_df = materialize(split.repartition(num_partitions))
        assert repartitioned_df.rdd.getNumPartitions() == num_partitions
        for name, model in (
            Trainer(repartitioned_df)
            .fit_many({n: (spec, TRAINING_FILTER) for n, spec in specs.items()})
            .items()
        ):
            scores = model.score(split.where("is_holdout"), [TARGET]).toPandas()
            aucs[name, num_partitions] = pairwise_auc(
                scores["risk_score"], scores[TARGET]
            )
    assert (
        0.72 < aucs["regression", 4] == pytest.approx(aucs["regression", 1], abs=1e-4)
    )
    assert 0.72 < aucs["forest", 4] == pytest.approx(aucs["forest", 1], abs=0.02)


def test_max_rows_downsamples_training_data_but_not_scoring_data(spark, split):
    model = Trainer(split, max_rows=500).fit(
        ModelSpec("boosted_trees", {"maxIter": 1}), TRAINING_FILTER
    )
    assert model.portable(spark).nodes[0].cover == pytest.approx(500, rel=0.15)
    assert model.score(split, []).count() == split.count()


@pytest.fixture
def rows_per_task(monkeypatch):
    """Record the training row count per partition for each model fit."""
    partition_sizes, original_fit = [], fitting._fit

    def spy_fit(assembled_df, spec):
        partition_sizes.append(
            [
                row["count"]
                for row in assembled_df.groupBy(F.spark_partition_id())
                .count()
                .collect()
            ]
        )
        return original_fit(assembled_df, spec)

    monkeypatch.setattr(fitting, "_fit", spy_fit)
    return partition_sizes


def test_boosting_fits_all_rows_deterministically_in_minimal_partitions(
    spark, split, rows_per_task
):
    trainer = Trainer(materialize(split.repartition(4)))
    spec = ModelSpec(
        "boosted_trees", {"maxIter": 2, "maxDepth": 2, "subsamplingRate": 0.6}
    )
    first, second = (
        trainer.fit(spec, TRAINING_FILTER).portable(spark).nodes for _ in range(2)
    )
    assert (
        rows_per_task == 2 * [[split.where(TRAINING_FILTER).count()]]
        and first == second
    )


def test_search_runs_cross_validation_concurrently_with_early_stopping(spark, split):
    trial_counts = {"logistic_regression": 2}
    cv_started = threading.Event()

    class BlockingTrainer(Trainer):
        def stopped_early(self, spec, row_filter):
            assert spec != sample_model_configs(trial_counts)[0] or cv_started.wait(20)
            return spec

        def out_of_fold(self, *args):
            cv_started.set()
            return super().out_of_fold(*args)

    assert (
        search(
            Workspace(spark), BlockingTrainer.for_tuning(split), trial_counts
        ).scores.count()
        == split.count()
    )


@pytest.mark.parametrize(
    "flat_from, most, length, fits",
    [
        (20, 300, 20, [50]),
        (70, 300, 70, [50, 200]),
        (300, 300, 176, [50, 200]),
        (300, 120, 120, [50, 120]),
    ],
)
def test_find_best_tree_count_avoids_redundant_fits(flat_from, most, length, fits):
    losses = [1 + 0.5 * math.exp(-min(n, flat_from) / 31.4) for n in range(1, 301)]
    requested_counts = []

    def get_losses(num_trees):
        requested_counts.append(num_trees)
        return losses[:num_trees]

    assert (fitting.find_best_tree_count(get_losses, most), requested_counts) == (
        length,
        fits,
    )


def test_shorter_boosted_ensemble_is_prefix_of_longer_one(spark, trainer):
    params = {"maxDepth": 2, "subsamplingRate": 0.6, "featureSubsetStrategy": "0.7"}
    fit_jobs = {
        num_trees: (
            ModelSpec("boosted_trees", {**params, "maxIter": num_trees}),
            TRAINING_FILTER,
        )
        for num_trees in (3, 6)
    }
    short_nodes, long_nodes = (
        model.portable(spark).nodes for model in trainer.fit_many(fit_jobs).values()
    )
    assert short_nodes == long_nodes[: len(short_nodes)] != long_nodes


def test_concurrent_random_forest_fits_are_limited(trainer, monkeypatch):
    active_fits, concurrency_samples = set(), []

    def fake_fit(estimator, _):
        active_fits.add(estimator.uid)
        concurrency_samples.append(len(active_fits))
        time.sleep(1)
        active_fits.remove(estimator.uid)

    monkeypatch.setattr(fitting.RandomForestClassifier, "fit", fake_fit)
    trainer.fit_many(
        {
            seed: (ModelSpec("random_forest", seed=seed), TRAINING_FILTER)
            for seed in range(6)
        }
    )
    assert len(concurrency_samples) == 6 and max(concurrency_samples) <= 3


def test_max_rows_caps_forest_training_data_regardless_of_input_size(
    split, rows_per_task
):
    for copies in (1, 6):
        replicated_df = with_columns(split, copy=f"explode(sequence(1, {copies}))")
        scaled_df = materialize(
            with_columns(
                replicated_df, learner_key="concat(learner_key, copy)"
            ).repartition(4)
        )
        Trainer(scaled_df, max_rows=1000).fit(
            ModelSpec("random_forest", {"numTrees": 2, "maxDepth": 2}), TRAINING_FILTER
        )
    assert list(map(sum, rows_per_task)) == pytest.approx([1000, 1000], rel=0.15)


def test_seed_stability_reports_every_seed_for_logistic_regression(trainer):
    runs = validation.seed_stability(trainer, validation.DEFAULT_LOGISTIC_REGRESSION)
    assert [run["seed"] for run in runs] == [1, 7, 2024] and runs[0][
        "auc_spread"
    ] == pytest.approx(0)


def test_folds_are_stratified_grouped_by_learner_and_independent_of_partitioning(
    sliced_spark, frame, split
):
    pdf = split.toPandas()
    max_rows_per_learner = pdf.groupby("learner_key").size().max()
    assert pdf.groupby("learner_key")[["fold", "inner_fold"]].nunique().max().max() == 1
    for fold_col, subset in (("fold", pdf), ("inner_fold", pdf[~pdf["is_holdout"]])):
        for _, stratum in subset.groupby(TARGET):
            assert (
                stratum[fold_col].value_counts() - len(stratum) / 5
            ).abs().max() <= 2 * max_rows_per_learner
    columns = [*LEARNER_RUN_KEYS, "fold"]
    assert_same_rows(
        with_folds(frame.repartition(3)).select(columns).collect(),
        split.select(columns).collect(),
    )
    with pytest.raises(BadData):
        require_disjoint_learners(
            with_columns(split, is_holdout="code_presentation = '2025J'")
        )


def test_temporal_split_drops_learners_seen_in_training(spark):
    rows = [
        ("a", "2024B", "train"),
        ("a", "2025J", "dropped"),
        ("b", "2025J", "test"),
        ("c", "2024J", "train"),
    ]
    df = create_local_df(spark, rows, "learner_key string, code_presentation string")
    assert_same_rows(with_temporal_split(df).collect(), rows)
    assert {
        row.split_role
        for row in with_temporal_split(
            df.where("code_presentation = '2025J'")
        ).collect()
    } == {"test"}


def test_out_of_fold_scores_rank_well_without_label_leakage(split):
    scores = validation.compute_out_of_fold_flags(split).toPandas()
    assert (
        len(scores) == split.count()
        and pairwise_auc(scores["risk_score"], scores[TARGET]) > 0.75
    )
    assert scores["risk_score"].mean() == pytest.approx(scores[TARGET].mean(), abs=0.01)
    assert scores["threshold"].to_numpy() == pytest.approx(
        scores["risk_score"].quantile(0.75)
    )

    flipped_df = with_columns(
        split, **{TARGET: f"if(fold = 2, 1 - {TARGET}, {TARGET})"}
    )
    flipped_scores = (
        validation.compute_out_of_fold_flags(flipped_df).where("fold = 2").toPandas()
    )
    assert sorted(flipped_scores["risk_score"]) == pytest.approx(
        sorted(scores[scores["fold"] == 2]["risk_score"]), abs=1e-6
    )


def test_out_of_time_validation(frame):
    scored_df, metrics = validation.out_of_time(frame)
    pdf = scored_df.toPandas()
    assert set(pdf["code_presentation"]) == {"2025J"} and "AAA" in set(
        pdf["code_module"]
    )
    assert (
        0.75
        < metrics["roc_auc"]
        == pytest.approx(pairwise_auc(pdf["risk_score"], pdf[TARGET]))
    )
    assert pdf["flagged"].equals(pdf["risk_score"] >= pdf["risk_score"].quantile(0.75))
    assert validation.out_of_time(frame.where("code_presentation = '2025J'"))[
        0
    ].isEmpty()


def test_baseline_flag_counts_match_capacity(trainer):
    pdf = baseline_scores(trainer).toPandas()
    holdout = dict(list(pdf[pdf["is_holdout"]].groupby("baseline")))
    capacity = math.ceil(len(holdout["random"]) / 4)
    assert pdf.groupby("baseline")["flagged"].sum().to_dict() == dict.fromkeys(
        holdout, capacity
    ) | {"majority": 0}
    aucs = {
        name: pairwise_auc(scores["risk_score"], scores[TARGET])
        for name, scores in holdout.items()
    }
    assert aucs["majority"] == 0.5 == pytest.approx(aucs["random"], abs=0.08)
    assert min(aucs["registration_only"], aucs["first_assessment_only"]) > 0.55


@pytest.mark.slow
def test_reweighting_equalises_expected_recall(trainer):
    pdf = reweighted_scores(trainer).toPandas()
    holdout = pdf[pdf["is_holdout"]]
    recalls = (
        pdf[~pdf["is_holdout"] & (pdf[TARGET] == 1)]
        .groupby("gender")["fair_score"]
        .mean()
    )
    assert recalls["F"] == pytest.approx(recalls["M"], abs=0.015)
    assert pairwise_auc(holdout["fair_score"], holdout[TARGET]) > 0.75
    assert (
        pdf["flagged"].sum() == holdout["flagged"].sum() == math.ceil(len(holdout) / 4)
    )
    assert (
        holdout[holdout["flagged"]]["fair_score"].min()
        >= holdout[~holdout["flagged"]]["fair_score"].max()
    )


def test_auc_is_stable_across_seeds(trainer):
    runs = validation.seed_stability(trainer)
    assert [run["seed"] for run in runs] == [1, 7, 2024]
    assert all(run["roc_auc"] > 0.72 and 0 < run["auc_spread"] < 0.03 for run in runs)


@pytest.mark.slow
def test_choose_target_selects_higher_auc_target(frame):
    targets = {row["target"]: row for row in validation.choose_target(frame)}
    assert (
        targets[TARGET]["auc_mean"] - 0.03 > targets[WITHDRAWAL_LABEL]["auc_mean"] > 0.6
    )
    assert (targets[TARGET]["chosen"], targets[WITHDRAWAL_LABEL]["chosen"]) == (
        True,
        False,
    )
    assert 12 < int(re.search(r"maxIter=(\d+)", targets[TARGET]["settings"])[1]) < 300


def test_noise_sensitivity_matches_monte_carlo_simulation(frame, deployed):
    pdf = frame.toPandas()
    rng = np.random.default_rng(4)
    threshold = deployed.thresholds.single
    base_scores = predict_risk_scores(deployed.model, pdf)
    for actual in compute_noise_sensitivity(frame, deployed.model, threshold).collect():
        trials = []
        for _ in range(25):
            factors = (
                1
                + rng.uniform(-1, 1, (len(pdf), len(ACTIVITY_COUNT_COLUMNS)))
                * actual.noise_percent
                / 100
            )
            noisy = pdf.assign(**(pdf[list(ACTIVITY_COUNT_COLUMNS)] * factors).round())
            noisy_scores = predict_risk_scores(
                deployed.model,
                noisy.assign(active_days_0_29=noisy["active_days_0_29"].clip(upper=30)),
            )
            flip_rate = (
                (noisy_scores >= threshold) != (base_scores >= threshold)
            ).mean()
            trials.append(
                (
                    pairwise_auc(noisy_scores, pdf[TARGET]),
                    flip_rate,
                    np.abs(noisy_scores - base_scores).mean(),
                )
            )
        assert (actual.learners, actual.base_auc) == pytest.approx(
            (len(pdf), pairwise_auc(base_scores, pdf[TARGET]))
        )
        assert (
            np.abs(np.array(actual[3:]) - np.mean(trials, axis=0))
            < 5 * np.std(trials, axis=0)
        ).all()
