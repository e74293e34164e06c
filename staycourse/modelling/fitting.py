"""Model training with Spark ML. Independent fits share one preprocessing statistics scan and run concurrently."""

import math
import threading
from collections import Counter
from collections.abc import Callable, Hashable, Iterable, Mapping, Sequence
from contextlib import nullcontext
from dataclasses import dataclass, field, replace
from functools import partial

from pyspark.ml import Model
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staycourse.columns import LEARNER_RUN_KEYS, MODEL_INPUTS, MODULE_PREFIX, TARGET
from staycourse.errors import BadData
from staycourse.functions.hashing import uniform
from staycourse.functions.sql import literal
from staycourse.modelling.linear import LinearModel, LinearTerm
from staycourse.modelling.preprocessing import (
    MISSING_PREFIX,
    Preprocessing,
    fit_preprocessing,
    require_safe_inputs,
)
from staycourse.modelling.registry import MAX_NODES
from staycourse.modelling.scoring import RiskModel
from staycourse.modelling.splits import NUM_FOLDS, TRAINING_FILTER
from staycourse.modelling.trees import Node, TreeEnsemble
from staycourse.operators.frames import union_all
from staycourse.policy import SEED
from staycourse.runtime import collect_bounded, run_concurrently, new_scratch_path
from staycourse.sources.files import HadoopFileSystem

# Approximate cap on training rows per fit, sampled by learner. All rows are still scored and evaluated.
MAX_FIT_ROWS = 2_000_000
# Boosting runs one job per level of each tree, and every task has a fixed overhead regardless of its row count.
ROWS_PER_BOOSTING_TASK = 100_000
MAX_CONCURRENT_FITS = 12
# A random forest caches a count per row and tree, and its long tasks delay the many short jobs of other fits.
MAX_CONCURRENT_FORESTS = 3
# Boosting has converged once this many additional trees fail to reduce the validation loss.
EARLY_STOPPING_ROUNDS = 15

# Shared by all trainers so the limits hold even when callers nest threads.
_FIT_SEMAPHORE = threading.BoundedSemaphore(MAX_CONCURRENT_FITS)
_FOREST_SEMAPHORE = threading.BoundedSemaphore(MAX_CONCURRENT_FORESTS)
_INITIAL_BOOSTING_ROUNDS = 50
_VALIDATION_FRACTION = 0.25
_LOSS_TOLERANCE = 1e-3

ESTIMATORS = {
    "logistic_regression": partial(LogisticRegression, tol=1e-3),
    "random_forest": RandomForestClassifier,
    "boosted_trees": GBTClassifier,
}


@dataclass(frozen=True)
class ModelSpec:
    """Training configuration. ``settings`` are Spark ML estimator parameters; ``label`` and ``weight`` are SQL."""

    algorithm: str
    settings: Mapping[str, object] = field(default_factory=dict)
    inputs: tuple[str, ...] = MODEL_INPUTS
    label: str = TARGET
    weight: str = "1D"
    balance_classes: bool = False
    seed: int = SEED

    def __post_init__(self):
        require_safe_inputs(self.inputs)

    @property
    def boosted(self) -> bool:
        return self.algorithm == "boosted_trees"

    def describe(self) -> str:
        params = {**self.settings, "balance_classes": self.balance_classes}
        return ", ".join(f"{name}={value}" for name, value in sorted(params.items()))


def _with_feature_vector(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    # Set the vector size in the metadata so Spark ML doesn't run a job to infer it.
    vector = array_to_vector(F.expr(f"array({', '.join(columns.values())})"))
    return df.select(
        "*", vector.alias("features", metadata={"ml_attr": {"num_attrs": len(columns)}})
    )


@dataclass(frozen=True)
class FittedModel:
    """A fitted Spark ML model and its preprocessing statistics."""

    recipe: ModelSpec
    preprocessing: Preprocessing
    model: Model

    @property
    def columns(self) -> dict[str, str]:
        return self.preprocessing.encoded(self.recipe.inputs)

    def probability(self) -> str:
        """Return a logistic regression's predicted probability as a SQL expression."""
        terms = (
            f"{literal(weight)} * {sql}"
            for weight, sql in zip(self.model.coefficients, self.columns.values())
        )
        return (
            f"(1 / (1 + exp(-({' + '.join([literal(self.model.intercept), *terms])}))))"
        )

    def score(self, df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        if self.recipe.algorithm == LinearModel.algorithm:
            return df.selectExpr(*keep_cols, f"{self.probability()} AS risk_score")
        # Copying drops the training summary, which references the session and can't be serialised to executors.
        predictions_df = self.model.copy().transform(
            _with_feature_vector(df, self.columns)
        )
        return predictions_df.select(
            *map(F.expr, keep_cols),
            vector_to_array("probability")[1].alias("risk_score"),
        )

    def portable(self, spark: SparkSession) -> RiskModel:
        """Export an equivalent model that takes raw inputs, for registration, serving and explanation."""
        return (
            self._linear()
            if self.recipe.algorithm == LinearModel.algorithm
            else self._trees(spark)
        )

    def _linear(self) -> LinearModel:
        weights = dict(zip(self.columns, self.model.coefficients.toArray().tolist()))
        terms = {}
        for name, stats in self.preprocessing.features.items():
            if name in weights:
                slope = weights[name]
                missing_weight = weights.get(MISSING_PREFIX + name, 0.0)
                mean = slope * stats.mean + missing_weight * stats.missing_share
                terms[name] = LinearTerm(
                    slope, slope * stats.median + missing_weight, mean
                )
        shares = self.preprocessing.module_shares
        module_weights = {
            code: weights.get(MODULE_PREFIX + code, 0.0) for code in shares
        }
        return LinearModel(
            self.model.intercept,
            terms,
            module_weights,
            sum(module_weights[code] * shares[code] for code in shares),
        )

    def _raw_test(self, column: str, threshold: float) -> tuple[str, float, bool]:
        """Convert a split on an encoded column to (feature, split value, whether nulls go left) on the raw input."""
        if column.startswith(MISSING_PREFIX):
            return column.removeprefix(MISSING_PREFIX), 1e308, False
        stats = self.preprocessing.features.get(column)
        return (
            column,
            math.nextafter(threshold, math.inf),
            stats is not None and stats.median <= threshold,
        )

    def _trees(self, spark: SparkSession) -> TreeEnsemble:
        path = new_scratch_path(spark, "model")
        self.model.save(path)
        HadoopFileSystem(spark, path).remove_at_exit(path)
        nodes_df = spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*")
        node_rows = collect_bounded(nodes_df, "the model", MAX_NODES)
        feature_names = list(self.columns)
        tree_weights = self.model.treeWeights
        nodes = []
        for row in node_rows:
            split, value = ("leaf", 0.0, False), 0.0
            if row.leftChild != -1:
                split = self._raw_test(
                    feature_names[row.split.featureIndex],
                    row.split.leftCategoriesOrThreshold[0],
                )
            elif self.recipe.algorithm == "random_forest":
                value = (
                    row.impurityStats[1] / sum(row.impurityStats) / len(tree_weights)
                )
            else:
                # Spark ML's GBT margin is half the log-odds.
                value = 2 * tree_weights[row.treeID] * row.prediction
            nodes.append(
                Node(
                    row.treeID,
                    row.id,
                    row.leftChild,
                    row.rightChild,
                    *split,
                    value,
                    row.rawCount,
                )
            )
        return TreeEnsemble(nodes, self.recipe.algorithm)


def _select_training_columns(assembled: DataFrame, recipe: ModelSpec) -> DataFrame:
    weight = recipe.weight
    if recipe.balance_classes:
        positive_rate = literal(assembled.selectExpr(f"avg({recipe.label})").first()[0])
        weight = f"{weight} * 0.5D / if({recipe.label} = 1, {positive_rate}, 1 - {positive_rate})"
    return assembled.select(
        "features",
        F.expr(f"double({recipe.label})").alias(
            "label", metadata={"ml_attr": {"type": "nominal", "num_vals": 2}}
        ),
        F.expr(f"{weight} AS weight"),
    )


def _fit(assembled: DataFrame, recipe: ModelSpec) -> Model:
    """Fit on imputed, unscaled inputs. Trees don't need scaling, and logistic regression standardises internally."""
    estimator = ESTIMATORS[recipe.algorithm](weightCol="weight", **recipe.settings)
    if estimator.hasParam("seed"):
        estimator.setSeed(recipe.seed)
    with (
        _FOREST_SEMAPHORE if recipe.algorithm == "random_forest" else nullcontext()
    ), _FIT_SEMAPHORE:
        return estimator.fit(_select_training_columns(assembled, recipe))


def _with_tree_count(recipe: ModelSpec, num_trees: int) -> ModelSpec:
    return replace(recipe, settings={**recipe.settings, "maxIter": num_trees})


def _estimate_required_trees(losses: Sequence[float]) -> float:
    """Estimate the tree count at convergence, assuming loss improvements keep decaying at their latest rate."""
    if len(losses) <= 2 * EARLY_STOPPING_ROUNDS:
        return len(losses)
    first, middle, last = losses[
        -1 - 2 * EARLY_STOPPING_ROUNDS :: EARLY_STOPPING_ROUNDS
    ]
    previous_gain = first - middle
    latest_gain = middle - last
    min_gain = last * _LOSS_TOLERANCE
    if not previous_gain > latest_gain > min_gain > 0:
        return len(losses)
    return len(losses) + EARLY_STOPPING_ROUNDS * math.log(
        latest_gain / min_gain
    ) / math.log(previous_gain / latest_gain)


def find_best_tree_count(
    compute_losses: Callable[[int], Sequence[float]], most: int
) -> int:
    """Return the best tree count up to ``most``, where ``compute_losses(n)`` gives the loss after each of n trees.

    The candidate count doubles until the best loss is at least `EARLY_STOPPING_ROUNDS` trees from the end. Shorter fits
    are prefixes of longer ones, so a candidate that looks too small reuses a longer fit instead of being trained.
    """
    tree_counts = [min(_INITIAL_BOOSTING_ROUNDS, most)]
    while tree_counts[-1] < most:
        tree_counts.append(min(2 * tree_counts[-1], most))
    loss_history = []
    for num_trees in tree_counts:
        if len(loss_history) < num_trees:
            loss_history = compute_losses(
                next(
                    (
                        n
                        for n in tree_counts
                        if n >= max(num_trees, _estimate_required_trees(loss_history))
                    ),
                    most,
                )
            )
        losses = loss_history[:num_trees]
        best_count = next(
            n
            for n, loss in enumerate(losses, start=1)
            if loss <= min(losses) * (1 + _LOSS_TOLERANCE)
        )
        if best_count + EARLY_STOPPING_ROUNDS <= num_trees:
            return best_count
    return most


def build_fold_specs(
    specs: Mapping[str | int, ModelSpec], fold_col: str
) -> dict[tuple, tuple[ModelSpec, str]]:
    """Build the input for `Trainer.fit_many`: one fit per spec and fold, with that fold excluded from training."""
    return {
        (name, fold): (spec, f"{fold_col} != {fold}")
        for name, spec in specs.items()
        for fold in range(NUM_FOLDS)
    }


class Trainer:
    """Fits models on subsets of one materialised DataFrame, each defined by a SQL filter.

    Preprocessing statistics are computed once per subset and reused across models. Those for ``expected_filters``
    are computed in the same scan as the first subset requested. Subsets larger than ``max_rows`` are
    downsampled by learner to about that many rows for training.
    """

    def __init__(
        self,
        df: DataFrame,
        expected_filters: Iterable[str] = (),
        max_rows: int = MAX_FIT_ROWS,
    ):
        self.frame = df
        self._expected = tuple(expected_filters)
        self._max_rows = max_rows
        self._statistics: dict[str, Preprocessing] = {}
        self._measuring = threading.Lock()

    @classmethod
    def for_tuning(cls, split_df: DataFrame, max_rows: int = MAX_FIT_ROWS) -> "Trainer":
        """Create a trainer for cross-validation within the training set, followed by a refit on all of it."""
        return cls(
            split_df,
            [TRAINING_FILTER, *(f"inner_fold != {fold}" for fold in range(NUM_FOLDS))],
            max_rows,
        )

    def _measure(self, filters: Iterable[str]) -> None:
        with self._measuring:
            if uncached_filters := sorted(
                {*self._expected, *filters} - set(self._statistics)
            ):
                self._statistics |= fit_preprocessing(self.frame, uncached_filters)

    def _assemble(self, rows: str, inputs: Sequence[str], boosted: bool) -> DataFrame:
        if not (stats := self._statistics[rows]).rows:
            raise BadData("there are no rows to fit a model on")
        sample_filter = f"{uniform(literal('fit'), 'learner_key', seed=SEED)} < {literal(self._max_rows / stats.rows)}"
        train_df = self.frame.filter(rows).filter(sample_filter)
        num_partitions = math.ceil(
            min(stats.rows, self._max_rows) / ROWS_PER_BOOSTING_TASK
        )
        if boosted and self.frame.rdd.getNumPartitions() > num_partitions:
            # Sort because a seeded fit is only reproducible with a deterministic row order.
            train_df = train_df.repartition(
                num_partitions, *LEARNER_RUN_KEYS
            ).sortWithinPartitions(*LEARNER_RUN_KEYS)
        return _with_feature_vector(train_df, stats.encoded(inputs))

    def fit_many(
        self, fits: Mapping[Hashable, tuple[ModelSpec, str]]
    ) -> dict[Hashable, FittedModel]:
        """Fit models concurrently. A subset shared by several specs is read and assembled once."""
        self._measure(row_filter for _, row_filter in fits.values())
        subsets = {
            name: (row_filter, spec.inputs, spec.boosted)
            for name, (spec, row_filter) in fits.items()
        }
        usage_counts = Counter(subsets.values())
        assembled_dfs = {subset: self._assemble(*subset) for subset in usage_counts}
        cached_dfs = [
            assembled_dfs[subset].persist()
            for subset, count in usage_counts.items()
            if count > 1
        ]
        try:
            jobs = {
                name: partial(_fit, assembled_dfs[subsets[name]], spec)
                for name, (spec, _) in fits.items()
            }
            models = run_concurrently(self.frame.sparkSession, jobs)
        finally:
            for df in cached_dfs:
                df.unpersist()
        return {
            name: FittedModel(spec, self._statistics[row_filter], models[name])
            for name, (spec, row_filter) in fits.items()
        }

    def stopped_early(self, recipe: ModelSpec, rows: str) -> ModelSpec:
        """Return the spec with its tree count chosen by early stopping. Non-boosting specs are returned unchanged.

        `find_best_tree_count` validates on a quarter of the learners matching ``rows``. Spark ML's built-in early
        stopping has no patience setting and would stop at the first tree that doesn't improve the loss.
        """
        if recipe.algorithm != "boosted_trees":
            return recipe
        self._measure([rows])
        assembled_df = self._assemble(rows, recipe.inputs, boosted=True)
        validation_filter = f"{uniform(literal('stop'), 'learner_key', seed=recipe.seed)} < {_VALIDATION_FRACTION}"
        train_df = assembled_df.filter(f"NOT {validation_filter}")
        validation_df = _select_training_columns(
            assembled_df.filter(validation_filter), recipe
        )
        if train_df.isEmpty() or validation_df.isEmpty():
            raise BadData(
                "there are too few learners to tell when boosting should stop"
            )

        def compute_losses(num_trees: int) -> list[float]:
            return _fit(
                train_df, _with_tree_count(recipe, num_trees)
            ).evaluateEachIteration(validation_df)

        return _with_tree_count(
            recipe, find_best_tree_count(compute_losses, recipe.settings["maxIter"])
        )

    def fit(self, recipe: ModelSpec, rows: str) -> FittedModel:
        return self.fit_many({rows: (recipe, rows)})[rows]

    def held_out_scores(
        self,
        fold_models: Mapping[tuple, FittedModel],
        fold_col: str,
        keep_cols: Sequence[str],
    ) -> DataFrame:
        """Apply each model fitted from `build_fold_specs` to its held-out fold."""
        return union_all(
            model.score(
                self.frame.filter(f"{fold_col} = {fold}"),
                [*keep_cols, f"{literal(name)} AS recipe"],
            )
            for (name, fold), model in fold_models.items()
        )

    def out_of_fold(
        self,
        specs: Mapping[str | int, ModelSpec],
        fold_col: str,
        keep_cols: Sequence[str],
    ) -> DataFrame:
        """Score every row once per spec, excluding the row's fold from both training and preprocessing statistics."""
        return self.held_out_scores(
            self.fit_many(build_fold_specs(specs, fold_col)), fold_col, keep_cols
        )
