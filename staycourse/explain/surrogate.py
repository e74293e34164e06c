"""LIME-style explanations: a weighted linear surrogate model fitted around each learner (Ribeiro et al., 2016).

Each neighbour keeps about half of the learner's features and samples the rest from the population. A *rule* states
which side of a population decile a feature falls on. Rules are chosen by forward selection on the neighbours' scores
and then fitted jointly, so each weight is the risk added when its rule holds.
Spark computes the population statistics and distributes the learners, which are fitted independently.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from staycourse.columns import FEATURES, MODEL_INPUTS, MODULE_PREFIX
from staycourse.explain.contributions import (
    FEATURE_DISPLAY_NAMES,
    top_contributions_sql,
)
from staycourse.modelling.preprocessing import input_distributions
from staycourse.modelling.scoring import RiskModel, margins_to_risk
from staycourse.operators.frames import with_columns, summarise
from staycourse.operators.quantiles import compute_quantile_grid
from staycourse.runtime import collect_bounded

_PERCENTILES = 100
_KERNEL_WIDTH = 0.75 * len(MODEL_INPUTS) ** 0.5
_RIDGE_PENALTY = 1.0
_LEARNERS_PER_BATCH = 16


class Background(NamedTuple):
    """Background distribution: each feature's percentiles and non-null fraction, and each module's frequency."""

    percentiles: dict[str, np.ndarray]
    known_shares: dict[str, float]
    module_shares: dict[str, float]

    @classmethod
    def measure(cls, population: DataFrame) -> "Background":
        distributions = input_distributions(population, ["true"])
        grid = compute_quantile_grid(
            distributions,
            ["feature"],
            "value",
            range(_PERCENTILES + 1),
            _PERCENTILES,
            carry=["total_n"],
        )
        quantiles, counts = {}, {}
        for row in sorted(collect_bounded(grid, "the table of percentiles")):
            quantiles.setdefault(row.feature, []).append(row.quantile)
            counts[row.feature] = row.total_n
        module_counts = {
            name.removeprefix(MODULE_PREFIX): n
            for name, n in counts.items()
            if name not in FEATURES
        } or {"": 1}
        row_count = sum(module_counts.values())
        return cls(
            {name: np.array(quantiles.get(name, [0.0])) for name in FEATURES},
            {name: counts.get(name, 0) / row_count for name in FEATURES},
            {code: n / row_count for code, n in module_counts.items()},
        )

    def deciles(self, feature: str) -> np.ndarray:
        return np.unique(
            np.quantile(self.percentiles[feature], np.arange(1, 10) / 10).round(2)
        )

    def draw(self, size: int, rng: np.random.Generator) -> dict[str, np.ndarray]:
        samples = {
            "code_module": rng.choice(
                list(self.module_shares), size, p=list(self.module_shares.values())
            )
        }
        for name, values in self.percentiles.items():
            samples[name] = np.where(
                rng.random(size) < self.known_shares[name],
                rng.choice(values, size),
                np.nan,
            )
        return samples


def _forward_select(
    design: np.ndarray, risk: np.ndarray, feature_indices: np.ndarray, n_rules: int
) -> np.ndarray:
    """Greedily select, per learner, the ``n_rules`` candidates on distinct features that best explain ``risk``."""
    learner_idx = np.arange(len(design))
    selected = []
    basis = []
    residual_ss = np.einsum("lcn,lcn->lc", design, design)
    excluded = np.zeros(design.shape[:2], dtype=bool)
    for _ in range(n_rules):
        gain = np.matvec(design, risk) ** 2 / (residual_ss + _RIDGE_PENALTY)
        selected.append(np.where(excluded, -1, gain.round(10)).argmax(axis=1))
        excluded |= feature_indices == feature_indices[selected[-1], None]
        direction = design[learner_idx, selected[-1]]
        for basis_vector in basis:
            direction = (
                direction - np.vecdot(direction, basis_vector)[:, None] * basis_vector
            )
        basis.append(
            direction
            / np.maximum(np.linalg.norm(direction, axis=1, keepdims=True), 1e-6)
        )
        risk = risk - np.vecdot(risk, basis[-1])[:, None] * basis[-1]
        residual_ss -= np.matvec(design, basis[-1]) ** 2
    return np.stack(selected, axis=1)


def _condition_labels(number: int, edge: float) -> list[str]:
    conditions = (
        "known" if edge == np.inf else f"at most {edge:g}",
        f"above {edge:g}",
        "not known",
    )
    return [
        f"{FEATURE_DISPLAY_NAMES[MODEL_INPUTS[number]]}: {condition}"
        for condition in conditions
    ]


class _SurrogateExplainer:
    """Fits surrogates in small batches. All learners share one random sample, so results are deterministic."""

    def __init__(
        self,
        model: RiskModel,
        background: Background,
        rules: int,
        n_neighbours: int,
        seed: int,
    ):
        rng = np.random.default_rng(seed)
        self.model, self.rules = model, rules
        self.others = self._numeric(background.draw(n_neighbours, rng))
        self.keeps = rng.random(self.others.shape) < 0.5
        # Candidate 0 is the module. An infinite edge only separates non-null values from nulls.
        splits = [
            (i, edge)
            for i, name in enumerate(FEATURES, start=1)
            for edge in [*background.deciles(name), np.inf]
        ]
        self.input_of, self.edges = map(np.array, zip((0, np.inf), *splits))
        self.sides_of_others = self._sides(self.others)
        self.wordings = np.array(
            list(map(_condition_labels, self.input_of, self.edges)), dtype=object
        )

    def _numeric(self, rows) -> np.ndarray:
        """Return a matrix with one row per model input, encoding the module as its index in the model's modules."""
        module_indices = pd.Index(self.model.modules).get_indexer(rows["code_module"])
        return np.array(
            [
                module_indices,
                *(np.asarray(rows[name], dtype=float) for name in FEATURES),
            ]
        )

    def _sides(self, values: np.ndarray) -> np.ndarray:
        """Bin each sample per candidate: 0 at or below the edge, 1 above, 2 if null. The module keeps its index."""
        bins = np.where(
            np.isnan(values)[self.input_of],
            np.int16(2),
            values[self.input_of] > self.edges[:, None],
        )
        bins[0] = values[0]
        return bins

    def _fit(self, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each learner's selected candidates, their weights, and the R squared on held-out neighbours."""
        perturbed = np.where(
            self.keeps[:, None], inputs[:, :, None], self.others[:, None]
        ).reshape(len(inputs), -1)
        risk = margins_to_risk(
            self.model, self.model.margins(dict(zip(MODEL_INPUTS, perturbed)))
        ).reshape(inputs.shape[1], -1)
        kernel_weights = np.exp(-(~self.keeps).sum(axis=0) / (2 * _KERNEL_WIDTH**2))
        # Axes: learner, candidate, neighbour.
        rule_matches = self.keeps[self.input_of] | (
            self._sides(inputs).T[..., None] == self.sides_of_others
        )
        learner_idx, (train_idx, test_idx) = np.arange(len(rule_matches))[
            :, None
        ], np.array_split(np.arange(len(kernel_weights)), 2)

        def centre_and_weight(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
            values = values[..., indices[0] : indices[-1] + 1].astype(float)
            sample_weights = kernel_weights[indices]
            values -= (values @ sample_weights)[..., None] / sample_weights.sum()
            return values * np.sqrt(sample_weights)

        candidates = centre_and_weight(rule_matches, train_idx)
        target = centre_and_weight(risk, train_idx)
        selected = _forward_select(candidates, target, self.input_of, self.rules)
        design = candidates[learner_idx, selected]
        weights = np.linalg.solve(
            design @ design.mT + _RIDGE_PENALTY * np.eye(self.rules),
            design @ target[..., None],
        )[..., 0]
        test_target = centre_and_weight(risk, test_idx)
        residuals = test_target - np.vecmat(
            weights, centre_and_weight(rule_matches[learner_idx, selected], test_idx)
        )
        return (
            selected,
            weights,
            1
            - np.vecdot(residuals, residuals)
            / np.maximum(np.vecdot(test_target, test_target), 1e-12),
        )

    def explain(self, learners: pd.DataFrame, key: list[str]) -> pd.DataFrame:
        inputs = self._numeric(learners)
        batch_starts = range(0, len(learners), _LEARNERS_PER_BATCH)
        fits = [
            self._fit(inputs[:, start : start + _LEARNERS_PER_BATCH])
            for start in batch_starts
        ]
        selected, weights, fidelity = map(np.concatenate, zip(*fits))
        learner_idx = np.arange(len(learners)).repeat(self.rules)
        rule_order = np.argsort(-np.abs(weights), axis=1, kind="stable").ravel()
        candidate_idx = selected[learner_idx, rule_order]
        module_labels = (
            f"{FEATURE_DISPLAY_NAMES['code_module']}: " + learners["code_module"]
        ).to_numpy()
        feature_labels = self.wordings[
            candidate_idx, self._sides(inputs)[candidate_idx, learner_idx].clip(0, 2)
        ]
        return (
            learners[key]
            .iloc[learner_idx]
            .assign(
                rule_rank=np.tile(np.arange(1, self.rules + 1), len(learners)),
                feature=np.array(MODEL_INPUTS)[self.input_of[candidate_idx]],
                rule=np.where(
                    candidate_idx == 0, module_labels[learner_idx], feature_labels
                ),
                weight=weights[learner_idx, rule_order],
                fidelity=fidelity[learner_idx],
            )
        )


def surrogate_rules(
    df: DataFrame,
    key: Sequence[str],
    model: RiskModel,
    background: Background,
    rules: int = 6,
    n_neighbours: int = 1_000,
    seed: int = 42,
) -> DataFrame:
    """Return each row's ``rules`` with their ``weight`` in risk units. ``fidelity`` is the R squared of these rules.

    Half of the neighbours are used to select and fit the rules; the other half are held out to measure fidelity.
    """
    explainer = _SurrogateExplainer(model, background, rules, n_neighbours, seed)

    def explain_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return (explainer.explain(batch, list(key)) for batch in batches if len(batch))

    rule_fields = (
        "rule_rank int, feature string, rule string, weight double, fidelity double"
    )
    schema = f"{df.select(*key).schema.toDDL()}, {rule_fields}"
    return df.select(*dict.fromkeys([*key, *MODEL_INPUTS])).mapInPandas(
        explain_batches, schema
    )


def compute_surrogate_agreement(
    contributions: DataFrame,
    key: Sequence[str],
    model: RiskModel,
    background: Background,
    top_k: int = 3,
) -> DataFrame:
    """Measure per-row agreement between the surrogate and the feature contributions. Low agreement is a warning sign.

    ``shared`` counts the features that both methods rank in their ``top_k``, and ``same_direction`` counts
    the shared features whose effects have the same sign.
    """
    reasons = with_columns(
        contributions,
        reasons=f"{top_contributions_sql(top_k)}.feature",
        effects=f"{top_contributions_sql(top_k)}.effect",
    )
    rules = surrogate_rules(
        reasons, [*key, "reasons", "effects"], model, background, rules=top_k
    )
    return summarise(
        with_columns(
            rules, effect="get(effects, array_position(reasons, feature) - 1)"
        ),
        key,
        main_reason="max(reasons[0])",
        main_rule="min_by(rule, rule_rank)",
        shared="int(count(effect))",
        same_direction="int(count_if((effect > 0) = (weight > 0)))",
        fidelity="max(fidelity)",
    )
