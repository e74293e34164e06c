"""A fitted logistic regression expressed in terms of raw inputs, so it can be served like a tree ensemble."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np


class LinearTerm(NamedTuple):
    """One feature's contribution to the margin: ``slope`` per unit, ``if_missing`` when null, ``mean`` on average."""

    slope: float
    if_missing: float
    mean: float


class LinearModel:
    """Logistic regression scorer that accepts the same batch format as `TreeEnsemble`."""

    algorithm = "logistic_regression"
    margin_is_log_odds = True

    def __init__(
        self,
        intercept: float,
        terms: Mapping[str, Sequence[float]],
        module_weights: Mapping[str, float],
        mean_module_weight: float,
    ):
        self.intercept = intercept
        self.terms = {name: LinearTerm(*term) for name, term in terms.items()}
        self.module_weights = dict(module_weights)
        self.mean_module_weight = mean_module_weight
        self.modules = list(module_weights)
        self.inputs = ["code_module", *terms]
        self.base_value = (
            intercept
            + mean_module_weight
            + sum(term.mean for term in self.terms.values())
        )

    def parameters(self) -> dict:
        names = (
            "algorithm",
            "intercept",
            "terms",
            "module_weights",
            "mean_module_weight",
        )
        return {name: getattr(self, name) for name in names}

    def effects(self, batch: Mapping[str, np.ndarray]) -> dict[str, np.ndarray]:
        # Unknown modules have index -1, which selects the trailing zero weight.
        weights = np.array([*self.module_weights.values(), 0.0])
        contributions = {
            "code_module": weights[batch["code_module"].astype(int)]
            - self.mean_module_weight
        }
        for name, term in self.terms.items():
            contributions[name] = (
                np.where(
                    np.isnan(batch[name]), term.if_missing, term.slope * batch[name]
                )
                - term.mean
            )
        return contributions

    def margins(self, batch: Mapping[str, np.ndarray]) -> np.ndarray:
        return self.base_value + sum(self.effects(batch).values())
