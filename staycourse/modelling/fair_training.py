"""Fairness-aware training for equal recall via reweighting (Agarwal et al., 2018); inference needs no protected attribute.

The Lagrange multiplier ``tilt`` raises the false negative cost for one group and lowers it for the other. Several
multipliers are fitted concurrently, and the search then narrows to the value where the recall gap changes sign. The
result is a mixture of the fitted classifiers whose expected recall on the training set is equal in both groups.

Each classifier is randomised: it predicts non-completion with its fitted probability. Hard predictions would tie
a third of the learners at the top score, exactly where the capacity cutoff falls.
"""

from collections.abc import Collection
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from staycourse.columns import LEARNER_RUN_KEYS, TARGET
from staycourse.functions.sql import literal, lookup
from staycourse.modelling.baselines import flag_top_fraction
from staycourse.modelling.fitting import ModelSpec, Trainer
from staycourse.modelling.splits import HOLDOUT_FILTER, TRAINING_FILTER
from staycourse.operators.frames import with_columns
from staycourse.policy import CAPACITY, SEED
from staycourse.runtime import run_concurrently, materialize

MAX_FITS = 30
_INITIAL_MULTIPLIERS = (-0.6, -0.3, 0.0, 0.3, 0.6)
_GAP_TOLERANCE = 0.01


class _Classifier(NamedTuple):
    predicts: str
    gap: float


def _fit_reweighted(
    trainer: Trainer, attribute: str, shares: dict[str, float], tilt: float
) -> _Classifier:
    costs = {
        group: 1 + sign * tilt / share
        for sign, (group, share) in zip((1, -1), shares.items())
        if share
    }
    cost_sql = f"if({TARGET} = 1, {lookup(attribute, costs, 1.0)}, -1D)"
    spec = ModelSpec(
        "logistic_regression",
        {"regParam": 0.001},
        label=f"int({cost_sql} > 0)",
        weight=f"abs({cost_sql})",
    )
    probability_sql = trainer.fit(spec, TRAINING_FILTER).probability()
    recall_a, recall_b = (
        f"avg(if({TARGET} = 1 AND {attribute} = {literal(group)}, predicted, NULL))"
        for group in shares
    )
    predictions_df = with_columns(
        trainer.frame.filter(TRAINING_FILTER), predicted=probability_sql
    )
    return _Classifier(
        probability_sql,
        predictions_df.selectExpr(f"coalesce({recall_a} - {recall_b}, 0D)").first()[0],
    )


def _next_multipliers(classifiers: dict[float, _Classifier]) -> list[float]:
    closest = min(classifiers, key=lambda multiplier: abs(classifiers[multiplier].gap))
    if abs(classifiers[closest].gap) <= _GAP_TOLERANCE:
        return []
    brackets = [
        (low, high)
        for low, high in pairwise(sorted(classifiers))
        if classifiers[low].gap * classifiers[high].gap < 0
    ]
    if brackets:
        low, high = min(brackets, key=lambda pair: abs(sum(pair)))
        return np.linspace(low, high, 6)[1:-1].tolist()
    boundary = max(classifiers) if classifiers[closest].gap < 0 else min(classifiers)
    return [boundary * factor for factor in (1.5, 2, 3, 5)]


def _mixture_sql(classifiers: Collection[_Classifier]) -> str:
    """Return SQL mixing the classifiers nearest to recall parity on either side, weighted so their gaps cancel."""
    nearest, *others = sorted(classifiers, key=lambda classifier: abs(classifier.gap))
    opposite = next((other for other in others if other.gap * nearest.gap < 0), None)
    if opposite is None:
        return nearest.predicts
    weight = nearest.gap / (nearest.gap - opposite.gap)
    return f"least({literal(1 - weight)} * {nearest.predicts} + {literal(weight)} * {opposite.predicts}, 1D)"


def reweighted_scores(
    trainer: Trainer,
    attribute: str = "gender",
    groups: tuple[str, str] = ("F", "M"),
    capacity: float = CAPACITY,
    seed: int = SEED,
) -> DataFrame:
    """Return each row's ``fair_score`` (the probability that the mixture predicts non-completion) and holdout flags."""
    split_df = trainer.frame
    share_exprs = (f"avg(int({attribute} = {literal(group)}))" for group in groups)
    positive_shares_df = split_df.filter(
        f"{TRAINING_FILTER} AND {TARGET} = 1"
    ).selectExpr(*share_exprs)
    fit_classifier = partial(
        _fit_reweighted,
        trainer,
        attribute,
        dict(zip(groups, positive_shares_df.first())),
    )

    classifiers: dict[float, _Classifier] = {}
    multipliers = list(_INITIAL_MULTIPLIERS)
    while multipliers and len(classifiers) + len(multipliers) <= MAX_FITS:
        classifiers |= run_concurrently(
            split_df.sparkSession, {m: partial(fit_classifier, m) for m in multipliers}
        )
        multipliers = _next_multipliers(classifiers)

    mixture_df = with_columns(split_df, risk_score=_mixture_sql(classifiers.values()))
    scored_df = mixture_df.select(
        *LEARNER_RUN_KEYS, attribute, TARGET, "is_holdout", "risk_score"
    )
    flagged_df = flag_top_fraction(
        materialize(scored_df), HOLDOUT_FILTER, [], capacity, seed
    )
    return flagged_df.withColumnRenamed("risk_score", "fair_score")
