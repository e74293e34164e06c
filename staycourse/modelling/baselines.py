"""Four simple baselines that any candidate model must outperform."""

from pyspark.sql import DataFrame

from staycourse.columns import LEARNER_RUN_KEYS, REGISTRATION_FEATURES, TARGET
from staycourse.evaluation.capacity import with_caseload
from staycourse.evaluation.curves import ranking_quality
from staycourse.functions.hashing import uniform
from staycourse.functions.sql import literal, share
from staycourse.modelling.fitting import ModelSpec, Trainer
from staycourse.modelling.scoring import with_outcome
from staycourse.modelling.splits import HOLDOUT_FILTER, TRAINING_FILTER
from staycourse.operators.frames import with_columns, unpivot, summarise, union_all
from staycourse.policy import CAPACITY, SEED
from staycourse.runtime import materialize

REGRESSION_INPUTS = {
    "registration_only": ("code_module", *REGISTRATION_FEATURES),
    "first_assessment_only": ("n_due_by_30", "n_submitted_by_30", "submit_rate_by_30"),
}


def flag_top_fraction(
    scored: DataFrame, condition: str, group_cols: list[str], capacity: float, seed: int
) -> DataFrame:
    """Add ``flagged``, true for exactly the top ``capacity`` fraction of the rows matching ``condition`` in each group.

    Coarse scores produce many ties, which are broken by a seeded hash of the key, independent of label and attributes.
    """
    eligible = with_columns(
        scored.filter(condition), luck=uniform("'tie'", *LEARNER_RUN_KEYS, seed=seed)
    )
    ranked = with_caseload(
        eligible, group_cols, ["risk_score DESC", "luck", *LEARNER_RUN_KEYS], capacity
    )
    ineligible = with_columns(scored.filter(f"NOT ({condition})"), flagged="false")
    return ranked.selectExpr(*scored.columns, "in_caseload AS flagged").unionByName(
        ineligible
    )


def baseline_scores(
    trainer: Trainer, capacity: float = CAPACITY, seed: int = SEED
) -> DataFrame:
    """Fit each baseline on the training set, score every row and flag the top hold-out rows."""
    passthrough_cols = [*LEARNER_RUN_KEYS, TARGET, "is_holdout"]
    regression_specs = {
        name: (
            ModelSpec(
                "logistic_regression",
                {"regParam": 1e-4},
                features,
                balance_classes=True,
            ),
            TRAINING_FILTER,
        )
        for name, features in REGRESSION_INPUTS.items()
    }
    split_df = trainer.frame
    models = trainer.fit_many(regression_specs)
    majority_class = (
        split_df.filter(TRAINING_FILTER)
        .selectExpr(f"double(2 * sum({TARGET}) > count(*))")
        .first()[0]
    )
    naive_baselines = {
        "majority": [literal(majority_class)],
        "random": [uniform(*LEARNER_RUN_KEYS, seed=seed)],
    }
    scored = union_all(
        [
            unpivot(
                split_df, passthrough_cols, "baseline", ["risk_score"], naive_baselines
            ),
            *(
                model.score(
                    split_df, [*passthrough_cols, f"{literal(name)} AS baseline"]
                )
                for name, model in models.items()
            ),
        ]
    )
    eligible_filter = f"{HOLDOUT_FILTER} AND baseline != 'majority'"
    return materialize(
        flag_top_fraction(scored, eligible_filter, ["baseline"], capacity, seed)
    )


def flag_metrics(flagged: DataFrame, group_col: str) -> DataFrame:
    """Compute ranking quality, flag rate, recall and precision per group for rows with a ``flagged`` column."""
    scored = with_outcome(flagged)
    rates = summarise(
        scored,
        [group_col],
        flag_rate="avg(int(flagged))",
        recall=share("count_if(flagged AND positive)", "count_if(positive)"),
        flag_precision=share("count_if(flagged AND positive)", "count_if(flagged)"),
    )
    return ranking_quality(scored, [group_col]).join(rates, group_col)
