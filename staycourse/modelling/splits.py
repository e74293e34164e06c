"""Train/test splits grouped by learner to prevent leakage."""

from pyspark.sql import DataFrame

from staycourse.columns import LEARNER_RUN_KEYS, TARGET
from staycourse.errors import BadData
from staycourse.functions.sql import literal
from staycourse.operators.cumulative import with_row_number
from staycourse.operators.frames import with_columns, summarise
from staycourse.policy import SEED
from staycourse.runtime import materialize

NUM_FOLDS = 5
TRAINING_FILTER = "NOT is_holdout"
HOLDOUT_FILTER = "is_holdout"


def with_folds(df: DataFrame, label: str = TARGET, seed: int = SEED) -> DataFrame:
    """Add ``fold``, ``is_holdout`` for fold 0, and an ``inner_fold`` that splits the training rows into five folds.

    Learners are sorted by their positive and negative row counts, with ties broken by a seeded hash, and
    assigned to folds round-robin. The result is stratified by label and deterministic for the same rows and seed.
    """
    label_counts = summarise(
        df, ["learner_key"], positives=f"sum({label})", negatives=f"sum(1 - {label})"
    )
    # Alternate the sort direction of the negative count so that adjacent learners are similar in both counts.
    sort_keys = with_columns(
        label_counts,
        zigzag="if(positives % 2 = 0, negatives, -negatives)",
        luck=f"xxhash64({seed}L, learner_key)",
    )
    folds = with_row_number(
        sort_keys, [], ["positives", "zigzag", "luck", "learner_key"]
    ).selectExpr(
        "learner_key",
        f"int(position % {NUM_FOLDS}) AS fold",
        "fold = 0 AS is_holdout",
        f"if(fold = 0, NULL, int((position - position DIV {NUM_FOLDS}) % {NUM_FOLDS})) AS inner_fold",
    )
    # Sorting enables data skipping when reading one fold and gives seeded fits a deterministic row order.
    return materialize(
        df.join(folds, "learner_key").sortWithinPartitions(
            "inner_fold", "fold", *LEARNER_RUN_KEYS
        )
    )


def require_disjoint_learners(
    split_df: DataFrame, split_column: str = "is_holdout"
) -> None:
    learners = summarise(
        split_df, ["learner_key"], on_both=f"min({split_column}) != max({split_column})"
    )
    if not learners.filter("on_both").isEmpty():
        raise BadData("a learner is on both sides of the split")


def before_last_presentation_sql(df: DataFrame) -> str:
    """Return a SQL predicate that matches every presentation except the latest."""
    return f"code_presentation < {literal(df.selectExpr('max(code_presentation)').first()[0])}"


def with_temporal_split(df: DataFrame) -> DataFrame:
    """Add ``split_role``: 'train' for earlier presentations and 'test' for the latest.

    Rows in the latest presentation are marked 'dropped' if their learner also appears in the training set.
    """
    train_filter = before_last_presentation_sql(df)
    train_learners = with_columns(
        df.filter(train_filter).select("learner_key").distinct(), seen="true"
    )
    latest_df = df.filter(f"NOT {train_filter}").join(
        train_learners, "learner_key", "left"
    )
    return with_columns(df.filter(train_filter), split_role="'train'").unionByName(
        with_columns(latest_df, split_role="if(seen, 'dropped', 'test')").drop("seen")
    )
