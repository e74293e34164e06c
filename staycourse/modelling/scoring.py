"""Scores and contributions for any table that holds the model inputs. Neither needs a shuffle."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staycourse.columns import MODEL_INPUTS, TARGET
from staycourse.functions.sql import lookup
from staycourse.modelling.linear import LinearModel
from staycourse.modelling.trees import TreeEnsemble
from staycourse.operators.frames import with_columns

RiskModel = TreeEnsemble | LinearModel


def module_index_sql(model: RiskModel) -> str:
    """SQL for the module as the model takes it: its place in ``model.modules``, or -1."""
    return lookup(
        "code_module",
        {module: float(place) for place, module in enumerate(model.modules)},
        -1.0,
    )


def margins_to_risk(model: RiskModel, margins: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-margins)) if model.margin_is_log_odds else margins


def contribution_unit(model: RiskModel) -> str:
    """What a model's margin and contributions are measured in; a forest has no log-odds to split."""
    return "log_odds" if model.margin_is_log_odds else "probability"


def _apply_model_udf(
    model: RiskModel, compute: Callable[[dict], pa.Array], result_type: str
) -> Column:
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for rows in batches:
            yield compute(
                dict(
                    zip(
                        model.inputs,
                        (c.to_numpy(zero_copy_only=False) for c in rows.flatten()),
                    )
                )
            )

    values = (
        module_index_sql(model) if name == "code_module" else f"double({name})"
        for name in model.inputs
    )
    # Unless marked like this, the function is copied into any filter on its result and runs twice.
    return F.arrow_udf(run, result_type).asNondeterministic()(
        F.expr(f"struct({', '.join(values)})")
    )


def _with_risk_score(df: DataFrame, model: RiskModel) -> DataFrame:
    return with_columns(
        df,
        risk_score=(
            "1 / (1 + exp(-margin))"
            if model.margin_is_log_odds
            else "least(margin, 1D)"
        ),
    )


def with_scores(df: DataFrame, model: RiskModel) -> DataFrame:
    """Add the model's ``margin`` and ``risk_score``."""
    margin = _apply_model_udf(
        model, lambda batch: pa.array(model.margins(batch)), "double"
    )
    return _with_risk_score(df.withColumn("margin", margin), model)


def with_contributions(df: DataFrame, model: RiskModel) -> DataFrame:
    """As `with_scores`, and a struct ``contributions`` with every input's part of the margin."""
    names = ["margin", *MODEL_INPUTS]

    def explain(batch: dict) -> pa.Array:
        figures = {"margin": model.margins(batch), **model.effects(batch)}
        unused = np.zeros_like(figures["margin"])
        return pa.StructArray.from_arrays(
            [figures.get(name, unused) for name in names], names
        )

    explained = df.withColumn(
        "_parts",
        _apply_model_udf(model, explain, ", ".join(f"{name} double" for name in names)),
    )
    parts = ", ".join(f"_parts.{name}" for name in MODEL_INPUTS)
    return _with_risk_score(
        with_columns(
            explained, margin="_parts.margin", contributions=f"struct({parts})"
        ).drop("_parts"),
        model,
    )


def with_outcome(df: DataFrame, label: str = TARGET) -> DataFrame:
    """Add ``positive``, the outcome as the evaluation functions expect it."""
    return with_columns(df, positive=f"{label} = 1")
