"""Builders for the three published tables and the modelling frame that joins two of them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from staycourse.columns import (
    FEATURES,
    LABELS,
    LEARNER_RUN_KEYS,
    MISSING,
    PROTECTED_ATTRIBUTES,
    REGISTRATION_KEYS,
    REGISTRATION_FEATURES,
    SENSITIVE_ATTRIBUTES,
)
from staycourse.functions.sql import literal
from staycourse.operators.keys import require_unique_key
from staycourse.preparation.integration import population
from staycourse.preparation.privacy import pseudonymise

MODEL_READY_COLUMNS = (*LEARNER_RUN_KEYS, *FEATURES, *LABELS)


def model_ready(integrated: DataFrame, salt: str) -> DataFrame:
    """Return pseudonymised population features and labels for analysts, without demographics, result or exit date."""
    return pseudonymise(population(integrated), salt).selectExpr(*MODEL_READY_COLUMNS)


def audit_attributes(enrolled: DataFrame, salt: str) -> DataFrame:
    """Return the pseudonymised population's sensitive attributes for fairness audits, without features or labels."""
    return pseudonymise(
        population(enrolled).select(*REGISTRATION_KEYS, *SENSITIVE_ATTRIBUTES), salt
    )


def early_leavers(enrolled: DataFrame, salt: str) -> DataFrame:
    """Return pseudonymised registrations that ended by day 30, with their registration features and exit date."""
    leavers = enrolled.filter("left_by_day_30 = 1")
    return pseudonymise(
        leavers.select(
            *REGISTRATION_KEYS, *REGISTRATION_FEATURES, "date_unregistration"
        ),
        salt,
    )


def build_published_tables(integrated: DataFrame, salt: str) -> dict[str, DataFrame]:
    return {
        builder.__name__: builder(integrated, salt)
        for builder in (model_ready, audit_attributes, early_leavers)
    }


def to_modelling_frame(
    df: DataFrame, attributes: Sequence[str] = PROTECTED_ATTRIBUTES
) -> DataFrame:
    """Cast the features of pseudonymised rows to double and fill null attributes with the `MISSING` category."""
    return df.selectExpr(
        *LEARNER_RUN_KEYS,
        *(
            f"double({feature}) AS {feature}"
            for feature in FEATURES
            if feature in df.columns
        ),
        *LABELS,
        *(
            f"coalesce({attribute}, {literal(MISSING)}) AS {attribute}"
            for attribute in attributes
        ),
    )


def join_audit_attributes(
    model_ready_df: DataFrame,
    audit_df: DataFrame,
    attributes: Sequence[str] = PROTECTED_ATTRIBUTES,
) -> DataFrame:
    """Join the published tables into the modelling frame. Duplicate audit join keys fail at execution time."""
    unique_audit_df = require_unique_key(
        audit_df.select(*LEARNER_RUN_KEYS, *attributes),
        LEARNER_RUN_KEYS,
        "audit_attributes",
    )
    return to_modelling_frame(
        model_ready_df.join(unique_audit_df, list(LEARNER_RUN_KEYS), "left"), attributes
    )
