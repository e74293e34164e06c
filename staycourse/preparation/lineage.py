"""Build each prepared table as a single query plan over a raw data directory, without writing intermediate layers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from staycourse.columns import PROTECTED_ATTRIBUTES
from staycourse.operators.keys import require_unique_key
from staycourse.preparation import integration
from staycourse.preparation.assessments import (
    filter_early_assessments,
    with_assessment_features,
)
from staycourse.preparation.cleaning import clean_rows, typed_rows
from staycourse.preparation.clicks import early_window
from staycourse.preparation.privacy import pseudonymise
from staycourse.preparation.publication import to_modelling_frame
from staycourse.runtime import materialize
from staycourse.sources.readers import read_source
from staycourse.sources.schemas import (
    ASSESSMENTS,
    CLICKS,
    REGISTRATIONS,
    STUDENT_INFO,
    SUBMISSIONS,
    SourceTable,
)


class LazyPreparation:
    """Builds prepared tables on demand, using only the steps each one depends on."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = str(data_dir)

    def raw(self, source: SourceTable) -> DataFrame:
        return read_source(self.spark, self.data_dir, source)

    def typed(self, source: SourceTable) -> DataFrame:
        return typed_rows(self.raw(source), source)

    def cleaned(self, source: SourceTable) -> DataFrame:
        return clean_rows(self.typed(source), source)

    def early_window(self) -> DataFrame:
        return early_window(self.raw(CLICKS))

    def enrolments(self) -> DataFrame:
        return integration.enrolments(
            self.cleaned(REGISTRATIONS), self.cleaned(STUDENT_INFO)
        )

    def early_work(self) -> tuple[DataFrame, DataFrame]:
        """Return the cleaned assessments and the cleaned submissions for early assessments.

        The assessment ID is part of the submission key, so submissions for later assessments can be filtered out
        before the deduplication shuffle.
        """
        assessments_df = materialize(self.cleaned(ASSESSMENTS))
        early_submissions_df = self.typed(SUBMISSIONS).join(
            filter_early_assessments(assessments_df), "id_assessment", "left_semi"
        )
        return assessments_df, clean_rows(early_submissions_df, SUBMISSIONS)

    def integration_inputs(self) -> tuple[DataFrame, ...]:
        """Return cleaned registrations, demographics, assessments and submissions, plus the early-window click features."""
        return (
            self.cleaned(REGISTRATIONS),
            self.cleaned(STUDENT_INFO),
            *self.early_work(),
            self.early_window(),
        )

    def integrated(self) -> DataFrame:
        return integration.integrate(
            self.enrolments(), *self.early_work(), self.early_window()
        )

    def modelling_frame(
        self,
        salt: str,
        *,
        clicks: bool = True,
        assessments: bool = True,
        attributes: Sequence[str] = PROTECTED_ATTRIBUTES,
    ) -> DataFrame:
        """Return the population's features, labels and audit attributes. Click and assessment features are optional.

        Evaluating the result fails if joining the attributes would change the row count.
        """
        student_info_df = require_unique_key(
            self.cleaned(STUDENT_INFO), STUDENT_INFO.key, STUDENT_INFO.name
        )
        population_df = integration.population(
            integration.enrolments(self.cleaned(REGISTRATIONS), student_info_df)
        )
        if clicks:
            population_df = integration.with_click_features(
                population_df, self.early_window()
            )
        if assessments:
            population_df = with_assessment_features(population_df, *self.early_work())
        return to_modelling_frame(pseudonymise(population_df, salt), attributes)
