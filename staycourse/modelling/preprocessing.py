"""Imputation, standardisation and encoding using statistics computed on training rows only."""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, Row

from staycourse.columns import FEATURES, FORBIDDEN_INPUTS, MODEL_INPUTS, MODULE_PREFIX
from staycourse.errors import PrivacyViolationError
from staycourse.functions.sql import literal
from staycourse.operators.cumulative import running_totals
from staycourse.operators.frames import with_columns, unpivot, summarise
from staycourse.operators.quantiles import quantile
from staycourse.runtime import collect_bounded
from staycourse.sources.files import HadoopFileSystem

MISSING_PREFIX = "missingindicator_"


class FeatureStatistics(NamedTuple):
    """Statistics for one feature. ``mean`` and ``std`` are computed after median imputation."""

    median: float
    mean: float
    std: float
    missing_share: float


def require_safe_inputs(inputs: Iterable[str]) -> None:
    if forbidden := sorted(FORBIDDEN_INPUTS.intersection(inputs)):
        raise PrivacyViolationError(
            f"outcomes, identifiers and demographics can't be inputs: {', '.join(forbidden)}"
        )


@dataclass(frozen=True)
class Preprocessing:
    """Fitted preprocessing statistics. Features that are entirely null in the training data are omitted."""

    rows: int
    features: dict[str, FeatureStatistics]
    module_shares: dict[str, float]

    def encoded(
        self, inputs: Sequence[str] = MODEL_INPUTS, standardise: bool = False
    ) -> dict[str, str]:
        """Return SQL for each encoded column: imputed features, missing indicators and one-hot encoded modules."""
        require_safe_inputs(inputs)

        def scale(sql: str, mean: float, std: float) -> str:
            return (
                f"({sql} - {literal(mean)}) / {literal(std or 1.0)}"
                if standardise
                else sql
            )

        columns = {}
        for name, (median, mean, std, null_rate) in self.features.items():
            if name in inputs:
                columns[name] = scale(f"coalesce({name}, {literal(median)})", mean, std)
            if name in inputs and null_rate:
                indicator = f"double({name} IS NULL)"
                columns[MISSING_PREFIX + name] = scale(
                    indicator, null_rate, math.sqrt(null_rate * (1 - null_rate))
                )
        if "code_module" in inputs:
            columns |= {
                MODULE_PREFIX + code: f"double(code_module <=> {literal(code)})"
                for code in self.module_shares
            }
        return columns

    def transform(self, df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Return standardised features in long format, with one row per input row and ``feature``."""
        if columns := self.encoded(standardise=True):
            return unpivot(
                df,
                keep_cols,
                "feature",
                ["feature_value"],
                {name: [sql] for name, sql in columns.items()},
            )
        return df.selectExpr(
            *keep_cols, "string(NULL) AS feature", "double(NULL) AS feature_value"
        ).filter("false")

    def save(self, fs: HadoopFileSystem, path: str) -> None:
        features = {name: stats._asdict() for name, stats in self.features.items()}
        fs.write_json(
            path,
            {
                "rows": self.rows,
                "features": features,
                "module_shares": self.module_shares,
            },
        )

    @classmethod
    def load(cls, fs: HadoopFileSystem, path: str) -> "Preprocessing":
        payload = fs.read_json(path)
        features = {
            name: FeatureStatistics(**stats)
            for name, stats in payload["features"].items()
        }
        return cls(payload["rows"], features, payload["module_shares"])


def input_distributions(df: DataFrame, filters: Sequence[str]) -> DataFrame:
    """Compute cumulative counts of each feature's non-null values per filtered subset, in a single scan.

    Each module is treated as a separate feature with the constant value 1, so module counts sum to the row count.
    """
    subset_flags = {f"in_{index}": condition for index, condition in enumerate(filters)}
    stack_args = ", ".join(f"{literal(name)}, double({name})" for name in FEATURES)
    values_df = with_columns(df, **subset_flags).selectExpr(
        *subset_flags,
        f"stack({len(FEATURES) + 1}, {stack_args}, concat({literal(MODULE_PREFIX)}, code_module), 1D) AS (feature, value)",
    )
    count_exprs = {flag: f"count_if({flag})" for flag in subset_flags}
    counts_df = summarise(
        values_df.filter("value IS NOT NULL"), ["feature", "value"], **count_exprs
    )
    subset_counts_df = unpivot(
        counts_df,
        ["feature", "value"],
        "subset",
        ["n"],
        dict(enumerate([name] for name in subset_flags)),
    )
    return running_totals(
        subset_counts_df.filter("n > 0"), ["subset", "feature"], ["value"], ["n"]
    )


def _preprocessing_from_moments(moments: dict[str, Row]) -> Preprocessing:
    module_counts = {
        name.removeprefix(MODULE_PREFIX): row.n
        for name, row in sorted(moments.items())
        if name not in FEATURES
    }
    row_count = sum(module_counts.values())
    features = {}
    for name in (name for name in FEATURES if name in moments):
        observed = moments[name]
        median = moments[name].quantile
        null_count = row_count - observed.n
        mean = (observed.total + null_count * median) / row_count
        variance = (observed.squares + null_count * median**2) / row_count - mean**2
        mean_and_std = (
            (median, 0.0)
            if observed.constant
            else (mean, math.sqrt(max(variance, 0.0)))
        )
        features[name] = FeatureStatistics(
            median, *mean_and_std, null_count / row_count
        )
    return Preprocessing(
        row_count,
        features,
        {code: count / row_count for code, count in module_counts.items()},
    )


def fit_preprocessing(
    df: DataFrame, filters: Sequence[str]
) -> dict[str, Preprocessing]:
    """Fit preprocessing statistics for the rows matching each SQL filter. Additional folds need no extra scans."""
    keys = ["subset", "feature"]
    counts_df = input_distributions(df, filters)
    moments_df = summarise(
        counts_df,
        keys,
        n="sum(n)",
        total="sum(n * value)",
        squares="sum(n * value * value)",
        constant="count(*) = 1",
    )
    rows = collect_bounded(
        moments_df.join(quantile(counts_df, keys, "value", 0.5), keys),
        "the input statistics",
    )
    return {
        condition: _preprocessing_from_moments(
            {row.feature: row for row in rows if row.subset == index}
        )
        for index, condition in enumerate(filters)
    }
