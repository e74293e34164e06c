"""Score and feature drift relative to a baseline."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from staycourse.columns import FEATURES
from staycourse.functions.sql import bin_index_sql, literal, literals, over
from staycourse.operators.cumulative import running_totals
from staycourse.operators.frames import with_columns, unpivot, summarise
from staycourse.operators.quantiles import (
    compute_cumulative_counts,
    compute_quantile_grid,
)
from staycourse.runtime import collect_bounded, materialize

BATCH_COLUMN = "code_presentation"
MAX_BATCHES = 1_000

PSI_WARNING = 0.10
PSI_ALERT = 0.25
DRIFT_THRESHOLD = 0.1

_MIN_PROPORTION = 1e-6
_MIN_STDDEV = 0.001
# Features with at most this many distinct values are treated as categorical.
_LOW_CARDINALITY_LIMIT = 5


@dataclass(frozen=True)
class ScoreBaseline:
    """Quantile bin edges of the training scores and the proportion in each bin; both empty if there are no scores."""

    cuts: tuple[float, ...]
    shares: tuple[float, ...]

    @classmethod
    def fit(cls, scored_df: DataFrame, num_bins: int = 10) -> "ScoreBaseline":
        score_counts = compute_cumulative_counts(scored_df, [], "risk_score")
        bin_edges = sorted(
            row.quantile
            for row in compute_quantile_grid(
                score_counts, [], "risk_score", range(1, num_bins), num_bins
            ).collect()
        )
        if not bin_edges:
            return cls((), ())
        binned_df = with_columns(
            score_counts, bin_no=bin_index_sql("risk_score", bin_edges)
        )
        proportions = binned_df.selectExpr(
            *(f"sum(if(bin_no = {i}, n, 0)) / sum(n)" for i in range(num_bins))
        )
        return cls(tuple(bin_edges), tuple(proportions.first()))

    def with_bins(self, scored_df: DataFrame) -> DataFrame:
        return with_columns(scored_df, bin_no=bin_index_sql("risk_score", self.cuts))

    def psi(self) -> str:
        """Return a SQL aggregate for the population stability index (PSI) over rows from `with_bins`."""
        terms = []
        for i, proportion in enumerate(self.shares):
            actual = f"greatest(count_if(bin_no = {i}) / count(*), {literal(_MIN_PROPORTION)})"
            expected = literal(max(proportion, _MIN_PROPORTION))
            terms.append(f"({actual} - {expected}) * ln({actual} / {expected})")
        return " + ".join(terms) or "double(NULL)"


def compute_score_psi(scored_df: DataFrame, baseline: ScoreBaseline) -> DataFrame:
    """Compute the population stability index and drift level of each batch's scores."""
    drift_level_sql = (
        f"CASE WHEN psi >= {literal(PSI_ALERT)} THEN 'alert' WHEN psi >= {literal(PSI_WARNING)} THEN 'warning'"
        " WHEN psi IS NOT NULL THEN 'stable' END"
    )
    psi_df = summarise(
        baseline.with_bins(scored_df),
        [BATCH_COLUMN],
        learners="count(*)",
        psi=baseline.psi(),
    )
    return with_columns(psi_df, drift_level=drift_level_sql)


def list_batches(df: DataFrame) -> list[str]:
    """Return the distinct presentations in chronological order."""
    batches = collect_bounded(
        df.select(BATCH_COLUMN).dropna().distinct(), "the list of batches", MAX_BATCHES
    )
    return sorted(row[0] for row in batches)


def _count_values_against_baseline(
    df: DataFrame,
    numeric: Sequence[str],
    categorical: Sequence[str],
    baseline: DataFrame | None,
) -> DataFrame:
    """Count each feature value in each batch (``now``) and in the baseline (``base``). Nulls are not counted."""
    feature_exprs = {name: [f"double({name})", "string(NULL)"] for name in numeric}
    feature_exprs |= {name: ["double(NULL)", name] for name in categorical}
    keys = ["feature", "number", "category"]
    values = unpivot(df, [BATCH_COLUMN], keys[0], keys[1:], feature_exprs)
    if baseline is not None:
        values = values.unionByName(
            unpivot(
                baseline,
                [f"string(NULL) AS {BATCH_COLUMN}"],
                keys[0],
                keys[1:],
                feature_exprs,
            )
        )
    counts = materialize(
        summarise(values, [BATCH_COLUMN, *keys], n="count(number) + count(category)")
    )

    batches = list_batches(counts)
    is_baseline = f"{BATCH_COLUMN} <=> {literal(batches[0] if batches and baseline is None else None)}"
    target_batches = (
        f"if({is_baseline}, array({literals(batches)}), array({BATCH_COLUMN}))"
    )
    exploded_df = with_columns(counts, batch=f"explode({target_batches})")
    return summarise(
        exploded_df,
        ["batch", *keys],
        now=f"sum(if(batch = {BATCH_COLUMN}, n, 0))",
        base=f"sum(if({is_baseline}, n, 0))",
    )


def input_drift(
    df: DataFrame,
    numeric: Sequence[str] = FEATURES,
    categorical: Sequence[str] = ("code_module",),
    baseline: DataFrame | None = None,
) -> DataFrame:
    """Compute drift per feature and batch against ``baseline``, which defaults to the earliest batch."""
    keys = ["batch", "feature"]
    value_counts = _count_values_against_baseline(df, numeric, categorical, baseline)
    cumulative_counts = running_totals(
        value_counts, keys, ["number", "category"], ["now", "base"]
    )
    distributions = with_columns(
        cumulative_counts,
        p="try_divide(now, total_now)",
        q="try_divide(base, total_base)",
        apart_before="abs(try_divide(cum_now - now, total_now) - try_divide(cum_base - base, total_base))",
        apart_after="abs(try_divide(cum_now, total_now) - try_divide(cum_base, total_base))",
    )
    feature_stats = summarise(
        distributions,
        keys,
        distinct_values="count_if(now + base > 0)",
        divergence="sum(if(p = 0, 0, p * ln(2 * p / (p + q))) + if(q = 0, 0, q * ln(2 * q / (p + q)))) / 2",
        # Area between the two CDFs. Summation by parts avoids a lag or lead over adjacent rows.
        area="sum(number * (apart_before - apart_after))",
        variance="sum(q * number * number) - pow(sum(q * number), 2)",
    )
    is_categorical = f"distinct_values <= {_LOW_CARDINALITY_LIMIT} OR feature IN ({literals([None, *categorical])})"
    stddev = f"greatest(sqrt(abs(variance)), {literal(_MIN_STDDEV)})"
    scores = feature_stats.selectExpr(
        f"batch AS {BATCH_COLUMN}",
        "feature",
        f"if({is_categorical}, 'jensen_shannon', 'wasserstein') AS drift_test",
        f"if({is_categorical}, sqrt(abs(divergence)), abs(area) / {stddev}) AS drift_score",
        f"coalesce(drift_score >= {literal(DRIFT_THRESHOLD)}, false) AS drifted",
    )
    return with_columns(
        scores, share_drifted=f"avg(int(drifted)) {over([BATCH_COLUMN])}"
    )


def compute_drift_between(baseline: DataFrame, current: DataFrame) -> DataFrame:
    """Compute `input_drift` for ``current`` as a single batch against ``baseline``."""
    return input_drift(
        with_columns(current, **{BATCH_COLUMN: "'current'"}), baseline=baseline
    ).drop(BATCH_COLUMN)
