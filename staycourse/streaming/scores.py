"""Monitor workload, drift and fairness over a stream of learner scores.

Both jobs are streaming aggregations with one small state row per presentation or group. After each micro-batch
they write a new `Table` snapshot, which `read_current_metrics` reads.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from staycourse.fairness.groups import unpivot_attributes
from staycourse.functions.sql import literal, over, share
from staycourse.monitoring.alerts import AlertThresholds
from staycourse.monitoring.drift import BATCH_COLUMN, ScoreBaseline
from staycourse.operators.frames import with_columns, summarise
from staycourse.policy import MAX_RECALL_GAP, MIN_POSITIVES, Thresholds
from staycourse.sources.schemas import SCORE_HISTORY
from staycourse.sources.tables import Table
from staycourse.streaming.arrivals import Arrivals

_STATE_PARTITIONS = 2


def _read_holdout_stream(source: Arrivals) -> DataFrame:
    return (
        source.with_state_partitions(_STATE_PARTITIONS)
        .read(SCORE_HISTORY)
        .filter("is_holdout")
    )


def _get_metrics_table(spark: SparkSession, output_dir: str) -> Table:
    return Table(spark, f"{output_dir}/figures")


def read_current_metrics(spark: SparkSession, output_dir: str) -> DataFrame:
    return _get_metrics_table(spark, output_dir).read()


def _publish_metrics(
    source: Arrivals,
    metrics_df: DataFrame,
    output_dir: str,
    transform: Callable[[DataFrame], DataFrame],
) -> StreamingQuery:
    table = _get_metrics_table(source.spark, output_dir)
    return source.drive(
        metrics_df,
        output_dir,
        lambda df, load_id: table.write(transform(df), load_id),
        mode="complete",
    )


def monitor_batches(
    source: Arrivals,
    output_dir: str,
    baseline: ScoreBaseline,
    thresholds: Thresholds,
    limits: AlertThresholds = AlertThresholds(),
) -> StreamingQuery:
    """Publish workload, recall, score drift and alert status per presentation for the hold-out rows."""
    flag_expr = thresholds.single_flag()
    metrics_df = summarise(
        baseline.with_bins(_read_holdout_stream(source)),
        [BATCH_COLUMN],
        learners="count(*)",
        labelled="count(non_completion)",
        mean_score="avg(risk_score)",
        flag_rate=f"count_if({flag_expr}) / count(*)",
        recall=share(
            f"count_if(non_completion AND {flag_expr})", "count_if(non_completion)"
        ),
        psi=baseline.psi(),
    )
    status_expr = (
        f"CASE WHEN psi >= {literal(limits.psi_alert)} THEN 'alert'"
        f" WHEN psi >= {literal(limits.psi_warning)} OR {limits.off_capacity()} THEN 'warning' ELSE 'ok' END"
    )
    return _publish_metrics(
        source, metrics_df, output_dir, lambda df: with_columns(df, status=status_expr)
    )


def _with_recall_gap(groups: DataFrame) -> DataFrame:
    eligible_recall = f"if(positives >= {MIN_POSITIVES}, recall, NULL)"
    window = over(["attribute"])
    gap = f"if(count({eligible_recall}) {window} >= 2, max({eligible_recall}) {window} - min({eligible_recall}) {window}, NULL)"
    return with_columns(
        with_columns(groups, recall_gap=gap),
        breach=f"coalesce(recall_gap > {literal(MAX_RECALL_GAP)}, false)",
    )


def monitor_fairness(
    source: Arrivals,
    output_dir: str,
    thresholds: Thresholds,
    attributes: Sequence[str] = ("gender", "age_band", "disability"),
) -> StreamingQuery:
    """Publish running recall per protected group under the mitigated rule, flagging recall gaps above the limit."""
    labelled_df = _read_holdout_stream(source).filter("non_completion IS NOT NULL")
    counts_df = summarise(
        unpivot_attributes(
            labelled_df,
            ["non_completion", f"{thresholds.mitigated_flag()} AS flagged"],
            attributes,
        ),
        ["attribute", "group_name"],
        learners="count(*)",
        positives="count_if(non_completion)",
        flagged_positives="count_if(non_completion AND flagged)",
    )
    recall_df = with_columns(counts_df, recall=share("flagged_positives", "positives"))
    return _publish_metrics(source, recall_df, output_dir, _with_recall_gap)
