"""The segment model: per-module weekly activity statistics and labelled centroids in z-score space."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycourse.columns import TARGET, WEEK_DAY_RANGES
from staycourse.functions.sql import literal, literals, lookup
from staycourse.modelling.splits import before_last_presentation_sql
from staycourse.operators.frames import with_columns, unpivot, summarise
from staycourse.operators.quantiles import compute_cumulative_counts, quantile
from staycourse.runtime import collect_bounded, create_local_df
from staycourse.sources.files import HadoopFileSystem

Z_COLUMNS = ("z_wk1", "z_wk2", "z_wk3", "z_wk4")
# The four engagement segments in reporting order, with the default centroids used until a model is fitted.
NOMINAL_CENTROIDS = {
    "Steady": (1.0, 1.0, 1.0, 1.0),
    "Slipping": (0.5, 0.0, -0.5, -1.0),
    "Late starter": (-1.0, -0.5, 0.0, 0.5),
    "Disengaged": (-1.0, -1.0, -1.0, -1.0),
}
SEGMENTS = tuple(NOMINAL_CENTROIDS)
SEGMENT_DESCRIPTIONS = {
    "Steady": "More active than their module's norm in all four weeks.",
    "Slipping": "Began actively, and has done less with each week since.",
    "Late starter": "Quiet at first, and has picked up by the third or fourth week.",
    "Disengaged": "Well below their module's norm throughout, or never online.",
}
SEGMENT_MODEL_PATH = "models/segments.json"


def _log_activity_sql(week_column: str) -> str:
    return f"log1p(greatest({week_column}, 0D))"


def compute_module_stats(training: DataFrame) -> DataFrame:
    """Compute the mean and sample standard deviation of each week's log activity, per module."""
    aggregations = {"learners": "count(*)"}
    for week in WEEK_DAY_RANGES:
        # Constant values must have a standard deviation of exactly 0, which merging partial variances doesn't guarantee.
        has_variance = (
            f"int(min({_log_activity_sql(week)}) < max({_log_activity_sql(week)}))"
        )
        aggregations[f"mean_{week}"] = f"avg({_log_activity_sql(week)})"
        aggregations[f"std_{week}"] = (
            f"stddev_samp({_log_activity_sql(week)}) * {has_variance}"
        )
    columns_by_week = {
        week_no: [f"mean_{week}", f"std_{week}"]
        for week_no, week in enumerate(WEEK_DAY_RANGES, start=1)
    }
    module_stats = summarise(training, ["code_module"], **aggregations)
    weekly_stats = unpivot(
        module_stats,
        ["code_module", "learners"],
        "week_no",
        ["log_mean", "log_std"],
        columns_by_week,
    )
    return weekly_stats.select(
        "code_module", "week_no", "learners", "log_mean", "log_std"
    )


def with_nearest_centroid(
    points: DataFrame, centroids: Sequence[Sequence[float]]
) -> DataFrame:
    """Add ``nearest``, the 1-based index of the closest centroid (the lowest on a tie), and the squared ``distance``."""
    distances_sql = ", ".join(
        " + ".join(
            f"pow({z} - {literal(float(coord))}, 2)"
            for z, coord in zip(Z_COLUMNS, centroid)
        )
        for centroid in centroids
    )
    distances_df = with_columns(
        points, _distances=f"array({distances_sql})", distance="array_min(_distances)"
    )
    return with_columns(
        distances_df, nearest="int(array_position(_distances, distance))"
    ).drop("_distances")


@dataclass(frozen=True)
class SegmentModel:
    """A nearest-centroid model over weekly activity, standardised per module.

    ``norms`` holds four means followed by four standard deviations for each module with usable statistics.
    A fitted model also stores its training silhouette scores in ``silhouettes``, keyed by cluster count.
    """

    norms: Mapping[str, Sequence[float]]
    centres: Mapping[str, Sequence[float]] = field(
        default_factory=NOMINAL_CENTROIDS.copy
    )
    silhouettes: Mapping[str, float] = field(default_factory=dict)

    @classmethod
    def from_training(cls, training: DataFrame) -> "SegmentModel":
        stats_by_module: dict[str, list] = {}
        for row in sorted(
            collect_bounded(compute_module_stats(training), "the table of module norms")
        ):
            stats_by_module.setdefault(row.code_module, []).append(row)
        return cls(
            {
                module: [
                    *(row.log_mean for row in rows),
                    *(row.log_std for row in rows),
                ]
                for module, rows in stats_by_module.items()
                if all(row.log_std for row in rows)
            }
        )

    @classmethod
    def from_history(cls, df: DataFrame) -> "SegmentModel":
        """Fit the module statistics on every presentation except the latest, to avoid data leakage."""
        return cls.from_training(df.filter(before_last_presentation_sql(df)))

    def with_z_values(self, df: DataFrame) -> DataFrame:
        """Add each week's activity z-score within the learner's module, or null if the module has no statistics."""
        stats_df = create_local_df(
            df.sparkSession,
            self.norms.items(),
            "code_module string, norm array<double>",
        )
        z_score_exprs = (
            f"({_log_activity_sql(week)} - norm[{index}]) / norm[{index + len(WEEK_DAY_RANGES)}] AS {z}"
            for index, (week, z) in enumerate(zip(WEEK_DAY_RANGES, Z_COLUMNS))
        )
        return df.join(F.broadcast(stats_df), "code_module", "left").selectExpr(
            *df.columns, *z_score_exprs
        )

    def assign(self, df: DataFrame) -> DataFrame:
        """Add the z-scores and the ``segment`` of the nearest centroid."""
        assignments = with_nearest_centroid(
            self.with_z_values(df), list(self.centres.values())
        )
        return with_columns(
            assignments, segment=f"get(array({literals(self.centres)}), nearest - 1)"
        ).drop("nearest", "distance")

    def save(self, fs: HadoopFileSystem, path: str) -> None:
        fs.write_json(path, asdict(self))

    @classmethod
    def load(cls, fs: HadoopFileSystem, path: str) -> "SegmentModel":
        return cls(**fs.read_json(path))


def summarise_segments(segmented_df: DataFrame, threshold: float) -> DataFrame:
    """Summarise each segment's size, outcomes, risk and median activity from materialized rows with scores and segments."""
    learners_df = with_columns(
        segmented_df.filter("z_wk1 IS NOT NULL"),
        flagged=f"int(risk_score >= {literal(threshold)})",
    )
    means = summarise(
        learners_df,
        ["segment"],
        learners="count(*)",
        non_completion_rate=f"avg({TARGET})",
        mean_risk="avg(risk_score)",
        flag_rate="avg(flagged)",
        recall=f"avg(if({TARGET} = 1, flagged, NULL))",
        mean_submit_rate="avg(submit_rate_by_30)",
    )
    median_columns = {
        "median_clicks": ["clicks_0_29"],
        **{week.replace("clicks", "median"): [week] for week in WEEK_DAY_RANGES},
    }
    keys = ["segment", "figure"]
    value_counts = compute_cumulative_counts(
        unpivot(learners_df, ["segment"], "figure", ["value"], median_columns),
        keys,
        "value",
    )
    long_medians = quantile(value_counts, keys, "value", 0.5)
    medians = (
        long_medians.groupBy("segment")
        .pivot("figure", list(median_columns))
        .max("quantile")
    )
    segment_order = {
        segment: position for position, segment in enumerate(SEGMENTS, start=1)
    }
    # An inner join would push an IS NOT NULL filter on the segment down to the scan, inlining the whole assignment expression.
    return (
        means.join(medians, "segment", "left")
        .withColumn("everybody", learners_df.selectExpr("count(*)").scalar())
        .selectExpr(
            "segment",
            f"{lookup('segment', segment_order)} AS segment_order",
            "learners",
            "learners / everybody AS learner_share",
            *means.columns[2:],
            *median_columns,
        )
    )
