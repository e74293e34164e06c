"""Update early-window click features incrementally as loads arrive, without rescanning the log."""

from pyspark.sql import DataFrame, SparkSession

from staycourse.columns import (
    REGISTRATION_JOIN_KEYS,
    RUN_START_DATE_SQL,
    WINDOW_DAYS,
    WINDOW_FEATURES,
)
from staycourse.functions.sql import literal, is_in_sql
from staycourse.operators.fingerprint import fingerprint_sql
from staycourse.operators.frames import with_columns, summarise
from staycourse.preparation.clicks import (
    compute_click_partials,
    merge_partials,
    finalise_click_partials,
)
from staycourse.runtime import collect_bounded, materialize
from staycourse.sources.tables import KeyedTable

MAX_PARTS = 8

_SECONDS_PER_DAY = 86_400

# Matches clicks whose UTC load date is after the day-30 build of their presentation.
LATE_ARRIVAL_FILTER = f"unix_seconds(loaded_at) >= (unix_date({RUN_START_DATE_SQL}) + {WINDOW_DAYS + 1}L) * {_SECONDS_PER_DAY}"


class EarlyWindowStore:
    """Stores click features per registration and the mergeable partial aggregates they are derived from.

    A load rewrites only the affected registrations and is idempotent by load ID. It reads at most ``max_parts`` parts,
    regardless of the number of earlier loads. The store's sole writer can set ``writer`` to avoid listing the parts.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_path: str,
        max_parts: int = MAX_PARTS,
        *,
        writer: bool = False,
    ):
        self.partials = KeyedTable(
            spark,
            f"{base_path}/partials",
            (*REGISTRATION_JOIN_KEYS, "site_block"),
            writer=writer,
        )
        self.figures = KeyedTable(
            spark, f"{base_path}/figures", REGISTRATION_JOIN_KEYS, writer=writer
        )
        self._max_parts = max_parts

    def apply(self, clicks_df: DataFrame, load_id: str) -> None:
        self._update_figures()
        if not (load_ids := self.partials.loads()):
            self._start_over(clicks_df, load_id)
        elif load_id not in load_ids:
            incoming_df = materialize(compute_click_partials(clicks_df))
            merged_df = merge_partials(
                incoming_df.unionByName(self._stored_for(incoming_df))
            )
            self.partials.upsert(
                merged_df.sortWithinPartitions("code_presentation"), load_id
            )
            self._update_figures()
        for table in (self.partials, self.figures):
            table.compact(self._max_parts, ["code_presentation"])

    def _start_over(self, clicks_df: DataFrame, load_id: str) -> None:
        self.partials.start_over(
            compute_click_partials(clicks_df).sortWithinPartitions("code_presentation"),
            load_id,
        )
        self._update_figures()

    def _update_figures(self) -> None:
        """Sync the features with the partial aggregates. An interrupted run can leave the features one load behind."""
        if (load_ids := self.partials.loads()) != self.figures.loads():
            write = (
                self.figures.start_over if len(load_ids) == 1 else self.figures.upsert
            )
            write(
                finalise_click_partials(self.partials.read_load(load_ids[-1])),
                load_ids[-1],
            )

    def _stored_for(self, incoming_df: DataFrame) -> DataFrame:
        # A load only affects the few presentations in their first weeks; Parquet statistics let the scan skip the rest.
        affected_presentations = collect_bounded(
            incoming_df.select("code_presentation").distinct(),
            "the list of presentations",
        )
        existing_df = self.partials.read().filter(
            is_in_sql("code_presentation", [row[0] for row in affected_presentations])
        )
        return existing_df.join(incoming_df, list(REGISTRATION_JOIN_KEYS), "left_semi")

    def catch_up(self, click_log_df: DataFrame) -> None:
        """Sync the store with the full click log: first the day-30 build, then late-arriving rows.

        Each load ID includes a fingerprint of all rows applied up to and including that load. If the log has only gained
        late-arriving rows, they are merged incrementally. If previously applied rows have changed, the store is rebuilt.
        """
        self._update_figures()
        load_ids = self.figures.loads()
        watermark = (
            int(load_ids[-1].split("_")[1])
            if load_ids and load_ids[-1].startswith("late_")
            else None
        )
        late_at_sql = f"if({LATE_ARRIVAL_FILTER}, unix_micros(loaded_at), NULL)"
        window_clicks_df = with_columns(
            click_log_df.filter(f"date_click < {WINDOW_DAYS}"), late_at=late_at_sql
        )
        on_time_filter = "late_at IS NULL"
        subset_filters = {
            "on_time": on_time_filter,
            "applied": f"{on_time_filter} OR late_at <= {literal(watermark)}",
            "whole": "true",
        }
        fingerprint_exprs = {
            name: fingerprint_sql(click_log_df.columns, condition)
            for name, condition in subset_filters.items()
        }
        log_summary = summarise(
            window_clicks_df, [], latest="max(late_at)", **fingerprint_exprs
        ).first()

        if load_ids[:1] != [f"day-30_{log_summary.on_time}"] or not load_ids[
            -1
        ].endswith(log_summary.applied):
            self._start_over(
                window_clicks_df.filter(on_time_filter), f"day-30_{log_summary.on_time}"
            )
            watermark = None
        if not self.figures.loads()[-1].endswith(log_summary.whole):
            unprocessed_filter = (
                "late_at IS NOT NULL" if watermark is None else f"late_at > {watermark}"
            )
            self.apply(
                window_clicks_df.filter(unprocessed_filter),
                f"late_{log_summary.latest}_{log_summary.whole}",
            )

    def read(self) -> DataFrame:
        return self.figures.read()

    def changes(self) -> DataFrame:
        """Return the full table with each registration's merge action relative to the initial load."""
        return self.figures.read_with_actions(self.figures.loads()[0], WINDOW_FEATURES)
