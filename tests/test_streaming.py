"""Test exactly-once output when a streaming job fails after writing a batch but before Spark commits it."""

import pytest
from pyspark.errors import StreamingQueryException

from staycourse.monitoring.drift import ScoreBaseline
from staycourse.policy import DEPLOYED_THRESHOLDS
from staycourse.preparation.click_store import EarlyWindowStore
from staycourse.queries.common import training_scores
from staycourse.serving.store import ExplanationStore
from staycourse.sources.readers import read_source
from staycourse.sources.schemas import CLICKS, SCORE_HISTORY, UPLOADS
from staycourse.streaming.arrivals import Arrivals
from staycourse.streaming.clicks import track_early_window
from staycourse.streaming.requests import record_requests
from staycourse.streaming.scores import (
    read_current_metrics,
    monitor_batches,
    monitor_fairness,
)
from tests.support import assert_matches_sql


class InterruptedArrivals(Arrivals):
    def drive(self, stream_df, output_dir, process_batch, mode="append"):
        def process_then_fail(batch_df, load_id):
            process_batch(batch_df, load_id)
            if load_id == "batch-1":
                raise InterruptedError("stopped by the test")

        return super().drive(stream_df, output_dir, process_then_fail, mode)


@pytest.fixture
def replay(spark, odd_dir, tmp_path):
    input_dir = str(tmp_path / "inbox")
    output_dir = str(tmp_path / "output")

    def run_with_restart(source, start_query):
        source_df = read_source(spark, odd_dir, source)
        source_df.filter("pmod(hash(*), 3) > 0").repartition(2).write.parquet(input_dir)
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            start_query(
                InterruptedArrivals(spark, input_dir, files_per_batch=1), output_dir
            ).awaitTermination()
        source_df.filter("pmod(hash(*), 3) = 0").coalesce(1).write.parquet(
            input_dir, mode="append"
        )
        start_query(
            Arrivals(spark, input_dir, files_per_batch=1), output_dir
        ).awaitTermination()
        return output_dir

    return run_with_restart


def test_early_window(spark, odd_dir, replay):
    output_dir = replay(
        CLICKS,
        lambda arrivals, directory: track_early_window(
            arrivals, directory, max_parts=1
        ),
    )
    assert_matches_sql(
        EarlyWindowStore(spark, output_dir).read(), "aggregate_early_window", odd_dir
    )


def test_batch_monitor(spark, odd_dir, replay):
    baseline = ScoreBaseline.fit(training_scores(spark, odd_dir))
    output_dir = replay(
        SCORE_HISTORY,
        lambda *args: monitor_batches(*args, baseline, DEPLOYED_THRESHOLDS),
    )
    assert_matches_sql(
        read_current_metrics(spark, output_dir), "batch_statuses", odd_dir
    )


def test_fairness_monitor(spark, odd_dir, replay):
    output_dir = replay(
        SCORE_HISTORY, lambda *args: monitor_fairness(*args, DEPLOYED_THRESHOLDS)
    )
    assert_matches_sql(
        read_current_metrics(spark, output_dir), "recall_breaches", odd_dir
    )


def test_request_records(spark, odd_dir, deployed, replay):
    output_dir = replay(UPLOADS, lambda *args: record_requests(*args, deployed))
    assert_matches_sql(
        ExplanationStore(spark, output_dir).outcomes(), "request_outcomes", odd_dir
    )
