"""Validate, score and record requests as they arrive."""

from pyspark.sql.streaming import StreamingQuery

from staycourse.modelling.registry import ModelVersion
from staycourse.serving.store import ExplanationStore
from staycourse.sources.schemas import UPLOADS
from staycourse.streaming.arrivals import Arrivals


def record_requests(
    source: Arrivals, output_dir: str, model_version: ModelVersion
) -> StreamingQuery:
    """Write exactly one scored record or rejection per request to the `ExplanationStore` in ``output_dir``."""
    store = ExplanationStore(source.spark, output_dir)
    uploads_df = source.read(UPLOADS).drop("learner_ref", "file_name", "received_at")
    return source.drive(
        uploads_df,
        output_dir,
        lambda batch_df, load_id: store.score(batch_df, model_version, load_id),
    )
