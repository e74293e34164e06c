"""Incrementally update each registration's first-month click metrics from the clickstream."""

from pyspark.sql.streaming import StreamingQuery

from staycourse.columns import WINDOW_DAYS
from staycourse.preparation.click_store import MAX_PARTS, EarlyWindowStore
from staycourse.sources.schemas import CLICKS
from staycourse.streaming.arrivals import Arrivals


def track_early_window(
    source: Arrivals, output_dir: str, max_parts: int = MAX_PARTS
) -> StreamingQuery:
    """Stream early-window clicks into an `EarlyWindowStore` in ``output_dir``.

    No watermark is set because clicks must be counted however late they arrive. State therefore never expires,
    so it is kept in the store's tables rather than in executor memory.
    """
    store = EarlyWindowStore(source.spark, output_dir, max_parts, writer=True)
    # Filter here: a predicate inside foreachBatch would not be pushed down to the file scan.
    early_clicks_df = (
        source.read(CLICKS).filter(f"date_click < {WINDOW_DAYS}").drop("loaded_at")
    )
    return source.drive(early_clicks_df, output_dir, store.apply)
