"""Progress logging for streaming queries."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQueryListener

log = logging.getLogger(__name__)


class _ProgressListener(StreamingQueryListener):
    def onQueryStarted(self, event) -> None:
        log.info("query %s started", event.id)

    def onQueryProgress(self, event) -> None:
        progress = event.progress
        log.info(
            "batch %d read %d rows in %d ms",
            progress.batchId,
            progress.numInputRows,
            progress.batchDuration,
        )
        if any(
            operator.numRowsDroppedByWatermark for operator in progress.stateOperators
        ):
            log.warning(
                "batch %d held rows for windows already closed; allow the feed more disorder",
                progress.batchId,
            )

    def onQueryTerminated(self, event) -> None:
        log.info("query %s ended", event.id)


@contextmanager
def logged_progress(spark: SparkSession) -> Iterator[None]:
    """Log every micro-batch while the context is active, warning if the watermark dropped late rows."""
    listener = _ProgressListener()
    spark.streams.addListener(listener)
    try:
        yield
    finally:
        spark.streams.removeListener(listener)
