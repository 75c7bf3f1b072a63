"""Manage a run of a streaming job: its output paths, trigger interval and streaming queries."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from moodring.folders import Folder
from moodring.functions.clock import to_instant
from moodring.sinks.versions import WriteFn, read_paths, write_once
from moodring.sources.feed import deliveries
from moodring.workspace import scratch_space

BATCH_SECONDS = 5
DISORDER_SECONDS = 5

# Batches are partitioned by series, since a single directory would hit the HDFS item limit within two months.
BATCHES_PER_SERIES = 1_000

BatchHandler = Callable[[DataFrame, int], None]


def batch_time() -> Column:
    """Return the checkpointed timestamp of the current micro-batch, which is stable across retries."""
    return F.current_timestamp()


def print_lines(lines_df: DataFrame) -> None:
    """Print a text column in order, fetching one partition at a time."""
    for (line,) in lines_df.toLocalIterator():
        print(line, flush=True)


class BatchStateStore:
    """Persists state between micro-batches, retaining the last two state directories that this run wrote."""

    def __init__(self, state_dir: Folder):
        self._folder = state_dir
        self._made: list[Folder] = []

    def before(self, batch_id: int) -> Folder | None:
        """Return the latest state directory written before ``batch_id``, if any."""
        earlier_ids = [
            stored_id
            for stored_id in map(int, self._folder.names("batch-"))
            if stored_id < batch_id
        ]
        return self._folder / f"batch-{max(earlier_ids)}" if earlier_ids else None

    def leave(self, batch_id: int, write_fn: WriteFn) -> Folder:
        """Idempotently write a batch's state directory and return it."""
        batch_dir = self._folder / f"batch-{batch_id}"
        if not batch_dir.exists():
            write_once(self._folder, f"batch-{batch_id}", write_fn)
            self._made.append(batch_dir)
        if len(self._made) > 2:
            self._made.pop(0).remove()
        return batch_dir


class LiveRun:
    """A streaming job run with outputs and checkpoints under ``output``. Reusing that path resumes the job.

    With ``batch_seconds=None``, the job processes all available data and stops. ``disorder_seconds`` is
    the watermark delay: how far a row's ``received_at`` may lag behind that of rows delivered earlier.
    With ``ticks_in_silence``, a running job continues to close windows while the feed is idle.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        batch_seconds: int | None = BATCH_SECONDS,
        disorder_seconds: int = DISORDER_SECONDS,
        ticks_in_silence: bool = True,
    ):
        self.spark = spark
        self.queries: list[StreamingQuery] = []
        self.disorder_seconds = disorder_seconds
        self.ticks_in_silence = ticks_in_silence and batch_seconds is not None
        self._output = Folder(spark, output)
        self._batch_seconds = batch_seconds

    def path(self, name: str) -> str:
        """Return the path of the output ``name``."""
        return f"{self._output.path}/{name}"

    def handover(self, name: str) -> BatchStateStore:
        """Return a store for state passed between batches, located next to the checkpoints."""
        return BatchStateStore(self._output / f"_handover/{name}")

    def on_clock(self, feed: DataFrame) -> DataFrame:
        """Return the feed's deliveries with a watermark on ``event_time``, their arrival time.

        Catalyst would push downstream filters below the watermark, leaving windows open until the next
        post that passes them all. The observed metrics added here block predicate pushdown, so every
        row advances the watermark, including keep-alives.
        """
        watermark_delay = f"{self.disorder_seconds} seconds"
        watermarked_df = feed.withColumn(
            "event_time", to_instant("received_at")
        ).withWatermark("event_time", watermark_delay)
        return deliveries(
            watermarked_df.observe("feed", F.count("post_id").alias("n_deliveries"))
        )

    def start(self, writer: DataStreamWriter, name: str) -> StreamingQuery:
        """Start a query with this run's trigger and a dedicated checkpoint location."""
        if self._batch_seconds is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=f"{self._batch_seconds} seconds")
        self.queries.append(
            writer.option(
                "checkpointLocation", self.path(f"_checkpoints/{name}")
            ).start()
        )
        return self.queries[-1]

    def append_table(self, df: DataFrame, name: str) -> None:
        """Append ``df`` to the Parquet table ``name`` with exactly-once semantics."""
        self.start(
            df.writeStream.format("parquet").option("path", self.path(name)), name
        )

    def each_batch(
        self, df: DataFrame, name: str, handler: BatchHandler, mode: str = "append"
    ) -> StreamingQuery:
        """Call ``handler(batch_df, batch_id)`` for every micro-batch, then clean up its scratch tables.

        Spark retries the last batch after a failure, so ``handler`` must write idempotently by batch id.
        """

        def handle_in_scratch_space(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_space(self.spark):
                handler(batch_df, batch_id)

        return self.start(
            df.writeStream.outputMode(mode).foreachBatch(handle_in_scratch_space), name
        )

    def each_cached_batch(
        self,
        df: DataFrame,
        name: str,
        handler: BatchHandler,
        mode: str = "append",
        eager: bool = True,
    ) -> None:
        """Like ``each_batch``, but cache and fully materialize each batch, skipping empty ones.

        Stateful operators require this because their state is committed only after all rows are read.
        If ``handler`` always reads every row, ``eager=False`` saves a pass; it then also receives empty batches.
        """

        def handle_cached(batch_df: DataFrame, batch_id: int) -> None:
            batch_df.persist()
            try:
                if not eager or batch_df.count():
                    handler(batch_df, batch_id)
            finally:
                batch_df.unpersist()

        self.each_batch(df, name, handle_cached, mode)

    def follow(
        self, upstream_query: StreamingQuery, name: str, schema: str
    ) -> DataFrame:
        """Return a stream of the batches that ``upstream_query`` writes to the Parquet output ``name``.

        This lets a batch-only transformation run upstream of stateful operators, at the cost of one
        extra batch of latency.
        """
        (self._output / name).create()
        if self._batch_seconds is None:
            upstream_query.awaitTermination()
        return self.spark.readStream.schema(schema).parquet(
            self.path(name), recursiveFileLookup=True
        )

    def write_batch(self, name: str, batch_id: int, write_fn: WriteFn) -> str:
        """Idempotently write a batch partition to the output ``name`` and return its path."""
        return write_once(*self._place(name, batch_id), write_fn)

    def adopt_batch(self, name: str, batch_id: int, source_dir: Folder) -> None:
        """Move a fully written directory of this run's output into the output ``name`` as a batch partition."""
        series_dir, partition_name = self._place(name, batch_id)
        series_dir.create()
        source_dir.rename_to(series_dir / partition_name)

    def _place(self, name: str, batch_id: int) -> tuple[Folder, str]:
        return (
            self._output / f"{name}/series={batch_id // BATCHES_PER_SERIES:06d}",
            f"batch={batch_id:010d}",
        )

    def store_batch(self, name: str, batch_id: int, df: DataFrame) -> DataFrame:
        """Write ``df`` to the Parquet output ``name`` using ``write_batch`` and read the stored rows back."""
        return self.spark.read.schema(df.schema).parquet(
            self.write_batch(name, batch_id, df.write.parquet)
        )

    def read(self, name: str, schema: str) -> DataFrame:
        """Read the current contents of the Parquet output ``name``."""
        paths = [self.path(name)] if (self._output / name).exists() else []
        return read_paths(self.spark, schema, paths).drop("series", "batch")

    def wait(self) -> None:
        """Block until all queries terminate. If one fails, stop the others and raise its error."""
        try:
            active_queries = self.queries
            while active_queries:
                active_queries = [
                    query for query in active_queries if not query.awaitTermination(1)
                ]
        finally:
            self.stop()

    def stop(self) -> None:
        """Stop all queries, preserving their checkpoints."""
        for query in self.queries:
            query.stop()
