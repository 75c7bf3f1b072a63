"""Size thresholds that select between equivalent query plans. Each is a Spark session setting."""

from typing import NamedTuple

from pyspark.sql import SparkSession


class Limit(NamedTuple):
    """A Spark config key and its default value."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Tables with a measured size up to this limit are broadcast; for larger ones, only the hot keys are.
BROADCAST_BYTES = Limit("spark.moodring.broadcastBytes", 64 * 2**20)

# Lexicons or tracked terms up to this many rows are inlined in the query plan; larger ones are joined.
INLINE_ROWS = Limit("spark.moodring.inlineRows", 100_000)

# Number of posts per core in each batch replayed to a streaming job.
REPLAY_ROWS_PER_CORE = Limit("spark.moodring.replayRowsPerCore", 500_000)
