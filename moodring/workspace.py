"""Materialize intermediate results to shared cluster storage so they survive executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructType

from moodring.folders import Folder

_BYTES_PER_FIELD = 16

_scratch_folder: ContextVar[str | None] = ContextVar("scratch_folder", default=None)


def ensure_checkpoint_folder(spark: SparkSession) -> str:
    """Return the folder named by ``spark.checkpoint.dir`` and make sure checkpoints go there.

    Only a session on a single machine may leave the setting out; it then gets a temporary folder,
    which is removed when the program ends.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="moodring-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    parent_dir = _scratch_folder.get() or f"{ensure_checkpoint_folder(spark)}/moodring"
    return f"{parent_dir}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """Scope ``new_scratch_path`` to a new directory that is deleted when the block exits.

    Any results needed afterwards must be written elsewhere before the block ends.
    """
    scratch_dir = Folder(spark, new_scratch_path(spark, "scratch"))
    token = _scratch_folder.set(scratch_dir.path)
    try:
        yield
    finally:
        _scratch_folder.reset(token)
        scratch_dir.remove()


def materialize(rows: DataFrame, columnar: bool = False) -> DataFrame:
    """Compute ``rows`` once, to reuse the result or truncate lineage in an iterative job.

    Checkpointing is the default because it has less fixed overhead. ``columnar`` writes Parquet instead,
    which is much smaller for post-level results and gives the optimizer a fresh size estimate.
    """
    spark = rows.sparkSession
    if not columnar:
        ensure_checkpoint_folder(spark)
        return rows.checkpoint()
    path = new_scratch_path(spark, "stage")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@dataclass(frozen=True)
class Snapshot:
    """A materialized DataFrame with observed size statistics for choosing a join strategy."""

    rows: DataFrame
    n_rows: int
    n_bytes: int
    widest_row: int
    totals: dict[str, Any]

    def renamed(self, *names: str) -> "Snapshot":
        """Return a copy of this snapshot with its columns renamed."""
        return replace(self, rows=self.rows.toDF(*names))


def snapshot(rows: DataFrame, columnar: bool = False, **totals: Column) -> Snapshot:
    """Materialize ``rows``, collecting size statistics and the ``totals`` aggregates in the same pass."""
    observation = Observation()
    row_bytes = _estimate_row_bytes(rows.schema)
    size_aggs = {
        "n_rows": F.count("*"),
        "n_bytes": F.sum(row_bytes),
        "widest_row": F.max(row_bytes),
    }
    observed_df = rows.observe(
        observation, *(expr.alias(name) for name, expr in (size_aggs | totals).items())
    )
    materialized_df = materialize(observed_df, columnar)
    metrics = dict(observation.get)
    return Snapshot(
        materialized_df,
        **{name: metrics.pop(name) or 0 for name in size_aggs},
        totals=metrics,
    )


def _estimate_row_bytes(schema: StructType) -> Column:
    """Estimate a row's in-memory size in bytes. Nested values are sized by casting them to strings."""
    row_bytes = F.lit(_BYTES_PER_FIELD * len(schema)).cast("long")
    for field in schema:
        if isinstance(field.dataType, (StringType, ArrayType, MapType, StructType)):
            row_bytes += F.zeroifnull(F.octet_length(F.col(field.name).cast("string")))
    return row_bytes
