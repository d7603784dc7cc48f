"""Materialize intermediate results in the cluster's shared checkpoint folder.

A materialized result survives executor loss, truncates the lineage of iterative jobs, allows
column pruning for each reader, and gives the optimizer accurate size statistics.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from functools import partial
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from groundswell.session import run_concurrently
from groundswell.sources.files import HadoopFileSystem, OwnFolder

_scope: ContextVar[list[OwnFolder] | None] = ContextVar("scratch_scope", default=None)


def get_scratch_root(spark: SparkSession) -> str:
    """Return the scratch root under the checkpoint directory, or the SQL warehouse if none is set.

    On a cluster the fallback must not be a local path, because executors would not share it.
    """
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/checkpoints"
        if root.startswith(("file:", "/")) and not spark.sparkContext.master.startswith(
            "local"
        ):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
    return f"{root.rstrip('/')}/groundswell"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path on shared storage for output that should persist after the run."""
    return f"{get_scratch_root(spark)}/{prefix}-{uuid4().hex}"


@dataclass(frozen=True)
class Stored:
    """A materialized DataFrame and the metrics observed while it was written."""

    frame: DataFrame
    figures: dict[str, Any]
    _folder: OwnFolder

    def in_session(self, spark: SparkSession) -> "Stored":
        """Return the same result, read through another SparkSession."""
        frame = spark.read.schema(self.frame.schema).parquet(self._folder.path)
        return Stored(frame, self.figures, self._folder)

    def discard(self) -> None:
        """Delete the underlying files early. `frame` cannot be read afterwards."""
        self._folder.remove()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch data created in the block on exit. Required for long-running jobs."""
    folders: list[OwnFolder] = []
    token = _scope.set(folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in folders:
            folder.remove()


def create_scratch_folder(spark: SparkSession) -> OwnFolder:
    """Create a shared folder that is deleted when the enclosing `scratch_scope` or the run ends."""
    root = get_scratch_root(spark)
    folder = HadoopFileSystem(spark, root).new_folder(root)
    if (scope := _scope.get()) is not None:
        scope.append(folder)
    return folder


def store(
    frame: DataFrame, compression: str | None = None, /, **figures: str
) -> Stored:
    """Write `frame` to scratch storage, observing the SQL aggregates in `figures` as metrics."""
    spark = frame.sparkSession
    folder = create_scratch_folder(spark)
    observation = Observation()
    if figures:
        frame = frame.observe(
            observation,
            *(F.expr(f"{agg_expr} AS `{name}`") for name, agg_expr in figures.items()),
        )
    frame.write.parquet(folder.path, mode="append", compression=compression)
    materialized_df = spark.read.schema(frame.schema).parquet(folder.path)
    return Stored(materialized_df, observation.get if figures else {}, folder)


def union_materialized(parts: Sequence[Stored]) -> DataFrame:
    """Union any number of materialized results with the same schema in a single scan."""
    first_df = parts[0].frame
    return first_df.sparkSession.read.schema(first_df.schema).parquet(
        *(p._folder.path for p in parts)
    )


def materialize(frame: DataFrame) -> DataFrame:
    """Write `frame` to scratch storage and read it back, so later steps do not recompute it."""
    return store(frame).frame


def materialize_all(*frames: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently."""
    return run_concurrently(
        frames[0].sparkSession, (partial(materialize, frame) for frame in frames)
    )
