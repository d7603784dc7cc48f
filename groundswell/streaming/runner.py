"""Stream files into the warehouse with exactly-once semantics."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from groundswell.session import default_settings
from groundswell.sources.schemas import SCHEMAS
from groundswell.sources.scratch import Stored, scratch_scope, store
from groundswell.sources.warehouse import ConcurrentCommitError, Warehouse, Write

# Maximum attempts to compute and commit a batch when concurrent jobs change the same tables.
MAX_COMMIT_ATTEMPTS = 5

# State grows with the number of artists, so keep it on disk unless the session overrides this.
_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class LandingSource:
    """A landing folder of Parquet files, with its ingestion options.

    Without `poll_seconds`, a job processes the available files and then stops.
    """

    path: str
    poll_seconds: int | None = None
    max_files_per_batch: int | None = None

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Stream the files with the declared schema of `table`, regardless of file age."""
        options = {"recursiveFileLookup": True, "maxFileAge": "36500d"}
        if self.max_files_per_batch:
            options["maxFilesPerTrigger"] = self.max_files_per_batch
        return (
            spark.readStream.schema(SCHEMAS[table])
            .options(**options)
            .parquet(self.path)
        )

    @property
    def trigger(self) -> dict:
        """Arguments for `DataStreamWriter.trigger`."""
        if self.poll_seconds is None:
            return {"availableNow": True}
        return {"processingTime": f"{self.poll_seconds} seconds"}


def start_stream(
    warehouse: Warehouse,
    name: str,
    landing: LandingSource,
    stream_df: DataFrame,
    plan_writes: Callable[[Warehouse, Stored], Sequence[Write]],
    **metrics: str,
) -> StreamingQuery:
    """Start the job `name`, committing the writes from `plan_writes` for each micro-batch.

    The batch id is committed with its writes, so a batch that Spark replays after a crash is
    detected and skipped. The checkpoint is stored inside the warehouse to keep the two in sync.
    `metrics` are SQL aggregate expressions to compute over each batch.
    """
    progress_key = f"stream/{name}"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        progress = {"query": query_id, "batch": batch_id}
        with scratch_scope():
            batch = store(batch_df, **metrics).in_session(warehouse.spark)
            for attempts_left in reversed(range(MAX_COMMIT_ATTEMPTS)):
                current_warehouse = Warehouse(warehouse.spark, warehouse.root)
                if current_warehouse.marks.get(progress_key) == progress:
                    return
                try:
                    current_warehouse.commit(
                        *plan_writes(current_warehouse, batch),
                        marks={progress_key: progress},
                    )
                    return
                except ConcurrentCommitError:
                    if not attempts_left:
                        raise

    with default_settings(warehouse.spark, _ROCKSDB_STATE_CONFIG):
        return (
            stream_df.writeStream.outputMode("update")
            .foreachBatch(process_batch)
            .trigger(**landing.trigger)
            .start(checkpointLocation=f"{warehouse.root}/_streams/{name}")
        )
