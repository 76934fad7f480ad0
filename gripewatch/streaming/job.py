"""Base class and shared utilities for streaming jobs."""

import math
from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from gripewatch.runtime import scratch
from gripewatch.runtime.session import temporary_settings

# Returns the current state of a stored table. Called once per micro-batch, so a running job sees newly loaded data.
TableSupplier = Callable[[], DataFrame]

# Late rows must not be dropped, so there is no watermark and state must be able to grow beyond memory.
_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamJob(ABC):
    """Base class for streaming jobs that store their tables and checkpoint under `location`.

    Results are independent of arrival order, micro-batch boundaries and restarts, and late rows are never
    dropped.
    """

    spark: SparkSession
    location: str

    output_mode: ClassVar[str] = "append"

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the job with trigger interval `every` (e.g. "1 minute"). If unset, run until caught up."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._process_in_scope)
        )
        with temporary_settings(self.spark, _ROCKSDB_STATE_CONFIG):
            return (
                writer.trigger(**trigger)
                .option("checkpointLocation", f"{self.location}/_checkpoint")
                .start()
            )

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available data and return the result."""
        self.start(stream).awaitTermination()
        return self.result()

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before `foreachBatch`."""
        return stream

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Must be idempotent, since the last batch may be replayed after a restart."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's output table."""

    def _process_in_scope(self, batch: DataFrame, batch_id: int) -> None:
        # Rebind the batch to the job's own session. Creating a table in the streaming query's cloned session would
        # make the clone the active session for the whole application.
        with scratch.scope(self.spark):
            self.process(DataFrame(batch._jdf, self.spark), batch_id)


def replay(df: DataFrame, micro_batches: int = 3) -> DataFrame:
    """Replay stored rows as a stream of about `micro_batches` batches, for backfills or tests on historical data."""
    spark = df.sparkSession
    folder = scratch.temporary_path(df.sparkSession)
    df.write.option("maxRecordsPerFile", math.ceil(df.count() / micro_batches)).parquet(
        folder
    )
    n_files = len(spark.read.schema(df.schema).parquet(folder).inputFiles())
    files_per_batch = max(round(n_files / micro_batches), 1)
    return (
        spark.readStream.schema(df.schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )
