"""Streaming jobs that load tagged rows, handling duplicate and out-of-order delivery."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from gripewatch.operators.joins import lookup_by_key
from gripewatch.runtime.scratch import materialize
from gripewatch.streaming.job import StreamJob
from gripewatch.warehouse.daily_counts import DailyCounts
from gripewatch.warehouse.loading import (
    build_upserts,
    get_latest_valid_records,
    supersedes,
)
from gripewatch.warehouse.tables import STREAM_PROGRESS, Warehouse


@dataclass(frozen=True)
class WarehouseLoad(StreamJob):
    """Upserts each micro-batch into both warehouse tables, using the delivery time as the tag timestamp.

    The highest applied `load_seq` per id is committed with the rows, so stale versions never overwrite newer ones.
    """

    warehouse_location: str

    def process(self, batch: DataFrame, batch_id: int) -> None:
        warehouse = Warehouse.create(self.spark, self.warehouse_location)
        latest_records = materialize(get_latest_valid_records(batch))
        with_progress = lookup_by_key(
            latest_records,
            warehouse.snapshot.read(STREAM_PROGRESS),
            ["review_id"],
            "applied",
        )
        updates = materialize(
            with_progress.filter(supersedes("applied")).drop("applied")
        )
        warehouse.upsert(
            {
                **build_upserts(batch, updates, col("delivered_at")),
                STREAM_PROGRESS: updates,
            }
        )

    def result(self) -> DataFrame:
        return Warehouse.open(self.spark, self.warehouse_location).contents()


@dataclass(frozen=True)
class LiveDailyVolume(StreamJob):
    """Maintains item counts and pain scores by day and root cause, applying corrections that move items between groups."""

    def process(self, batch: DataFrame, batch_id: int) -> None:
        DailyCounts(self.spark, self.location).apply(batch, newer_only=True)

    def result(self) -> DataFrame:
        return DailyCounts(self.spark, self.location).read()
