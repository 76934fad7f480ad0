"""Sliding and session windows over a stream of feedback.

Spark's built-in streaming windows either drop rows older than the watermark or retain and re-emit every window.
These jobs store windows in a table and upsert only those affected by a micro-batch, however late its rows arrive.
"""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    lit,
    sequence,
    when,
)

from gripewatch.functions.times import to_epoch_hour, from_epoch_hour, timestamp_literal
from gripewatch.operators.joins import add_to_totals
from gripewatch.runtime.scratch import materialize
from gripewatch.schemas import LONG, STRING, TIME, schema_of
from gripewatch.streaming.job import StreamJob, TableSupplier
from gripewatch.warehouse.snapshots import Snapshot, Table

_WINDOW_KEY = ("window_end", "root_cause")
_WINDOW_TABLES = {
    "windows": Table(
        schema_of(window_end=TIME, root_cause=STRING, n=LONG, n_high=LONG), _WINDOW_KEY
    )
}

_SERIES_KEY = ["product", "root_cause"]
_BURST_SCHEMA = schema_of(
    product=STRING, root_cause=STRING, started_at=TIME, ended_at=TIME, n=LONG
)
_BURST_TABLES = {
    "bursts": Table(
        _BURST_SCHEMA, (*_SERIES_KEY, "started_at"), cluster_by=("started_at",)
    )
}


@dataclass(frozen=True)
class SlidingCounts(StreamJob):
    """Counts items per root cause in sliding windows of `hours` hours starting on the hour, using the stored `tags`."""

    tags: TableSupplier
    hours: int = 48

    def process(self, batch: DataFrame, batch_id: int) -> None:
        snapshot = Snapshot.latest(self.spark, self.location, _WINDOW_TABLES)
        if batch_id <= snapshot.last_batch_id:
            return
        # Pre-aggregate by hour to avoid exploding every item into each of its windows.
        hourly_counts = materialize(
            _with_tags(batch, self.tags())
            .groupBy(to_epoch_hour(col("created_at")).alias("hour"), "root_cause")
            .agg(
                count("*").alias("n"),
                count_if(col("urgency") == "high").alias("n_high"),
            )
        )
        exploded = hourly_counts.withColumn(
            "end", explode(sequence(col("hour") + 1, col("hour") + self.hours))
        )
        increments = exploded.withColumn("window_end", from_epoch_hour(col("end")))
        updated_windows = add_to_totals(
            snapshot.read("windows"), increments, _WINDOW_KEY
        )
        snapshot.commit(upserts={"windows": updated_windows}, batch_id=batch_id)

    def result(self) -> DataFrame:
        return Snapshot.latest(self.spark, self.location, _WINDOW_TABLES).read(
            "windows"
        )


@dataclass(frozen=True)
class UrgentBursts(StreamJob):
    """Sessionizes high-urgency items into bursts per product and root cause. A gap over `gap_hours` ends a burst.

    Single-item bursts are also stored, because a late item may extend them or merge two bursts. A burst that has
    been merged into another remains as a tombstone with `n` set to 0.
    """

    tags: TableSupplier
    gap_hours: int = 2

    def process(self, batch: DataFrame, batch_id: int) -> None:
        snapshot = Snapshot.latest(self.spark, self.location, _BURST_TABLES)
        if batch_id <= snapshot.last_batch_id:
            return
        gap = lit(timedelta(hours=self.gap_hours))
        # Items in the same gap-sized time bucket always share a burst, so even a hot key pre-aggregates to few rows.
        buckets = materialize(
            _with_tags(batch, self.tags().filter(col("urgency") == "high"))
            .groupBy(
                *_SERIES_KEY,
                floor(to_epoch_hour(col("created_at")) / self.gap_hours).alias("slot")
            )
            .agg(F.min("created_at"), F.max("created_at"), count("*"))
            .drop("slot")
            .toDF(*_BURST_SCHEMA.names)
        )
        time_bounds = buckets.groupBy(*_SERIES_KEY).agg(
            (F.min("started_at") - gap).alias("first"),
            (F.max("ended_at") + gap).alias("last"),
        )
        candidate_bursts = (
            snapshot.read("bursts")
            .join(time_bounds, _SERIES_KEY)
            .filter(
                (col("n") > 0)
                & (col("ended_at") >= col("first"))
                & (col("started_at") <= col("last"))
            )
            .select(*buckets.columns, lit(True).alias("stored"))
        )
        intervals = candidate_bursts.unionByName(
            buckets.withColumn("stored", lit(False))
        )
        snapshot.commit(upserts={"bursts": self._merge(intervals)}, batch_id=batch_id)

    def result(self) -> DataFrame:
        return (
            Snapshot.latest(self.spark, self.location, _BURST_TABLES)
            .read("bursts")
            .filter(col("n") >= 2)
        )

    def _merge(self, intervals: DataFrame) -> DataFrame:
        """Merge intervals into bursts and return the rows to upsert.

        Each changed burst is keyed by its first interval. Its other stored intervals become tombstones (`n` = 0).
        """
        series_window = Window.partitionBy(*_SERIES_KEY).orderBy(
            "started_at", desc("stored")
        )
        prev_max_end = F.max("ended_at").over(
            series_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_burst_start = coalesce(
            col("started_at") > prev_max_end + lit(timedelta(hours=self.gap_hours)),
            lit(True),
        )
        burst_window = Window.partitionBy(*_SERIES_KEY, "burst_no")
        merged_columns = {
            "ended_at": F.max("ended_at").over(burst_window),
            "n": when(col("opens"), F.sum("n").over(burst_window)).otherwise(0),
            "unchanged": bool_and("stored").over(burst_window),
        }
        return (
            intervals.withColumn("opens", is_burst_start)
            .withColumn("burst_no", count_if("opens").over(series_window))
            .withColumns(merged_columns)
            .filter(~col("unchanged") & (col("opens") | col("stored")))
        )


def _with_tags(items: DataFrame, tags: DataFrame) -> DataFrame:
    """Join a micro-batch to its tags, pruning a warehouse's `tagged_items` to the batch's time range."""
    if "created_at" in tags.columns:
        min_ts, max_ts = items.agg(F.min("created_at"), F.max("created_at")).first()
        tags = (
            tags.filter(
                col("created_at").between(
                    timestamp_literal(min_ts), timestamp_literal(max_ts)
                )
            )
            if min_ts
            else tags.limit(0)
        )
    return items.join(tags.select("review_id", "root_cause", "urgency"), "review_id")
