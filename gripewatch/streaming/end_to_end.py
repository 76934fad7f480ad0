"""End-to-end streaming pipeline that validates, tags and loads incoming feedback and updates alerts."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from gripewatch.analytics.periods import Periods
from gripewatch.detection.spikes import THRESHOLD, anomaly_zscore
from gripewatch.functions.times import timestamp_literal
from gripewatch.operators.joins import lookup_by_key
from gripewatch.runtime.scratch import materialize
from gripewatch.schemas import FEEDBACK_COLUMNS
from gripewatch.sources.batch_table import BatchPartitionedTable
from gripewatch.sources.feed import latest_versions, rejected_rows, valid_rows
from gripewatch.streaming.alerts import AlertingJob
from gripewatch.streaming.feed import REJECTED_FEED, tagger_for_batch
from gripewatch.tagging.tagger import Tagger
from gripewatch.warehouse.loading import supersedes
from gripewatch.warehouse.tables import FEED_PROGRESS, FEEDBACK, TAGS, Warehouse


@dataclass(frozen=True)
class FeedToAlerts(AlertingJob):
    """Quarantines invalid feed rows, tags and upserts valid ones, and reruns the detector on the warehouse.

    The highest applied `feed_seq` per ID is committed with the rows, so stale versions incur no tagging cost and are
    not loaded. The detector reads the stored tags in its lookback window, so an update can move an item to another
    day or cause. `periods` is called once per micro-batch so the windows can advance. Every stage is safe to retry.
    """

    warehouse_location: str
    tagger: Tagger
    periods: Callable[[], Periods]
    threshold: float = THRESHOLD

    def process(self, batch: DataFrame, batch_id: int) -> None:
        snapshot = self._snapshot()
        if batch_id <= snapshot.last_batch_id:
            return
        periods = self.periods()
        self._quarantine.write(rejected_rows(batch), batch_id)

        warehouse = Warehouse.create(self.spark, self.warehouse_location)
        latest = materialize(latest_versions(valid_rows(batch), *FEEDBACK_COLUMNS[1:]))
        with_progress = lookup_by_key(
            latest, warehouse.snapshot.read(FEED_PROGRESS), ["review_id"], "applied"
        )
        updates = with_progress.filter(supersedes("applied", "feed_seq")).drop(
            "applied"
        )
        tagged = tagger_for_batch(self.tagger, batch_id).tag(updates, ["review_id"])
        tagged = materialize(
            tagged.withColumn("tagged_at", timestamp_literal(periods.as_of))
        )
        warehouse = warehouse.upsert(
            dict.fromkeys((FEEDBACK, TAGS, FEED_PROGRESS), tagged)
        )

        self._publish(
            snapshot,
            anomaly_zscore(warehouse.tagged_items, periods, self.threshold),
            periods,
            batch_id,
        )

    def result(self) -> DataFrame:
        """Return the `total` number of tagged items per root cause, left-joined to the detector results."""
        items = Warehouse.create(self.spark, self.warehouse_location).tagged_items
        totals = items.groupBy("root_cause").agg(count("*").alias("total"))
        return totals.join(
            self.detector().select("root_cause", "n_last_48h", "z_score", "flag"),
            "root_cause",
            "left",
        )

    def quarantine(self) -> DataFrame:
        """Return the quarantined feed rows with their rejection `reason`."""
        return self._quarantine.read()

    @property
    def _quarantine(self) -> BatchPartitionedTable:
        return BatchPartitionedTable(
            self.spark, f"{self.location}/quarantine", REJECTED_FEED
        )
