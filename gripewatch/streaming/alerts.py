"""Spike detection on a stream of tags."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from gripewatch.analytics.condensed import ITEM_COUNT_COLUMN
from gripewatch.analytics.periods import Periods, created_since
from gripewatch.detection.spikes import NORMAL, THRESHOLD, anomaly_zscore
from gripewatch.functions.times import day_of, timestamp_literal
from gripewatch.runtime.scratch import materialize
from gripewatch.schemas import DOUBLE, LONG, STRING, TIME, schema_of
from gripewatch.streaming.job import StreamJob, TableSupplier
from gripewatch.warehouse.snapshots import Snapshot, Table

_DETECTOR_SCHEMA = schema_of(
    root_cause=STRING,
    n_last_48h=LONG,
    baseline_daily_mean=DOUBLE,
    baseline_daily_stddev=DOUBLE,
    z_score=DOUBLE,
    flag=STRING,
)
_ALERT_LOG_SCHEMA = schema_of(
    batch_id=LONG,
    as_of=TIME,
    root_cause=STRING,
    previous_flag=STRING,
    flag=STRING,
    z_score=DOUBLE,
)
_TABLES = {
    "counts": Table(
        schema_of(created_at=TIME, root_cause=STRING, **{ITEM_COUNT_COLUMN: LONG}),
        ("created_at", "root_cause"),
    ),
    "detector": Table(_DETECTOR_SCHEMA, ("root_cause",)),
    "alert_log": Table(_ALERT_LOG_SCHEMA, ("batch_id", "root_cause")),
}


@dataclass(frozen=True)
class AlertingJob(StreamJob):
    """Base class for jobs that maintain a table of detector results and log every flag change."""

    def detector(self) -> DataFrame:
        """Return the detector results as of the latest micro-batch."""
        return self._snapshot().read("detector")

    def alert_log(self) -> DataFrame:
        """Return one row for each time a root cause's flag was raised or cleared."""
        return self._snapshot().read("alert_log")

    def _snapshot(self) -> Snapshot:
        return Snapshot.latest(self.spark, self.location, _TABLES)

    @staticmethod
    def _publish(
        snapshot: Snapshot,
        scores: DataFrame,
        periods: Periods,
        batch_id: int,
        **tables: DataFrame
    ) -> None:
        scores = materialize(scores)
        changes = _flag_changes(snapshot.read("detector"), scores)
        snapshot.commit(
            replacements={"detector": scores, **tables},
            upserts={
                "alert_log": changes.withColumns(
                    {
                        "batch_id": lit(batch_id),
                        "as_of": timestamp_literal(periods.as_of),
                    }
                )
            },
            batch_id=batch_id,
        )


@dataclass(frozen=True)
class LiveAlerts(AlertingJob):
    """Joins incoming tags to the stored `feedback` and reruns the detector, giving the same results as a batch run.

    `periods` is called once per micro-batch, so the windows can advance, but they must not move backwards. The only
    state is counts: per timestamp in the recent window, and per day back to the start of the baseline.
    The stream must therefore deliver each item's tag exactly once; use `FeedToAlerts` for streams with corrections.
    """

    feedback: TableSupplier
    periods: Callable[[], Periods]
    threshold: float = THRESHOLD

    def process(self, batch: DataFrame, batch_id: int) -> None:
        snapshot = self._snapshot()
        if batch_id <= snapshot.last_batch_id:
            return
        periods = self.periods()
        in_lookback = created_since(periods.baseline_start)
        matched = self.feedback().filter(in_lookback).join(batch, "review_id")
        new_counts = matched.select(
            "created_at", "root_cause", lit(1).alias(ITEM_COUNT_COLUMN)
        )
        combined = snapshot.read("counts").filter(in_lookback).unionByName(new_counts)
        bucket = (
            when(periods.is_recent(), col("created_at"))
            .otherwise(day_of().cast(TIME))
            .alias("created_at")
        )
        counts = materialize(
            combined.groupBy(bucket, "root_cause").agg(
                F.sum(ITEM_COUNT_COLUMN).alias(ITEM_COUNT_COLUMN)
            )
        )
        self._publish(
            snapshot,
            anomaly_zscore(counts, periods, self.threshold),
            periods,
            batch_id,
            counts=counts,
        )

    def result(self) -> DataFrame:
        return self.detector()


def _flag_changes(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Return the root causes whose flag changed, treating unscored causes as normal."""
    joined = current.join(
        previous.select("root_cause", col("flag").alias("previous_flag")),
        "root_cause",
        "full",
    )
    return joined.fillna(NORMAL, ["flag", "previous_flag"]).filter(
        col("flag") != col("previous_flag")
    )
