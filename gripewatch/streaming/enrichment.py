"""Join the item stream to the tag stream."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from gripewatch.runtime.scratch import materialize
from gripewatch.schemas import STRING, TIME, schema_of
from gripewatch.streaming.job import StreamJob
from gripewatch.warehouse.snapshots import Snapshot, Table

ITEM_COLUMNS = ("review_id", "created_at")
TAG_STREAM_COLUMNS = ("root_cause", "urgency", "tagged_at")

_JOINED_SCHEMA = schema_of(
    review_id=STRING,
    created_at=TIME,
    status=STRING,
    root_cause=STRING,
    urgency=STRING,
    tagged_at=TIME,
)
_TABLES = {"joined": Table(_JOINED_SCHEMA, ("review_id",), cluster_by=("created_at",))}


def union_streams(items: DataFrame, tags: DataFrame) -> DataFrame:
    """Union the item and tag streams to form the input of `TagArrivals`."""
    return items.select(*ITEM_COLUMNS).unionByName(
        tags.select("review_id", *TAG_STREAM_COLUMNS), allowMissingColumns=True
    )


@dataclass(frozen=True)
class TagArrivals(StreamJob):
    """Maintains one row per item: `on_time` with its tag if the tag was loaded within `deadline`, otherwise `missed`.

    A stream-stream outer join requires a watermark, which would drop late rows. Instead, a stateful aggregation
    matches items and tags by ID in either arrival order, and an item stays `missed` until an on-time tag arrives.
    If an ID has several tags, the earliest loaded one is used.
    """

    deadline: timedelta = timedelta(hours=48)

    output_mode = "update"

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Match the item and tag rows from `union_streams` by `review_id`."""
        tag = when(
            col("tagged_at").isNotNull(), struct("tagged_at", "root_cause", "urgency")
        )
        aggregated = stream.groupBy("review_id").agg(
            F.max("created_at").alias("created_at"), F.min(tag).alias("tag")
        )
        joined = aggregated.select(*ITEM_COLUMNS, "tag.*")
        is_on_time = col("tagged_at") <= col("created_at") + lit(self.deadline)
        return joined.filter(col("created_at").isNotNull()).select(
            *ITEM_COLUMNS,
            when(is_on_time, "on_time").otherwise("missed").alias("status"),
            *(when(is_on_time, col(name)).alias(name) for name in TAG_STREAM_COLUMNS),
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        Snapshot.latest(self.spark, self.location, _TABLES).commit(
            upserts={"joined": materialize(batch)}
        )

    def result(self) -> DataFrame:
        return Snapshot.latest(self.spark, self.location, _TABLES).read("joined")
