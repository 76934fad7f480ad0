"""Streaming jobs that clean and tag the raw feed."""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from gripewatch.functions.text import fingerprint
from gripewatch.runtime.scratch import materialize
from gripewatch.runtime.session import run_together, ship_package
from gripewatch.schemas import (
    FEEDBACK,
    FEEDBACK_COLUMNS,
    LONG,
    TAG_COLUMNS,
    schema_of,
    text_columns,
)
from gripewatch.sources.batch_table import BatchPartitionedTable
from gripewatch.sources.feed import rejected_rows, rejection_reason, valid_rows
from gripewatch.streaming.job import StreamJob
from gripewatch.tagging.tagger import Tagger

REJECTED_FEED = schema_of(feed_seq=LONG, **text_columns(*FEEDBACK_COLUMNS, "reason"))
_TAGS_SCHEMA = schema_of(
    feed_seq=LONG, **text_columns("review_id", *TAG_COLUMNS, "tag_status")
)


@dataclass(frozen=True)
class FeedIngest(StreamJob):
    """Deduplicates valid feed rows, appends them to a clean table, and quarantines invalid rows."""

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Deduplicate valid rows and keep all invalid ones. State stores each row's fingerprint, not its text."""
        invalid_seq = when(rejection_reason().isNotNull(), col("feed_seq"))
        keyed = stream.select(
            "feed_seq",
            *FEEDBACK_COLUMNS,
            fingerprint(*FEEDBACK_COLUMNS, invalid_seq).alias("row_key"),
        )
        ship_package(self.spark)
        return (
            keyed.mapInArrow(_deduplicate_locally, keyed.schema)
            .dropDuplicates(["row_key"])
            .drop("row_key")
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        df = materialize(batch)
        writes = {
            "clean": partial(self._clean.write, valid_rows(df), batch_id),
            "quarantine": partial(self._quarantine.write, rejected_rows(df), batch_id),
        }
        run_together(self.spark, writes)

    def result(self) -> DataFrame:
        return self._clean.read()

    def quarantine(self) -> DataFrame:
        """Return the quarantined feed rows with their rejection `reason`."""
        return self._quarantine.read()

    @property
    def _clean(self) -> BatchPartitionedTable:
        return BatchPartitionedTable(self.spark, f"{self.location}/clean", FEEDBACK)

    @property
    def _quarantine(self) -> BatchPartitionedTable:
        return BatchPartitionedTable(
            self.spark, f"{self.location}/quarantine", REJECTED_FEED
        )


@dataclass(frozen=True)
class FeedTagging(StreamJob):
    """Tags incoming feed rows with `tagger` and appends each tag to a table exactly once."""

    tagger: Tagger

    def process(self, batch: DataFrame, batch_id: int) -> None:
        items = batch.select("feed_seq", "review_id", "raw_text")
        self._tags.write(
            tagger_for_batch(self.tagger, batch_id).tag(
                items, ["feed_seq", "review_id"]
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self._tags.read()

    @property
    def _tags(self) -> BatchPartitionedTable:
        return BatchPartitionedTable(self.spark, f"{self.location}/tags", _TAGS_SCHEMA)


def tagger_for_batch(tagger: Tagger, batch_id: int) -> Tagger:
    """Return a copy of `tagger` whose call log is scoped to one micro-batch.

    A retried micro-batch contains the same rows, so it only needs to read its own partition of the log.
    """
    return replace(
        tagger, log=replace(tagger.log, path=f"{tagger.log.path}/batch_id={batch_id}")
    )


def _deduplicate_locally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch by `row_key` before the shuffle to limit skew.

    Streaming deduplication has no map-side step, so every copy of a hot key would otherwise reach a single task.
    """
    for batch in batches:
        keys = batch["row_key"]
        yield batch.take(pc.index_in(keys.unique(), value_set=keys))
