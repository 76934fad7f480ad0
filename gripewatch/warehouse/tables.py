"""The warehouse: a feedback table and a tag table, both keyed by `review_id` and committed atomically.

The tag table is denormalized with each item's timestamp, source and product. Updating an item always replaces its
tag, so these copies cannot go stale, and count aggregations can avoid joining the two large tables.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count
from pyspark.sql.types import StructType

from gripewatch import schemas
from gripewatch.schemas import BINARY, LONG, STRING, schema_of, text_columns
from gripewatch.warehouse import catalog
from gripewatch.warehouse.constraints import enforce_feedback_rules, enforce_tag_rules
from gripewatch.warehouse.enriched import (
    FEEDBACK,
    ITEM_ATTRIBUTE_COLUMNS,
    TAGS,
    join_tags,
)
from gripewatch.warehouse.snapshots import Parts, Snapshot, Table

QUARANTINE = "quarantine"
STREAM_PROGRESS = "stream_progress"
FEED_PROGRESS = "feed_progress"

_ID, _BY_TIME = ("review_id",), ("created_at",)
_DENORMALIZED_TAGS_SCHEMA = StructType(
    [
        *schemas.FEEDBACK_TAGS,
        *(schemas.FEEDBACK[name] for name in ITEM_ATTRIBUTE_COLUMNS),
    ]
)
_QUARANTINE_SCHEMA = schema_of(
    row_key=BINARY,
    load_seq=LONG,
    **text_columns(*schemas.FEEDBACK_COLUMNS, *schemas.TAG_COLUMNS, "reason"),
)
_TABLES = {
    FEEDBACK: Table(
        schemas.FEEDBACK, _ID, cluster_by=_BY_TIME, check=enforce_feedback_rules
    ),
    TAGS: Table(
        _DENORMALIZED_TAGS_SCHEMA, _ID, cluster_by=_BY_TIME, check=enforce_tag_rules
    ),
    QUARANTINE: Table(_QUARANTINE_SCHEMA, ("row_key",)),
    STREAM_PROGRESS: Table(schema_of(review_id=STRING, load_seq=LONG), _ID),
    FEED_PROGRESS: Table(schema_of(review_id=STRING, feed_seq=LONG), _ID),
}


@dataclass(frozen=True)
class Warehouse:
    """A view of the warehouse pinned to one snapshot. It does not reflect later commits."""

    snapshot: Snapshot

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        location: str,
        initial_data: tuple[DataFrame, DataFrame] | None = None,
        namespace: str | None = None,
    ) -> "Warehouse":
        """Create the tables under `location` if they do not exist, optionally seeded with (feedback, tags).

        SQL views are registered in `namespace`, which is derived from the location by default.
        """
        current = Snapshot.latest(spark, location, _TABLES)
        if current.version > 0:
            return cls(current)
        tables = (
            {FEEDBACK: initial_data[0], TAGS: join_tags(*initial_data, "right")}
            if initial_data
            else {}
        )
        return cls._announced(
            current.commit(replacements=tables, notes={"namespace": namespace})
        )

    @classmethod
    def open(
        cls, spark: SparkSession, location: str, version: int | None = None
    ) -> "Warehouse":
        """Open the warehouse under `location` at the given `version`, or the latest by default."""
        if version:
            return cls(Snapshot.at(spark, location, _TABLES, version))
        current = Snapshot.latest(spark, location, _TABLES)
        if current.version == 0:
            raise FileNotFoundError(f"There is no warehouse at {location}.")
        return cls(current)

    @property
    def namespace(self) -> str:
        """The catalog namespace that exposes both tables and the enriched view to SQL."""
        return self.snapshot.notes.get("namespace") or catalog.default_namespace(
            self.snapshot
        )

    @property
    def feedback(self) -> DataFrame:
        """The feedback table."""
        return self.snapshot.read(FEEDBACK)

    @property
    def tags(self) -> DataFrame:
        """The tag table."""
        return self.snapshot.read(TAGS).drop(*ITEM_ATTRIBUTE_COLUMNS)

    @property
    def tagged_items(self) -> DataFrame:
        """The enriched rows with `tagged_at` and without `raw_text`, read from the tag table without a join."""
        return self.snapshot.read(TAGS).filter(col("created_at").isNotNull())

    @property
    def enriched(self) -> DataFrame:
        """The enriched rows, for jobs that need the text. Filters on `created_at` are pushed down to both scans."""
        tags = self.tagged_items.select("review_id", "created_at", *schemas.TAG_COLUMNS)
        return self.feedback.join(tags.hint("merge"), ["review_id", "created_at"])

    @property
    def quarantine(self) -> DataFrame:
        """The rows rejected during loads, each with its `reason`."""
        return self.snapshot.read(QUARANTINE).drop("row_key")

    def n_items(self) -> int:
        """Return the item count recorded by the last load, falling back to counting the feedback table."""
        return self.snapshot.notes.get("n_items") or self.feedback.count()

    def upsert(
        self, changes: Mapping[str, DataFrame | Parts], **notes: Any
    ) -> "Warehouse":
        """Atomically upsert rows into the given tables and return the updated warehouse."""
        invalidated_notes = {"n_items": None} if FEEDBACK in changes else {}
        return self._announced(
            self.snapshot.commit(upserts=changes, notes=invalidated_notes | notes)
        )

    def replace(self, tables: Mapping[str, DataFrame | Parts]) -> "Warehouse":
        """Atomically overwrite the given tables and return the updated warehouse."""
        return self._announced(
            self.snapshot.commit(replacements=tables, notes={"n_items": None})
        )

    def compact(self) -> "Warehouse":
        """Compact each table into one time-ordered folder and return the updated warehouse."""
        return self._announced(self.snapshot.compact())

    def register_views(self) -> None:
        """Point the SQL views at this snapshot. Every write does this, so only a fresh catalog needs a manual call."""
        catalog.create_or_update_views(self.snapshot, self.namespace)

    def contents(self) -> DataFrame:
        """Return the full outer join of feedback and tags, with one row per id."""
        return join_tags(self.feedback, self.tags, "full")

    @classmethod
    def _announced(cls, snapshot: Snapshot) -> "Warehouse":
        warehouse = cls(snapshot)
        warehouse.register_views()
        return warehouse


def total_count(feedback: DataFrame) -> DataFrame:
    """Return a single row with the number of stored items, tagged or not."""
    return feedback.agg(count("*").alias("total_rows"))
