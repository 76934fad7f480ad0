"""Reader for an extract: a folder containing the feed, warehouse tables and configuration tables as Parquet."""

import re
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from gripewatch import schemas
from gripewatch.analytics.periods import Periods
from gripewatch.runtime import files
from gripewatch.taxonomy import STANDARD_TAXONOMY, Taxonomy
from gripewatch.warehouse.enriched import enrich
from gripewatch.warehouse.tables import FEEDBACK, TAGS, Warehouse

# Default as-of time for the predefined queries when the caller passes no periods.
EXTRACTION_PERIODS = Periods(as_of=datetime(2025, 5, 20, 17))

TABLE_SCHEMAS = {
    "feedback": schemas.FEEDBACK,
    "feedback_tags": schemas.FEEDBACK_TAGS,
    "raw_feedback": schemas.RAW_FEEDBACK,
    "tagged_feedback": schemas.TAGGED_FEEDBACK,
    "model_calls": schemas.MODEL_CALLS,
    "feed_files": schemas.FEED_FILES,
    "taxonomy": schemas.TAXONOMY,
    "cause_summaries": schemas.CAUSE_SUMMARIES,
    "keyword_rules": schemas.KEYWORD_RULES,
    "burst_templates": schemas.BURST_TEMPLATES,
}

# Spark's minimum input split size.
_MIN_SPLIT_BYTES = 4 << 20


@dataclass(frozen=True)
class Extract:
    """Reads each table from `<folder>/<name>.parquet` with its declared schema.

    `folder` may also be a warehouse, or `<warehouse>@v<version>` for a specific snapshot. Feedback and tags are then
    read from the warehouse, and the standard taxonomy is used unless that location contains a taxonomy table.
    """

    spark: SparkSession
    folder: str

    @cached_property
    def warehouse(self) -> Warehouse | None:
        """The warehouse at the snapshot `folder` refers to, or None if `folder` is not a warehouse."""
        location, version = re.fullmatch(r"(.*?)(?:@v(\d+))?", self.folder).groups("0")
        is_warehouse = files.exists(self.spark, f"{location}/_commits")
        return (
            Warehouse.open(self.spark, location, int(version)) if is_warehouse else None
        )

    def pinned(self) -> str:
        """Return the folder reference pinned to its snapshot version, if any, so later commits do not affect it."""
        snapshot = self.warehouse and self.warehouse.snapshot
        return f"{snapshot.location}@v{snapshot.version}" if snapshot else self.folder

    def path(self, name: str) -> str:
        """Return the Parquet path of a table."""
        return f"{self.warehouse.snapshot.location if self.warehouse else self.folder}/{name}.parquet"

    def has(self, name: str) -> bool:
        """Check whether a table exists."""
        return files.exists(self.spark, self.path(name))

    def table(self, name: str, *, all_cores: bool = False) -> DataFrame:
        """Read a table.

        Set `all_cores` for CPU-intensive jobs: a table too small to produce one input split per core is then
        repartitioned by its first column. Larger tables are read without a shuffle.
        """
        if self.warehouse and name in (FEEDBACK, TAGS):
            return self.warehouse.feedback if name == FEEDBACK else self.warehouse.tags
        df = self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(self.path(name))
        num_cores = self.spark.sparkContext.defaultParallelism
        if (
            all_cores
            and files.size_in_bytes(self.spark, self.path(name))
            < num_cores * _MIN_SPLIT_BYTES
        ):
            return df.repartition(num_cores, df.columns[0])
        return df

    def stored(self) -> tuple[DataFrame, DataFrame]:
        """Return the stored feedback and tag tables."""
        return self.table("feedback"), self.table("feedback_tags")

    def enriched(self) -> DataFrame:
        """Return the stored feedback joined to its tags."""
        if self.warehouse:
            return self.warehouse.enriched
        return enrich(*self.stored())

    def tagged_items(self) -> DataFrame:
        """Return enriched rows for jobs that need no text columns. A warehouse provides these without a join."""
        return self.warehouse.tagged_items if self.warehouse else self.enriched()

    def model_calls(self) -> DataFrame:
        """Read the model call log, partitioned across all cores for CPU-intensive decoding."""
        return self.table("model_calls", all_cores=True)

    def taxonomy(self) -> Taxonomy:
        """Load the taxonomy of allowed labels."""
        if self.warehouse and not self.has("taxonomy"):
            return STANDARD_TAXONOMY
        return Taxonomy.from_table(self.table("taxonomy"))
