"""Tagging jobs: tag a raw feed and export it to CSV, or backfill tags in the warehouse."""

import logging
from collections.abc import Mapping
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from gripewatch.runtime.scratch import materialize
from gripewatch.schemas import FEEDBACK_COLUMNS, TAG_COLUMNS
from gripewatch.sources.csv_files import write_csv
from gripewatch.sources.feed import CSV_NAMES, read_feed
from gripewatch.tagging import hand_labels, savings
from gripewatch.tagging.tagger import Tagger, report_statuses
from gripewatch.warehouse.tables import TAGS, Warehouse

logger = logging.getLogger(__name__)


class TagResult(NamedTuple):
    """The tagged rows and the number of rows written."""

    rows: DataFrame
    n_written: int


def tag_feedback(
    spark: SparkSession, source: str | DataFrame, output_dir: str, tagger: Tagger
) -> TagResult:
    """Tag every feed row with `tagger`, which holds the model client and batch size, and export to `output_dir`.

    The CSV preserves all input columns and the feed order. Rerunning with the same call log makes no new model calls.
    """
    tagged = materialize(
        tagger.tag(read_feed(spark, source), ["feed_seq", "review_id"])
    )
    n_written = write_csv(
        tagged.withColumnsRenamed(CSV_NAMES), output_dir, ["feed_seq"]
    )
    logger.info(
        "Tagged %d rows through %s into %s", n_written, tagger.model, output_dir
    )
    report_statuses(tagged)
    return TagResult(tagged, n_written)


def tag_from_labels(
    spark: SparkSession,
    source: str | DataFrame,
    output_dir: str,
    summaries: Mapping[str, str] = hand_labels.STANDARD_SUMMARIES,
) -> TagResult:
    """Tag every feed row from its hand labels and export the feedback and tag columns to `output_dir` in feed order."""
    tagged = hand_labels.tag_from_labels(read_feed(spark, source), summaries)
    n_written = write_csv(
        tagged, output_dir, ["feed_seq"], [*FEEDBACK_COLUMNS, *TAG_COLUMNS]
    )
    logger.info("Tagged %d rows from their hand labels into %s", n_written, output_dir)
    return TagResult(tagged, n_written)


def tag_backlog(
    spark: SparkSession, location: str, tagger: Tagger, tagged_at: datetime
) -> DataFrame:
    """Tag warehouse items with missing or fallback tags and upsert the results.

    Returns the full tag table, with an `action` of `inserted`, `replaced` or `kept` on each row. The next call
    resumes an interrupted pass regardless of `tagged_at`; reusing the last completed pass's `tagged_at` replays it.
    """
    warehouse = Warehouse.open(spark, location)
    last_pass_no, last_tagged_at = warehouse.snapshot.notes.get(
        "backlog_pass", (0, None)
    )
    pass_no = (
        last_pass_no if last_tagged_at == tagged_at.isoformat() else last_pass_no + 1
    )
    new_tags = materialize(
        savings.tag_backlog(
            warehouse.feedback, warehouse.tags, tagger, tagged_at, pass_no
        )
    )
    report_statuses(new_tags)
    updated = warehouse.upsert(
        {TAGS: new_tags}, backlog_pass=[pass_no, tagged_at.isoformat()]
    )
    return updated.tags.join(
        new_tags.select("review_id", "action"), "review_id", "left"
    ).fillna({"action": "kept"})
