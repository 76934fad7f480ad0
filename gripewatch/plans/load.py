"""Jobs that load feedback into the warehouse and export it."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from gripewatch.functions.times import timestamp_literal
from gripewatch.runtime import scratch
from gripewatch.runtime.session import run_together
from gripewatch.schemas import FEEDBACK_COLUMNS, TIME_ORDER
from gripewatch.sources.csv_files import write_csv
from gripewatch.sources.feed import read_tagged
from gripewatch.warehouse.loading import build_upserts, get_latest_valid_records
from gripewatch.warehouse.tables import Warehouse

logger = logging.getLogger(__name__)


def load_warehouse(
    spark: SparkSession, source: str | DataFrame, location: str, loaded_at: datetime
) -> int:
    """Upsert tagged rows into the warehouse at `location`, creating it if needed, and return its total item count.

    Invalid rows are quarantined. All changes are published in one atomic commit after the new rows pass the
    key and required-column checks, so an interrupted load changes nothing and is safe to retry.
    """
    with scratch.scope(spark):
        tagged = read_tagged(spark, source)
        latest = scratch.materialize(get_latest_valid_records(tagged))
        warehouse = Warehouse.create(spark, location)
        matched = warehouse.feedback.join(
            latest.select("review_id"), "review_id", "left_semi"
        )
        counts = run_together(
            spark,
            {
                "stored": warehouse.n_items,
                "incoming": latest.count,
                "known": matched.count,
            },
        )
        total = counts["stored"] + counts["incoming"] - counts["known"]
        warehouse.upsert(
            build_upserts(tagged, latest, timestamp_literal(loaded_at)), n_items=total
        )
    logger.info("The warehouse at %s now holds %d items", location, total)
    return total


def export_feedback(feedback: DataFrame, output_dir: str) -> int:
    """Overwrite `output_dir` with the feedback as time-ordered CSV files and return the record count."""
    n_written = write_csv(feedback, output_dir, TIME_ORDER, FEEDBACK_COLUMNS)
    logger.info("Exported %d items to %s", n_written, output_dir)
    return n_written
