"""Data quality metrics for the incoming feed."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, greatest, lit

from gripewatch.functions.text import fingerprint
from gripewatch.functions.times import day_of, parse_time
from gripewatch.operators.runs import number_runs
from gripewatch.schemas import FEEDBACK_COLUMNS


def feed_quality_daily(
    feed: DataFrame, late_after: timedelta = timedelta(hours=48)
) -> DataFrame:
    """Count incomplete, invalid-timestamp, late, future-dated, resent and edited rows per arrival date.

    Each row is compared with the previous row for its ID, from any date: it is resent if equal, otherwise edited.
    """
    created_at = parse_time("created_at")
    quality_checks = {
        "n_incomplete": greatest(*(col(name).isNull() for name in FEEDBACK_COLUMNS)),
        "n_bad_time": col("created_at").isNotNull() & created_at.isNull(),
        "n_late": col("received_at") > created_at + lit(late_after),
        "n_future": col("received_at") < created_at,
    }
    flagged_feed = feed.select(
        "review_id",
        "feed_seq",
        fingerprint(*FEEDBACK_COLUMNS).alias("content"),
        day_of("received_at").alias("day"),
        *(condition.alias(name) for name, condition in quality_checks.items()),
    )
    has_id = col("review_id").isNotNull()
    return (
        number_runs(flagged_feed, "review_id", "feed_seq", "content")
        .groupBy("day")
        .agg(
            count("*").alias("n_rows"),
            *(count_if(name).alias(name) for name in quality_checks),
            count_if(has_id & ~col("starts_run")).alias("n_resent"),
            count_if(has_id & col("starts_run") & (col("run_no") > 1)).alias(
                "n_edited"
            ),
        )
    )
