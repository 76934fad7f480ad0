"""Detect stored tags that are stale because the customer edited the text after it was tagged."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from gripewatch.operators.ranking import latest_per_key
from gripewatch.runtime.scratch import materialize
from gripewatch.warehouse.enriched import join_tags


def stale_tags(feed: DataFrame, feedback: DataFrame, tags: DataFrame) -> DataFrame:
    """Return the tagged items whose latest feed text differs from the stored text and arrived after tagging.

    `edited_at` is when that text first arrived, so redeliveries do not change it. A null `tagged_at` falls back to
    `created_at`. The stored tables are semi-joined to the feed's ids first to minimize the text that is shuffled.
    """
    text_versions = (
        feed.dropna(subset=["review_id", "raw_text"])
        .groupBy("review_id", col("raw_text").alias("new_text"))
        .agg(
            F.max("feed_seq").alias("feed_seq"), F.min("received_at").alias("edited_at")
        )
    )
    latest = materialize(latest_per_key(text_versions, ["review_id"], "feed_seq"))
    filtered_tables = (
        table.join(latest.select("review_id"), "review_id", "left_semi")
        for table in (feedback, tags)
    )
    return (
        latest.join(
            join_tags(*filtered_tables).withColumnRenamed("raw_text", "old_text"),
            "review_id",
        )
        .filter(
            (col("new_text") != col("old_text"))
            & (col("edited_at") > coalesce("tagged_at", "created_at"))
        )
        .select(
            "review_id",
            "feed_seq",
            "edited_at",
            "tagged_at",
            "root_cause",
            "old_text",
            "new_text",
        )
    )
