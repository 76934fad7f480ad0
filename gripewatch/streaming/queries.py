"""Entry points that run the streaming jobs on an extract folder by replaying its tables as micro-batches."""

from contextlib import AbstractContextManager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gripewatch.analytics.periods import Periods
from gripewatch.extract import EXTRACTION_PERIODS, Extract
from gripewatch.runtime.scratch import output_folder
from gripewatch.runtime.session import temporary_settings
from gripewatch.schemas import FEEDBACK_COLUMNS
from gripewatch.streaming.alerts import LiveAlerts
from gripewatch.streaming.end_to_end import FeedToAlerts
from gripewatch.streaming.enrichment import (
    ITEM_COLUMNS,
    TAG_STREAM_COLUMNS,
    TagArrivals,
    union_streams,
)
from gripewatch.streaming.feed import FeedIngest, FeedTagging
from gripewatch.streaming.job import replay
from gripewatch.streaming.loads import LiveDailyVolume, WarehouseLoad
from gripewatch.streaming.windows import SlidingCounts, UrgentBursts
from gripewatch.tagging.queries import create_keyword_tagger
from gripewatch.warehouse.queries import restore_warehouse


def stream_ingest_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Return the valid feed rows, deduplicating unchanged redeliveries."""
    feed = (
        Extract(spark, folder)
        .table("raw_feedback")
        .select("feed_seq", *FEEDBACK_COLUMNS)
    )
    with _state_store_per_core(spark):
        return FeedIngest(spark, output_folder(spark, "feed-ingest")).catch_up(
            replay(feed)
        )


def stream_tag_feedback(spark: SparkSession, folder: str) -> DataFrame:
    """Return one tag per feed row, calling the model as rows arrive."""
    extract = Extract(spark, folder)
    output_path = output_folder(spark, "feed-tagging")
    feed = extract.table("raw_feedback").select("feed_seq", "review_id", "raw_text")
    return FeedTagging(
        spark, output_path, create_keyword_tagger(extract, output_path)
    ).catch_up(replay(feed))


def stream_load_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the tagged rows into the warehouse and return its two tables joined."""
    extract = Extract(spark, folder)
    output_path = output_folder(spark, "warehouse-load")
    job = WarehouseLoad(spark, output_path, restore_warehouse(extract, output_path))
    return job.catch_up(replay(extract.table("tagged_feedback")))


def stream_feed_to_alerts(
    spark: SparkSession, folder: str, periods: Periods = EXTRACTION_PERIODS
) -> DataFrame:
    """Validate, tag and load the feed as a stream, and return the total and alert for each root cause."""
    extract = Extract(spark, folder)
    output_path = output_folder(spark, "feed-to-alerts")
    warehouse_location = restore_warehouse(extract, output_path)
    tagger = create_keyword_tagger(extract, output_path)
    feed = extract.table("raw_feedback").select("feed_seq", *FEEDBACK_COLUMNS)
    return FeedToAlerts(
        spark, output_path, warehouse_location, tagger, lambda: periods
    ).catch_up(replay(feed))


def stream_daily_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Return item counts and pain scores by day and root cause from a stream of tagged rows and corrections."""
    job = LiveDailyVolume(spark, output_folder(spark, "live-daily-volume"))
    return job.catch_up(replay(Extract(spark, folder).table("tagged_feedback")))


def stream_anomaly_alerts(
    spark: SparkSession, folder: str, periods: Periods = EXTRACTION_PERIODS
) -> DataFrame:
    """Return the anomaly detector's output after all tags have been processed."""
    extract = Extract(spark, folder)
    job = LiveAlerts(
        spark,
        output_folder(spark, "live-alerts"),
        partial(extract.table, "feedback"),
        lambda: periods,
    )
    return job.catch_up(
        replay(extract.table("feedback_tags").select("review_id", "root_cause"))
    )


def stream_sliding_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count items per root cause in 48-hour sliding windows that start on the hour."""
    extract = Extract(spark, folder)
    job = SlidingCounts(
        spark,
        output_folder(spark, "sliding-counts"),
        partial(extract.table, "feedback_tags"),
    )
    return job.catch_up(
        replay(extract.table("feedback").select("review_id", "created_at"))
    )


def stream_urgent_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Return bursts of two or more high-urgency items per product and root cause."""
    extract = Extract(spark, folder)
    job = UrgentBursts(
        spark,
        output_folder(spark, "urgent-bursts"),
        partial(extract.table, "feedback_tags"),
    )
    return job.catch_up(
        replay(extract.table("feedback").select("review_id", "created_at", "product"))
    )


def stream_enrich(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich each item with its tag, or mark it as missed if no tag arrived within 48 hours."""
    feedback, tags = Extract(spark, folder).stored()
    stream = union_streams(
        replay(feedback.select(*ITEM_COLUMNS)),
        replay(tags.select("review_id", *TAG_STREAM_COLUMNS)),
    )
    with _state_store_per_core(spark):
        return TagArrivals(spark, output_folder(spark, "tag-arrivals")).catch_up(stream)


def _state_store_per_core(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily use one state partition per core. Spark defaults to 200 and never coalesces state partitions."""
    return temporary_settings(
        spark,
        {"spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)},
    )
