"""Entry points for running the machine learning jobs on an extract folder."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from gripewatch.analytics.periods import Periods
from gripewatch.extract import EXTRACTION_PERIODS, Extract
from gripewatch.learning import forecast, from_hand_labels, from_stored_tags, topics
from gripewatch.runtime.scratch import output_folder, save_table


def train_local_tagger(spark: SparkSession, folder: str) -> DataFrame:
    """Predict all three labels for the feed's holdout set, and save the models and their holdout accuracy."""
    extract = Extract(spark, folder)
    output = output_folder(spark, "local-tagger")
    result = from_hand_labels.train_local_tagger(
        extract.table("raw_feedback"), extract.taxonomy(), f"{output}/models"
    )
    save_table(result.accuracy, f"{output}/accuracy")
    return result.predictions


def route_by_confidence(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each holdout item a predicted root cause and a route, and write the least confident 30% to a queue."""
    extract = Extract(spark, folder)
    routing = from_hand_labels.route_by_confidence(
        extract.table("raw_feedback"), extract.taxonomy()
    )
    save_table(routing.queue, output_folder(spark, "model-queue"))
    return routing.routes


def distill_stored_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Train on stored tags and write root cause predictions for untagged and holdout items to a separate table."""
    extract = Extract(spark, folder)
    output = output_folder(spark, "distilled-tags")
    feedback, tags = extract.stored()
    predictions = from_stored_tags.distill_stored_tags(
        feedback, tags, extract.taxonomy(), f"{output}/model"
    )
    return save_table(predictions, f"{output}/predictions")


def suspect_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 5% of stored root causes that are most likely wrong."""
    extract = Extract(spark, folder)
    return from_stored_tags.suspect_tags(extract.enriched(), extract.taxonomy())


def discover_other_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster the items tagged `other` into up to eight topics."""
    return topics.discover_other_topics(Extract(spark, folder).enriched())


def forecast_cause_volume(
    spark: SparkSession, folder: str, periods: Periods = EXTRACTION_PERIODS
) -> DataFrame:
    """Backtest the forecast on the last week of the baseline period, returning forecast and actual volumes."""
    extract = Extract(spark, folder)
    forecast_start = periods.baseline_end - timedelta(days=7)
    return forecast.forecast_cause_volume(
        extract.tagged_items(), extract.taxonomy(), forecast_start
    )
