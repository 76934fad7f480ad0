"""End-to-end pipelines from raw feed to report. Every stage is idempotent, so an interrupted run can be restarted."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from gripewatch.analytics.periods import Periods
from gripewatch.extract import Extract
from gripewatch.plans.analyse import Analysis
from gripewatch.plans.load import load_warehouse
from gripewatch.runtime.scratch import save_table, scope
from gripewatch.schemas import FEEDBACK_COLUMNS
from gripewatch.sources.feed import (
    latest_versions,
    read_feed,
    rejected_rows,
    valid_rows,
)
from gripewatch.tagging.hand_labels import STANDARD_SUMMARIES, tag_from_labels
from gripewatch.tagging.tagger import Tagger, report_statuses


def run_offline(
    spark: SparkSession,
    source: str | DataFrame,
    location: str,
    output_dir: str,
    periods: Periods,
    summaries: Mapping[str, str] = STANDARD_SUMMARIES,
) -> DataFrame:
    """Tag the feed from its hand labels, load the warehouse at `location`, analyse it and return the scorecard.

    Writes the tagged rows, the four result tables and the report to `output_dir`.
    """
    with scope(spark):
        tagged = tag_from_labels(read_feed(spark, source), summaries)
        return _load_and_publish(
            _save_tagged(tagged, output_dir), location, output_dir, periods
        )


def run_with_model(
    spark: SparkSession,
    source: str | DataFrame,
    location: str,
    output_dir: str,
    periods: Periods,
    tagger: Tagger,
) -> DataFrame:
    """Tag the feed with a model, upsert it into the warehouse at `location`, analyse it and return the scorecard.

    To limit cost, only the latest valid version of each id is sent to the model. Writes the rejected feed rows,
    the tagged rows, the four result tables and the report to `output_dir`.
    """
    with scope(spark):
        feed = read_feed(spark, source)
        save_table(rejected_rows(feed), f"{output_dir}/quarantine")
        latest_valid = latest_versions(valid_rows(feed), *FEEDBACK_COLUMNS[1:])
        tagged = _save_tagged(tagger.tag(latest_valid, ["review_id"]), output_dir)
        report_statuses(tagged)
        return _load_and_publish(tagged, location, output_dir, periods)


def _save_tagged(tagged: DataFrame, output_dir: str) -> DataFrame:
    return save_table(
        tagged.withColumnRenamed("feed_seq", "load_seq"), f"{output_dir}/tagged"
    )


def _load_and_publish(
    tagged: DataFrame, location: str, output_dir: str, periods: Periods
) -> DataFrame:
    spark = tagged.sparkSession
    load_warehouse(spark, tagged, location, periods.as_of)
    return Analysis(Extract(spark, location), periods).publish_all(output_dir)
