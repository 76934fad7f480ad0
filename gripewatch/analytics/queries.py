"""Volume and pain score queries that run on an extract folder."""

from pyspark.sql import DataFrame, SparkSession

from gripewatch.analytics import pain, volume
from gripewatch.analytics.periods import Periods
from gripewatch.extract import EXTRACTION_PERIODS, Extract
from gripewatch.runtime.scratch import output_folder, save_table


def daily_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Count tagged items per day and root cause."""
    return volume.daily_volume(Extract(spark, folder).tagged_items())


def daily_total(spark: SparkSession, folder: str) -> DataFrame:
    """Count tagged items per day."""
    return volume.daily_total(Extract(spark, folder).tagged_items())


def daily_focus(spark: SparkSession, folder: str) -> DataFrame:
    """Count billing items per day."""
    return volume.daily_focus(Extract(spark, folder).tagged_items())


def trend_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily total and billing counts for the trend chart."""
    return volume.trend_series(Extract(spark, folder).tagged_items())


def root_cause_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Rank root causes by all-time volume, with their high-urgency count and negative sentiment percentage."""
    return volume.root_cause_mix(Extract(spark, folder).tagged_items())


def mix_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Cube the mix metrics by product, source and root cause, and save the result as a dashboard table."""
    return save_table(
        volume.mix_cube(Extract(spark, folder).tagged_items()),
        output_folder(spark, "mix-cube"),
    )


def recent_window(
    spark: SparkSession, folder: str, periods: Periods = EXTRACTION_PERIODS
) -> DataFrame:
    """Return tagged items from the last 48 hours."""
    return periods.recent_window(Extract(spark, folder).enriched())


def baseline_window(
    spark: SparkSession, folder: str, periods: Periods = EXTRACTION_PERIODS
) -> DataFrame:
    """Return daily counts per root cause for the detector's baseline window."""
    return volume.daily_volume(
        periods.baseline_window(Extract(spark, folder).tagged_items())
    )


def pain_score(
    spark: SparkSession, folder: str, periods: Periods = EXTRACTION_PERIODS
) -> DataFrame:
    """Rank root causes by urgency-weighted volume over the last seven days."""
    return pain.pain_score(Extract(spark, folder).tagged_items(), periods)


def top_pain(
    spark: SparkSession, folder: str, periods: Periods = EXTRACTION_PERIODS
) -> DataFrame:
    """Return the top six root causes by pain score, with display labels."""
    return pain.top_pain(Extract(spark, folder).tagged_items(), periods)


def pain_by_product(
    spark: SparkSession, folder: str, periods: Periods = EXTRACTION_PERIODS
) -> DataFrame:
    """Return each product's top three root causes by pain score."""
    return pain.pain_by_product(Extract(spark, folder).tagged_items(), periods)


def pain_rolling(
    spark: SparkSession, folder: str, periods: Periods = EXTRACTION_PERIODS
) -> DataFrame:
    """Return each cause's rolling 7-day pain score, weekly change and rank for each of the last 45 days."""
    return pain.pain_rolling(Extract(spark, folder).tagged_items(), periods)
