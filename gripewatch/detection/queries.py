"""Entry points for running the detectors on an extract folder."""

from datetime import datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession

from gripewatch.analytics.periods import Periods
from gripewatch.detection import baselines, explain, hindsight, shifts, spikes
from gripewatch.extract import EXTRACTION_PERIODS, Extract
from gripewatch.warehouse.enriched import join_tags

# Number of complete days of history in an extract.
_LOOKBACK = timedelta(days=89)


def anomaly_zscore(
    spark: SparkSession, folder: str, periods: Periods = EXTRACTION_PERIODS
) -> DataFrame:
    """Score each root cause's last 48 hours against its 30-day baseline and flag z-scores above 2."""
    return spikes.anomaly_zscore(Extract(spark, folder).tagged_items(), periods)


def baseline_stats(
    spark: SparkSession, folder: str, periods: Periods = EXTRACTION_PERIODS
) -> DataFrame:
    """Compute the baseline daily mean and standard deviation per root cause, including those with no recent items."""
    return spikes.baseline_stats(Extract(spark, folder).tagged_items(), periods)


def recent_counts(
    spark: SparkSession, folder: str, periods: Periods = EXTRACTION_PERIODS
) -> DataFrame:
    """Count items in the last 48 hours per root cause, including causes without a baseline."""
    return spikes.recent_counts(Extract(spark, folder).tagged_items(), periods)


def recent_vs_baseline(
    spark: SparkSession, folder: str, periods: Periods = EXTRACTION_PERIODS
) -> DataFrame:
    """Return the recent count and unrounded baseline statistics for root causes that have both."""
    return spikes.recent_vs_baseline(Extract(spark, folder).tagged_items(), periods)


def anomaly_by_product(
    spark: SparkSession, folder: str, periods: Periods = EXTRACTION_PERIODS
) -> DataFrame:
    """Run the spike detector per product and root cause."""
    return spikes.anomaly_by_product(Extract(spark, folder).tagged_items(), periods)


def anomaly_zero_filled(
    spark: SparkSession, folder: str, periods: Periods = EXTRACTION_PERIODS
) -> DataFrame:
    """Run the detector with missing days zero-filled, and also report new root causes."""
    return baselines.anomaly_zero_filled(Extract(spark, folder).tagged_items(), periods)


def anomaly_weekday_adjusted(
    spark: SparkSession, folder: str, periods: Periods = EXTRACTION_PERIODS
) -> DataFrame:
    """Score the last 48 hours against the same hours in each of the previous eight weeks."""
    return baselines.anomaly_weekday_adjusted(
        Extract(spark, folder).tagged_items(), periods
    )


def anomaly_clipped_baseline(
    spark: SparkSession, folder: str, periods: Periods = EXTRACTION_PERIODS
) -> DataFrame:
    """Run the detector per product and root cause, excluding earlier spikes from each baseline."""
    return baselines.anomaly_clipped_baseline(
        Extract(spark, folder).tagged_items(), periods
    )


def negative_share_shift(
    spark: SparkSession, folder: str, periods: Periods = EXTRACTION_PERIODS
) -> DataFrame:
    """Flag products whose share of negative feedback has increased in the last 48 hours."""
    return shifts.negative_share_shift(Extract(spark, folder).tagged_items(), periods)


def slow_rise_alerts(
    spark: SparkSession, folder: str, periods: Periods = EXTRACTION_PERIODS
) -> DataFrame:
    """Compute each root cause's daily cumulative sum (CUSUM) score against a fixed baseline."""
    return shifts.slow_rise_alerts(Extract(spark, folder).tagged_items(), periods)


def anomaly_backtest(
    spark: SparkSession, folder: str, periods: Periods = EXTRACTION_PERIODS
) -> DataFrame:
    """Replay the detector for each of the last 45 days, using only the tags loaded by then."""
    return hindsight.anomaly_backtest(
        join_tags(*Extract(spark, folder).stored()), periods
    )


def alert_episodes(
    spark: SparkSession, folder: str, periods: Periods = EXTRACTION_PERIODS
) -> DataFrame:
    """Merge consecutive hourly alerts per root cause, starting at the first midnight with a complete baseline."""
    warmup = periods.as_of.date() - periods.baseline_start
    since = datetime.combine(periods.as_of.date() - _LOOKBACK + warmup, time.min)
    return hindsight.alert_episodes(
        Extract(spark, folder).tagged_items(), periods, since
    )


def detector_sweep(
    spark: SparkSession, folder: str, periods: Periods = EXTRACTION_PERIODS
) -> DataFrame:
    """Count product-level alerts for three window lengths and four thresholds."""
    return hindsight.detector_sweep(Extract(spark, folder).tagged_items(), periods)


def headline_alert(
    spark: SparkSession, folder: str, periods: Periods = EXTRACTION_PERIODS
) -> DataFrame:
    """Select the detector row to show in the dashboard banner."""
    return explain.headline_alert(anomaly_zscore(spark, folder, periods))


def dashboard_banner(
    spark: SparkSession, folder: str, periods: Periods = EXTRACTION_PERIODS
) -> DataFrame:
    """Format the headline alert and the stored item count for display."""
    return explain.dashboard_banner(
        headline_alert(spark, folder, periods), Extract(spark, folder).table("feedback")
    )


def flagged_samples(
    spark: SparkSession, folder: str, periods: Periods = EXTRACTION_PERIODS
) -> DataFrame:
    """Return the six latest items for each flagged root cause."""
    extract = Extract(spark, folder)
    return explain.flagged_samples(extract.tagged_items(), *extract.stored(), periods)


def spike_drivers(
    spark: SparkSession, folder: str, periods: Periods = EXTRACTION_PERIODS
) -> DataFrame:
    """Return the ten (product, source) pairs that contribute most to each flagged root cause's spike."""
    return explain.spike_drivers(Extract(spark, folder).tagged_items(), periods)
