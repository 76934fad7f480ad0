"""Z-score spike detection, comparing each root cause's recent daily rate with its own baseline.

The detectors accept enriched or condensed rows and scan them once.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc_nulls_last, when

from gripewatch.analytics.condensed import items_per_row
from gripewatch.analytics.periods import Periods
from gripewatch.analytics.volume import daily_counts
from gripewatch.functions.stats import Moments, sum_where
from gripewatch.functions.times import day_of

# Values of the flag column, and the z-score above which a row is flagged.
ANOMALY = "ANOMALY - investigate"
NORMAL = "normal"
THRESHOLD = 2

BY_CAUSE = ("root_cause",)
BY_PRODUCT = ("product", "root_cause")


def baseline_stats(enriched: DataFrame, periods: Periods) -> DataFrame:
    """Compute the baseline daily mean and standard deviation per root cause. Missing days are not zero-filled."""
    baseline_counts = daily_counts(periods.baseline_window(enriched), "root_cause")
    baseline = Moments.of_rows(col("n"))
    return baseline_counts.groupBy("root_cause").agg(
        baseline.periods.alias("active_days"),
        baseline.total.alias("n_rows"),
        baseline.mean.alias("mean_n"),
        baseline.stddev.alias("stddev_n"),
    )


def recent_counts(enriched: DataFrame, periods: Periods) -> DataFrame:
    """Count items per root cause in the recent window."""
    recent = periods.recent_window(enriched)
    return recent.groupBy("root_cause").agg(
        F.sum(items_per_row(enriched)).alias("n_last_48h")
    )


def count_by_period(
    enriched: DataFrame, periods: Periods, group_cols: Sequence[str]
) -> DataFrame:
    """Count items per group and baseline `day`. The entire recent window is counted under a null `day`."""
    day = when(~periods.is_recent(), day_of()).alias("day")
    return (
        enriched.filter(periods.is_compared())
        .groupBy(*group_cols, day)
        .agg(F.sum(items_per_row(enriched)).alias("n"))
    )


def summarise_recent_and_baseline(
    enriched: DataFrame, periods: Periods, group_cols: Sequence[str] = BY_CAUSE
) -> DataFrame:
    """Compute `n_last_48h` and `baseline` (packed `Moments`) per group. Either window may be empty."""
    return summarise_counts(count_by_period(enriched, periods, group_cols), group_cols)


def summarise_counts(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Aggregate rows with the `count_by_period` schema into the `summarise_recent_and_baseline` schema."""
    is_recent = col("day").isNull()
    return counts.groupBy(*group_cols).agg(
        sum_where(is_recent, col("n")).alias("n_last_48h"),
        Moments.of_rows(when(~is_recent, col("n"))).pack().alias("baseline"),
    )


def score(
    summary: DataFrame, periods: Periods, threshold: float = THRESHOLD
) -> DataFrame:
    """Compute unrounded z-scores and anomaly flags from the output of `summarise_recent_and_baseline`.

    Only series with both recent and baseline items are scored. The test is strict and one-sided. A zero-variance
    baseline yields a null z-score and is never flagged, regardless of the size of the increase.
    """
    baseline = Moments.unpack(col("baseline"))
    recent_count = col("n_last_48h")
    score_cols = {
        "baseline_daily_mean": baseline.mean,
        "baseline_daily_stddev": baseline.stddev,
        "z_score": baseline.z_score(recent_count, periods.recent_days),
        "flag": flag_when(
            baseline.varies
            & baseline.exceeded_by(recent_count, threshold, periods.recent_days)
        ),
    }
    return (
        summary.filter((recent_count > 0) & (baseline.periods > 0))
        .withColumns(score_cols)
        .drop("baseline")
    )


def flag_when(condition: Column) -> Column:
    """Return `ANOMALY` where the condition is true, otherwise `NORMAL`."""
    return when(condition, ANOMALY).otherwise(NORMAL)


def anomaly_sort_order() -> list[Column]:
    """Return the sort keys for detector output: z-score descending with nulls last, then root cause."""
    return [desc_nulls_last("z_score"), asc("root_cause")]


def recent_vs_baseline(enriched: DataFrame, periods: Periods) -> DataFrame:
    """Return the recent count and baseline statistics for root causes that have both."""
    return score(summarise_recent_and_baseline(enriched, periods), periods).select(
        "root_cause",
        "n_last_48h",
        col("baseline_daily_mean").alias("mean_n"),
        col("baseline_daily_stddev").alias("stddev_n"),
    )


def anomaly_zscore(
    enriched: DataFrame, periods: Periods, threshold: float = THRESHOLD
) -> DataFrame:
    """Detect spikes per root cause, sorted by descending z-score. Statistics are rounded after flagging."""
    scored = score(summarise_recent_and_baseline(enriched, periods), periods, threshold)
    rounded_cols = {
        name: F.round(name, 2)
        for name in ("baseline_daily_mean", "baseline_daily_stddev", "z_score")
    }
    return scored.withColumns(rounded_cols).orderBy(*anomaly_sort_order())


def anomaly_by_product(
    enriched: DataFrame, periods: Periods, threshold: float = THRESHOLD
) -> DataFrame:
    """Detect spikes per product and root cause, to find incidents too localised to show in the totals."""
    return score(
        summarise_recent_and_baseline(enriched, periods, BY_PRODUCT), periods, threshold
    )


def flagged_causes(
    enriched: DataFrame, periods: Periods, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the detector rows for root causes flagged as anomalous."""
    return anomaly_zscore(enriched, periods, threshold).filter(col("flag") == ANOMALY)
