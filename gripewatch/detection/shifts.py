"""Detectors for changes other than volume spikes: negative sentiment shifts and gradual volume increases."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    least,
    lit,
    map_from_entries,
    struct,
    try_element_at,
    when,
)

from gripewatch.analytics.periods import Periods, created_between
from gripewatch.analytics.volume import daily_counts
from gripewatch.detection.spikes import THRESHOLD, flag_when
from gripewatch.functions.proportions import Proportions
from gripewatch.functions.stats import Moments
from gripewatch.functions.times import explode_date_range


def negative_share_shift(
    enriched: DataFrame, periods: Periods, threshold: float = THRESHOLD
) -> DataFrame:
    """Flag products whose recent share of negative feedback exceeds their baseline, using a two-proportion z-test."""
    is_recent = periods.is_recent()
    is_negative = col("sentiment") == "negative"
    counts = (
        enriched.filter(periods.is_compared())
        .groupBy("product")
        .agg(
            count_if(is_recent & is_negative).alias("negative_recent"),
            count_if(is_recent).alias("n_recent"),
            count_if(~is_recent & is_negative).alias("negative_baseline"),
            count_if(~is_recent).alias("n_baseline"),
        )
    )
    shares = Proportions(
        col("negative_recent"),
        col("n_recent"),
        col("negative_baseline"),
        col("n_baseline"),
    )
    return counts.filter((col("n_recent") > 0) & (col("n_baseline") > 0)).select(
        "product",
        "n_recent",
        "n_baseline",
        shares.share.alias("recent_share"),
        shares.other_share.alias("baseline_share"),
        shares.z_score.alias("z_score"),
        flag_when(shares.z_exceeds(threshold)).alias("flag"),
    )


def slow_rise_alerts(
    enriched: DataFrame,
    periods: Periods,
    days: int = 59,
    slack: float = 0.5,
    threshold: float = 5,
) -> DataFrame:
    """Detect increases too gradual for a trailing baseline, using CUSUM (Page, 1954) per root cause.

    The last `days` complete days are compared with a fixed baseline immediately before them. Each day adds its
    z-score minus `slack` to a cumulative sum floored at zero. A sum above `threshold` triggers an alert.
    """
    end_date = periods.as_of.date()
    start_date = end_date - timedelta(days=days)
    in_range = enriched.filter(
        created_between(start_date - timedelta(days=periods.baseline_days), end_date)
    )
    series = (
        daily_counts(in_range, "root_cause")
        .groupBy("root_cause")
        .agg(
            Moments.of_rows(when(col("day") < lit(start_date), col("n")))
            .pack()
            .alias("baseline"),
            map_from_entries(collect_list(struct("day", "n"))).alias("by_day"),
        )
    )
    baseline = Moments.unpack(col("baseline")).padded_to(periods.baseline_days)
    running_window = Window.partitionBy("root_cause").orderBy("day")
    # A cumulative sum floored at zero equals the unfloored sum minus its running minimum (including the initial 0).
    cusum = col("free_sum") - least(F.min("free_sum").over(running_window), lit(0.0))
    return (
        series.filter(baseline.varies)
        .withColumn("day", explode_date_range(start_date, end_date - timedelta(days=1)))
        .withColumn("n", coalesce(try_element_at("by_day", "day"), lit(0)))
        .withColumn(
            "free_sum", F.sum(baseline.z_score(col("n")) - slack).over(running_window)
        )
        .select("root_cause", "day", "n", F.round(cusum, 6).alias("score"))
        .withColumn("alert", col("score") > threshold)
    )
