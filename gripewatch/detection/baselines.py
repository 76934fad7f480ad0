"""Spike detectors with alternative baselines, each addressing one limitation of the standard detector."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    size,
    struct,
    when,
)

from gripewatch.analytics.periods import Periods, created_between
from gripewatch.detection.spikes import (
    BY_PRODUCT,
    THRESHOLD,
    count_by_period,
    flag_when,
    summarise_recent_and_baseline,
    score,
)
from gripewatch.functions.stats import Moments, sum_where
from gripewatch.operators.columns import compute_once

NEW_CAUSE = "new cause"


def anomaly_zero_filled(
    enriched: DataFrame, periods: Periods, threshold: float = THRESHOLD
) -> DataFrame:
    """Detect spikes with missing baseline days zero-filled. Also flags new causes and rises over a flat baseline."""
    baseline = Moments.unpack(col("baseline")).padded_to(periods.baseline_days)
    recent_count = col("n_last_48h")
    flag = flag_when(baseline.exceeded_by(recent_count, threshold, periods.recent_days))
    return summarise_recent_and_baseline(enriched, periods).select(
        "root_cause",
        "n_last_48h",
        baseline.mean.alias("baseline_daily_mean"),
        baseline.stddev.alias("baseline_daily_stddev"),
        baseline.z_score(recent_count, periods.recent_days).alias("z_score"),
        when(baseline.total == 0, NEW_CAUSE).otherwise(flag).alias("flag"),
    )


def anomaly_weekday_adjusted(
    enriched: DataFrame, periods: Periods, threshold: float = THRESHOLD, weeks: int = 8
) -> DataFrame:
    """Compare the hours up to `as_of` with the same hours of prior weeks to control for weekly seasonality."""
    if periods.recent_days > 7:
        raise ValueError("Windows longer than a week would overlap their own baseline.")
    offsets = [timedelta(weeks=lag) for lag in range(weeks + 1)]
    windows = [
        created_between(periods.recent_start - offset, periods.as_of - offset)
        for offset in offsets
    ]
    counts = (
        enriched.filter(
            created_between(periods.recent_start - offsets[-1], periods.as_of)
        )
        .withColumn(
            "weeks_back",
            coalesce(*(when(in_window, lag) for lag, in_window in enumerate(windows))),
        )
        .filter(col("weeks_back").isNotNull())
        .groupBy("root_cause", "weeks_back")
        .agg(count("*").alias("n"))
    )
    is_recent = col("weeks_back") == 0
    recent_count = sum_where(is_recent, col("n"))
    baseline = Moments.of_rows(when(~is_recent, col("n"))).padded_to(weeks)
    return counts.groupBy("root_cause").agg(
        recent_count.alias("n_last_48h"),
        baseline.mean.alias("baseline_mean"),
        baseline.stddev.alias("baseline_stddev"),
        baseline.z_score(recent_count).alias("z_score"),
        flag_when(
            baseline.varies & baseline.exceeded_by(recent_count, threshold)
        ).alias("flag"),
    )


def anomaly_clipped_baseline(
    enriched: DataFrame, periods: Periods, threshold: float = THRESHOLD
) -> DataFrame:
    """Detect spikes per product and cause, sigma-clipping the baseline so a past incident cannot mask a new one."""
    is_recent = col("day").isNull()
    series = (
        count_by_period(enriched, periods, BY_PRODUCT)
        .groupBy(*BY_PRODUCT)
        .agg(
            sum_where(is_recent, col("n")).alias("n_last_48h"),
            collect_list(when(~is_recent, col("n"))).alias("counts"),
        )
        .filter((col("n_last_48h") > 0) & (size("counts") > 0))
    )
    clipped = compute_once(
        series, "baseline", _sigma_clipped_moments(col("counts"), threshold)
    )
    days_kept = col("baseline.periods").cast("int")
    summary = clipped.withColumns(
        {"days_removed": size("counts") - days_kept, "days_kept": days_kept}
    ).drop("counts")
    return score(summary, periods, threshold).withColumnsRenamed(
        {
            "baseline_daily_mean": "clipped_mean",
            "baseline_daily_stddev": "clipped_stddev",
        }
    )


def _sigma_clipped_moments(counts: Column, threshold: float) -> Column:
    """Iteratively remove high outliers from `counts` and return the packed moments of the remaining values."""

    def build_state(values: Column, converged: Column) -> Column:
        return struct(
            values.alias("kept"),
            Moments.of_array(values).pack().alias("moments"),
            converged.alias("settled"),
        )

    def clip_outliers(acc: Column, _: Column) -> Column:
        moments = Moments.unpack(acc["moments"])
        converged = ~moments.exceeded_by(array_max(acc["kept"]), threshold)
        inliers = F.filter(acc["kept"], lambda n: ~moments.exceeded_by(n, threshold))
        return (
            when(acc["settled"], acc)
            .when(converged, acc.withField("settled", lit(True)))
            .otherwise(build_state(inliers, lit(False)))
        )

    # Every iteration before convergence removes at least one day, so one iteration per day is always enough.
    return aggregate(
        counts,
        build_state(counts, lit(False)),
        clip_outliers,
        lambda acc: acc["moments"],
    )
