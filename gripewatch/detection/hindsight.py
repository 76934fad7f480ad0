"""Backtests for evaluating and tuning the spike detector on historical data.

Each job first aggregates items to counts in a single pass, so only the counts are exploded across checks.
"""

import math
from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    make_dt_interval,
    nullif,
    row_number,
    sequence,
    struct,
    when,
)

from gripewatch.analytics.periods import Periods, created_between, created_since
from gripewatch.detection.spikes import (
    ANOMALY,
    BY_PRODUCT,
    THRESHOLD,
    score,
    summarise_counts,
)
from gripewatch.functions.stats import Moments, sum_where
from gripewatch.functions.times import (
    day_of,
    to_epoch_hour,
    from_epoch_hour,
    timestamp_literal,
)
from gripewatch.operators.small_tables import small_table
from gripewatch.runtime.session import task_count
from gripewatch.schemas import INT, schema_of


def anomaly_backtest(
    enriched: DataFrame, periods: Periods, threshold: float = THRESHOLD, days: int = 45
) -> DataFrame:
    """Replay the detector for each of the last `days` days, at the same time of day as `as_of`.

    `enriched` must include `tagged_at`. Each check is point-in-time: it includes only items whose tag had been
    loaded by then. A null `tagged_at` falls back to `created_at`.
    """
    checks = [
        replace(periods, as_of=periods.as_of - timedelta(days=offset))
        for offset in range(days)
    ]
    visible_at = coalesce("tagged_at", "created_at")
    # Checks are indexed by days before as_of. An item is visible to checks 0 through earliest_check,
    # and counts as recent for those with an index of at least last_recent.
    counts = (
        enriched.filter(
            created_since(checks[-1].baseline_start)
            & (visible_at <= timestamp_literal(periods.as_of))
        )
        .groupBy(
            "root_cause",
            least(day_of(), lit(periods.baseline_end)).alias("day"),
            least(
                _floor_days_between(visible_at, timestamp_literal(periods.as_of)),
                lit(days - 1),
            ).alias("earliest_check"),
            greatest(
                -_floor_days_between(
                    timestamp_literal(periods.recent_start), col("created_at")
                ),
                lit(0),
            ).alias("last_recent"),
        )
        .agg(count("*").alias("n"))
        .withColumn("check", explode(sequence(lit(0), "earliest_check")))
    )
    is_recent = col("check") >= col("last_recent")
    days_before_end = datediff(lit(periods.baseline_end), "day") - col("check")
    checked_at = (timestamp_literal(periods.as_of) - make_dt_interval("check")).alias(
        "checked_at"
    )
    period_counts = (
        counts.filter(is_recent | days_before_end.between(1, periods.baseline_days))
        .groupBy(checked_at, "root_cause", when(~is_recent, col("day")).alias("day"))
        .agg(F.sum("n").alias("n"))
    )
    return score(
        summarise_counts(period_counts, ["checked_at", "root_cause"]),
        periods,
        threshold,
    )


def alert_episodes(
    enriched: DataFrame, periods: Periods, since: datetime, threshold: float = THRESHOLD
) -> DataFrame:
    """Score each root cause at every full hour from `since` to `as_of` and merge consecutive alerts into episodes."""
    flagged = score(
        _hourly_checks(enriched, periods, since), periods, threshold
    ).filter(col("flag") == ANOMALY)
    episode_id = col("hour") - row_number().over(
        Window.partitionBy("root_cause").orderBy("hour")
    )
    episodes = (
        flagged.withColumn("episode", episode_id)
        .groupBy("root_cause", "episode")
        .agg(
            from_epoch_hour(F.min("hour")).alias("started_at"),
            from_epoch_hour(F.max("hour")).alias("last_flagged_at"),
            count("*").alias("n_hours"),
            F.max("z_score").alias("peak_z"),
            (F.max("hour") == to_epoch_hour(timestamp_literal(periods.as_of))).alias(
                "still_open"
            ),
        )
    )
    return episodes.drop("episode")


def detector_sweep(
    enriched: DataFrame,
    periods: Periods,
    window_days: Sequence[int] = (1, 2, 3),
    thresholds: Sequence[int] = (2, 3, 4, 5),
    days: int = 45,
) -> DataFrame:
    """Count product-level alerts for each combination of window length and threshold over `days` daily checks."""
    baseline = Moments.unpack(col("baseline"))
    # Scale counts to a common number of days so that one integer comparison covers all window lengths.
    common_days = math.lcm(*window_days)
    scaled_count = col("recent") * (common_days / col("span")).cast("long")
    alert_counts = (
        struct(
            lit(z).alias("threshold"),
            count_if(baseline.exceeded_by(scaled_count, z, common_days)).alias(
                "n_alerts"
            ),
        )
        for z in thresholds
    )
    per_product = (
        _daily_checks(enriched, periods, window_days, days)
        .filter(baseline.varies)
        .groupBy("product", (24 * col("span")).alias("window_hours"))
        .agg(count("*").alias("n_scored"), array(*alert_counts).alias("alerts"))
        .select("window_hours", "n_scored", inline("alerts"))
    )
    grid_rows = [
        {"window_hours": 24 * span, "threshold": z}
        for span in window_days
        for z in thresholds
    ]
    param_grid = small_table(
        enriched.sparkSession, grid_rows, schema_of(window_hours=INT, threshold=INT)
    )
    return (
        per_product.unionByName(param_grid, allowMissingColumns=True)
        .fillna(0)
        .groupBy("window_hours", "threshold")
        .agg(
            F.sum("n_scored").alias("n_scored"),
            F.sum("n_alerts").alias("n_alerts"),
            count_if(col("n_alerts") > 0).alias("n_products"),
        )
    )


def _floor_days_between(start: Column, end: Column) -> Column:
    """Return the number of days from `start` to `end`, rounded towards negative infinity."""
    calendar_days = datediff(end.cast("date"), start.cast("date"))
    return calendar_days - (start + make_dt_interval(calendar_days) > end).cast("int")


def _trailing_baseline_moments(
    day_col: str, partition_cols: Sequence[str], periods: Periods
) -> Column:
    """Return packed moments of the daily counts `n` over the trailing baseline, excluding the current day."""
    # Subtract two expanding frames: Spark updates those incrementally but recomputes a sliding frame for every row.
    window = Window.partitionBy(*partition_cols).orderBy(day_col)
    n = nullif("n", lit(0))
    before_day = Moments.of_rows(n, window.rangeBetween(Window.unboundedPreceding, -1))
    before_baseline = Moments.of_rows(
        n, window.rangeBetween(Window.unboundedPreceding, -1 - periods.baseline_days)
    )
    return before_day.without(before_baseline).pack()


def _hourly_checks(enriched: DataFrame, periods: Periods, since: datetime) -> DataFrame:
    """Compute `n_last_48h` and `baseline` for each root cause and check `hour` with recent items."""
    hourly_counts = (
        enriched.filter(
            created_between(replace(periods, as_of=since).baseline_start, periods.as_of)
        )
        .groupBy("root_cause", to_epoch_hour(col("created_at")).alias("created"))
        .agg(count("*").alias("n"))
        .repartition("root_cause")
    )
    window_start = explode(
        sequence(col("created") - (periods.recent_hours - 1), "created")
    )
    window_counts = (
        hourly_counts.withColumn("opens", window_start)
        .groupBy("root_cause", "opens")
        .agg(
            F.sum("n").alias("n_last_48h"),
            sum_where(col("opens") == col("created"), col("n")).alias("n"),
        )
    )
    # Windows that start on the same day share a baseline.
    check = struct((col("opens") + periods.recent_hours).alias("hour"), "n_last_48h")
    return (
        window_counts.groupBy(
            "root_cause", floor(col("opens") / 24).alias("day_number")
        )
        .agg(F.sum("n").alias("n"), collect_list(check).alias("checks"))
        .withColumn(
            "baseline",
            _trailing_baseline_moments("day_number", ["root_cause"], periods),
        )
        .select("root_cause", "baseline", inline("checks"))
        .filter(
            from_epoch_hour(col("hour")).between(
                timestamp_literal(since), timestamp_literal(periods.as_of)
            )
        )
    )


def _daily_checks(
    enriched: DataFrame, periods: Periods, window_days: Sequence[int], days: int
) -> DataFrame:
    """Compute the `recent` count and `baseline` per product, root cause, check and window `span`.

    Empty windows are omitted. Days are offsets from the `as_of` date, so checks range from `1 - days` to 0.
    """
    max_span = max(window_days)
    start_date = periods.as_of.date() - timedelta(
        days=days - 1 + max_span + periods.baseline_days
    )
    counts = (
        enriched.filter(created_between(start_date, periods.as_of))
        .groupBy(
            *BY_PRODUCT,
            datediff(day_of(), lit(periods.as_of.date())).alias("created"),
            (
                _floor_days_between(timestamp_literal(periods.as_of), col("created_at"))
                + 1
            ).alias("next_check"),
        )
        .agg(count("*").alias("n"))
        .repartition(task_count(enriched.sparkSession), *BY_PRODUCT)
        .withColumn("opens", explode(sequence(col("next_check") - max_span, "created")))
    )

    def aggregate_window(span: int) -> Column:
        in_window = col("next_check").between(col("opens") + 1, col("opens") + span)
        return struct(
            lit(span).alias("span"), sum_where(in_window, col("n")).alias("recent")
        )

    start_day_count = sum_where(col("opens") == col("created"), col("n"))
    return (
        counts.groupBy(*BY_PRODUCT, "opens")
        .agg(
            start_day_count.alias("n"),
            array(*map(aggregate_window, window_days)).alias("windows"),
        )
        .withColumn(
            "baseline", _trailing_baseline_moments("opens", BY_PRODUCT, periods)
        )
        .select(*BY_PRODUCT, "opens", "baseline", inline("windows"))
        .filter((col("recent") > 0) & (col("opens") + col("span")).between(1 - days, 0))
    )
