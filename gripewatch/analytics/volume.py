"""Feedback volume by day and root cause. Each function accepts enriched or pre-aggregated rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_format, desc, grouping_id

from gripewatch.analytics.condensed import items_per_row
from gripewatch.functions.stats import percent, sum_where
from gripewatch.functions.times import day_of
from gripewatch.taxonomy import FOCUS_CAUSE


def daily_counts(enriched: DataFrame, *group_cols: str) -> DataFrame:
    """Count items per calendar day and `group_cols`, unordered. Days without items are omitted, not zero-filled."""
    return enriched.groupBy(day_of().alias("day"), *group_cols).agg(
        F.sum(items_per_row(enriched)).alias("n")
    )


def daily_volume(enriched: DataFrame) -> DataFrame:
    """Count items per day and root cause. Trends and alerts are based on these counts."""
    return daily_counts(enriched, "root_cause").orderBy("day", "root_cause")


def daily_total(enriched: DataFrame) -> DataFrame:
    """Count items per day across all root causes."""
    return daily_counts(enriched).orderBy("day")


def daily_focus(enriched: DataFrame, focus: str = FOCUS_CAUSE) -> DataFrame:
    """Count items per day for one root cause."""
    return daily_total(enriched.filter(col("root_cause") == focus))


def trend_series(enriched: DataFrame, focus: str = FOCUS_CAUSE) -> DataFrame:
    """Return daily total and focus cause counts for the trend chart."""
    item_count = items_per_row(enriched)
    daily = enriched.groupBy(day_of().alias("day")).agg(
        F.sum(item_count).alias("total"),
        sum_where(col("root_cause") == focus, item_count).alias("focus"),
    )
    return daily.select(
        "day", date_format("day", "MM-dd").alias("label"), "total", "focus"
    ).orderBy("day")


def root_cause_mix(enriched: DataFrame) -> DataFrame:
    """Rank root causes by all-time volume, with their high-urgency count and negative sentiment percentage."""
    counts = enriched.groupBy("root_cause").agg(*_mix_counts(enriched))
    return _with_pct_negative(counts).orderBy(desc("total"), "root_cause")


def mix_cube(enriched: DataFrame) -> DataFrame:
    """Cube the mix metrics by product, source and root cause.

    `rolled_up` is a bitmask of the rolled-up dimensions: 4, 2 and 1 respectively. Counts are pre-aggregated at
    the finest grain, so the cube's 8x row expansion applies to the aggregates rather than the raw items.
    """
    dimensions = ("product", "source", "root_cause")
    base_counts = enriched.groupBy(*dimensions).agg(*_mix_counts(enriched))
    measures = base_counts.columns[len(dimensions) :]
    cube = base_counts.cube(*dimensions).agg(
        grouping_id().cast("int").alias("rolled_up"),
        *(F.sum(name).alias(name) for name in measures)
    )
    return _with_pct_negative(cube.select("rolled_up", *dimensions, *measures))


def _mix_counts(enriched: DataFrame) -> list[Column]:
    item_count = items_per_row(enriched)
    return [
        F.sum(item_count).alias("total"),
        sum_where(col("urgency") == "high", item_count).alias("high_urgency_count"),
        sum_where(col("sentiment") == "negative", item_count).alias("negative"),
    ]


def _with_pct_negative(counts: DataFrame) -> DataFrame:
    return counts.withColumn(
        "pct_negative", F.round(percent(col("negative"), col("total")), 1)
    ).drop("negative")
