"""Pre-aggregation of enriched rows, so that several analyses can share one warehouse scan."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, greatest, lit, when

from gripewatch.analytics.periods import Periods, created_since
from gripewatch.functions.times import day_of, timestamp_literal
from gripewatch.schemas import LABEL_COLUMNS

ITEM_COUNT_COLUMN = "stands_for"


def pre_aggregate(
    enriched: DataFrame, periods: Periods, group_cols: Sequence[str] = LABEL_COLUMNS
) -> DataFrame:
    """Count rows by time bucket and `group_cols`, as input for count-based analyses of those columns.

    `created_at` is rounded down to the nearest midnight or window start, which preserves each row's day and
    window membership. `ITEM_COUNT_COLUMN` holds the row count of each group. Also works on streaming DataFrames.
    """
    boundaries = (
        when(created_since(start), timestamp_literal(start))
        for start in (periods.recent_start, periods.pain_start)
    )
    time_bucket = greatest(day_of().cast("timestamp_ntz"), *boundaries).alias(
        "created_at"
    )
    return enriched.groupBy(time_bucket, *group_cols).agg(
        count("*").alias(ITEM_COUNT_COLUMN)
    )


def items_per_row(df: DataFrame) -> Column:
    """Return the number of feedback items each row represents: 1, unless `df` is pre-aggregated."""
    return col(ITEM_COUNT_COLUMN) if ITEM_COUNT_COLUMN in df.columns else lit(1)
