"""Skew-tolerant detection of runs of consecutive equal values per key (gaps and islands)."""

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lag, lit, max_by, min_by

from gripewatch.runtime.scratch import materialize
from gripewatch.runtime.session import task_count

MAX_SPANS = 10_000


def number_runs(
    df: DataFrame, key: str, sequence_col: str, value_col: str
) -> DataFrame:
    """Add a one-based `run_no` per key and a `starts_run` flag. A run ends when the non-null `value_col` changes.

    A window partitioned by key alone would sort a hot key in a single task. Instead, the numeric `sequence_col`
    is bucketed into spans of roughly equal size, changes are counted within each span, and one summary row per
    key and span propagates the running count across span boundaries.
    """
    span_window = Window.partitionBy(key, "_span").orderBy(sequence_col)
    # Null for the first row of a span, because the previous row is outside the window partition.
    changed = col(value_col) != lag(value_col).over(span_window)
    local_changes = materialize(
        _with_span(df, sequence_col)
        .withColumn("_changed", changed)
        .withColumn(
            "_changes",
            count_if("_changed").over(
                span_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
    )
    span_stats = local_changes.groupBy(key, "_span").agg(
        min_by(value_col, sequence_col).alias("first"),
        max_by(value_col, sequence_col).alias("last"),
        F.max("_changes").alias("changes"),
    )
    key_window = Window.partitionBy(key).orderBy("_span")
    run_offset = (
        F.sum("changes").over(key_window)
        - col("changes")
        + count_if("_border_changed").over(key_window)
    )
    span_offsets = (
        span_stats.withColumn(
            "_border_changed", col("first") != lag("last").over(key_window)
        )
        .select(key, "_span", "_border_changed", run_offset.alias("_carried"))
        .filter(col("_border_changed").isNotNull())
    )
    return local_changes.join(span_offsets, [key, "_span"], "left").select(
        *df.columns,
        (coalesce("_carried", lit(0)) + col("_changes") + 1).alias("run_no"),
        coalesce("_changed", "_border_changed", lit(True)).alias("starts_run"),
    )


def _with_span(df: DataFrame, sequence_col: str) -> DataFrame:
    n_spans = min(4 * task_count(df.sparkSession), MAX_SPANS)
    boundaries = df.approxQuantile(
        sequence_col, [i / n_spans for i in range(1, n_spans)], 0.25 / n_spans
    ) or [0.0]
    splits = [float("-inf"), *sorted(set(boundaries)), float("inf")]
    bucketed = Bucketizer(
        splits=splits, inputCol=sequence_col, outputCol="_span"
    ).transform(df)
    return bucketed.withColumn("_span", col("_span").cast("int"))
