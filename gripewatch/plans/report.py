"""The four standard analyses and the dashboard report, computed from a single pass over the warehouse."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    col,
    collect_list,
    count,
    desc,
    struct,
    to_json,
    when,
)

from gripewatch.analytics import pain, volume
from gripewatch.analytics.periods import Periods
from gripewatch.detection import explain, spikes
from gripewatch.runtime import files
from gripewatch.taxonomy import FOCUS_CAUSE
from gripewatch.warehouse.enriched import with_texts
from gripewatch.warehouse.tables import total_count

_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def standard_analyses(counts: DataFrame, periods: Periods) -> dict[str, DataFrame]:
    """Return the four analyses keyed by name. Accepts enriched rows, though pre-aggregated `counts` are cheaper."""
    return {
        "daily_volume": volume.daily_volume(counts),
        "root_cause_mix": volume.root_cause_mix(counts),
        "anomaly_zscore": spikes.anomaly_zscore(counts, periods),
        "pain_score": pain.pain_score(counts, periods),
    }


def scorecard(analyses: dict[str, DataFrame]) -> DataFrame:
    """Join the four analyses into one row per root cause, with nulls where an analysis has no matching row."""
    return (
        analyses["daily_volume"]
        .groupBy("root_cause")
        .agg(count("*").alias("active_days"), F.max("n").alias("peak_day_n"))
        .join(analyses["root_cause_mix"], "root_cause")
        .join(
            analyses["anomaly_zscore"].select(
                "root_cause", "n_last_48h", "z_score", "flag"
            ),
            "root_cause",
            "left",
        )
        .join(
            analyses["pain_score"].withColumnRenamed("n", "n_last_7d"),
            "root_cause",
            "left",
        )
        .orderBy(desc("total"), "root_cause")
    )


def report_snapshot(
    feedback: DataFrame,
    tags: DataFrame,
    counts: DataFrame,
    periods: Periods,
    focus: str = FOCUS_CAUSE,
) -> DataFrame:
    """Build the dashboard report as a single row. Section sizes are bounded by the number of days or causes.

    `counts` holds the pre-aggregated tagged items, with samples of the `focus` cause. The dashboard always
    expects that cause's daily series under `daily_billing`, regardless of the cause.
    """
    analyses = standard_analyses(counts, periods)
    anomalies = analyses["anomaly_zscore"].withColumn(
        "flag", (col("flag") == spikes.ANOMALY).cast("int")
    )
    latest_samples = with_texts(
        explain.get_latest_samples(counts), periods.recent_window(feedback), tags
    )
    samples = latest_samples.select(*explain.SAMPLE_COLUMNS)
    sections = {
        "daily_total": _as_array(volume.daily_total(counts), ascending=["day"]),
        "daily_billing": _as_array(
            volume.daily_focus(counts, focus), ascending=["day"]
        ),
        "root_cause_mix": _as_array(
            analyses["root_cause_mix"], ["total"], ["root_cause"]
        ),
        "pain_score": _as_array(analyses["pain_score"], ["pain_score", "root_cause"]),
        "anomaly": _as_array(anomalies, ["z_score"], ["root_cause"]),
        "sample_tickets": _as_array(samples, ["created_at"], ["review_id"]),
        "total_rows": total_count(feedback),
    }
    one_row = feedback.sparkSession.range(1, numPartitions=1)
    return one_row.select(*(df.scalar().alias(name) for name, df in sections.items()))


def publish_report(report: DataFrame, path: str) -> DataFrame:
    """Write the report as JSON to `path`, atomically replacing any existing file, and read it back."""
    spark = report.sparkSession
    (report_json,) = report.select(to_json(struct("*"), _JSON_OPTIONS)).first()
    files.publish(spark, path, f"{report_json}\n".encode(), replace=True)
    return spark.read.schema(report.schema).options(**_JSON_OPTIONS).json(path)


def _as_array(
    df: DataFrame, descending: Sequence[str] = (), ascending: Sequence[str] = ()
) -> DataFrame:
    """Aggregate all rows into an array of structs, sorted by the `descending` fields (nulls last), then `ascending`."""

    def compare(left: Column, right: Column) -> Column:
        def sort_key(this: Column, other: Column) -> Column:
            return struct(
                *(other[name] for name in descending),
                *(this[name] for name in ascending),
            )

        left_key = sort_key(left, right)
        right_key = sort_key(right, left)
        return when(left_key < right_key, -1).when(left_key > right_key, 1).otherwise(0)

    return df.agg(array_sort(collect_list(struct(*df.columns)), compare))
