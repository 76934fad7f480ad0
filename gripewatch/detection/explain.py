"""Context for investigating a flagged cause: the headline alert, sample items and spike drivers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, desc, format_number, lit, struct, when

from gripewatch.analytics.condensed import pre_aggregate, items_per_row
from gripewatch.analytics.periods import Periods
from gripewatch.detection.spikes import THRESHOLD, flagged_causes, anomaly_sort_order
from gripewatch.functions.stats import sum_where
from gripewatch.functions.text import display_name
from gripewatch.operators.ranking import top_per_group
from gripewatch.runtime.scratch import materialize
from gripewatch.taxonomy import FOCUS_CAUSE
from gripewatch.warehouse.enriched import with_texts
from gripewatch.warehouse.tables import total_count

SAMPLE_SIZE = 6
SAMPLE_COLUMNS = ("review_id", "created_at", "urgency", "summary", "raw_text")


def headline_alert(anomalies: DataFrame, focus: str = FOCUS_CAUSE) -> DataFrame:
    """Select the detector row for the alert banner: the focus cause, flagged or not, or else the top anomaly."""
    return anomalies.orderBy(
        (col("root_cause") == focus).desc(), *anomaly_sort_order()
    ).limit(1)


def dashboard_banner(headline: DataFrame, feedback: DataFrame) -> DataFrame:
    """Format the headline alert and total feedback count for display. A null z-score is shown as a dash."""
    return headline.select(
        display_name("root_cause").alias("cause"),
        format_number("n_last_48h", 0).alias("recent_items"),
        format_number("baseline_daily_mean", 2).alias("usual_per_day"),
        coalesce(format_number("z_score", 2), lit("—")).alias("z_score"),
        format_number(total_count(feedback).scalar(), 0).alias("all_items"),
    )


def pre_aggregate_with_samples(
    tagged_items: DataFrame,
    periods: Periods,
    group_cols: Sequence[str],
    sample_filter: Column,
) -> DataFrame:
    """Pre-aggregate and materialize items. Each recent item matching `sample_filter` keeps its own `sample` row."""
    sample = when(
        periods.is_recent() & sample_filter,
        struct("review_id", "created_at", "urgency"),
    )
    return materialize(
        pre_aggregate(
            tagged_items.withColumn("sample", sample), periods, [*group_cols, "sample"]
        )
    )


def get_latest_samples(counts: DataFrame, k: int = SAMPLE_SIZE) -> DataFrame:
    """Return the latest `k` samples per cause from `pre_aggregate_with_samples` output, with their rank in `place`."""
    samples = counts.filter(col("sample").isNotNull()).select("root_cause", "sample.*")
    return top_per_group(samples, ["root_cause"], [desc("created_at"), "review_id"], k)


def flagged_samples(
    tagged_items: DataFrame,
    feedback: DataFrame,
    tags: DataFrame,
    periods: Periods,
    threshold: float = THRESHOLD,
    k: int = SAMPLE_SIZE,
) -> DataFrame:
    """Return the latest `k` items in the recent window for each flagged cause, regardless of urgency.

    A single scan of `tagged_items` yields both the flags and the sample ids. Texts are fetched only for those ids.
    """
    counts = pre_aggregate_with_samples(
        tagged_items.filter(periods.is_compared()), periods, ["root_cause"], lit(True)
    )
    samples = get_latest_samples(counts, k).join(
        flagged_causes(counts, periods, threshold), "root_cause", "left_semi"
    )
    return with_texts(samples, periods.recent_window(feedback), tags).select(
        "root_cause", "place", *SAMPLE_COLUMNS
    )


def spike_drivers(
    enriched: DataFrame, periods: Periods, threshold: float = THRESHOLD, k: int = 10
) -> DataFrame:
    """Return each flagged cause's top `k` (product, source) pairs by excess volume over their baseline rate."""
    group_cols = ("root_cause", "product", "source")
    counts = materialize(
        pre_aggregate(enriched.filter(periods.is_compared()), periods, group_cols)
    )
    item_count = items_per_row(counts)
    window_ratio = periods.recent_days / periods.baseline_days
    # Scale by the denominator of `window_ratio` to stay in integer arithmetic, so equal excesses tie exactly.
    scaled_excess = (
        col("n_recent") * window_ratio.denominator
        - col("n_baseline") * window_ratio.numerator
    )
    drivers = (
        counts.groupBy(*group_cols)
        .agg(
            sum_where(periods.is_recent(), item_count).alias("n_recent"),
            sum_where(~periods.is_recent(), item_count).alias("n_baseline"),
        )
        .filter(scaled_excess > 0)
    )
    top_drivers = top_per_group(
        drivers, ["root_cause"], [scaled_excess.desc(), "product", "source"], k
    )
    return top_drivers.join(
        flagged_causes(counts, periods, threshold), "root_cause", "left_semi"
    ).select(
        "root_cause",
        "place",
        "product",
        "source",
        "n_recent",
        "n_baseline",
        (scaled_excess / window_ratio.denominator).alias("excess"),
    )
