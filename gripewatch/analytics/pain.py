"""Pain scores: urgency-weighted volume, used to prioritise fixes. Sentiment does not affect the score."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    desc,
    lag,
    lit,
    map_from_entries,
    posexplode,
    sort_array,
    struct,
    try_element_at,
    when,
)

from gripewatch.analytics.condensed import items_per_row
from gripewatch.analytics.periods import Periods, created_between
from gripewatch.functions.stats import ratio
from gripewatch.functions.text import display_name
from gripewatch.functions.times import day_of, explode_date_range
from gripewatch.operators.ranking import top_per_group

# Per-item weights for the pain score. Any other urgency, including unknown values, has weight 1.
URGENCY_WEIGHTS = {"high": 3, "medium": 2}


def pain_weight() -> Column:
    """Return the pain score weight for a row's urgency."""
    weights = (
        when(col("urgency") == urgency, weight)
        for urgency, weight in URGENCY_WEIGHTS.items()
    )
    return coalesce(*weights, lit(1))


def pain_sort_order() -> list[Column]:
    """Return the sort order shared by all pain score rankings."""
    return [desc("pain_score"), desc("root_cause")]


def pain_score(enriched: DataFrame, periods: Periods) -> DataFrame:
    """Rank root causes by pain score within the pain window."""
    return _aggregate_pain(enriched, periods, "root_cause").orderBy(*pain_sort_order())


def top_pain(enriched: DataFrame, periods: Periods, k: int = 6) -> DataFrame:
    """Return the top `k` root causes by pain score, with display labels."""
    top_causes = pain_score(enriched, periods).limit(k)
    ranking = top_causes.agg(
        sort_array(collect_list(struct("pain_score", "root_cause")), asc=False).alias(
            "all"
        )
    )
    return ranking.select(posexplode("all").alias("index", "cause")).select(
        (col("index") + 1).alias("place"),
        "cause.root_cause",
        display_name("cause.root_cause").alias("cause_label"),
        "cause.pain_score",
    )


def pain_by_product(enriched: DataFrame, periods: Periods, k: int = 3) -> DataFrame:
    """Return each product's top `k` root causes by pain score, with their share of the product's total."""
    share = ratio(
        col("pain_score"), F.sum("pain_score").over(Window.partitionBy("product"))
    )
    scores = _aggregate_pain(enriched, periods, "product", "root_cause").withColumn(
        "pain_share", share
    )
    top_causes = top_per_group(scores, ["product"], pain_sort_order(), k)
    return top_causes.select(
        "product", "place", "root_cause", "n", "pain_score", "pain_share"
    )


def pain_rolling(enriched: DataFrame, periods: Periods, days: int = 45) -> DataFrame:
    """Return every known cause's rolling 7-day pain score, weekly change and rank for the last `days` days."""
    end_date = periods.as_of.date()
    start_date = end_date - timedelta(days=days - 1)
    lookback_start = start_date - timedelta(days=13)
    # Out-of-range rows get a null day, so their cause stays in the output but they do not affect its score.
    day = when(
        created_between(lookback_start, end_date + timedelta(days=1)), day_of()
    ).alias("day")
    daily = enriched.groupBy("root_cause", day).agg(
        F.sum(pain_weight() * items_per_row(enriched)).alias("pain")
    )
    by_day = map_from_entries(
        collect_list(when(col("day").isNotNull(), struct("day", "pain")))
    )
    date_spine = (
        daily.groupBy("root_cause")
        .agg(by_day.alias("pain"))
        .withColumn("day", explode_date_range(lookback_start, end_date))
    )

    cause_window = Window.partitionBy("root_cause").orderBy("day")
    daily_score = coalesce(try_element_at("pain", "day"), lit(0))
    rank = F.rank().over(Window.partitionBy("day").orderBy(desc("pain_7d")))
    return (
        date_spine.select(
            "day",
            "root_cause",
            F.sum(daily_score).over(cause_window.rowsBetween(-6, 0)).alias("pain_7d"),
        )
        .withColumn("change_7d", col("pain_7d") - lag("pain_7d", 7).over(cause_window))
        .filter(col("day") >= lit(start_date))
        .withColumn("pain_rank", rank)
    )


def _aggregate_pain(
    enriched: DataFrame, periods: Periods, *group_cols: str
) -> DataFrame:
    item_count = items_per_row(enriched)
    in_window = periods.pain_window(enriched)
    return in_window.groupBy(*group_cols).agg(
        F.sum(item_count).alias("n"),
        F.sum(item_count * pain_weight()).alias("pain_score"),
    )
