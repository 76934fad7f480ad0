"""Week-ahead forecast of daily volume per root cause.

The model has a level, a trend and weekly seasonality. Each is an exponentially weighted median over the full history,
so the forecast adapts to lasting changes but is robust to short spikes.
"""

from datetime import date, timedelta
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    datediff,
    floor,
    greatest,
    lag,
    least,
    lit,
    percentile,
    pmod,
    sqrt,
    try_divide,
    when,
)

from gripewatch.analytics.periods import created_since
from gripewatch.analytics.volume import daily_counts
from gripewatch.functions.times import explode_date_range
from gripewatch.operators.small_tables import small_table
from gripewatch.runtime.scratch import materialize
from gripewatch.schemas import STRING, schema_of
from gripewatch.taxonomy import Taxonomy

TREND_DAYS = 21
# Half-lives of the observation weights, in days. The seasonality half-life also applies to the noise estimate.
LEVEL_HALF_LIFE = 7
TREND_HALF_LIFE = 14
SEASONALITY_HALF_LIFE = 56
# Items that precede a gap of more than this many days across all causes are treated as date outliers.
MAX_GAP_DAYS = 90

# A week-over-week difference has twice the daily noise variance; a forecast error has about 1.5 times that variance.
_ERROR_PER_WEEKLY_CHANGE = (1.5 / 2) ** 0.5


def forecast_cause_volume(
    enriched: DataFrame,
    taxonomy: Taxonomy,
    forecast_start: date,
    horizon_days: int = 7,
    coverage: float = 0.9,
) -> DataFrame:
    """Forecast the daily volume of each known root cause for `horizon_days` days from `forecast_start`.

    Returns `forecast`, `actual` and a prediction interval (`low`, `high`) with the given nominal `coverage`.
    The model is fitted only on items created before `forecast_start`.
    """
    forecast_end = forecast_start + timedelta(days=horizon_days)
    valid_items = enriched.filter(
        ~created_since(forecast_end) & taxonomy.allows("root_cause")
    )
    counts = materialize(daily_counts(valid_items, "root_cause"))
    history_start = forecast_start - timedelta(
        days=_days_of_history(counts, forecast_start)
    )
    causes = [{"root_cause": cause} for cause in taxonomy.values("root_cause")]
    date_spine = small_table(
        enriched.sparkSession, causes, schema_of(root_cause=STRING)
    ).withColumn(
        "day", explode_date_range(history_start, forecast_end - timedelta(days=1))
    )
    series = date_spine.join(counts, ["root_cause", "day"], "left").fillna(0)

    forecast = greatest(
        (col("level") + col("trend") * col("t")) * col("weekday_factor"), lit(0.0)
    )
    interval_scale = NormalDist().inv_cdf((1 + coverage) / 2) / NormalDist().inv_cdf(
        0.75
    )
    margin = (
        col("typical_change")
        * sqrt(forecast + 1)
        * (interval_scale * _ERROR_PER_WEEKLY_CHANGE)
    )
    return (
        _fit(series.withColumn("t", datediff("day", lit(forecast_start))))
        .filter(col("t") >= 0)
        .select(
            "root_cause",
            "day",
            col("n").alias("actual"),
            forecast.alias("forecast"),
            greatest(forecast - margin, lit(0.0)).alias("low"),
            (forecast + margin).alias("high"),
        )
    )


def _days_of_history(counts: DataFrame, forecast_start: date) -> int:
    """Return the history length in days, excluding date outliers. Collects one value per day to the driver."""
    ages = (
        counts.select(datediff(lit(forecast_start), "day").alias("age"))
        .filter(col("age") > 0)
        .distinct()
    )
    history_days = 0
    for (age,) in sorted(ages.collect()):
        if age - history_days > MAX_GAP_DAYS:
            break
        history_days = age
    return history_days


def _fit(series: DataFrame) -> DataFrame:
    """Add the fitted model components to a gap-free daily series in which `t < 0` marks the training period."""
    by_cause = Window.partitionBy("root_cause")
    by_week = Window.partitionBy("root_cause", floor(col("t") / 7))
    by_weekday = Window.partitionBy("root_cause", pmod("t", lit(7)))
    observed = col("seen")
    adjusted = col("adjusted")
    prev_week = lag("seen", 7).over(by_cause.orderBy("t"))

    def weighted_median(
        value: Column,
        half_life: int,
        window: WindowSpec = by_cause,
        default: float = 0.0,
    ) -> Column:
        weight = ceil(1000 * F.pow(2.0, least("t", lit(0)) / half_life))
        return coalesce(percentile(value, 0.5, weight).over(window), lit(default))

    return (
        series.repartition("root_cause")
        .withColumn("seen", when(col("t") < 0, col("n")))
        .withColumn("of_week", try_divide(observed, avg(observed).over(by_week)))
        .withColumn(
            "weekday_factor",
            weighted_median(
                col("of_week"), SEASONALITY_HALF_LIFE, by_weekday, default=1.0
            ),
        )
        .withColumn("adjusted", try_divide(observed, "weekday_factor"))
        .withColumn(
            "slope",
            (adjusted - lag(adjusted, TREND_DAYS).over(by_cause.orderBy("t")))
            / TREND_DAYS,
        )
        .withColumn(
            "change", F.abs(observed - prev_week) / sqrt((observed + prev_week) / 2 + 1)
        )
        .withColumn("trend", weighted_median(col("slope"), TREND_HALF_LIFE))
        .withColumn(
            "level",
            weighted_median(adjusted - col("trend") * col("t"), LEVEL_HALF_LIFE),
        )
        .withColumn(
            "typical_change", weighted_median(col("change"), SEASONALITY_HALF_LIFE)
        )
    )
