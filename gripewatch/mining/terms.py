"""Keyword extraction for groups of items. Words are counted once per item, and stop words are not removed."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
)

from gripewatch.analytics.periods import Periods
from gripewatch.functions.proportions import Proportions
from gripewatch.functions.text import words
from gripewatch.operators.ranking import top_per_group
from gripewatch.operators.small_tables import broadcast_if_small
from gripewatch.runtime.scratch import materialize

MIN_ITEMS = 3

# Added to every item so that one pass counts both words and items. Never occurs as a real word.
_TOTAL_SENTINEL = ""


def word_shares(items: DataFrame, group_col: str) -> DataFrame:
    """Return each word's document frequency per group (`n_rows`), in-group `share` and out-of-group `other_share`.

    `lead` is an integer sort key that orders a group's words exactly as `share - other_share` does.
    """
    counts = materialize(
        _explode_words(items).groupBy(group_col, "word").agg(count("*").alias("n_rows"))
    )
    is_total = col("word") == _TOTAL_SENTINEL
    sizes = counts.filter(is_total).select(group_col, col("n_rows").alias("group_size"))
    n_groups, n_items = sizes.agg(
        count("*"), coalesce(F.sum("group_size"), lit(0))
    ).first()
    shares = Proportions(
        col("n_rows"),
        col("group_size"),
        col("n_anywhere") - col("n_rows"),
        n_items - col("group_size"),
    )
    return (
        counts.filter(~is_total)
        .join(broadcast_if_small(sizes, n_groups), group_col)
        .withColumn("n_anywhere", F.sum("n_rows").over(Window.partitionBy("word")))
        .select(
            group_col,
            "word",
            "n_rows",
            shares.share.alias("share"),
            shares.other_share.alias("other_share"),
            shares.scaled_difference.alias("lead"),
        )
    )


def top_distinctive_words(shares: DataFrame, group_col: str, k: int) -> DataFrame:
    """Return each group's `k` most distinctive words from the `word_shares` output, with their rank as `place`."""
    return top_per_group(shares, [group_col], [desc("lead"), "word"], k)


def cause_keywords(enriched: DataFrame, k: int = 25) -> DataFrame:
    """Return the `k` words per root cause whose share most exceeds their share across all other causes."""
    distinctive = word_shares(enriched, "root_cause").filter(
        (col("n_rows") >= MIN_ITEMS) & (col("lead") > 0)
    )
    top_words = top_distinctive_words(distinctive, "root_cause", k)
    return top_words.select(
        "root_cause", "place", "word", "n_rows", "share", "other_share"
    )


def emerging_terms(enriched: DataFrame, periods: Periods, k: int = 20) -> DataFrame:
    """Return the top `k` words per root cause by `lift`: recent share divided by smoothed baseline share."""
    counts = materialize(
        _explode_words(enriched.filter(periods.is_compared()))
        .groupBy("root_cause", "word")
        .agg(
            count_if(periods.is_recent()).alias("n_recent"),
            count_if(~periods.is_recent()).alias("n_baseline"),
        )
        .filter(col("n_recent") >= MIN_ITEMS)
        .withColumn("growth", col("n_recent") / (col("n_baseline") + 1))
    )
    is_total = col("word") == _TOTAL_SENTINEL
    cause_growth = counts.filter(is_total).select(
        "root_cause", col("growth").alias("cause_growth")
    )
    top_words = top_per_group(
        counts.filter(~is_total),
        ["root_cause"],
        [desc("growth"), desc("n_recent"), "word"],
        k,
    )
    return top_words.join(cause_growth, "root_cause").select(
        "root_cause",
        "place",
        "word",
        "n_recent",
        "n_baseline",
        (col("growth") / col("cause_growth")).alias("lift"),
    )


def _explode_words(items: DataFrame) -> DataFrame:
    return items.withColumn(
        "word", explode(array_union(words("raw_text"), array(lit(_TOTAL_SENTINEL))))
    )
