"""Summarize the distinct problems behind each alert for the on-call analyst."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    posexplode,
    split,
    struct,
)

from gripewatch.analytics.periods import Periods
from gripewatch.detection.spikes import THRESHOLD, flagged_causes
from gripewatch.functions.stats import ratio
from gripewatch.functions.text import distinct_words, strip, words
from gripewatch.mining.clusters import with_component
from gripewatch.mining.terms import word_shares
from gripewatch.operators.joins import salted_join
from gripewatch.operators.ranking import top_per_group
from gripewatch.operators.small_tables import broadcast_if_small
from gripewatch.runtime.scratch import materialize

OTHER_LABEL = "(everything else)"
# Sentence clusters below this mean word weight are generic filler, not specific to any root cause.
MIN_PROBLEM_WEIGHT = 0.05

_SENTENCE_BREAK = r"(?<=[.!?])\s+|[\r\n]+"
_ITEM_COLUMNS = ("review_id", "root_cause", "product", "created_at", "urgency")
_ENTRY_KEY = ["root_cause", "place"]
_WEIGHT_TYPE = "decimal(7, 6)"


def incident_digest(
    enriched: DataFrame, periods: Periods, threshold: float = THRESHOLD, k: int = 5
) -> DataFrame:
    """Return the top `k` problems in each flagged cause's recent items, plus a catch-all row for the rest.

    Clustering runs on every sentence of every item, because greetings and filler would transitively link unrelated
    complaints if whole texts were used. A problem is a cluster whose words are distinctive of the cause, labelled
    with its most frequent sentence. `n_mentions` counts the items that mention a problem. `n_items` counts each item
    only under its top-ranked problem, so it sums to the cause's recent item count.
    """
    flagged = materialize(
        flagged_causes(enriched, periods, threshold).select("root_cause", "z_score")
    )
    n_flagged = flagged.count()
    flagged = broadcast_if_small(flagged, n_flagged)
    recent = materialize(
        periods.recent_window(enriched).select(*_ITEM_COLUMNS, "raw_text")
    )
    items = recent.join(flagged, "root_cause", "left_semi")
    sentences = with_component(
        _score_sentences(items, _word_weights(recent, flagged)), ["root_cause"]
    )
    top_sentence = F.max(struct("weight", "raw_text")).alias("best")
    mentions = materialize(
        sentences.groupBy(*_ITEM_COLUMNS, "component")
        .agg(top_sentence)
        .select(*_ITEM_COLUMNS, "component", "best.*")
    )

    top_mentions = mentions.join(
        broadcast_if_small(_top_problems(mentions, k), n_flagged * k), "component"
    )
    catch_all_cols = {"place": lit(k + 1), "raw_text": lit(OTHER_LABEL)}
    other_items = items.join(top_mentions, "review_id", "left_anti").withColumns(
        catch_all_cols
    )
    ranked_mentions = top_mentions.select(other_items.columns).union(other_items)
    is_first = col("place") == F.min("place").over(Window.partitionBy("review_id"))
    entries = _summarize_entries(
        materialize(ranked_mentions.withColumn("is_first", is_first))
    )
    return flagged.join(entries, "root_cause").orderBy(desc("z_score"), *_ENTRY_KEY)


def _word_weights(recent: DataFrame, flagged: DataFrame) -> DataFrame:
    """Assign a `weight` of up to 1 to each `term` (cause, word) overrepresented relative to other recent items."""
    shares = (
        word_shares(recent, "root_cause")
        .join(flagged, "root_cause", "left_semi")
        .filter(col("lead") > 0)
    )
    # The high exponent lets one cause-specific word outweigh many weakly associated ones.
    weight = ((1 - col("other_share") / col("share")) ** 4).cast(_WEIGHT_TYPE)
    return shares.select(
        struct("root_cause", "word").alias("term"), weight.alias("weight")
    )


def _score_sentences(items: DataFrame, weights: DataFrame) -> DataFrame:
    """Return one row per sentence that contains words, with its `raw_text`, `words` and mean word `weight`."""
    sentence_key = ["review_id", "position"]
    sentences = materialize(
        items.select(
            *_ITEM_COLUMNS,
            posexplode(split("raw_text", _SENTENCE_BREAK)).alias(
                "position", "raw_text"
            ),
        )
        .withColumn("raw_text", strip(col("raw_text")))
        .withColumn("words", distinct_words("raw_text"))
    )
    exploded = sentences.withColumn("word", explode("words"))
    terms = exploded.select(*sentence_key, struct("root_cause", "word").alias("term"))
    weighted_terms = salted_join(
        terms, weights, "term", spread_by="review_id", how="left"
    )
    mean_weight = avg(coalesce("weight", lit(0))).cast(_WEIGHT_TYPE)
    return sentences.join(
        weighted_terms.groupBy(sentence_key).agg(mean_weight.alias("weight")),
        sentence_key,
    )


def _top_problems(mentions: DataFrame, k: int) -> DataFrame:
    """Select each cause's top `k` clusters by total weight, then rank them (`place`) by mention count."""
    clusters = mentions.groupBy("root_cause", "component").agg(
        count("*").alias("n"),
        F.sum("weight").alias("weight"),
        F.min("raw_text").alias("text"),
    )
    distinctive = clusters.filter(col("weight") >= MIN_PROBLEM_WEIGHT * col("n"))
    top_by_weight = top_per_group(
        distinctive, ["root_cause"], [desc("weight"), "text"], k
    )
    return top_per_group(top_by_weight, ["root_cause"], [desc("n"), "text"], k).select(
        "component", "place"
    )


def _summarize_entries(mentions: DataFrame) -> DataFrame:
    """Aggregate ranked mentions into one row per digest entry."""
    totals = mentions.groupBy(*_ENTRY_KEY).agg(
        count_if("is_first").alias("n_items"),
        count("*").alias("n_mentions"),
        count_if(col("urgency") == "high").alias("n_high_urgency"),
        F.min("created_at").alias("first_seen"),
        F.max("created_at").alias("last_seen"),
    )
    return (
        totals.join(
            _most_common_example(mentions, "raw_text", alike=words("raw_text")),
            _ENTRY_KEY,
        )
        .join(
            _most_common_example(mentions, "product", alike=col("product")), _ENTRY_KEY
        )
        .select(
            *_ENTRY_KEY,
            col("raw_text.value").alias("problem"),
            col("raw_text.review_id").alias("example_id"),
            "n_items",
            ratio(
                col("n_items"), F.sum("n_items").over(Window.partitionBy("root_cause"))
            ).alias("share_of_cause"),
            "n_mentions",
            "n_high_urgency",
            col("product.n_groups").alias("n_products"),
            col("product.value").alias("top_product"),
            "first_seen",
            "last_seen",
        )
    )


def _most_common_example(mentions: DataFrame, column: str, alike: Column) -> DataFrame:
    """Group each entry by `alike`; return a `column` struct with the group count and an example from the largest."""
    example = F.max(struct(col(column).alias("value"), "review_id"))
    groups = mentions.groupBy(*_ENTRY_KEY, alike.alias("alike")).agg(
        count("*").alias("n"), example.alias("example")
    )
    top_example = F.max(struct("n", "example"))["example"]
    return groups.groupBy(*_ENTRY_KEY).agg(
        top_example.withField("n_groups", count("*")).alias(column)
    )
