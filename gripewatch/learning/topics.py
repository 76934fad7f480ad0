"""Topic clustering of uncategorized feedback, to suggest root causes missing from the taxonomy."""

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, lit, size, sort_array, struct

from gripewatch.functions.text import distinct_words
from gripewatch.mining.terms import top_distinctive_words, word_shares
from gripewatch.operators.columns import compute_once
from gripewatch.operators.small_tables import broadcast_if_small
from gripewatch.runtime.scratch import materialize
from gripewatch.taxonomy import FALLBACK_TAG, is_fallback

N_FEATURES = 1 << 14


def discover_other_topics(
    enriched: DataFrame, n_topics: int = 8, n_words: int = 5, seed: int = 42
) -> DataFrame:
    """Assign a `topic` and its distinctive `topic_words` to each item tagged `other`, excluding fallback tags.

    Topics are k-means clusters of deduplicated, L2-normalized word sets, so long texts and repeated messages
    carry no extra weight.
    """
    other_items = enriched.filter(
        (col("root_cause") == FALLBACK_TAG["root_cause"]) & ~is_fallback()
    )
    tokenized = compute_once(
        other_items.select("review_id", "raw_text"),
        "words",
        sort_array(distinct_words("raw_text")),
    )
    items = materialize(tokenized.filter(size("words") > 0))
    clustered = _assign_topics(items, n_topics, seed)

    top_words = top_distinctive_words(word_shares(clustered, "topic"), "topic", n_words)
    ranked_words = sort_array(collect_list(struct("place", "word")))
    keywords = top_words.groupBy("topic").agg(ranked_words["word"].alias("topic_words"))
    return clustered.join(broadcast_if_small(keywords, n_topics), "topic").select(
        "review_id", "topic", "topic_words"
    )


def _assign_topics(items: DataFrame, n_topics: int, seed: int) -> DataFrame:
    distinct_word_sets = materialize(items.select("words").distinct())
    # Spark's k-means requires at least two clusters and at least one distinct point per cluster.
    k = min(n_topics, distinct_word_sets.count())
    if k < 2:
        return items.withColumn("topic", lit(0))
    stages = [
        HashingTF(inputCol="words", outputCol="counts", numFeatures=N_FEATURES),
        Normalizer(inputCol="counts", outputCol="features"),
        KMeans(k=k, seed=seed, predictionCol="topic"),
    ]
    return Pipeline(stages=stages).fit(distinct_word_sets).transform(items)
