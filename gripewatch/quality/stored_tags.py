"""Audits of the tags stored in the warehouse."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    least,
    lit,
    percentile_approx,
    struct,
    when,
    xxhash64,
)

from gripewatch.functions.stats import percent, ratio
from gripewatch.functions.text import count_tokens, fingerprint, wording
from gripewatch.functions.times import day_of, seconds_between
from gripewatch.operators.ranking import top_per_group
from gripewatch.runtime.scratch import materialize
from gripewatch.tagging.prompts import SUMMARY_WORD_LIMIT
from gripewatch.taxonomy import Taxonomy, is_fallback
from gripewatch.warehouse.enriched import join_tags, with_texts

LAG_QUANTILES = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}
_TAG_STATES = ("untagged", "defaulted", "off_taxonomy", "usable")


def tagging_coverage(
    feedback: DataFrame, tags: DataFrame, taxonomy: Taxonomy
) -> DataFrame:
    """Count items with missing, fallback, out-of-taxonomy and usable tags per day and source."""
    state = (
        when(is_fallback(), "defaulted")
        .when(~taxonomy.allows_all(), "off_taxonomy")
        .otherwise("usable")
    )
    items = join_tags(
        feedback, tags.select("review_id", state.alias("state")), "left"
    ).fillna({"state": "untagged"})
    state_counts = (
        count_if(col("state") == name).alias(f"n_{name}") for name in _TAG_STATES
    )
    counts = items.groupBy(day_of().alias("day"), "source").agg(
        count("*").alias("n_feedback"), *state_counts
    )
    return counts.withColumn("pct_usable", percent(col("n_usable"), col("n_feedback")))


def approx_tagging_lag(
    feedback: DataFrame, tags: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Summarize tagging lag in seconds per product. Quantiles are approximated with mergeable sketches."""
    tagged_items = join_tags(feedback, tags).filter(
        col("tagged_at") >= col("created_at")
    )
    lag = seconds_between(col("created_at"), col("tagged_at"))
    quantiles = percentile_approx(
        lag, list(LAG_QUANTILES.values()), round(1 / rank_error)
    )
    return tagged_items.groupBy("product").agg(
        count("*").alias("n"),
        *(quantiles[index].alias(name) for index, name in enumerate(LAG_QUANTILES)),
        F.max(lag).alias("max_seconds"),
    )


def summary_audit(feedback: DataFrame, tags: DataFrame) -> DataFrame:
    """Count summaries per root cause that are `missing`, `defaulted`, `copied` from the text, `too_long` or `ok`."""
    text_hashes = feedback.select(
        "review_id", fingerprint("raw_text").alias("text_key")
    )
    summaries = tags.select(
        "review_id",
        "root_cause",
        count_tokens("summary").alias("n_words"),
        is_fallback().alias("defaulted"),
        fingerprint("summary").alias("summary_key"),
    )
    audit_status = (
        when(col("n_words") == 0, "missing")
        .when(col("defaulted"), "defaulted")
        .when(col("summary_key") == col("text_key"), "copied")
        .when(col("n_words") >= SUMMARY_WORD_LIMIT, "too_long")
        .otherwise("ok")
    )
    return (
        join_tags(text_hashes, summaries)
        .groupBy("root_cause", audit_status.alias("verdict"))
        .agg(
            count("*").alias("n"),
            F.max("n_words").alias("max_words"),
            F.min("review_id").alias("example_id"),
        )
    )


def label_consistency(feedback: DataFrame, tags: DataFrame) -> DataFrame:
    """Return normalized texts with conflicting root causes, their most frequent cause and the disagreement count.

    Rows are grouped by text fingerprint, and the full text is joined back only for conflicts.
    """
    text_hashes = feedback.select(
        "review_id", fingerprint(wording("raw_text")).alias("wording")
    )
    cause_counts = (
        join_tags(text_hashes, tags.filter(~is_fallback()))
        .groupBy("wording", "root_cause")
        .agg(count("*").alias("votes"), F.min("review_id").alias("review_id"))
    )
    stats = cause_counts.groupBy("wording").agg(
        F.min("review_id").alias("review_id"),
        F.sum("votes").alias("n"),
        count("*").alias("n_causes"),
        F.min(struct(-col("votes"), "root_cause"))["root_cause"].alias(
            "majority_cause"
        ),
        (F.sum("votes") - F.max("votes")).alias("n_dissent"),
    )
    conflicts = materialize(stats.filter(col("n_causes") > 1)).filter(
        col("wording") != fingerprint(lit(""))
    )
    conflicts_with_text = conflicts.join(feedback, "review_id").withColumn(
        "wording", wording("raw_text")
    )
    return conflicts_with_text.select(
        "wording", "n", "n_causes", "majority_cause", "n_dissent"
    )


def audit_sample(
    feedback: DataFrame, tags: DataFrame, per_stratum: int = 20, seed: int = 42
) -> DataFrame:
    """Return a reproducible random sample stratified by root cause and urgency; `weight` scales it to the population.

    Rows are selected by a hash of the seed and ID, so the sample does not depend on partitioning or row order.
    Text columns are joined only for the sampled IDs.
    """
    stratum_keys = ["root_cause", "urgency"]
    items = materialize(join_tags(feedback, tags).select("review_id", *stratum_keys))
    stratum_sizes = items.groupBy(*stratum_keys).agg(count("*").alias("stratum_size"))
    sort_hash = xxhash64(lit(str(seed)), "review_id")
    sample = top_per_group(
        items, stratum_keys, [sort_hash, "review_id"], per_stratum
    ).join(stratum_sizes, stratum_keys)
    return (
        with_texts(sample, feedback, tags)
        .withColumn(
            "weight",
            ratio(col("stratum_size"), least("stratum_size", lit(per_stratum))),
        )
        .select(
            "review_id", *stratum_keys, "stratum_size", "weight", "raw_text", "summary"
        )
    )
