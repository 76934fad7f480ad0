"""Tagger evaluation against hand labels. The ground truth for each id comes from its latest feed row."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    create_map,
    explode,
    inline,
    least,
    lit,
    stack,
    struct,
    when,
)

from gripewatch.functions.stats import ratio, sum_where
from gripewatch.functions.times import day_of, truncate_to_week
from gripewatch.schemas import HAND_LABEL_COLUMNS, LABEL_COLUMNS
from gripewatch.sources.feed import latest_versions
from gripewatch.tagging.keywords import KeywordRules
from gripewatch.tagging.replies import align_tags, is_usable
from gripewatch.taxonomy import Taxonomy


def tagger_accuracy(calls: DataFrame, feed: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Compute each model's accuracy on valid predictions, split by whether the reply had the expected tag count."""
    valid = align_tags(calls, taxonomy).filter(col("tag_status") == "ok")
    scored = _join_ground_truth(valid, feed, "count_mismatch").filter(
        taxonomy.allows_all(HAND_LABEL_COLUMNS)
    )
    matches = {
        label: col(label) == col(true_col)
        for label, true_col in HAND_LABEL_COLUMNS.items()
    }
    matches["all"] = least(*matches.values())
    return scored.groupBy("model_name", "count_mismatch").agg(
        F.sum("n").alias("n"),
        *(
            ratio(sum_where(cond, col("n")), F.sum("n")).alias(f"{name}_accuracy")
            for name, cond in matches.items()
        ),
    )


def tagger_confusion(
    calls: DataFrame, feed: DataFrame, taxonomy: Taxonomy
) -> DataFrame:
    """Compute the confusion matrix per model and tag field, with each cell's share of its true label."""
    window = Window.partitionBy("model_name", "tag_field", "true_label")
    return _confusion(calls, feed, taxonomy).withColumn(
        "share_of_true", ratio(col("n"), F.sum("n").over(window))
    )


def tagger_label_scores(
    calls: DataFrame, feed: DataFrame, taxonomy: Taxonomy
) -> DataFrame:
    """Compute precision, recall and F1 for every model and taxonomy label. Undefined metrics are null."""
    n, zero = col("n"), lit(0).cast("long")
    n_correct = when(col("true_label") == col("predicted_label"), n).otherwise(zero)
    stacked_cols = ("tag_value", "n_true", "n_predicted", "n_correct")
    label_counts = _confusion(calls, feed, taxonomy).select(
        "model_name",
        "tag_field",
        stack(
            lit(2), "true_label", n, zero, n_correct, "predicted_label", zero, n, zero
        ).alias(*stacked_cols),
    )
    labels = create_map(
        *(
            lit(part)
            for label in LABEL_COLUMNS
            for part in (label, taxonomy.values(label))
        )
    )
    all_labels = (
        calls.select("model_name")
        .distinct()
        .select("model_name", explode(labels).alias("tag_field", "tag_values"))
        .select("model_name", "tag_field", explode("tag_values").alias("tag_value"))
    )
    totals = (
        label_counts.unionByName(all_labels, allowMissingColumns=True)
        .fillna(0)
        .groupBy("model_name", "tag_field", "tag_value")
        .agg(*(F.sum(name).alias(name) for name in stacked_cols[1:]))
    )
    return totals.withColumns(
        {
            "precision_score": ratio(col("n_correct"), col("n_predicted")),
            "recall_score": ratio(col("n_correct"), col("n_true")),
            "f1_score": ratio(2 * col("n_correct"), col("n_true") + col("n_predicted")),
        }
    )


def keyword_baseline_weekly(
    feed: DataFrame, rules: KeywordRules, taxonomy: Taxonomy
) -> DataFrame:
    """Compute the keyword baseline's match count, correct count and recall per week received and true root cause."""
    derived_cols = {
        "guess": rules.root_cause(col("raw_text")),
        "week_start": truncate_to_week(day_of("received_at")),
    }
    n_correct = count_if(col("guess") == col("true_root_cause"))
    return (
        latest_versions(
            feed.withColumns(derived_cols), "true_root_cause", *derived_cols
        )
        .filter(taxonomy.allows("root_cause", "true_root_cause"))
        .groupBy("week_start", "true_root_cause")
        .agg(
            count("*").alias("n"),
            count("guess").alias("n_matched"),
            n_correct.alias("n_correct"),
            ratio(n_correct, count("*")).alias("recall"),
        )
    )


def _join_ground_truth(
    predictions: DataFrame, feed: DataFrame, *group_cols: str
) -> DataFrame:
    """Join predictions to hand labels, pre-aggregating duplicates into `n` so a hot id cannot skew the join."""
    counts = predictions.groupBy(
        "review_id", "model_name", *group_cols, *LABEL_COLUMNS
    ).agg(count("*").alias("n"))
    return counts.join(latest_versions(feed, *HAND_LABEL_COLUMNS.values()), "review_id")


def _confusion(calls: DataFrame, feed: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    label_pairs = (
        struct(
            lit(label).alias("tag_field"),
            when(taxonomy.allows(label, true_col), col(true_col)).alias("true_label"),
            col(label).alias("predicted_label"),
        )
        for label, true_col in HAND_LABEL_COLUMNS.items()
    )
    return (
        _join_ground_truth(align_tags(calls, taxonomy).filter(is_usable()), feed)
        .select("model_name", "n", inline(array(*label_pairs)))
        .filter(col("true_label").isNotNull())
        .groupBy("model_name", "tag_field", "true_label", "predicted_label")
        .agg(F.sum("n").alias("n"))
    )
