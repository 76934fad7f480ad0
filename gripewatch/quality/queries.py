"""Entry points for running quality checks on an extract folder."""

from pyspark.sql import DataFrame, SparkSession

from gripewatch.extract import Extract
from gripewatch.quality import accuracy, agreement, calls, feed, stored_tags
from gripewatch.runtime.scratch import output_folder, save_table
from gripewatch.tagging.keywords import KeywordRules


def feed_quality_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Count incomplete, invalid-timestamp, late, future-dated, resent and edited feed rows per arrival date."""
    return feed.feed_quality_daily(Extract(spark, folder).table("raw_feedback"))


def reply_health_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Report call failures and the item fallback rate per day and model."""
    extract = Extract(spark, folder)
    return calls.reply_health_daily(extract.model_calls(), extract.taxonomy())


def token_usage_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """Attribute each model's token usage to the products whose feedback it was sent."""
    extract = Extract(spark, folder)
    return calls.token_usage_by_product(
        extract.model_calls(), extract.table("raw_feedback")
    )


def tagger_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each model's accuracy against the ground-truth labels."""
    extract = Extract(spark, folder)
    return accuracy.tagger_accuracy(
        extract.model_calls(), extract.table("raw_feedback"), extract.taxonomy()
    )


def tagger_confusion(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the confusion matrix per model and tag field."""
    extract = Extract(spark, folder)
    return accuracy.tagger_confusion(
        extract.model_calls(), extract.table("raw_feedback"), extract.taxonomy()
    )


def tagger_label_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute precision, recall and F1 per model and label."""
    extract = Extract(spark, folder)
    return accuracy.tagger_label_scores(
        extract.model_calls(), extract.table("raw_feedback"), extract.taxonomy()
    )


def keyword_baseline_weekly(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the weekly recall of the keyword rules for each root cause."""
    extract = Extract(spark, folder)
    rules = KeywordRules.from_table(extract.table("keyword_rules"))
    return accuracy.keyword_baseline_weekly(
        extract.table("raw_feedback", all_cores=True), rules, extract.taxonomy()
    )


def model_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Compute pairwise model agreement over the items both models tagged."""
    extract = Extract(spark, folder)
    return agreement.model_agreement(extract.model_calls(), extract.taxonomy())


def consensus_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return each item's root cause by weighted vote, and write the final model weights to a table."""
    extract = Extract(spark, folder)
    consensus = agreement.consensus_labels(extract.model_calls(), extract.taxonomy())
    save_table(consensus.weights, output_folder(spark, "model-weights"))
    return consensus.labels


def tagging_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Count stored feedback with and without a usable tag per day and source."""
    extract = Extract(spark, folder)
    return stored_tags.tagging_coverage(*extract.stored(), extract.taxonomy())


def approx_tagging_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate quantiles of the lag between item creation and tagging, per product."""
    return stored_tags.approx_tagging_lag(*Extract(spark, folder).stored())


def summary_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the summaries that violate each prompt rule, per root cause."""
    return stored_tags.summary_audit(*Extract(spark, folder).stored())


def label_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Find normalized texts that were tagged with more than one root cause."""
    extract = Extract(spark, folder)
    return stored_tags.label_consistency(
        extract.table("feedback", all_cores=True), extract.table("feedback_tags")
    )


def audit_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Randomly sample up to 20 items per root cause and urgency for manual review."""
    return stored_tags.audit_sample(*Extract(spark, folder).stored())
