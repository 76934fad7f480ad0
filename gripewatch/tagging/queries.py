"""Entry points that run the tagging steps on an extract folder, using its keyword rules in place of the model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gripewatch.extract import Extract
from gripewatch.runtime.scratch import output_folder, save_table
from gripewatch.schemas import TAG_COLUMNS
from gripewatch.tagging import (
    batching,
    hand_labels,
    prompts,
    replies,
    savings,
    stale,
    validation,
)
from gripewatch.tagging.calls import CallLog, CallPolicy
from gripewatch.tagging.clients import OutageDrillClient
from gripewatch.tagging.keywords import KeywordRules
from gripewatch.tagging.tagger import Tagger


def create_keyword_tagger(extract: Extract, output_path: str) -> Tagger:
    """Create a tagger that uses the extract's keyword rules and logs its calls under `output_path`."""
    rules = KeywordRules.from_table(extract.table("keyword_rules"))
    call_log = CallLog(extract.spark, f"{output_path}/calls")
    return Tagger(
        rules.client,
        call_log,
        extract.taxonomy(),
        policy=CallPolicy.unthrottled(extract.spark),
    )


def assign_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each feed row a batch number and position, in consecutive batches of ten."""
    return batching.assign_batches(
        Extract(spark, folder).table("raw_feedback").select("feed_seq", "review_id")
    )


def batch_by_text_budget(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each feed row a batch number and position, in batches of at most ten items and 1,500 characters."""
    return batching.batch_by_text_budget(Extract(spark, folder).table("raw_feedback"))


def build_prompts(spark: SparkSession, folder: str) -> DataFrame:
    """Build the numbered prompt for each consecutive batch of the feed."""
    items = (
        Extract(spark, folder)
        .table("raw_feedback")
        .select("feed_seq", "review_id", "raw_text")
    )
    return prompts.build_prompts(batching.assign_batches(items)).drop("items")


def build_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Build the prompt and JSON request for each consecutive batch of the feed."""
    return prompts.build_requests(
        build_prompts(spark, folder), Extract(spark, folder).taxonomy()
    )


def classify_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Send every batch to a simulated service with intermittent failures and return the outcomes."""
    call_log = CallLog(spark, output_folder(spark, "classify-batches"))
    tagger = Tagger(OutageDrillClient, call_log, policy=CallPolicy.unthrottled(spark))
    return tagger.classify_batches(Extract(spark, folder).table("raw_feedback"))


def extract_reply(spark: SparkSession, folder: str) -> DataFrame:
    """Return the reply text of each logged call with code fences stripped."""
    return replies.extract_reply(Extract(spark, folder).model_calls()).select(
        "call_id", "reply"
    )


def parse_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Parse all tags from the logged replies without validating them."""
    return replies.parse_tags(Extract(spark, folder).model_calls())


def align_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Return each logged item with its validated tag, or with the fallback tag and the reason for it."""
    extract = Extract(spark, folder)
    aligned_tags = replies.align_tags(extract.model_calls(), extract.taxonomy())
    return aligned_tags.select(
        "call_id", "pos", "review_id", *TAG_COLUMNS, "tag_status", "count_mismatch"
    )


def validate_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Return each delivered tag with an `is_valid` flag, replacing invalid tags with the fallback."""
    extract = Extract(spark, folder)
    delivered_tags = (
        extract.table("tagged_feedback")
        .select("load_seq", "review_id", *TAG_COLUMNS)
        .distinct()
    )
    validated_tags = validation.validate_tags(delivered_tags, extract.taxonomy())
    return validated_tags.select("load_seq", "review_id", "is_valid", *TAG_COLUMNS)


def default_invalid_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored tags, replacing any outside the taxonomy with the fallback."""
    extract = Extract(spark, folder)
    return validation.apply_fallback_tag(
        extract.table("feedback_tags"), extract.taxonomy().allows_all()
    )


def summary_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Look up the standard summary for the root cause of each stored tag."""
    extract = Extract(spark, folder)
    summaries = hand_labels.summaries_from_table(extract.table("cause_summaries"))
    summary = hand_labels.standard_summary(col("root_cause"), summaries)
    return extract.table("feedback_tags").select(
        "review_id", "root_cause", summary.alias("summary")
    )


def resume_tagging(spark: SparkSession, folder: str) -> DataFrame:
    """Tag every id in the feed, calling the model only for those with no valid response from the interrupted run."""
    extract = Extract(spark, folder)
    output_path = output_folder(spark, "resume-tagging")
    tags = savings.resume_tagging(
        extract.table("raw_feedback"),
        extract.model_calls(),
        create_keyword_tagger(extract, output_path),
    )
    return save_table(tags, f"{output_path}/tags")


def tag_distinct_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Tag every feed row, deduplicating texts so that each is sent only once."""
    extract = Extract(spark, folder)
    output_path = output_folder(spark, "tag-distinct-texts")
    tagger = create_keyword_tagger(extract, output_path)
    return savings.tag_distinct_texts(
        extract.table("raw_feedback"), tagger, f"{output_path}/answers"
    )


def retry_queue(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return a table of ids that never received a valid response, for the next run to retry."""
    extract = Extract(spark, folder)
    queue = savings.retry_queue(extract.model_calls(), extract.taxonomy())
    return save_table(queue, output_folder(spark, "retry-queue"))


def stale_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return a table of stored items that need re-tagging because their text was edited after tagging."""
    extract = Extract(spark, folder)
    stale_items = stale.stale_tags(extract.table("raw_feedback"), *extract.stored())
    return save_table(stale_items, output_folder(spark, "stale-tags"))
