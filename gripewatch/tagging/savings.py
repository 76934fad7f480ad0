"""Reduce model call costs by reusing logged answers, skipping tagged items and deduplicating texts."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from gripewatch.functions.text import fingerprint, null_to_empty
from gripewatch.functions.times import timestamp_literal
from gripewatch.operators.joins import salted_join
from gripewatch.runtime.scratch import materialize, save_table
from gripewatch.schemas import TAG_COLUMNS
from gripewatch.sources.feed import latest_versions
from gripewatch.tagging.replies import (
    align_tags,
    answer_order,
    is_usable,
    get_latest_usable_tags,
)
from gripewatch.tagging.tagger import Tagger
from gripewatch.taxonomy import Taxonomy, is_fallback
from gripewatch.warehouse.enriched import join_tags


def resume_tagging(
    feed: DataFrame, previous_calls: DataFrame, tagger: Tagger
) -> DataFrame:
    """Tag every id in the feed. `origin` is `saved` for a usable tag reused from an interrupted run, else `new`."""
    items = latest_versions(feed, "raw_text")
    saved_tags = get_latest_usable_tags(previous_calls, tagger.taxonomy).withColumn(
        "origin", lit("saved")
    )
    is_pending = col("origin").isNull()
    text_to_send = when(is_pending, col("raw_text"))
    progress = materialize(
        items.join(saved_tags, "review_id", "left").withColumn("raw_text", text_to_send)
    )
    new_tags = tagger.tag(progress.filter(is_pending), ["review_id"]).withColumn(
        "origin", lit("new")
    )
    columns = ["review_id", *TAG_COLUMNS, "origin"]
    return (
        progress.filter(~is_pending)
        .select(*columns)
        .unionByName(new_tags.select(*columns))
    )


def tag_backlog(
    feedback: DataFrame,
    tags: DataFrame,
    tagger: Tagger,
    tagged_at: datetime,
    pass_no: int = 1,
) -> DataFrame:
    """Tag the stored items that have no tag or only the fallback, and return them without `raw_text`.

    `action` is `inserted` for an untagged item and `replaced` for one with a fallback tag. The backlog ids are
    selected before the texts are joined in. Logged answers are reused only within the same `pass_no`, so each
    new pass calls the model again, while a restarted pass does not pay for the same answers twice.
    """
    existing_tags = tags.select("review_id", is_fallback().alias("defaulted"))
    backlog = join_tags(feedback, existing_tags, "left").filter(
        coalesce("defaulted", lit(True))
    )
    action = when(col("defaulted"), "replaced").otherwise("inserted").alias("action")
    items = feedback.join(materialize(backlog.select("review_id", action)), "review_id")
    tagged = tagger.tag(items, ["review_id", lit(f"backlog pass {pass_no}")])
    return tagged.withColumn("tagged_at", timestamp_literal(tagged_at)).drop("raw_text")


def tag_distinct_texts(feed: DataFrame, tagger: Tagger, answers_path: str) -> DataFrame:
    """Tag every feed row, sending each distinct text only once. The tag per text is written to `answers_path`.

    `sent_seq` is the `feed_seq` of the row sent to the model, and `n_copies` counts the rows with the same text.
    """
    items = feed.select(
        "feed_seq", "review_id", null_to_empty("raw_text").alias("raw_text")
    )
    distinct_texts = items.groupBy("raw_text").agg(
        F.min("feed_seq").alias("sent_seq"),
        min_by("review_id", "feed_seq").alias("review_id"),
        count("*").alias("n_copies"),
    )
    tagged = tagger.tag(distinct_texts, identity=[]).drop("review_id")
    answers = save_table(
        tagged.withColumn("text_key", fingerprint("raw_text")), answers_path
    )
    joined = salted_join(
        items.select(
            "feed_seq", "review_id", fingerprint("raw_text").alias("text_key")
        ),
        answers,
        "text_key",
        sizes=answers.select("text_key", col("n_copies").alias("n")),
        spread_by="feed_seq",
    )
    return joined.select("feed_seq", "review_id", "sent_seq", "n_copies", *TAG_COLUMNS)


def retry_queue(calls: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Return the ids that were sent but never got a usable answer, with their send count and latest failure."""
    failure_reason = when(col("count_mismatch"), "count_mismatch").otherwise(
        col("tag_status")
    )
    call_details = struct(
        col("call_id").alias("last_call_id"),
        col("called_at").alias("last_called_at"),
        failure_reason.alias("last_problem"),
    )
    return (
        align_tags(calls, taxonomy)
        .filter(col("review_id").isNotNull())
        .groupBy("review_id")
        .agg(
            count("*").alias("times_sent"),
            max_by(call_details, answer_order()).alias("last"),
            bool_or(is_usable()).alias("answered"),
        )
        .filter(~col("answered"))
        .select("review_id", "times_sent", "last.*")
    )
