"""Feedback joined to its tags, the input to every analysis."""

from pyspark.sql import DataFrame

from gripewatch.runtime.scratch import materialize
from gripewatch.schemas import FEEDBACK_COLUMNS, TAG_COLUMNS

FEEDBACK = "feedback"
TAGS = "feedback_tags"
ENRICHED_VIEW = "v_feedback_enriched"

# The item columns that analyses group by.
ITEM_ATTRIBUTE_COLUMNS = ("created_at", "source", "product")


def join_tags(feedback: DataFrame, tags: DataFrame, how: str = "inner") -> DataFrame:
    """Join any projection of the feedback table to any projection of the tag table.

    Both sides are unique on `review_id`, so there is no skew. Both grow with the data, so a sort-merge join is
    forced: tags compress so well that Spark would otherwise underestimate their size and broadcast millions of rows.
    """
    return feedback.join(tags.hint("merge"), "review_id", how)


def enrich(feedback: DataFrame, tags: DataFrame) -> DataFrame:
    """Return one row per tagged item. Untagged items and orphan tags are dropped."""
    return join_tags(feedback, tags).select(*FEEDBACK_COLUMNS, *TAG_COLUMNS)


def with_texts(items: DataFrame, feedback: DataFrame, tags: DataFrame) -> DataFrame:
    """Add `raw_text` and `summary` to a small set of `items`, materialized to give Spark an accurate size estimate."""
    items = materialize(items)
    summaries = tags.select("review_id", "summary").join(
        items, "review_id", "left_semi"
    )
    return (
        feedback.select("review_id", "raw_text")
        .join(items, "review_id")
        .join(summaries, "review_id")
    )


def register_enriched_view(feedback: DataFrame, tags: DataFrame) -> DataFrame:
    """Register the enriched rows as the temporary view `ENRICHED_VIEW` and return it."""
    enrich(feedback, tags).createOrReplaceTempView(ENRICHED_VIEW)
    return feedback.sparkSession.table(ENRICHED_VIEW)
