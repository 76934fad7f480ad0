"""Tag feedback from existing hand labels, without calling a model."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from gripewatch.operators.small_tables import collect_small
from gripewatch.schemas import FEEDBACK_COLUMNS, HAND_LABEL_COLUMNS

# Fallback for root causes that have no standard summary.
GENERAL_SUMMARY = "General feedback."

STANDARD_SUMMARIES = {
    "billing": "Concerns prices, payments or invoices.",
    "reliability": "Concerns outages, errors or lost work.",
    "performance": "Concerns how fast the product responds.",
    "ui_ux": "Concerns screens, controls or ease of use.",
    "integration": "Concerns a connection to another tool.",
    "support_responsiveness": "Concerns the help the customer received.",
    "onboarding": "Concerns setting up and first use.",
    "feature_request": "Asks for something the product lacks.",
    "feature_praise": "Speaks well of the product.",
    "other": "Belongs under no particular heading.",
}


def summaries_from_table(df: DataFrame) -> dict[str, str]:
    """Collect a lookup table into a mapping from `root_cause` to `summary`."""
    return dict(collect_small(df.select("root_cause", "summary"), "cause summaries"))


def standard_summary(
    root_cause: Column, summaries: Mapping[str, str] = STANDARD_SUMMARIES
) -> Column:
    """Look up the standard summary for a root cause by exact match, defaulting to `GENERAL_SUMMARY`."""
    matches = (when(root_cause == name, summary) for name, summary in summaries.items())
    return coalesce(*matches, lit(GENERAL_SUMMARY))


def tag_from_labels(
    feed: DataFrame, summaries: Mapping[str, str] = STANDARD_SUMMARIES
) -> DataFrame:
    """Use each feed row's unmodified hand labels as its tag, and add a standard summary."""
    labels = (
        col(hand_label).alias(label) for label, hand_label in HAND_LABEL_COLUMNS.items()
    )
    summary = standard_summary(col(HAND_LABEL_COLUMNS["root_cause"]), summaries)
    return feed.select("feed_seq", *FEEDBACK_COLUMNS, *labels, summary.alias("summary"))
