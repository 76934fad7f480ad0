"""Upsert tagged rows into the warehouse. The latest valid version of each id replaces the entire stored row."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, to_date, when

from gripewatch.functions.text import fingerprint
from gripewatch.operators.joins import upsert
from gripewatch.schemas import FEEDBACK_COLUMNS, TAG_COLUMNS
from gripewatch.sources.feed import (
    REQUIRED_TO_LOAD,
    latest_versions,
    rejected_rows,
    valid_rows,
)
from gripewatch.warehouse.tables import FEEDBACK, QUARANTINE, TAGS


def get_latest_valid_records(tagged: DataFrame) -> DataFrame:
    """Return the valid row with the highest `load_seq` for each id. Labels outside the taxonomy are kept as is."""
    value_columns = (
        name
        for name in (*FEEDBACK_COLUMNS[1:], *TAG_COLUMNS, "delivered_at")
        if name in tagged.columns
    )
    return latest_versions(
        valid_rows(tagged, REQUIRED_TO_LOAD), *value_columns, sequence="load_seq"
    )


def supersedes(stored_column: str, sequence: str = "load_seq") -> Column:
    """Return whether a row is newer than the version in the `stored_column` struct. True if either sequence is null."""
    return coalesce(col(sequence) > col(stored_column)[sequence], lit(True))


def split_tagged(versions: DataFrame, tagged_at: Column) -> tuple[DataFrame, DataFrame]:
    """Split wide rows into feedback rows and tag rows. Extra columns are dropped."""
    return versions.select(*FEEDBACK_COLUMNS), versions.select(
        "review_id", *TAG_COLUMNS, tagged_at.alias("tagged_at")
    )


def upsert_feedback(feedback: DataFrame, tagged: DataFrame) -> DataFrame:
    """Return the feedback table with `tagged` upserted. Nothing is written."""
    return upsert(
        feedback,
        get_latest_valid_records(tagged).select(*FEEDBACK_COLUMNS),
        ["review_id"],
    )


def upsert_tags(tags: DataFrame, tagged: DataFrame, tagged_at: Column) -> DataFrame:
    """Return the tag table with `tagged` upserted. Replaced tags get the new `tagged_at`. Nothing is written."""
    _, incoming = split_tagged(get_latest_valid_records(tagged), tagged_at)
    return upsert(tags, incoming, ["review_id"])


def build_upserts(
    tagged: DataFrame, versions: DataFrame, tagged_at: Column
) -> dict[str, DataFrame]:
    """Build a load's upserts by table: `versions` for feedback and tags, and invalid `tagged` rows for quarantine."""
    rejected = rejected_rows(
        tagged.select("load_seq", *FEEDBACK_COLUMNS, *TAG_COLUMNS), REQUIRED_TO_LOAD
    ).distinct()
    return {
        FEEDBACK: versions,
        TAGS: versions.withColumn("tagged_at", tagged_at),
        QUARANTINE: rejected.withColumn("row_key", fingerprint(*rejected.columns)),
    }


def load_change_audit(
    tagged: DataFrame, feedback: DataFrame, tags: DataFrame
) -> DataFrame:
    """Preview a load by classifying each incoming item's feedback and tag as `insert`, `update` or `same`.

    Rows are compared by fingerprint to avoid shuffling text.
    """
    item = struct(
        fingerprint(*FEEDBACK_COLUMNS).alias("content"),
        to_date("created_at").alias("day"),
    )
    tag = struct(fingerprint(*TAG_COLUMNS).alias("content"), "root_cause")
    valid = valid_rows(tagged, REQUIRED_TO_LOAD).withColumns(
        {"new_item": item, "new_tag": tag}
    )
    joined = (
        latest_versions(valid, "new_item", "new_tag", sequence="load_seq")
        .join(
            feedback.select("review_id", item.alias("old_item")).hint("merge"),
            "review_id",
            "left",
        )
        .join(
            tags.select("review_id", tag.alias("old_tag")).hint("merge"),
            "review_id",
            "left",
        )
    )

    def classify_change(entity: str) -> Column:
        old_hash = col(f"old_{entity}.content")
        new_hash = col(f"new_{entity}.content")
        return (
            when(old_hash.isNull(), "insert")
            .when(old_hash == new_hash, "same")
            .otherwise("update")
        )

    return joined.select(
        "review_id",
        classify_change("item").alias("feedback_change"),
        classify_change("tag").alias("tag_change"),
        col("old_tag.root_cause").alias("old_root_cause"),
        col("new_tag.root_cause").alias("new_root_cause"),
        coalesce(col("old_item.day") != col("new_item.day"), lit(False)).alias(
            "moved_day"
        ),
    )
