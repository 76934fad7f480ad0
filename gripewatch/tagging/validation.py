"""Validate tags against the taxonomy."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from gripewatch.taxonomy import FALLBACK_TAG, Taxonomy


def apply_fallback_tag(df: DataFrame, is_valid: Column) -> DataFrame:
    """Replace all four tag fields with the fallback tag where `is_valid` is false or null."""
    return df.withColumns(
        {
            field: when(is_valid, col(field)).otherwise(fallback)
            for field, fallback in FALLBACK_TAG.items()
        }
    )


def validate_tags(tagged: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Add `is_valid` and apply the fallback tag to every row with a label outside the taxonomy."""
    return apply_fallback_tag(
        tagged.withColumn("is_valid", taxonomy.allows_all()), col("is_valid")
    )
