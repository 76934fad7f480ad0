"""Entry points that run warehouse operations on an extract folder. The extract itself is never modified."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from gripewatch.analytics.periods import Periods
from gripewatch.extract import EXTRACTION_PERIODS, Extract
from gripewatch.functions.times import timestamp_literal
from gripewatch.runtime.scratch import output_folder, save_table
from gripewatch.warehouse import constraints, history, loading, tables
from gripewatch.warehouse.daily_counts import DailyCounts
from gripewatch.warehouse.enriched import ENRICHED_VIEW, register_enriched_view


def restore_warehouse(extract: Extract, output_path: str) -> str:
    """Create a warehouse under `output_path` from the extract's stored feedback and tags, and return its location."""
    location = f"{output_path}/warehouse"
    tables.Warehouse.create(extract.spark, location, extract.stored())
    return location


def create_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Create a warehouse from the stored tables and return its enriched view."""
    location = restore_warehouse(
        Extract(spark, folder), output_folder(spark, "create-warehouse")
    )
    return spark.table(
        f"{tables.Warehouse.open(spark, location).namespace}.{ENRICHED_VIEW}"
    )


def enriched_feedback(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored items joined to their tags, and register the result as a temporary view."""
    extract = Extract(spark, folder)
    return register_enriched_view(*extract.stored())


def total_count(spark: SparkSession, folder: str) -> DataFrame:
    """Count the stored feedback items."""
    return tables.total_count(Extract(spark, folder).table("feedback"))


def split_tagged(
    spark: SparkSession, folder: str, periods: Periods = EXTRACTION_PERIODS
) -> DataFrame:
    """Return the rows that the pending load would write, one per `table_name` and id."""
    versions = loading.get_latest_valid_records(
        Extract(spark, folder).table("tagged_feedback")
    )
    feedback, tags = loading.split_tagged(versions, timestamp_literal(periods.as_of))
    return feedback.select(lit(tables.FEEDBACK).alias("table_name"), "*").unionByName(
        tags.select(lit(tables.TAGS).alias("table_name"), "*"), allowMissingColumns=True
    )


def upsert_feedback(spark: SparkSession, folder: str) -> DataFrame:
    """Return the feedback table with the pending load upserted."""
    extract = Extract(spark, folder)
    return loading.upsert_feedback(
        extract.table("feedback"), extract.table("tagged_feedback")
    )


def upsert_tags(
    spark: SparkSession, folder: str, periods: Periods = EXTRACTION_PERIODS
) -> DataFrame:
    """Return the tag table with the pending load upserted."""
    extract = Extract(spark, folder)
    return loading.upsert_tags(
        extract.table("feedback_tags"),
        extract.table("tagged_feedback"),
        timestamp_literal(periods.as_of),
    )


def check_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """Count the violations of each constraint in the stored tables and the pending load."""
    extract = Extract(spark, folder)
    return constraints.check_constraints(
        *extract.stored(), extract.table("tagged_feedback")
    )


def load_change_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Preview how the pending load would change each item it contains."""
    extract = Extract(spark, folder)
    return loading.load_change_audit(
        extract.table("tagged_feedback"), *extract.stored()
    )


def tag_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write the label history of each delivered item to a table and return it."""
    versions = history.tag_history(Extract(spark, folder).table("tagged_feedback"))
    return save_table(versions, output_folder(spark, "tag-history"))


def refresh_daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Build the daily counts table, apply the pending load and return the change report."""
    extract = Extract(spark, folder)
    counts = DailyCounts(spark, output_folder(spark, "daily-counts"))
    counts.rebuild(extract.enriched())
    return counts.apply(extract.table("tagged_feedback"))
