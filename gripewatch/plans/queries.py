"""Query wrappers that run the jobs on an extract folder. Each writes to a new directory and returns its result."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    lit,
    sort_array,
    struct,
)

from gripewatch.analytics.periods import Periods
from gripewatch.extract import EXTRACTION_PERIODS, Extract
from gripewatch.plans import analyse, by_name, end_to_end, load, tag
from gripewatch.runtime.scratch import output_folder, save_table
from gripewatch.schemas import FEEDBACK, FEEDBACK_COLUMNS, TAG_COLUMNS
from gripewatch.sources.csv_files import read_export
from gripewatch.tagging.hand_labels import summaries_from_table
from gripewatch.tagging.queries import create_keyword_tagger
from gripewatch.warehouse import catalog
from gripewatch.warehouse.queries import restore_warehouse
from gripewatch.warehouse.retention import apply_retention
from gripewatch.warehouse.tables import Warehouse


def tag_feedback(spark: SparkSession, folder: str) -> DataFrame:
    """Tag every feed row with batched model calls, export to CSV and return the tagged rows."""
    extract = Extract(spark, folder)
    output_dir = output_folder(spark, "tag-feedback")
    result = tag.tag_feedback(
        spark,
        extract.table("raw_feedback"),
        f"{output_dir}/csv",
        create_keyword_tagger(extract, output_dir),
    )
    return result.rows.select("feed_seq", *FEEDBACK_COLUMNS, *TAG_COLUMNS, "tag_status")


def tag_from_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Tag every feed row from its hand labels, export to CSV and return the tagged rows."""
    extract = Extract(spark, folder)
    output_dir = output_folder(spark, "tag-from-labels")
    summaries = summaries_from_table(extract.table("cause_summaries"))
    return tag.tag_from_labels(
        spark, extract.table("raw_feedback"), output_dir, summaries
    ).rows


def tag_backlog(
    spark: SparkSession, folder: str, periods: Periods = EXTRACTION_PERIODS
) -> DataFrame:
    """Tag items with missing or fallback tags and return the tag table with the action taken on each row."""
    extract = Extract(spark, folder)
    output_dir = output_folder(spark, "tag-backlog")
    return tag.tag_backlog(
        spark,
        restore_warehouse(extract, output_dir),
        create_keyword_tagger(extract, output_dir),
        periods.as_of,
    )


def load_warehouse(
    spark: SparkSession, folder: str, periods: Periods = EXTRACTION_PERIODS
) -> DataFrame:
    """Load the pending tagged rows and return the joined feedback and tag tables."""
    return Warehouse.open(
        spark,
        _load_warehouse(spark, folder, output_folder(spark, "load-warehouse"), periods),
    ).contents()


def query_loaded_warehouse(
    spark: SparkSession, folder: str, periods: Periods = EXTRACTION_PERIODS
) -> DataFrame:
    """Load the warehouse and return alerts, pain scores and sample ids per product and cause from named queries."""
    output_dir = output_folder(spark, "triage")
    paths = {
        name: f"{output_dir}/{name}"
        for name in ("anomaly_by_product", "pain_by_product", "flagged_samples")
    }
    location = _load_warehouse(spark, folder, output_dir, periods)
    anomalies, pain_scores, samples = by_name.run_queries(
        spark, location, paths, periods
    ).values()
    join_keys = ["product", "root_cause"]
    ranked_ids = sort_array(collect_list(struct("place", "review_id")))["review_id"]
    return (
        anomalies.select(*join_keys, "n_last_48h", "z_score", "flag")
        .join(
            pain_scores.select(
                *join_keys, col("place").alias("pain_place"), "pain_score"
            ),
            join_keys,
            "full",
        )
        .join(
            samples.groupBy("root_cause").agg(ranked_ids.alias("sample_ids")),
            "root_cause",
            "left",
        )
        .withColumn("sample_ids", coalesce("sample_ids", array()))
        .select(
            *join_keys,
            "n_last_48h",
            "z_score",
            "flag",
            "pain_place",
            "pain_score",
            "sample_ids",
        )
    )


def warehouse_sql_access(
    spark: SparkSession, folder: str, periods: Periods = EXTRACTION_PERIODS
) -> DataFrame:
    """Return per-cause counts queried by a separate SQL session after the warehouse is created, loaded and retagged."""
    extract = Extract(spark, folder)
    output_dir = output_folder(spark, "sql-access")
    reader_session = spark.newSession()
    location = restore_warehouse(extract, output_dir)
    namespace = Warehouse.open(spark, location).namespace

    def save_counts(stage: str) -> None:
        counts = catalog.count_rows_by_root_cause(reader_session, namespace, periods)
        save_table(
            counts.select(lit(stage).alias("stage"), "*"),
            f"{output_dir}/census/{stage}",
        )

    save_counts("created")
    load.load_warehouse(
        spark, extract.table("tagged_feedback"), location, periods.as_of
    )
    save_counts("loaded")
    tag.tag_backlog(
        spark, location, create_keyword_tagger(extract, output_dir), periods.as_of
    )
    save_counts("retagged")
    return spark.read.parquet(f"{output_dir}/census", recursiveFileLookup=True)


def warehouse_retention(
    spark: SparkSession, folder: str, periods: Periods = EXTRACTION_PERIODS
) -> DataFrame:
    """Load the warehouse, archive items older than 45 days and return all retained and archived items and tags."""
    output_dir = output_folder(spark, "retention")
    locations = {
        "warehouse": _load_warehouse(spark, folder, output_dir, periods),
        "archive": f"{output_dir}/archive",
    }
    apply_retention(spark, *locations.values(), periods.as_of)
    active, archived = (
        Warehouse.open(spark, location).contents() for location in locations.values()
    )
    combined = active.withColumn("kept_in", lit("warehouse")).union(
        archived.withColumn("kept_in", lit("archive"))
    )
    return combined.select("review_id", "kept_in", *active.columns[1:])


def export_feedback_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Export all feedback as time-ordered CSV and read it back with each record's position in the export."""
    output_dir = output_folder(spark, "export")
    load.export_feedback(Extract(spark, folder).table("feedback"), output_dir)
    return read_export(spark, output_dir, FEEDBACK)


def run_analyses(
    spark: SparkSession, folder: str, periods: Periods = EXTRACTION_PERIODS
) -> DataFrame:
    """Publish the four analyses and return the scorecard per root cause."""
    return analyse.run_analyses(
        spark, folder, periods, output_folder(spark, "analyses")
    )


def report_snapshot(
    spark: SparkSession, folder: str, periods: Periods = EXTRACTION_PERIODS
) -> DataFrame:
    """Publish the dashboard report as JSON and read it back."""
    return analyse.run_report(
        spark, folder, periods, f"{output_folder(spark, 'report')}/report.json"
    )


def feed_to_alerts_offline(
    spark: SparkSession, folder: str, periods: Periods = EXTRACTION_PERIODS
) -> DataFrame:
    """Run the full pipeline from hand labels into a new warehouse and return the published anomaly scores."""
    extract = Extract(spark, folder)
    output_dir = output_folder(spark, "offline-run")
    summaries = summaries_from_table(extract.table("cause_summaries"))
    end_to_end.run_offline(
        spark,
        extract.table("raw_feedback"),
        f"{output_dir}/warehouse",
        output_dir,
        periods,
        summaries,
    )
    return spark.read.parquet(f"{output_dir}/anomaly_zscore")


def feed_to_report_with_model(
    spark: SparkSession, folder: str, periods: Periods = EXTRACTION_PERIODS
) -> DataFrame:
    """Run the full model pipeline into the existing warehouse and return volume and pain score per root cause."""
    extract = Extract(spark, folder)
    output_dir = output_folder(spark, "model-run")
    location = restore_warehouse(extract, output_dir)
    tagger = create_keyword_tagger(extract, output_dir)
    scorecard = end_to_end.run_with_model(
        spark, extract.table("raw_feedback"), location, output_dir, periods, tagger
    )
    return scorecard.select(
        "root_cause", "total", "high_urgency_count", "pain_score"
    ).fillna({"pain_score": 0})


def _load_warehouse(
    spark: SparkSession, folder: str, output_dir: str, periods: Periods
) -> str:
    """Restore a new warehouse from the extract, load the pending tagged rows and return its location."""
    extract = Extract(spark, folder)
    location = restore_warehouse(extract, output_dir)
    load.load_warehouse(
        spark, extract.table("tagged_feedback"), location, periods.as_of
    )
    return location
