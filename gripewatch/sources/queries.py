"""Source and sink queries that run against an extract folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce

from gripewatch.analytics.periods import Periods
from gripewatch.extract import EXTRACTION_PERIODS, Extract
from gripewatch.runtime.scratch import output_folder
from gripewatch.schemas import FEEDBACK_COLUMNS, RAW_FEEDBACK, TIME_ORDER
from gripewatch.sources import synthetic
from gripewatch.sources.csv_files import read_export, write_csv
from gripewatch.sources.landing import LandingIngest, unpack_archive

LOAD_TEST_PRODUCT = "Load test"


def ingest_feed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Unpack the archived CSV exports into a landing folder, ingest them and return the valid records."""
    output = output_folder(spark, "ingest")
    renamed_files = unpack_archive(
        Extract(spark, folder).table("feed_files"), f"{output}/landing"
    )
    ingest = LandingIngest(spark, output)
    ingest.run(f"{output}/landing")
    accepted = ingest.accepted.read().join(renamed_files, "file_name", "left")
    return accepted.select(
        coalesce("original_name", "file_name").alias("file_name"), *FEEDBACK_COLUMNS
    )


def csv_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Write the raw feed to CSV in feed order and read it back, keeping nulls distinct from empty strings."""
    output = output_folder(spark, "feed-csv")
    write_csv(Extract(spark, folder).table("raw_feedback"), output, ["feed_seq"])
    return read_export(spark, output, RAW_FEEDBACK)


def chronological(spark: SparkSession, folder: str) -> DataFrame:
    """Return all stored feedback sorted from oldest to newest."""
    return Extract(spark, folder).table("feedback").orderBy(*TIME_ORDER)


def synth_feedback(
    spark: SparkSession, folder: str, periods: Periods = EXTRACTION_PERIODS
) -> DataFrame:
    """Generate a warehouse-sized load-test table by sampling the feed's hand-labelled texts."""
    extract = Extract(spark, folder)
    templates = synthetic.templates_from_feed(extract.table("raw_feedback"))
    return synthetic.synth_feedback(
        templates, extract.table("feedback").count(), periods.as_of, LOAD_TEST_PRODUCT
    )


def inject_spike(
    spark: SparkSession, folder: str, periods: Periods = EXTRACTION_PERIODS
) -> DataFrame:
    """Return the tagged feedback plus a synthetic burst of billing complaints, for testing the detector."""
    extract = Extract(spark, folder)
    feedback = extract.table("feedback")
    templates = extract.table("burst_templates")
    return synthetic.inject_spike(
        feedback, extract.enriched(), templates, periods.as_of
    )
