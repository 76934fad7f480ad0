"""Entry points for running the text-mining queries on an extract folder."""

from pyspark.sql import DataFrame, SparkSession

from gripewatch.analytics.periods import Periods
from gripewatch.extract import EXTRACTION_PERIODS, Extract
from gripewatch.mining import clusters, digest, repetition, similar, terms


def cause_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 25 most distinctive words for each root cause."""
    return terms.cause_keywords(Extract(spark, folder).enriched())


def emerging_terms(
    spark: SparkSession, folder: str, periods: Periods = EXTRACTION_PERIODS
) -> DataFrame:
    """Return the 20 words with the highest lift over the baseline for each root cause."""
    return terms.emerging_terms(Extract(spark, folder).enriched(), periods)


def approx_distinct_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the daily and weekly distinct text counts for each root cause."""
    return repetition.approx_distinct_texts(*Extract(spark, folder).stored())


def approx_frequent_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Return the most frequent trigrams in each root cause's negative feedback."""
    extract = Extract(spark, folder)
    return repetition.frequent_phrases(extract.enriched(), extract.taxonomy())


def complaint_clusters(
    spark: SparkSession, folder: str, periods: Periods = EXTRACTION_PERIODS
) -> DataFrame:
    """Cluster the last week's negative items by text similarity."""
    return clusters.complaint_clusters(Extract(spark, folder).enriched(), periods)


def similar_past_tickets(
    spark: SparkSession, folder: str, periods: Periods = EXTRACTION_PERIODS
) -> DataFrame:
    """For each new high-urgency item, return the three most similar past items for the same product."""
    return similar.similar_past_tickets(Extract(spark, folder).enriched(), periods)


def incident_digest(
    spark: SparkSession, folder: str, periods: Periods = EXTRACTION_PERIODS
) -> DataFrame:
    """Return the top five distinct problems for each flagged cause, plus a catch-all row for the rest."""
    return digest.incident_digest(Extract(spark, folder).enriched(), periods)
