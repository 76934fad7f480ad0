"""Jobs that publish the standard analyses and the dashboard report."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gripewatch.analytics.periods import Periods
from gripewatch.detection.explain import pre_aggregate_with_samples
from gripewatch.extract import Extract
from gripewatch.plans import report
from gripewatch.runtime.scratch import save_table, scope
from gripewatch.runtime.session import run_together
from gripewatch.schemas import LABEL_COLUMNS
from gripewatch.taxonomy import FOCUS_CAUSE


class Analysis:
    """Analysis of a warehouse or extract snapshot at one `as_of`. Aggregates once, so all outputs are consistent."""

    def __init__(
        self, tables: Extract, periods: Periods, focus: str = FOCUS_CAUSE
    ) -> None:
        self._tables = tables
        self._periods = periods
        self._focus = focus
        is_focus_cause = col("root_cause") == focus
        self._counts = pre_aggregate_with_samples(
            tables.tagged_items(), periods, LABEL_COLUMNS, is_focus_cause
        )

    def publish_tables(self, output_dir: str) -> DataFrame:
        """Overwrite the four result tables under `output_dir` and return the scorecard built from them."""
        analyses = report.standard_analyses(self._counts, self._periods)
        writes = {
            name: partial(save_table, df, f"{output_dir}/{name}")
            for name, df in analyses.items()
        }
        return report.scorecard(run_together(self._counts.sparkSession, writes))

    def publish_report(self, path: str) -> DataFrame:
        """Overwrite the JSON report at `path` and return its content as a single row."""
        snapshot = report.report_snapshot(
            *self._tables.stored(), self._counts, self._periods, self._focus
        )
        return report.publish_report(snapshot, path)

    def publish_all(self, output_dir: str) -> DataFrame:
        """Overwrite the result tables and `report.json` under `output_dir` and return the scorecard."""
        steps = {
            "scorecard": partial(self.publish_tables, output_dir),
            "report": partial(self.publish_report, f"{output_dir}/report.json"),
        }
        return run_together(self._counts.sparkSession, steps)["scorecard"]


def run_analyses(
    spark: SparkSession, location: str, periods: Periods, output_dir: str
) -> DataFrame:
    """Publish the four analyses of the warehouse at `location` under `output_dir` and return the scorecard."""
    with scope(spark):
        return Analysis(Extract(spark, location), periods).publish_tables(output_dir)


def run_report(
    spark: SparkSession,
    location: str,
    periods: Periods,
    path: str,
    focus: str = FOCUS_CAUSE,
) -> DataFrame:
    """Publish the dashboard report for the warehouse at `location` as JSON to `path` and return it."""
    with scope(spark):
        return Analysis(Extract(spark, location), periods, focus).publish_report(path)
