"""Look up predefined queries by name and run them against a warehouse or an extract."""

import importlib
import inspect
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gripewatch.analytics.periods import Periods
from gripewatch.extract import Extract
from gripewatch.runtime import scratch
from gripewatch.runtime.session import run_together

PACKAGES = "analytics detection quality mining learning warehouse tagging sources plans streaming".split()


def find_query(name: str) -> Callable[..., DataFrame]:
    """Resolve a query by name, searching `PACKAGES` unless the name is qualified, as in `mining.cause_keywords`."""
    package, _, function_name = name.rpartition(".")
    for candidate_package in [package] if package else PACKAGES:
        module_name = f"gripewatch.{candidate_package}.queries"
        try:
            query = getattr(importlib.import_module(module_name), function_name, None)
        except ModuleNotFoundError as exc:
            if not module_name.startswith(exc.name):
                raise
            break
        if inspect.isfunction(query) and list(inspect.signature(query).parameters)[
            :2
        ] == ["spark", "folder"]:
            return query
    raise LookupError(f"There is no query {name}.")


def run_queries(
    spark: SparkSession,
    location: str,
    output_paths: Mapping[str, str],
    periods: Periods,
) -> dict[str, DataFrame]:
    """Run each query named in `output_paths`, overwrite its path with the result and return the saved tables.

    All queries read a snapshot of the warehouse at `location` pinned at call time, unaffected by concurrent loads.
    """
    snapshot = Extract(spark, location).pinned()

    def run_query(query: Callable[..., DataFrame], path: str) -> DataFrame:
        accepts_periods = "periods" in inspect.signature(query).parameters
        with scratch.scope(spark):
            return scratch.save_table(
                query(spark, snapshot, *([periods] if accepts_periods else [])), path
            )

    return run_together(
        spark,
        {
            name: partial(run_query, find_query(name), path)
            for name, path in output_paths.items()
        },
    )
