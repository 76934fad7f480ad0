"""Helpers for adding columns that are expensive to compute."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode


def compute_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column like `withColumn`, but prevent downstream filters from re-evaluating `expr`.

    Predicate pushdown through a projection inlines the projected expression into the filter, once per reference.
    Spark does not push a filter below the generator that produces the column.
    """
    return df.withColumn(name, explode(array(expr)))
