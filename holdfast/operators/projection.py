"""Add expensive columns so that they are evaluated only once per row."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode


def with_pushdown_barrier(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column wrapped in a single-element ``explode`` to block predicate pushdown on it.

    With a plain projection, Catalyst inlines the whole expression into every filter on the column.
    This repeats the computation and, for model scoring expressions, can exhaust the optimizer's memory.
    """
    return df.withColumn(name, expr).withColumn(name, explode(array(name)))
