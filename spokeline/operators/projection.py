"""Projections that prevent the optimizer from duplicating expensive expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_column_computed_once(df: DataFrame, col_name: str, expr: Column) -> DataFrame:
    """Add an expensive column so that downstream filters reuse its value instead of re-evaluating it."""
    # Spark pushes a filter through a projection, but not through a generator whose output it uses.
    return df.withColumn(col_name, expr).withColumn(
        col_name, F.expr(f"explode(array(`{col_name}`))")
    )
