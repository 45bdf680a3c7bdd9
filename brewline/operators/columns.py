"""Helpers for deriving columns."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, concat_ws, explode, when


def evaluate_once(df: DataFrame, name: str, expression: Column) -> DataFrame:
    """Add an expensive column without letting downstream filters and projections re-evaluate it.

    Catalyst pushes a filter below a projection by inlining the projected expression at every reference.
    It does not inline through a generator, so exploding a one-element array keeps a single evaluation.
    Filters on other columns are still pushed down to the scan.
    """
    return df.withColumn(name, explode(array(expression)))


def findings(checks: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the checks whose condition is true, or an empty string if none is."""
    return concat_ws(
        ",", *(when(condition, name) for name, condition in checks.items())
    )
