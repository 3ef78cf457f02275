"""Aggregate expressions shared across reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 if it has no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def sum_if(condition: Column, column: str) -> Column:
    """Sum a column over the rows matching a condition, returning 0 if none match."""
    return sum_or_zero(F.when(condition, F.col(column)))


def any_row(condition: Column) -> Column:
    """Return whether any row matches a condition, or false if it is null for every row."""
    return F.coalesce(F.bool_or(condition), F.lit(False))
