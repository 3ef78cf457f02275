"""Set operations."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame


def union_batches(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
