"""Join helpers for data with skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions.aggregates import sum_or_zero
from tillstream.session import measure

# Maximum row count for broadcasting a table with a few fixed-width columns.
BROADCAST_ROWS = 1_000_000

# Maximum total size of the string columns in a broadcast table.
BROADCAST_TEXT_BYTES = 32 << 20


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    lookup_rows: int | None = None,
) -> DataFrame:
    """Join a potentially skewed DataFrame to a lookup table with few rows per key.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from
    a shuffle and nothing downstream relies on the join's partitioning. A lookup that was just
    aggregated by the join keys prevents this. Adding a hash of the keys to the join condition
    forces dedicated shuffles, so Spark can split them or broadcast the lookup based on its
    runtime size.

    ``lookup_rows`` is a measured upper bound on the row count of a lookup with fixed-width columns.
    If it is at most :data:`BROADCAST_ROWS`, the lookup is broadcast and ``rows`` is not shuffled.
    """
    if lookup_rows is not None and lookup_rows <= BROADCAST_ROWS:
        return rows.join(F.broadcast(lookup), list(keys), how)
    left, right = (
        df.withColumn("_key_hash", F.xxhash64(*keys)) for df in (rows, lookup)
    )
    return left.join(right, ["_key_hash", *keys], how).drop("_key_hash")


def materialize_lookup(lookup: DataFrame) -> tuple[DataFrame, int]:
    """Materialize a flat lookup and count its rows, adding a broadcast hint if it is small."""
    text = F.concat_ws(
        "", *[name for name, dtype in lookup.dtypes if dtype == "string"]
    )
    lookup, metrics = measure(
        lookup, rows=F.count("*"), text=sum_or_zero(F.octet_length(text))
    )
    can_broadcast = (
        metrics["rows"] <= BROADCAST_ROWS and metrics["text"] <= BROADCAST_TEXT_BYTES
    )
    return F.broadcast(lookup) if can_broadcast else lookup, metrics["rows"]
