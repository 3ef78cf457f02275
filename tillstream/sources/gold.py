"""The gold layer: two fact and six dimension tables in Parquet, partitioned by batch.

A full batch load writes to ``<gold>/<table>/batch=<id>/``. A streaming load writes a ``piece=<n>/``
subpartition for each micro-batch that contributes to the batch. Readers load all Parquet files
recursively, regardless of directory names or the data type of their monetary columns.
"""

from collections.abc import Collection, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tillstream.operators.dimensions import dimension_members
from tillstream.operators.monitoring import count_stored
from tillstream.operators.sets import union_batches
from tillstream.schemas import DIMENSIONS, FACT_TRANSACTIONS, FACT_USER_EVENTS, FACTS
from tillstream.session import measure, run_concurrently
from tillstream.sources import folders
from tillstream.sources.floating_money import read_as_stored, read_with_decimal_money
from tillstream.sources.parquet import (
    read_parquet_recursive,
    overwrite_partitions,
    tombstone_partitions,
    exclude_tombstoned_files,
)

_BATCH_ID = StructField("batch_id", StringType())

_SCHEMAS = {
    fact: StructType([*schema, _BATCH_ID]) for fact, schema in FACTS.items()
} | {
    table: StructType([FACTS[fact][column], _BATCH_ID])
    for fact, tables in DIMENSIONS.items()
    for table, column in tables.items()
}

TABLES = tuple(_SCHEMAS)


class BatchAlreadyLoadedError(ValueError):
    """Raised when a streaming write targets fully loaded ``batches`` and could duplicate rows."""

    def __init__(self, batches: list[str]) -> None:
        super().__init__(
            f"A piece could double rows of batches loaded whole: {', '.join(batches)}"
        )
        self.batches = batches


def read_gold(spark: SparkSession, gold: str, table: str) -> DataFrame:
    """Read a gold table, including ``batch_id``. Return an empty DataFrame if it is missing."""
    return read_with_decimal_money(spark, _SCHEMAS[table], f"{gold}/{table}")


def read_gold_as_stored(spark: SparkSession, gold: str, table: str) -> list[DataFrame]:
    """Read a gold table without casting, returning one DataFrame per stored monetary type."""
    return read_as_stored(spark, _SCHEMAS[table], f"{gold}/{table}")


def read_gold_transactions(spark: SparkSession, gold: str) -> DataFrame:
    """Read all stored transaction line items."""
    return read_gold(spark, gold, FACT_TRANSACTIONS).drop("batch_id")


def read_gold_user_events(spark: SparkSession, gold: str) -> DataFrame:
    """Read all stored user events."""
    return read_gold(spark, gold, FACT_USER_EVENTS).drop("batch_id")


def write_gold_table(
    rows: DataFrame,
    gold: str,
    table: str,
    piece: int | None = None,
    rebalance: bool = False,
) -> None:
    """Write rows by ``batch_id``, overwriting those partitions or only the given ``piece``."""
    partition_cols = {"batch": F.col("batch_id")} | (
        {} if piece is None else {"piece": F.lit(piece)}
    )
    output_df = rows.selectExpr(*_SCHEMAS[table].names).withColumns(partition_cols)
    overwrite_partitions(
        output_df, f"{gold}/{table}", *partition_cols, rebalance=rebalance
    )


def write_gold(
    facts: Mapping[str, DataFrame], gold: str, piece: int | None = None
) -> dict[str, set[str]]:
    """Write both fact tables and their dimensions, and return the batch IDs written per table.

    The facts are evaluated twice, so their input should be cached. Empty facts are skipped.
    The write is idempotent, so a replay repairs an interrupted write. Writing a ``piece`` of a
    fully loaded batch raises :class:`BatchAlreadyLoadedError` before anything is written.
    """
    members = union_batches(
        dimension_members(rows, DIMENSIONS[fact], "batch_id")
        for fact, rows in facts.items()
    )
    members, metrics = measure(
        members.distinct().hint("rebalance", "table_name", "batch_id"),
        folders=F.collect_set(F.struct("table_name", "batch_id")),
    )
    batches: dict[str, set[str]] = {table: set() for table in TABLES}
    for table, batch_id in metrics["folders"]:
        batches[table].add(batch_id)
    if piece is not None:
        _reject_fully_loaded_batches(
            members.sparkSession, gold, set().union(*batches.values())
        )

    writes = []
    for fact, rows in facts.items():
        batches[fact].update(*(batches[table] for table in DIMENSIONS[fact]))
        if batches[fact]:
            should_rebalance = len(batches[fact]) > 1
            writes.append(
                partial(write_gold_table, rows, gold, fact, piece, should_rebalance)
            )
            writes += [
                partial(_write_dimension, members, gold, table, batches[table], piece)
                for table in DIMENSIONS[fact]
            ]
    run_concurrently(members.sparkSession, writes)
    return batches


def tombstone_batches(
    spark: SparkSession, gold: str, table: str, batches: Collection[str]
) -> None:
    """Tombstone a table's existing files for batches that produce no rows after a reload."""
    tombstone_partitions(
        spark, f"{gold}/{table}", _get_batch_paths(gold, table, batches)
    )


def has_streaming_writes(spark: SparkSession, gold: str) -> bool:
    """Return whether a streaming job has written to this gold directory."""
    return folders.glob_exists(spark, f"{gold}/*/batch=*/piece=*")


def stored_rows(spark: SparkSession, gold: str) -> DataFrame:
    """Return ``(table_name, batch_id, stored_rows)`` for each non-empty batch of each table."""
    rows = union_batches(
        read_gold(spark, gold, table).selectExpr(f"'{table}' AS table_name", "batch_id")
        for table in TABLES
    )
    return count_stored(rows)


def read_gold_inventory(spark: SparkSession, gold: str) -> DataFrame:
    """Summarize all eight tables as ``(table_name, batch_id, member, row_count, amount)``.

    ``member`` is the dimension value, or the user ID for a fact table. ``amount`` is null except
    for the transaction fact table.
    """
    member_cols = dict.fromkeys(FACTS, "user_id")
    for dimension_cols in DIMENSIONS.values():
        member_cols |= dimension_cols
    rows = union_batches(
        read_gold(spark, gold, table).selectExpr(
            f"'{table}' AS table_name",
            "batch_id",
            f"{column} AS member",
            "total" if table == FACT_TRANSACTIONS else "NULL AS total",
        )
        for table, column in member_cols.items()
    )
    return rows.groupBy("table_name", "batch_id", "member").agg(
        F.count("*").alias("row_count"), F.sum("total").alias("amount")
    )


def _reject_fully_loaded_batches(
    spark: SparkSession, gold: str, batches: Collection[str]
) -> None:
    def is_fully_loaded(batch_id: str) -> bool:
        partition_glob = folders.escape_pattern(
            folders.get_partition_path("", "batch", batch_id)
        )
        return folders.glob_exists(spark, f"{gold}/*{partition_glob}/*.parquet")

    if loaded_batches := sorted(filter(is_fully_loaded, batches)):
        raise BatchAlreadyLoadedError(loaded_batches)


def _write_dimension(
    members: DataFrame,
    gold: str,
    table: str,
    batches: Collection[str],
    piece: int | None,
) -> None:
    """Write one dimension. Later micro-batches skip members already stored for the same batch."""
    spark = members.sparkSession
    schema = _SCHEMAS[table]
    rows = members.filter(F.col("table_name") == table).select("member", "batch_id")
    rows = rows.toDF(*schema.names)
    existing_paths = [
        f"{batch_path}/{name}"
        for batch_path in _get_batch_paths(gold, table, batches if piece else ())
        for name in folders.list_child_names(spark, batch_path)
        if name != f"piece={piece}" and not name.startswith(("_", "."))
    ]
    if existing_paths:
        existing_df = exclude_tombstoned_files(
            read_parquet_recursive(spark, schema, *existing_paths), f"{gold}/{table}"
        )
        rows = rows.join(existing_df, schema.names, "left_anti")
    write_gold_table(rows, gold, table, piece)


def _get_batch_paths(gold: str, table: str, batches: Collection[str]) -> list[str]:
    return [
        folders.get_partition_path(f"{gold}/{table}", "batch", batch_id)
        for batch_id in batches
    ]
