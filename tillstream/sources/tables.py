"""Readers for raw tables, each a ``<table>.parquet`` file or directory in the data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillstream.schemas import RAW_TABLES
from tillstream.sources.parquet import repartition_small_table, stream_parquet


def get_table_path(data_dir: str, table: str) -> str:
    """Return the path of a raw table."""
    return f"{str(data_dir).rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a raw table with its declared schema."""
    return spark.read.schema(RAW_TABLES[table]).parquet(get_table_path(data_dir, table))


def read_payloads(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a raw table, repartitioning if needed to parallelize per-row parsing or encoding."""
    return repartition_small_table(
        read_table(spark, data_dir, table), get_table_path(data_dir, table)
    )


def stream_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Stream a raw table's existing and newly arriving files."""
    return stream_parquet(spark, RAW_TABLES[table], get_table_path(data_dir, table))


def stream_payloads(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Stream a raw table with the same repartitioning as :func:`read_payloads`."""
    return repartition_small_table(
        stream_table(spark, data_dir, table), get_table_path(data_dir, table)
    )
