"""Shared utilities for reading and writing Parquet tables."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StringType, StructField, StructType

from tillstream.sources import folders

# Maximum micro-batch size when processing a backlog. This bounds how much data a job caches and
# how much it must reprocess after a restart.
MAX_MICRO_BATCH_BYTES = 256 << 30

# Thresholds at which extra parallelism no longer justifies the cost of a shuffle.
_ROW_GROUP_THRESHOLD = 16
_MIN_BYTES_PER_TASK = 192 << 10

# Tombstones identify files by path suffix so that a table's parent directory can be moved.
_TOMBSTONE_DIR = "_retired/files"
_TOMBSTONE_SCHEMA = StructType([StructField("file", StringType())])
_FILE_KEY_EXPR = "substring_index(_metadata.file_path, '/', -3) AS file"


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as empty."""
    null_cols = [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(0).select(null_cols).filter(F.lit(False))


def build_file_stream_reader(
    spark: SparkSession, schema: StructType | str, **options: str
) -> DataStreamReader:
    """Build a file stream reader, capping micro-batch size unless ``options`` sets a limit."""
    limit = (
        {}
        if "maxFilesPerTrigger" in options
        else {"maxBytesPerTrigger": MAX_MICRO_BATCH_BYTES}
    )
    return spark.readStream.schema(schema).options(**(limit | options))


def stream_parquet(
    spark: SparkSession, schema: StructType, path: str, **options: str
) -> DataFrame:
    """Stream a Parquet file or directory. Fail on a missing path instead of streaming no rows."""
    if not folders.exists(spark, path):
        raise FileNotFoundError(f"There is no table at {path}")
    return build_file_stream_reader(spark, schema, **options).parquet(
        folders.to_literal_glob(path)
    )


def repartition_small_table(df: DataFrame, path: str) -> DataFrame:
    """Repartition a small table across the available cores before expensive per-row processing.

    Each Parquet row group is read by one task, so a table with only one or two would leave most
    cores idle. A table with enough row groups is returned unchanged, without a shuffle.
    """
    spark = df.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    num_row_groups = folders.count_row_groups(spark, path, enough=_ROW_GROUP_THRESHOLD)
    if num_row_groups >= _ROW_GROUP_THRESHOLD:
        return df
    num_partitions = min(
        num_cores, folders.get_size_in_bytes(spark, path) // _MIN_BYTES_PER_TASK
    )
    return df.repartition(num_partitions) if num_partitions > 2 * num_row_groups else df


def read_parquet_recursive(
    spark: SparkSession, schema: StructType, *roots: str
) -> DataFrame:
    """Recursively read all Parquet files under ``roots``, treating missing paths as empty."""
    existing_roots = [root for root in roots if folders.exists(spark, root)]
    if not existing_roots:
        return create_empty_df(spark, schema)
    return spark.read.schema(schema).parquet(
        *existing_roots, recursiveFileLookup=True, pathGlobFilter="*.parquet"
    )


def get_input_files(scan: DataFrame) -> DataFrame:
    """Return a scan's file URIs in a ``value`` column, distributed directly from the JVM."""
    spark = scan.sparkSession
    jvm = scan.sparkSession._jvm
    uris = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        scan._jdf.inputFiles()
    )
    dataset = spark._jsparkSession.createDataset(
        uris, jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(dataset.toDF(), spark)


def tombstone_partitions(
    spark: SparkSession, table_path: str, partition_paths: Iterable[str]
) -> None:
    """Logically delete partitions, since a dynamic overwrite cannot empty them.

    Their files are recorded as tombstones under the table's ``_retired`` directory. They stay in
    place until housekeeping expires them, but :func:`exclude_tombstoned_files` drops their rows.
    """
    existing_paths = [path for path in partition_paths if folders.exists(spark, path)]
    if existing_paths:
        file_keys = (
            read_parquet_recursive(spark, _TOMBSTONE_SCHEMA, *existing_paths)
            .selectExpr(_FILE_KEY_EXPR)
            .distinct()
        )
        file_keys.write.parquet(f"{table_path}/{_TOMBSTONE_DIR}", mode="append")


def exclude_tombstoned_files(scan: DataFrame, table_path: str) -> DataFrame:
    """Filter a table scan to exclude rows from tombstoned files."""
    spark = scan.sparkSession
    tombstone_path = f"{table_path}/{_TOMBSTONE_DIR}"
    if not folders.exists(spark, tombstone_path):
        return scan
    tombstones = read_parquet_recursive(spark, _TOMBSTONE_SCHEMA, tombstone_path)
    return (
        scan.selectExpr("*", _FILE_KEY_EXPR)
        .join(tombstones, "file", "left_anti")
        .drop("file")
    )


def overwrite_partitions(
    df: DataFrame, table_path: str, *partition_cols: str, rebalance: bool = True
) -> None:
    """Write with dynamic partition overwrite, replacing only the partitions present in ``df``.

    Rebalancing writes one file per small partition and splits large partitions across tasks. It
    requires a shuffle, which is wasted when all rows belong to the same partition.
    """
    (
        (df.hint("rebalance", *partition_cols) if rebalance else df)
        .write.partitionBy(*partition_cols)
        .option("partitionOverwriteMode", "dynamic")
        .parquet(table_path, mode="overwrite")
    )
