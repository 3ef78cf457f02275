"""Readers for fact directories in which some or all batches store money as legacy doubles."""

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructType

from tillstream.schemas import with_double_money_columns
from tillstream.sources import folders
from tillstream.sources.parquet import read_parquet_recursive, exclude_tombstoned_files

_FILE_HASH_EXPR = "xxhash64(_metadata.file_path)"
_BATCH_DIR_PATTERN = r"([^/]+?)(?:_transformed)?/[^/]+$"


def read_with_decimal_money(
    spark: SparkSession, schema: StructType, path: str
) -> DataFrame:
    """Read all Parquet files under ``path`` with the types in ``schema``, without rewriting them.

    Doubles are cast via their decimal representation and rounded to cents, half away from zero.
    NaN and out-of-range values become null. In files with doubles, a missing ``batch_id`` is
    derived from the parent directory, which is named ``<batch>_transformed`` or ``<batch>``.
    """
    decimal_df, *double_dfs = read_as_stored(spark, schema, path)
    casts = {
        name: F.col(name).try_cast(schema[name].dataType)
        for name in _get_money_columns(schema)
    }
    return (
        decimal_df.unionByName(double_dfs[0].withColumns(casts))
        if double_dfs
        else decimal_df
    )


def read_as_stored(
    spark: SparkSession, schema: StructType, path: str
) -> list[DataFrame]:
    """Return a DataFrame for the files with decimals, then one for those with doubles, if any."""
    df = read_parquet_recursive(spark, schema, path)
    money_cols = _get_money_columns(schema)
    is_double_file = (
        _build_double_files_filter(df, path, money_cols) if money_cols else None
    )
    if is_double_file is None:
        return [exclude_tombstoned_files(df, path)]

    batch_id_from_path = F.regexp_extract("_metadata.file_path", _BATCH_DIR_PATTERN, 1)
    double_df = read_parquet_recursive(
        spark, with_double_money_columns(schema), path
    ).filter(is_double_file)
    with_batch_id_df = double_df.withColumn(
        "batch_id", F.coalesce("batch_id", batch_id_from_path)
    )
    return [
        exclude_tombstoned_files(df.filter(~is_double_file), path),
        with_batch_id_df,
    ]


def _get_money_columns(schema: StructType) -> list[str]:
    return [field.name for field in schema if isinstance(field.dataType, DecimalType)]


def _build_double_files_filter(
    df: DataFrame, path: str, money_cols: list[str]
) -> Column | None:
    """Return a file-pruning predicate that selects files with doubles, or None if there are none.

    If all files agree on the schema, the Parquet footers are enough. Otherwise, tasks try to read
    each file's money columns as decimals. A file that fails for any other reason still raises an
    error when it is actually read.
    """
    spark = df.sparkSession
    if not folders.exists(spark, path):
        return None
    read_options = {"recursiveFileLookup": True, "pathGlobFilter": "*.parquet"}
    try:
        stored_types = dict(
            spark.read.parquet(path, mergeSchema=True, **read_options).dtypes
        )
        return F.lit(True) if stored_types.get(money_cols[0]) == "double" else None
    except (PySparkException, Py4JJavaError):
        lenient_reader = spark.read.schema(df.schema).options(
            ignoreCorruptFiles=True, **read_options
        )
    # The filter is always true, but forces the scan to decode the money columns.
    amount_count = F.count(F.coalesce(*money_cols)).alias("amounts")
    readable_df = (
        lenient_reader.parquet(path)
        .groupBy(F.expr(_FILE_HASH_EXPR))
        .agg(amount_count)
        .filter("amounts >= 0")
    )
    unreadable_hashes = (
        df.selectExpr(_FILE_HASH_EXPR)
        .distinct()
        .subtract(readable_df.drop("amounts"))
        .collect()
    )
    return (
        F.expr(
            f"{_FILE_HASH_EXPR} IN ({', '.join(f'{file_hash}L' for (file_hash,) in unreadable_hashes)})"
        )
        if unreadable_hashes
        else None
    )
