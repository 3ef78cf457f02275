"""Copy landing and gold with inactive users erased, and write an audit report.

Each run writes a new directory and never modifies its sources, so an interruption or a rerun cannot
lose or duplicate records. The directory contains:

* ``landing``, an archive of the landing files, and ``gold``, with a directory per table;
* ``review``, an archive of the unparseable files, which may still contain any user's data;
* ``account``, the audit report, which is written last and so marks the copy as complete.

Nothing is deleted. Erasure is complete only once the copy has replaced its sources and the sources
have been expired.
"""

import uuid
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillstream.functions.payloads import (
    lossless_json_elements,
    json_elements,
    decode_utf8,
)
from tillstream.operators.joins import lookup_join, materialize_lookup
from tillstream.operators.sets import union_batches
from tillstream.session import cached, run_concurrently
from tillstream.sources.gold import TABLES, read_gold_as_stored
from tillstream.sources.landing import LandingArchive, open_landing
from tillstream.sources.parquet import read_parquet_recursive


def erase_inactive_users(
    spark: SparkSession,
    landing: str,
    gold: str,
    cutoff: datetime,
    event_dfs: Iterable[DataFrame],
    target: str,
    archived: bool = False,
) -> str:
    """Copy landing and gold, erasing users not in :func:`active_users`; return the output path."""
    files = open_landing(spark, landing, archived).packed()
    tables = {table: read_gold_as_stored(spark, gold, table) for table in TABLES}
    return write_erased_copy(files, tables, active_users(event_dfs, cutoff), target)


def active_users(event_dfs: Iterable[DataFrame], cutoff: datetime) -> DataFrame:
    """Return each distinct ``user_id`` with an event that landed at or after the cutoff."""
    if cutoff.tzinfo is None:
        raise ValueError("The cutoff needs a time zone, as in 2026-02-16T00:00:00Z")
    activity = union_batches(df.select("user_id", "landed_at") for df in event_dfs)
    return (
        activity.filter(F.col("landed_at") >= cutoff)
        .select("user_id")
        .dropna()
        .distinct()
    )


def write_erased_copy(
    files: DataFrame,
    tables: Mapping[str, Sequence[DataFrame]],
    active_ids: DataFrame,
    target: str,
) -> str:
    """Copy records with an active user or no user to a new path under ``target``; return the path.

    Each gold table is passed as one DataFrame per stored schema. Types, values and duplicates are
    preserved. User ids are matched exactly.
    """
    spark = files.sparkSession
    folder = f"{target}/copy-{uuid.uuid4().hex}"
    active_flags = active_ids.select(
        F.col("user_id").alias("owner"), F.lit(True).alias("is_active")
    )
    owners, _ = materialize_lookup(active_flags.distinct())
    copy_tasks = [
        partial(_copy_table, name, parts, owners, folder)
        for name, parts in tables.items()
    ]
    parsed = files.withColumn(
        "elements", lossless_json_elements(decode_utf8(F.col("content")))
    )
    with cached(_flag_erased_elements(parsed, owners)) as elements:
        audits = run_concurrently(
            spark, [partial(_copy_files, files, elements, folder), *copy_tasks]
        )
        union_batches(audits).write.parquet(f"{folder}/account")
    return folder


def read_erasure_audit(spark: SparkSession, copy_path: str) -> DataFrame:
    """Read the ``kept``, ``erased`` and ``erased_users`` counts per ``source`` and ``location``.

    A location is a file or a batch. ``kept`` was counted by reading the copy back. All three counts
    are null for a file under review.
    """
    return spark.read.parquet(f"{copy_path}/account")


def _flag_erased_records(
    records: DataFrame, owner: Column, owners: DataFrame
) -> DataFrame:
    """Add each record's ``owner``, and an ``is_erased`` flag that is true for inactive owners."""
    joined = lookup_join(records.withColumn("owner", owner), owners, ["owner"], "left")
    return joined.withColumn(
        "is_erased", F.expr("owner IS NOT NULL AND is_active IS NULL")
    )


def _flag_erased_elements(files: DataFrame, owners: DataFrame) -> DataFrame:
    """Explode each parseable file into a flagged row per JSON element, or a null one if empty."""
    parsed = files.select(
        "file_path", "modified_at", F.explode(F.array("elements")).alias("all")
    )
    elements = parsed.dropna(subset="all").select(
        "file_path", "modified_at", F.posexplode_outer("all").alias("place", "element")
    )
    envelope = F.when(F.col("element").startswith("{"), F.col("element"))
    user_id = F.from_json(envelope, "Data struct<user_id: variant>")["Data"]["user_id"]
    owner = F.when(F.schema_of_variant(user_id) == "STRING", user_id.cast("string"))
    return _flag_erased_records(elements, owner, owners)


def _copy_files(files: DataFrame, elements: DataFrame, folder: str) -> DataFrame:
    """Write each file's retained elements in order; copy unparseable files as is to ``review``."""
    retained = F.collect_list(F.when(~F.col("is_erased"), F.struct("place", "element")))
    content = F.format_string(
        "[%s]", F.array_join(F.sort_array(retained)["element"], ",\n")
    )
    rebuilt = elements.groupBy("file_path", "modified_at").agg(content.alias("content"))
    rebuilt.write.parquet(f"{folder}/landing")
    unparseable = files.filter(json_elements(decode_utf8(F.col("content"))).isNull())
    unparseable.write.parquet(f"{folder}/review")

    def read_archive(name: str) -> DataFrame:
        archive = LandingArchive(files.sparkSession, f"{folder}/{name}")
        return archive.files().withColumnRenamed("file_path", "location")

    retained_count = (
        F.array_size(json_elements(F.col("content"))).cast("long").alias("kept")
    )
    summary = _summarise_erasure(
        elements,
        "file_path",
        read_archive("landing").select("location", retained_count),
    )
    audit = summary.unionByName(
        read_archive("review").select("location"), allowMissingColumns=True
    )
    return audit.select(F.lit("landing").alias("source"), "*")


def _copy_table(
    name: str, parts: Sequence[DataFrame], owners: DataFrame, folder: str
) -> DataFrame:
    """Write a gold table's retained rows, partitioned by batch, and return its audit counts."""
    path, erasure_flags = f"{folder}/gold/{name}", []
    for df in parts:
        flagged = _flag_erased_records(df, _gold_user_id(df), owners)
        retained = flagged.filter("NOT is_erased").select(
            *df.columns, F.col("batch_id").alias("batch")
        )
        retained.hint("rebalance", "batch").write.partitionBy("batch").parquet(
            path, mode="append"
        )
        erasure_flags.append(flagged.select("batch_id", "owner", "is_erased"))
    written = read_parquet_recursive(
        owners.sparkSession, StructType().add("batch_id", "string"), path
    )
    retained_counts = written.groupBy("batch_id").count().toDF("location", "kept")
    summary = _summarise_erasure(
        union_batches(erasure_flags), "batch_id", retained_counts
    )
    return summary.select(F.lit(name).alias("source"), "*")


def _gold_user_id(df: DataFrame) -> Column:
    """Return the user id column of a fact, dimension or ``member`` table, or null if absent."""
    if "member" in df.columns:
        return F.when(F.col("table_name") == "dim_users", F.col("member"))
    return F.col("user_id") if "user_id" in df.columns else F.lit(None).cast("string")


def _summarise_erasure(
    flagged: DataFrame, location_col: str, retained_counts: DataFrame
) -> DataFrame:
    erased_counts = flagged.groupBy(F.col(location_col).alias("location")).agg(
        F.count_if("is_erased").alias("erased"),
        F.count_distinct(F.when(F.col("is_erased"), F.col("owner"))).alias(
            "erased_users"
        ),
    )
    summary = erased_counts.join(retained_counts, "location", "left").fillna(0, "kept")
    return summary.select("location", "kept", "erased", "erased_users")
