"""The landing zone: batches of raw payloads in ``{"Topic": ..., "Data": ...}`` envelopes.

A landing directory supports two layouts:

* *lines*, ``batch_id=<batch>/part-*``, with one envelope per line, written by the ingest job.
  These files are splittable, and only committed files are visible.
* *arrays*, ``<any folders>/<batch>.json``, with one indented JSON array per file, written by
  standalone consumers. Files with the same name form one batch.

The arrays layout produces many small files, so a long history is best compacted into an *archive*:
a Parquet table with the path, modification time and content of each file.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import cached_property
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillstream.operators import envelopes, landing_files
from tillstream.operators.schema_profile import parse_with_inferred_schema
from tillstream.schemas import ENVELOPE, LANDING_FILE
from tillstream.sources import folders
from tillstream.sources.parquet import (
    create_empty_df,
    build_file_stream_reader,
    get_input_files,
    repartition_small_table,
    stream_parquet,
)

LAYOUTS = ("lines", "arrays", "parquet")

_LINES_SCHEMA = "value string, batch_id string"
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
_PACKED_BYTES = 1 << 20

# Directories that Spark uses for metadata and uncommitted output.
_SPARK_INTERNAL_DIRS = {"_spark_metadata", "_temporary"}


def write_landing(
    envelopes_df: DataFrame, path: str, batch_id: Column
) -> DataStreamWriter:
    """Build an exactly-once writer that appends a ``(topic, data)`` stream in the lines layout."""
    line = envelopes.format_envelope_line(F.col("topic"), F.col("data"))
    return (
        envelopes_df.select(line.alias("value"), batch_id.alias("batch_id"))
        .writeStream.format("text")
        .partitionBy("batch_id")
        .option("path", path)
    )


def stream_landing(spark: SparkSession, path: str, layout: str = "lines") -> DataFrame:
    """Stream newly landed envelopes as ``(batch_id, topic, data)``.

    ``layout`` is ``lines``, ``arrays``, or ``parquet`` for a table that already has these columns.
    """
    if layout == "lines":
        return envelopes.parse_envelope_lines(
            build_file_stream_reader(spark, _LINES_SCHEMA).text(path)
        )
    if layout == "arrays":
        if hidden_dirs := _list_hidden_dirs(spark, path):
            raise ValueError(
                f"A stream would skip {hidden_dirs[0]} for its name; rename or backfill it"
            )
        reader = build_file_stream_reader(spark, _BINARY_FILE_SCHEMA).format(
            "binaryFile"
        )
        scan = reader.load(folders.to_literal_glob(path), recursiveFileLookup=True)
        return landing_files.unpack(_to_file_records(scan, path)).drop("file_path")
    if layout == "parquet":
        return repartition_small_table(stream_parquet(spark, ENVELOPE, path), path)
    raise ValueError(f"Unknown landing layout {layout!r}")


class LandingSource(ABC):
    """Base class for reading landing batches from a path. A missing path is treated as empty."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = path

    @abstractmethod
    def files(self) -> DataFrame:
        """Return ``(file_path, modified_at, content)`` per file. Content is read only if used."""

    @abstractmethod
    def envelopes(self, batch_ids: Sequence[str] | None = None) -> DataFrame:
        """Return ``(batch_id, topic, data)`` for the given batches, or all batches by default."""

    def packed(self) -> DataFrame:
        """Return all landed data as archive rows."""
        return self.files()

    def batches(self) -> DataFrame:
        """Return ``(batch_id, file_path, modified_at)`` for each file that belongs to a batch."""
        batch_id = self._batch_of(F.col("file_path")).alias("batch_id")
        return (
            self.files()
            .select(batch_id, "file_path", "modified_at")
            .dropna(subset="batch_id")
        )

    def _batch_of(self, path: Column) -> Column:
        return F.when(landing_files.is_batch_file(path), landing_files.batch_of(path))


class LandingArchive(LandingSource):
    """JSON array files compacted into a Parquet table, one row per file."""

    def files(self) -> DataFrame:
        if not folders.exists(self._spark, self._path):
            return create_empty_df(self._spark, LANDING_FILE)
        return self._spark.read.schema(LANDING_FILE).parquet(self._path)

    def envelopes(self, batch_ids: Sequence[str] | None = None) -> DataFrame:
        files_df = self.files().filter(
            _build_batch_filter(landing_files.batch_of(F.col("file_path")), batch_ids)
        )
        if batch_ids is not None:
            # Parquet statistics can prune row groups by time range, but not by batch ID.
            modified_micros = F.unix_micros("modified_at")
            time_range = files_df.agg(
                F.min(modified_micros), F.max(modified_micros)
            ).first()
            start, end = (
                F.timestamp_micros(F.lit(bound).cast("long")) for bound in time_range
            )
            files_df = files_df.filter(F.col("modified_at").between(start, end))
        return landing_files.unpack(repartition_small_table(files_df, self._path)).drop(
            "file_path"
        )


class LandingFolder(LandingSource):
    """A directory in either layout. Files are listed once; only requested batches are opened."""

    def files(self) -> DataFrame:
        scan = self._scan.unionByName(self._blank_files(), allowMissingColumns=True)
        return _to_file_records(scan, self._path)

    def envelopes(self, batch_ids: Sequence[str] | None = None) -> DataFrame:
        array_envelopes = self._array_envelopes(batch_ids)
        if not folders.glob_exists(self._spark, f"{self._path}/batch_id=*"):
            return array_envelopes
        lines = self._spark.read.schema(_LINES_SCHEMA).text(self._path)
        selected_lines = lines.filter(_build_batch_filter(F.col("batch_id"), batch_ids))
        return array_envelopes.unionByName(
            envelopes.parse_envelope_lines(selected_lines)
        )

    def packed(self) -> DataFrame:
        """Return archive rows, splitting committed JSON Lines files into arrays of about 1 MiB."""
        if not folders.glob_exists(self._spark, f"{self._path}/batch_id=*"):
            return self.files()
        chunk_id = F.pmod(
            F.xxhash64("value"), F.ceil(F.col("_metadata.file_size") / _PACKED_BYTES)
        )
        path = F.format_string(
            "%s-%d/%s.json", "_metadata.file_name", chunk_id, "batch_id"
        )
        lines = self._spark.read.schema(_LINES_SCHEMA).text(self._path)
        arrays = lines.groupBy(path, "_metadata.file_modification_time").agg(
            F.format_string("[%s]", F.array_join(F.collect_list("value"), ",\n"))
        )
        is_lines_file = F.col("file_path").rlike(r"\Abatch_id=[^/]+/part-")
        return self.files().filter(~is_lines_file).union(arrays)

    def _batch_of(self, path: Column) -> Column:
        partition_batch_id = F.nullif(
            F.regexp_extract(path, "^batch_id=([^/]+)/", 1), F.lit("")
        )
        return F.coalesce(super()._batch_of(path), partition_batch_id)

    @cached_property
    def _scan(self) -> DataFrame:
        roots = (
            [folders.to_literal_glob(self._path)]
            if folders.exists(self._spark, self._path)
            else []
        )
        roots += map(folders.escape_pattern, _list_hidden_dirs(self._spark, self._path))
        return self._spark.read.format("binaryFile").load(
            roots, recursiveFileLookup=True
        )

    def _array_envelopes(self, batch_ids: Sequence[str] | None) -> DataFrame:
        # Filters on _metadata prune the file listing before any file is opened.
        file_name = _uri_decode(F.col("_metadata.file_name"))
        file_filter = landing_files.is_batch_file(file_name) & _build_batch_filter(
            landing_files.batch_of(file_name), batch_ids
        )
        files_df = _to_file_records(self._scan.filter(file_filter), self._path)
        return landing_files.unpack(files_df).drop("file_path")

    def _blank_files(self) -> DataFrame:
        """Return zero-byte files, which Spark lists but produces no rows for.

        Only these paths are collected into Python.
        """
        listed_uris = get_input_files(self._scan).select(
            F.regexp_replace("value", r"^(\w+):///", "$1:/").alias("uri")
        )
        scanned_uris = self._scan.select(F.col("_metadata.file_path").alias("uri"))
        paths = [
            unquote(row.uri)
            for row in listed_uris.join(scanned_uris, "uri", "left_anti").collect()
        ]
        mtimes = [folders.get_modification_time_ms(self._spark, path) for path in paths]
        empty_files = pa.table(
            {"path": pa.array(paths, pa.string()), "ms": pa.array(mtimes, pa.int64())}
        )
        return self._spark.createDataFrame(empty_files).select(
            "path",
            F.timestamp_millis("ms").alias("modificationTime"),
            F.lit(b"").alias("content"),
        )


def open_landing(
    spark: SparkSession, path: str, archived: bool = False
) -> LandingSource:
    """Open ``path`` as a landing directory, or as an archive if ``archived`` is set."""
    return LandingArchive(spark, path) if archived else LandingFolder(spark, path)


def read_landing(spark: SparkSession, path: str) -> DataFrame:
    """Read all envelopes in a landing directory as ``(batch_id, topic, data)``."""
    return LandingFolder(spark, path).envelopes()


def read_batch_inferred(spark: SparkSession, path: str, batch_id: str) -> DataFrame:
    """Read one batch as ``(topic, record)``, inferring the schema from all of its payloads."""
    return parse_with_inferred_schema(LandingFolder(spark, path).envelopes([batch_id]))


def _list_hidden_dirs(spark: SparkSession, landing_path: str) -> list[str]:
    """List hidden directories, which Spark reads only when they are passed explicitly.

    Raise ``ValueError`` for hidden JSON files, which Spark cannot read at all.
    """
    root_depth = folders.qualify_path(spark, landing_path).count("/") + 1
    hidden_paths = {
        path: is_dir
        for path, is_dir in folders.list_hidden_paths(spark, landing_path).items()
        if _SPARK_INTERNAL_DIRS.isdisjoint(path.split("/")[root_depth:])
    }
    for path, is_dir in hidden_paths.items():
        if path.endswith(".json") and not is_dir:
            raise ValueError(
                f"Spark cannot read {path}; its name must not start with _ or a dot"
            )
    return [path for path, is_dir in hidden_paths.items() if is_dir]


def _to_file_records(scan: DataFrame, landing_path: str) -> DataFrame:
    root = folders.qualify_path(scan.sparkSession, landing_path)
    return scan.select(
        F.substr("path", F.lit(len(root) + 2)).alias("file_path"),
        F.col("modificationTime").alias("modified_at"),
        F.col("content").cast("string"),
    )


def _build_batch_filter(batch_id: Column, batch_ids: Sequence[str] | None) -> Column:
    return F.lit(True) if batch_ids is None else batch_id.isin(list(batch_ids))


def _uri_decode(text: Column) -> Column:
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))
