"""A plain Parquet table that supports atomic upserts by rewriting only the affected partitions.

A *partition* holds the rows of one period, such as a day, and one hash bucket of the key. A commit
writes its partitions to ``data-<n>-<attempt>/period=<p>/bucket=<b>``, then writes a manifest that
records each partition's current directory. Writes are copy-on-write, so a crash at any point leaves
the previous version intact. At any table size, the current files hold exactly the table's rows.
"""

import json
import re
import uuid
from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillstream.operators.skew import repartition_and_deduplicate
from tillstream.session import measure, settings
from tillstream.sources import folders
from tillstream.sources.parquet import create_empty_df

MergeFunction = Callable[[DataFrame], DataFrame]

# Session config key for the bucket count of new tables. Defaults to one bucket per core or, for
# tables partitioned by period, one bucket per eight cores in each period.
NUM_BUCKETS_CONF_KEY = "spark.tillstream.buckets"

# Tables partitioned by period have many small partitions. Spread their writes across all cores and
# avoid launching a Spark job just to list them.
_MANY_PARTITIONS_CONF = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
}

_MANIFEST_NAME_PATTERN = re.compile(r"manifest-(\d+)-version-(\d+)\.json")
_DATA_DIR_PATTERN = re.compile(r"data-(\d+)-\w+")

# Maps each period to a bitmask with one bit per bucket.
_PartitionMasks = dict[str, int]


class _Manifest(NamedTuple):
    buckets: int
    folders: dict[str, _PartitionMasks]


def merge_by_max(keys: Sequence[str], sequence_col: str) -> MergeFunction:
    """Build a merge that keeps the latest row per key, by a monotonically increasing column."""

    def merge(df: DataFrame) -> DataFrame:
        aggs = [
            F.max_by(name, sequence_col).alias(name)
            for name in df.columns
            if name not in keys
        ]
        return df.groupBy(*keys).agg(*aggs)

    return merge


class BucketedTable:
    """A versioned, hash-bucketed table that supports one writer at a time.

    Args:
        schema: Table schema as a DDL string.
        merge_fn: Reduces rows to one per key, regardless of order. If omitted, commits append.
        bucket_by: Columns hashed to assign a row's bucket; empty for a single bucket.
        period: Integer expression for a row's period, such as its day; None for a single period.
        live: Predicate that is true for rows to keep and false for tombstones that delete a key.
        sort_by: Columns that reads filter on, sorted so Parquet statistics allow data skipping.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge_fn: MergeFunction | None = None,
        *,
        bucket_by: Sequence[str] = (),
        period: Column | None = None,
        live: Column | None = None,
        sort_by: Sequence[str] = (),
    ) -> None:
        self._spark = spark
        self._path = path
        self._schema = StructType.fromDDL(schema)
        self._merge = merge_fn
        self._bucket_by = bucket_by
        self._settings = {} if period is None else _MANY_PARTITIONS_CONF
        self._cores_per_bucket = 1 if period is None else 8
        self._period = F.lit(0) if period is None else F.coalesce(period, F.lit(0))
        self._live = F.lit(True) if live is None else live
        self._sort_by = sort_by

    def version(self) -> int:
        """Return the latest committed version, or -1 if there are no commits."""
        manifests = _list_manifests(self._spark, self._path)
        return int(manifests[-1][2]) if manifests else -1

    def current_folders(self) -> list[str]:
        """Return the current version's directories, which any Parquet reader can load."""
        return self._folders(self._manifest())

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current snapshot, or the latest one preceding version ``before``."""
        return self._scan(self._folders(self._manifest(before)))

    def read_parts(
        self,
        keys_df: DataFrame,
        period: Column | None = None,
        before: int | None = None,
    ) -> DataFrame:
        """Read only the partitions that ``keys_df`` maps to, optionally overriding the period."""
        manifest = self._manifest(before)
        (partitions,) = keys_df.select(self._parts_of(manifest, period)).first()
        return self._scan(self._folders(manifest, _to_bitmasks(partitions)))

    def commit(
        self,
        changes_df: DataFrame,
        version: int | None = None,
        *,
        distinct_on: Sequence[str] = (),
    ) -> None:
        """Upsert changes, at most one row per key, as the next version or the given ``version``.

        If a change moves a key to another period, the changes must also include the existing row.
        Passing the latest version again redoes that commit, making streaming replays idempotent.
        ``distinct_on`` deduplicates changes on those columns, with an extra scan but no extra shuffle.
        """
        version = self._checked(version)
        manifest = self._manifest(before=version)
        df = changes_df.to(self._schema)
        if self._merge and manifest.folders:
            df, metrics = measure(df, parts=self._parts_of(manifest))
            affected_masks = _to_bitmasks(metrics["parts"])
            df = self._merge(
                df.unionByName(self._scan(self._folders(manifest, affected_masks)))
            )
            for masks in manifest.folders.values():
                for period in masks.keys() & affected_masks.keys():
                    masks[period] &= ~affected_masks[period]
        self._write(df, manifest, version, distinct_on)

    def replace(self, df: DataFrame, version: int | None = None) -> None:
        """Overwrite the entire table with ``df`` in a single commit."""
        self._write(df, self._empty(), self._checked(version))

    def _checked(self, version: int | None) -> int:
        latest = self.version()
        if version is not None and version < latest:
            raise ValueError(
                f"{self._path} is at version {latest} and cannot go back to {version}"
            )
        return latest + 1 if version is None else version

    def _empty(self) -> _Manifest:
        default = max(
            1, self._spark.sparkContext.defaultParallelism // self._cores_per_bucket
        )
        num_buckets = int(self._spark.conf.get(NUM_BUCKETS_CONF_KEY, str(default)))
        return _Manifest(num_buckets if self._bucket_by else 1, {})

    def _manifest(self, before: int | None = None) -> _Manifest:
        manifests = _list_manifests(self._spark, self._path, before)
        return (
            _read_manifest(self._spark, self._path, manifests[-1][0])
            if manifests
            else self._empty()
        )

    def _place(self, manifest: _Manifest, period: Column | None = None) -> list[Column]:
        key_hash = F.xxhash64(*self._bucket_by) if self._bucket_by else F.lit(0)
        bucket = F.pmod(key_hash, F.lit(manifest.buckets))
        period = self._period if period is None else period
        return [period.alias("period"), bucket.alias("bucket")]

    def _parts_of(self, manifest: _Manifest, period: Column | None = None) -> Column:
        return F.collect_set(F.struct(*self._place(manifest, period)))

    def _folders(
        self, manifest: _Manifest, selected: _PartitionMasks | None = None
    ) -> list[str]:
        return [
            f"{self._path}/{dir_name}/period={period}/bucket={bucket}"
            for dir_name, masks in manifest.folders.items()
            for period, mask in masks.items()
            for bucket in _get_set_bits(
                mask if selected is None else mask & selected.get(period, 0)
            )
        ]

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return create_empty_df(self._spark, self._schema)
        with settings(self._spark, self._settings):
            return self._spark.read.schema(self._schema).parquet(*paths)

    def _write(
        self,
        df: DataFrame,
        base_manifest: _Manifest,
        version: int,
        distinct_on: Sequence[str] = (),
    ) -> None:
        manifests = _list_manifests(self._spark, self._path)
        commit_number = f"{int(manifests[-1][1]) + 1 if manifests else 0:010d}"
        data_dir = f"data-{commit_number}-{uuid.uuid4().hex[:8]}"
        observation = Observation()
        output_df = (
            df.to(self._schema)
            .filter(self._live)
            .select("*", *self._place(base_manifest))
        )
        if distinct_on:
            output_df = repartition_and_deduplicate(
                output_df, distinct_on, ["period", "bucket"], self._sort_by
            )
        else:
            output_df = output_df.hint("rebalance", "period", "bucket")
        output_df = output_df.observe(
            observation, F.collect_set(F.struct("period", "bucket")).alias("parts")
        )
        output_df = output_df.sortWithinPartitions("period", "bucket", *self._sort_by)
        with settings(df.sparkSession, self._settings):
            output_df.write.partitionBy("period", "bucket").parquet(
                f"{self._path}/{data_dir}"
            )
        masks_by_dir = {
            dir_name: {period: mask for period, mask in masks.items() if mask}
            for dir_name, masks in (
                base_manifest.folders
                | {data_dir: _to_bitmasks(observation.get["parts"])}
            ).items()
            if any(masks.values())
        }
        manifest_path = f"{self._path}/manifest-{commit_number}-version-{version}.json"
        folders.write_text_atomic(
            self._spark,
            manifest_path,
            json.dumps(base_manifest._replace(folders=masks_by_dir)._asdict()),
        )


def list_obsolete_paths(spark: SparkSession, path: str) -> list[str]:
    """List the table's paths that reads and replays no longer need, for housekeeping to expire."""
    manifests = _list_manifests(spark, path)
    if not manifests:
        return []
    _, last_commit, version = manifests[-1].group(0, 1, 2)
    active_manifests = [
        match[0]
        for match in [manifests[-1], *_list_manifests(spark, path, int(version))[-1:]]
    ]
    retained_names = {*active_manifests}.union(
        *(_read_manifest(spark, path, name).folders for name in active_manifests)
    )
    data_dirs = filter(
        None, map(_DATA_DIR_PATTERN.fullmatch, folders.list_child_names(spark, path))
    )
    candidate_names = [
        match[0] for match in [*data_dirs, *manifests] if match[1] <= last_commit
    ]
    return [f"{path}/{name}" for name in candidate_names if name not in retained_names]


def _list_manifests(
    spark: SparkSession, path: str, before: int | None = None
) -> list[re.Match]:
    """Return a regex match (file name, commit number, version) per manifest, oldest first."""
    matches = filter(
        None,
        map(_MANIFEST_NAME_PATTERN.fullmatch, folders.list_child_names(spark, path)),
    )
    return [match for match in matches if before is None or int(match[2]) < before]


def _read_manifest(spark: SparkSession, path: str, file_name: str) -> _Manifest:
    return _Manifest(**json.loads(folders.read_text(spark, f"{path}/{file_name}")))


def _to_bitmasks(partitions: Iterable[tuple[int, int]]) -> _PartitionMasks:
    masks: _PartitionMasks = {}
    for period, bucket in partitions:
        masks[str(period)] = masks.get(str(period), 0) | 1 << bucket
    return masks


def _get_set_bits(mask: int) -> list[int]:
    return [bit for bit in range(mask.bit_length()) if mask >> bit & 1]
