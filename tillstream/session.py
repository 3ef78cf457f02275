"""SparkSession setup and helpers for caching and checkpointing intermediate results."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

T = TypeVar("T")

_UNKNOWN_SIZE = 2**63

_SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Up to this row count, codegen and replanning for an iteration take longer than executing it.
SMALL_DATA_MAX_ROWS = 200_000
_SMALL_DATA_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.codegen.factoryMode": "NO_CODEGEN",
    "spark.sql.codegen.wholeStage": "false",
    "spark.sql.constraintPropagation.enabled": "false",
    "spark.sql.shuffle.partitions": "4",
}

# Target rows per partition for tables that keep their partitioning across iterations.
_ROWS_PER_PARTITION = 1_000_000


def build_session(app_name: str = "tillstream") -> SparkSession:
    """Build a session tuned for these jobs. SQL settings from ``spark-submit`` take precedence.

    Results do not depend on these settings, so the library also works with an existing session.
    """
    spark = (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .getOrCreate()
    )
    submitted_conf = spark.sparkContext.getConf()
    for key, value in _SQL_DEFAULTS.items():
        if not submitted_conf.contains(key):
            spark.conf.set(key, value)
    return spark


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a session on a single machine may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tillstream-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to truncate its lineage. The result survives executor loss."""
    spark = frame.sparkSession
    get_checkpoint_dir(spark)
    checkpointed_df = frame.checkpoint()
    query_execution = checkpointed_df._jdf.queryExecution()
    if query_execution.logical().stats().sizeInBytes() < _UNKNOWN_SIZE:
        return checkpointed_df
    # A checkpoint keeps its size estimate, and each join multiplies estimates. Across iterations
    # they would grow until query planning hangs, so drop the estimate once it is meaningless.
    jrdd = query_execution.toRdd()
    schema = checkpointed_df._jdf.schema()
    return DataFrame(
        spark._jsparkSession.internalCreateDataFrame(jrdd, schema, False), spark
    )


def materialize_preserving_partitioning(frame: DataFrame) -> DataFrame:
    """Materialize a DataFrame so that joins and aggregations on its partition keys avoid a shuffle.

    The size estimate is retained, so iterative jobs should extend it with unions rather than joins.
    """
    get_checkpoint_dir(frame.sparkSession)
    # Checkpointing an adaptive (AQE) plan loses its output partitioning.
    with settings(frame.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        return frame.checkpoint()


def measure(frame: DataFrame, **metrics: Column) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize a DataFrame and collect bounded-size aggregate metrics in the same pass."""
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    return materialize(frame.observe(observation, *metric_cols)), observation.get


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def iterative_conf(spark: SparkSession, num_rows: int) -> AbstractContextManager[None]:
    """Tune the session for iterating over ``num_rows`` rows. Affects query plans, never results."""
    return settings(spark, _SMALL_DATA_CONF if num_rows <= SMALL_DATA_MAX_ROWS else {})


def copartitioned_join_conf(
    spark: SparkSession, max_rows: int
) -> AbstractContextManager[None]:
    """Tune the session for iterative joins of co-partitioned tables with up to ``max_rows`` rows.

    Broadcasts need an explicit hint, since each iteration would resend the data through the driver.
    """
    num_partitions = max(
        spark.sparkContext.defaultParallelism, -(-max_rows // _ROWS_PER_PARTITION)
    )
    overrides = {
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        # Inferred not-null filters cause a union to lose the partitioning of its inputs.
        "spark.sql.constraintPropagation.enabled": "false",
        "spark.sql.shuffle.partitions": str(num_partitions),
    }
    return settings(spark, overrides)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse across actions, and unpersist it on exit."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently to make use of idle cores.

    Waits for all actions to finish before raising the first failure, if any.
    """
    with ThreadPoolExecutor(max_workers=8) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
