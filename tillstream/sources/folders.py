"""Path utilities and small text file I/O using Spark's Hadoop FileSystem API."""

import re
import uuid
from contextlib import closing, suppress
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# Characters that Spark percent-encodes in partition directory names.
_PARTITION_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")


def _get_java_class(spark: SparkSession, name: str) -> Any:
    return getattr(spark.sparkContext._jvm, name)


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or directory matches the glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def list_child_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted names of a directory's children, or an empty list if it is missing."""
    fs, hadoop_path = _get_fs_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(child.getPath().getName() for child in fs.listStatus(hadoop_path))


def list_hidden_paths(spark: SparkSession, directory: str) -> dict[str, bool]:
    """Recursively find paths Spark skips (``_`` or ``.`` prefix), as ``{path: is_directory}``."""
    hidden_paths = {}
    parent_glob = escape_pattern(directory)
    while glob_exists(spark, f"{parent_glob}/*"):
        fs, pattern = _get_fs_and_path(spark, f"{parent_glob}/[_.]*")
        for status in fs.globStatus(pattern):
            hidden_paths[status.getPath().toString()] = status.isDirectory()
        parent_glob += "/*"
    return hidden_paths


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text_atomic(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file, failing if it already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    with closing(fs.create(temp_path, False)) as stream:
        stream.write(text.encode())
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(f"Another writer has published {path}")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the scheme, as Spark reports it."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def get_modification_time_ms(spark: SparkSession, path: str) -> int:
    """Return a file's modification time in milliseconds since the Unix epoch."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).getModificationTime()


def get_size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files under a directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def count_row_groups(spark: SparkSession, path: str, enough: int) -> int:
    """Count Parquet row groups at ``path``, reading footers until the count reaches ``enough``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    reader = _get_java_class(spark, "org.apache.parquet.hadoop.ParquetFileReader")
    files = fs.listFiles(hadoop_path, True)
    num_row_groups = 0
    while num_row_groups < enough and files.hasNext():
        file_path = files.next().getPath()
        if file_path.getName().endswith(".parquet"):
            # Let the job that reads the data decide whether a corrupt file is an error.
            with suppress(Py4JJavaError):
                num_row_groups += (
                    reader.readFooter(fs.getConf(), file_path).getBlocks().size()
                )
    return num_row_groups


def escape_pattern(path: str) -> str:
    """Escape glob metacharacters in a path."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def to_literal_glob(path: str) -> str:
    """Return a glob pattern that matches only this path.

    A glob makes Spark list the file system directly, so it neither requires a directory nor limits
    the read to files recorded in a streaming sink's metadata log.
    """
    parent, slash, name = path.rstrip("/").rpartition("/")
    return f"{parent}{slash}{{{name}}}"


def get_partition_path(table_path: str, column: str, value: object) -> str:
    """Return the partition directory that ``partitionBy(column)`` uses for ``value``."""
    if value is None or value == "":
        return f"{table_path}/{column}=__HIVE_DEFAULT_PARTITION__"
    escaped_value = _PARTITION_ESCAPE_PATTERN.sub(
        lambda match: f"%{ord(match[0]):02X}", str(value)
    )
    return f"{table_path}/{column}={escaped_value}"
