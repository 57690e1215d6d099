"""File system helpers that work on any file system Spark can access."""

from __future__ import annotations

import re
import uuid

from pyarrow import fs
from pyspark.sql import SparkSession

from solvelake.runtime import register_pickle_by_value

register_pickle_by_value(__name__)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_dir(spark: SparkSession, folder: str) -> list[str]:
    """The sorted names directly inside `folder`; none if it doesn't exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        entry.getPath().getName() for entry in file_system.listStatus(hadoop_path)
    )


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file if it doesn't already exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.createNewFile(hadoop_path)


def move(spark: SparkSession, source: str, folder: str) -> None:
    """Move a file or folder into `folder`, keeping its name."""
    file_system, target_dir = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(target_dir)
    source_path = _resolve_hadoop_path(spark, source)[1]
    if not file_system.rename(
        source_path, _resolve_hadoop_path(spark, f"{folder}/{source_path.getName()}")[1]
    ):
        raise OSError(f"Could not move {source} into {folder}.")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` as an absolute URI with a scheme, so that it resolves the same way on every node."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def get_task_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a `qualify_path` URI to a PyArrow file system and path, for Python tasks, which have no JVM access."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), path.removeprefix("file:")
    scheme, authority, uri_path = re.fullmatch(r"(\w+)://([^/]*)(.*)", path).groups()
    file_system, root = fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority}"
    )
    return file_system, root.rstrip("/") + uri_path


def write_from_task(path: str, content: bytes) -> None:
    """Write a file atomically to a `qualify_path` URI, so that task retries never expose a partial file."""
    file_system, target_path = get_task_filesystem(path)
    temp_path = f"{target_path.rpartition('/')[0]}/.{uuid.uuid4().hex}"
    with file_system.open_output_stream(temp_path) as stream:
        stream.write(content)
    file_system.move(temp_path, target_path)


def escape_glob(path: str) -> str:
    """Escape characters that Spark's readers would interpret as a glob pattern."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
