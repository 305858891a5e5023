"""Small-file I/O and folder operations on any file system available to the Spark session.

PySpark has no API for these, so this is the only module that calls Hadoop's `FileSystem`.
"""

from __future__ import annotations

import json
import uuid
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is an existing file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def qualified(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, defaulting to the session's scheme and host."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create the folder and its parents if they don't exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def make_temporary_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named folder under `parent` that is deleted when the application exits."""
    path = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it doesn't exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def move(spark: SparkSession, path: str, new_path: str) -> None:
    """Move a file or folder to `new_path`, which must not already exist."""
    (fs, source), (_, target) = _get_fs_and_path(spark, path), _get_fs_and_path(
        spark, new_path
    )
    if fs.exists(target):
        raise FileExistsError(new_path)
    fs.mkdirs(target.getParent())
    if not fs.rename(source, target):
        raise OSError(f"could not move {path} to {new_path}")


def remove_own_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a folder. Use only on folders the caller created during this run."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.delete(hadoop_path, True)


def total_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a folder."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def read_json(spark: SparkSession, path: str) -> Any:
    """Read and parse a small JSON file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    """Write a new JSON file atomically."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    temp_path = _get_hadoop_class(spark, "fs.Path")(
        hadoop_path.getParent(), f".draft-{uuid.uuid4().hex}"
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(json.dumps(content).encode())
    finally:
        stream.close()
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"could not create {path}")


def write_hint(spark: SparkSession, path: str, number: int) -> None:
    """Overwrite a numeric hint file. Not atomic, so readers must tolerate an unavailable hint."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(str(number).encode())
    finally:
        stream.close()


def read_hint(spark: SparkSession, path: str) -> int | None:
    """Return the number written by `write_hint`, or None if it is missing or being overwritten."""
    try:
        return read_json(spark, path) if exists(spark, path) else None
    except (Py4JJavaError, ValueError):
        return None


def _get_hadoop_class(spark: SparkSession, class_name: str) -> Any:
    return getattr(spark._jvm, f"org.apache.hadoop.{class_name}")


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = _get_hadoop_class(spark, "fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
