"""Helpers to list files, get directory sizes and write marker files on any Hadoop-compatible file system."""

from __future__ import annotations

import re
from contextlib import closing
from uuid import uuid4

from pyspark.sql import SparkSession


def list_file_names(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted base names of the paths matching a glob, fetching all of them from the JVM in one call."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(pattern)
    if not (
        statuses := path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(
            path
        )
    ):
        return []
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    joined_paths = getattr(spark._jvm, "org.apache.commons.lang3.ArrayUtils").toString(
        paths
    )
    return sorted(re.findall(r"/([^/,]+)[,}]", joined_paths))


def folder_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a directory."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(folder)
    return (
        path.getFileSystem(spark._jsc.hadoopConfiguration())
        .getContentSummary(path)
        .getLength()
    )


def read_first_bytes(spark: SparkSession, location: str, num_bytes: int) -> bytes:
    """Read up to ``num_bytes`` raw bytes from the start of a file."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    with closing(
        path.getFileSystem(spark._jsc.hadoopConfiguration()).open(path)
    ) as stream:
        return bytes(stream.readNBytes(num_bytes))


def leave_marker(spark: SparkSession, location: str, text: str = "") -> None:
    """Create a marker file unless it exists. Any ``text`` is written atomically via a hidden temporary file."""
    path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
    path = path_class(location)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(path):
        return
    write_path = path_class(path.getParent(), f".{uuid4().hex}") if text else path
    with closing(fs.create(write_path, True)) as stream:
        stream.writeBytes(text)
    if text and not fs.rename(write_path, path) and not fs.exists(path):
        raise OSError(f"could not create {location}")


def remove_scratch_dir(spark: SparkSession, folder: str) -> None:
    """Recursively delete a directory of intermediate results. Use only on directories the running job created."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
