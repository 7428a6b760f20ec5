"""Hadoop file system helpers for path operations that PySpark does not expose."""

from __future__ import annotations

import os
import uuid
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_OBJECT_STORES = ("s3", "s3a", "gs")


def hadoop_path(spark: SparkSession, location: str) -> JavaObject:
    """Convert a location to a Hadoop ``Path``."""
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(location))


def file_system(spark: SparkSession, location: str) -> JavaObject:
    """Return the Hadoop ``FileSystem`` for a location."""
    return hadoop_path(spark, location).getFileSystem(spark._jsc.hadoopConfiguration())


def full_uri(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI of a location, with its scheme and absolute path."""
    return (
        file_system(spark, location)
        .makeQualified(hadoop_path(spark, location))
        .toString()
    )


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at a location."""
    return file_system(spark, location).exists(hadoop_path(spark, location))


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether a location is a file."""
    return file_system(spark, location).isFile(hadoop_path(spark, location))


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths of the files and directories that match a glob pattern."""
    statuses = file_system(spark, pattern).globStatus(hadoop_path(spark, pattern)) or []
    return [status.getPath().toString() for status in statuses]


def make_folder(spark: SparkSession, location: str) -> None:
    """Create a directory if it does not exist."""
    file_system(spark, location).mkdirs(hadoop_path(spark, location))


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small file into a string."""
    with closing(
        file_system(spark, location).open(hadoop_path(spark, location))
    ) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text_atomically(spark: SparkSession, location: str, text: str) -> None:
    """Atomically create or replace a small file, so readers see either the old or the new content.

    Object stores expose an upload only once it is complete. Elsewhere, a temporary file is renamed over the target.
    """
    fs = file_system(spark, location)
    target = hadoop_path(spark, location)
    scheme = fs.getUri().getScheme()
    if scheme == "file":
        # Skip the sidecar checksum file, which could not be replaced atomically with the data file.
        fs = fs.getRawFileSystem()
    write_path = (
        target
        if scheme in _OBJECT_STORES
        else target.suffix(f".{uuid.uuid4().hex}.draft")
    )
    with closing(fs.create(write_path, True)) as stream:
        stream.write(text.encode())
    if scheme == "file":
        os.replace(write_path.toUri().getPath(), target.toUri().getPath())
    elif write_path is not target:
        hadoop = spark._jvm.org.apache.hadoop.fs
        options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf()).rename(
            write_path, target, options
        )
