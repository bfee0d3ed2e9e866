"""Replacing earlier outputs safely.

A job that rewrites its output (the report, deduplicated copies, the
quarantine split) replaces only a folder that it wrote itself: every
folder written through ``replace_output`` has a marker file beside it, and
a folder without one is never overwritten.  The marker is written before
the data and outlives the folder, so a job that was stopped while writing
can be run again.  Spark's file sources skip files whose names start with
``_``, so readers of the parent folder never see the marker.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import SparkSession

MARKER = "_WRITTEN_BY_COLLISION_ANALYTICS."


class ForeignOutputError(FileExistsError):
    """The output folder exists and was not written by this library."""


def hadoop_path(spark: SparkSession, path: str):
    """The file system that holds ``path``, the path in it, and the JVM."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def claim(spark: SparkSession, path: str) -> None:
    """Mark ``path`` as this library's; raise if it exists without the marker."""
    fs, folder, jvm = hadoop_path(spark, path)
    marker = jvm.org.apache.hadoop.fs.Path(folder.getParent(), MARKER + folder.getName())
    if fs.exists(marker):
        return
    if fs.exists(folder):
        raise ForeignOutputError(f"refusing to replace {path}: it was not written by collision_analytics")
    fs.create(marker, True).close()


def replace_output(spark: SparkSession, path: str, write: Callable[[str], None]) -> str:
    """Run ``write(path)`` (an overwrite) only if ``path`` is ours or absent."""
    claim(spark, path)
    write(path)
    return path
