"""Folders on any Hadoop file system: committed sub-folders (those holding Spark's ``_SUCCESS`` marker), and moving files."""

from __future__ import annotations

from collections.abc import Container

from pyspark.sql import SparkSession


def committed_subfolders(spark: SparkSession, path: str, prefix: str, known: Container[str] = ()) -> list[str]:
    """Names after ``prefix`` of the sub-folders of ``path`` whose write committed, sorted.

    Those in ``known`` are taken without a look into their folders.
    """
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    found = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix):
            if name[len(prefix):] in known or fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                found.append(name[len(prefix):])
    return sorted(found)


def existing_folders(spark: SparkSession, paths: list[str]) -> list[str]:
    """Those of ``paths`` that are folders."""
    path, conf = spark.sparkContext._jvm.org.apache.hadoop.fs.Path, spark.sparkContext._jsc.hadoopConfiguration()
    statuses = ((p, path(p).getFileSystem(conf).globStatus(path(p))) for p in paths)
    return [p for p, found in statuses if found and found[0].isDirectory()]


def matching_files(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Names of the files in ``folder`` that match a glob pattern."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    files = path(folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(s.getPath().getName() for s in files.globStatus(path(f"{folder}/{pattern}")) or () if s.isFile())


def move_files(spark: SparkSession, source: str, target: str, names: list[str]) -> None:
    """Move files between two folders; one whose name is taken in ``target`` stays."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    files = path(source).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files.mkdirs(path(target))
    for name in names:
        if not files.exists(path(f"{target}/{name}")):
            files.rename(path(f"{source}/{name}"), path(f"{target}/{name}"))
