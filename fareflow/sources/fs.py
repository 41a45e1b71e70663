"""File-system checks through Hadoop's FileSystem API.

Paths may be local, HDFS or object-store URIs, so existence checks and renames
go through the same Hadoop client Spark uses for reading and writing.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def _files_below(fs, hpath) -> list:
    found, folders = [], [hpath] if fs.exists(hpath) else []
    while folders:
        for status in fs.listStatus(folders.pop()):
            if status.isDirectory():
                folders.append(status.getPath())
            else:
                found.append(status)
    return found


def folder_version(spark: SparkSession, path: str) -> str:
    """A text that changes when a file at or below ``path`` is added, removed or rewritten.

    It lists names, lengths and modification times; a missing path gives an empty text.
    """
    fs, hpath = _fs_path(spark, path)
    if not fs.exists(hpath):
        return ""
    return repr(sorted((str(f.getPath()), f.getLen(), f.getModificationTime()) for f in _files_below(fs, hpath)))


def data_files(spark: SparkSession, path: str) -> dict[str, str]:
    """The files that Spark reads from the table at ``path``: each URI with its length and modification time."""
    fs, hpath = _fs_path(spark, path)
    root = fs.makeQualified(hpath).toUri().toString()
    files = {f.getPath().toUri().toString(): f"{f.getLen()}@{f.getModificationTime()}" for f in _files_below(fs, hpath)}
    return {uri: version for uri, version in files.items()
            if not any(part.startswith((".", "_")) and "=" not in part for part in uri[len(root):].split("/"))}


def folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly below ``path``, sorted; none if it is missing."""
    fs, hpath = _fs_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(f.getPath().getName() for f in fs.listStatus(hpath) if f.isDirectory())


def is_committed(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a completed Spark write (its ``_SUCCESS`` marker exists)."""
    return path_exists(spark, path.rstrip("/") + "/_SUCCESS")


def is_file(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists and is a single file rather than a folder."""
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isFile())
