"""Helpers for inspecting, creating and renaming paths through the Hadoop FileSystem API."""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession

# Renames are I/O-bound, and a large job writes many part files.
_MAX_CONCURRENT_RENAMES = 32


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether the path exists and is a folder."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isDirectory(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create the folder if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def list_matching_names(spark: SparkSession, folder: str, pattern: str) -> list:
    """Match a regex against the folder's entry names and return the captured groups, as ``re.findall`` does."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    # Fetch the listing as a single string to avoid several JVM calls per entry.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        fs.listStatus(hadoop_path)
    )
    return re.findall(
        rf"/{pattern}[,}}]",
        spark._jvm.org.apache.commons.lang3.ArrayUtils.toString(paths),
    )


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Move a newly written file or folder to its final path, which must not already exist."""
    (fs, src_path), (_, dst_path) = _get_fs_and_path(spark, path), _get_fs_and_path(
        spark, new_path
    )
    if fs.exists(dst_path) or not fs.rename(src_path, dst_path):
        raise OSError(f"{path} could not be renamed to {new_path}")


def change_extensions(
    spark: SparkSession, folder: str, old_ext: str, new_ext: str
) -> None:
    """Change the extension of the folder's newly written part files to match their actual format."""
    stems = list_matching_names(spark, folder, rf"(part-[\w-]+){re.escape(old_ext)}")
    with ThreadPoolExecutor(_MAX_CONCURRENT_RENAMES) as pool:
        list(
            pool.map(
                lambda stem: rename(
                    spark, f"{folder}/{stem}{old_ext}", f"{folder}/{stem}{new_ext}"
                ),
                stems,
            )
        )


def absolute_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, without the URI scheme and host."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().getPath()


def get_scheme(spark: SparkSession, path: str) -> str:
    """Return the URI scheme of the path's file system, such as ``file`` or ``hdfs``."""
    return _get_fs_and_path(spark, path)[0].getUri().getScheme()


def to_stream_path(spark: SparkSession, path: str) -> str:
    """Return a path that a streaming file source accepts: a folder, or a glob for a single file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.isFile(hadoop_path):
        return path
    folder, slash, name = path.rpartition("/")
    return f"{folder}{slash}{{{name}}}"
