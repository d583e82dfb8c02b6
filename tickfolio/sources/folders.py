"""Thin wrappers around the Hadoop FileSystem API that resolve the file system from each path."""

from __future__ import annotations

import re
from urllib.parse import SplitResult, urlsplit

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def get_uri(spark: SparkSession, path: str) -> SplitResult:
    """Return the parsed, fully qualified URI of `path`, including its file system scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return urlsplit(fs.makeQualified(hadoop_path).toUri().toString())


def resolve_uri(spark: SparkSession, path: str) -> str:
    """Return the URI of an existing path on its underlying file system, resolving any mount points."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return urlsplit(fs.resolvePath(hadoop_path).toUri().toString()).geturl()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return a fully qualified, unescaped path for the catalog, which resolves relative paths differently."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def count_matches(spark: SparkSession, pattern: str) -> int:
    """Count the paths that match a glob pattern."""
    fs, glob_path = _get_fs_and_path(spark, pattern)
    return len(fs.globStatus(glob_path) or [])


def mark_finished(spark: SparkSession, folder: str) -> None:
    """Create the `_SUCCESS` file that Spark uses to mark a committed write."""
    fs, marker_path = _get_fs_and_path(spark, f"{folder}/_SUCCESS")
    fs.create(marker_path).close()


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a directory. Raise OSError if `new_path` already exists or the rename fails."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if exists(spark, new_path) or not fs.rename(
        hadoop_path, _get_fs_and_path(spark, new_path)[1]
    ):
        raise OSError(f"{path} could not be renamed to {new_path}")


def remove_own(spark: SparkSession, path: str) -> None:
    """Recursively delete a directory. Use only on directories that this application created."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.delete(hadoop_path, True)


def ensure_dir(spark: SparkSession, path: str) -> None:
    """Create a directory if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def create_temp_dir(spark: SparkSession, path: str) -> None:
    """Create a directory that is deleted when the application exits. Raise FileExistsError if `path` exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)


def has_non_spark_files(
    spark: SparkSession, path: str, partition_by: str | None = None
) -> bool:
    """Return whether `path` is a file, or a directory containing anything other than Spark output."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return False
    data_pattern = f"{partition_by}=*" if partition_by else "part-*"
    _, spark_output_glob = _get_fs_and_path(
        spark, f"{path}/{{{data_pattern},_SUCCESS,_temporary,.*.crc,.spark-staging-*}}"
    )
    return len(fs.listStatus(hadoop_path)) > len(fs.globStatus(spark_output_glob) or [])


def list_committed_subdirs(spark: SparkSession, path: str) -> list[str]:
    """Return the names of the immediate subdirectories of `path` that contain a `_SUCCESS` marker."""
    fs, pattern = _get_fs_and_path(spark, f"{path}/*/_SUCCESS")
    marker_paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.globStatus(pattern)
    )
    # Fetch all paths as one string to avoid a JVM round trip per path.
    joined_paths = getattr(spark._jvm, "org.apache.commons.lang3.ArrayUtils").toString(
        marker_paths
    )
    return re.findall(r"([^/]+)/_SUCCESS[,}]", joined_paths)
