"""Hadoop file system helpers and versioned table directories.

Stored tables are never deleted or overwritten. To replace one, a job writes a new version next to
it, and readers use the latest version that has a commit marker. A job that fails midway therefore
leaves the previous version current, and concurrent jobs cannot conflict.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import SparkSession

VERSION = "version"
_FINISHED = "/_SUCCESS"


def new_version_path(folder: str) -> str:
    """Return a unique version path in a folder that sorts after all earlier versions."""
    return (
        f"{folder}/{VERSION}={datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    )


@contextmanager
def atomic_version(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a new version path for multiple tables, and commit it only if all writes succeed."""
    version_path = new_version_path(folder)
    yield version_path
    marker, fs = _get_path_and_filesystem(spark, f"{version_path}{_FINISHED}")
    fs.create(marker).close()


def list_committed_versions(spark: SparkSession, folders: str) -> list[str]:
    """List the committed version paths under a folder or folder glob, oldest first."""
    markers = matching_paths(spark, f"{folders}/{VERSION}=*{_FINISHED}")
    return sorted(marker.removesuffix(_FINISHED) for marker in markers)


def get_latest_version(spark: SparkSession, folder: str) -> str:
    """Return the path of the latest committed version."""
    versions = list_committed_versions(spark, folder)
    if not versions:
        raise FileNotFoundError(f"nothing has been stored in {folder}")
    return versions[-1]


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths matching a glob pattern, or an empty list if its folder does not exist."""
    path, fs = _get_path_and_filesystem(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(path) or []]


def folder_depth(spark: SparkSession, folder: str) -> int:
    """Return the number of path components from the file system root to a folder."""
    path, fs = _get_path_and_filesystem(spark, folder)
    return fs.makeQualified(path).depth()


def get_folder_uri(spark: SparkSession, folder: str) -> str:
    """Return the folder's URI as it appears in ``_metadata.file_path``, with a trailing slash."""
    path, fs = _get_path_and_filesystem(spark, folder)
    # Reparse the URI to drop an empty authority, as Spark does.
    qualified_path, _ = _get_path_and_filesystem(
        spark, fs.makeQualified(path).toString()
    )
    return f"{qualified_path.toUri().toString()}/"


def is_mounted(spark: SparkSession, folder: str) -> bool:
    """Return whether a folder is on a local disk or shared mount, not HDFS or another store."""
    _, fs = _get_path_and_filesystem(spark, folder)
    return fs.getUri().getScheme() == "file"


def create_folder(spark: SparkSession, folder: str) -> str:
    """Create a folder if it does not exist, and return its fully qualified URI."""
    path, fs = _get_path_and_filesystem(spark, folder)
    fs.mkdirs(path)
    return fs.makeQualified(path).toUri().toASCIIString()


@contextmanager
def staging_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield the name of a new hidden subfolder of ``parent``, and delete the subfolder on exit."""
    name = f"_working-{uuid.uuid4().hex}"
    path, fs = _get_path_and_filesystem(spark, f"{parent}/{name}")
    fs.mkdirs(path)
    try:
        yield name
    finally:
        fs.delete(path, True)


def get_size_bytes(spark: SparkSession, location: str) -> int:
    """Return the size in bytes of a file, or of all files in a folder."""
    path, fs = _get_path_and_filesystem(spark, location)
    return fs.getContentSummary(path).getLength()


def set_ascending_mtimes(spark: SparkSession, files: list[str]) -> None:
    """Set ascending modification times so that a file stream reads the files in this order."""
    for mtime_seconds, location in enumerate(files, 1):
        path, fs = _get_path_and_filesystem(spark, location)
        fs.setTimes(path, 1000 * mtime_seconds, -1)
        if fs.getFileStatus(path).getModificationTime() != 1000 * mtime_seconds:
            raise OSError(
                f"the file system of {location} cannot set modification times"
            )


def _get_path_and_filesystem(spark: SparkSession, location: str) -> tuple:
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path, path.getFileSystem(spark._jsc.hadoopConfiguration())
