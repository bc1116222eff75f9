"""Helpers for resolving and listing folders on the cluster's shared file system."""

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Make Spark write a _SUCCESS marker regardless of the cluster default.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session is in local mode, where all tasks share the same disk and memory."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder that is accessible to all executors and survives executor loss.

    The setting is optional only in local mode, which falls back to a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not is_local_mode(spark):
        raise ValueError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="lapsewatch-"))
    return sc.getCheckpointDir()


def unique_name(prefix: str) -> str:
    """Append a random suffix to ``prefix`` to avoid collisions between runs."""
    return f"{prefix}_{uuid.uuid4().hex[:16]}"


def new_run_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder, for jobs without an explicit output location."""
    return f"{get_shared_folder(spark).rstrip('/')}/{unique_name(prefix)}"


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including its scheme."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toString()


def make_folder(spark: SparkSession, location: str) -> str:
    """Create the folder if it does not exist, and return its path."""
    file_system, path = _resolve_hadoop_path(spark, location)
    file_system.mkdirs(path)
    return location


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the paths under ``folder`` that match a glob pattern, sorted by name."""
    file_system, path = _resolve_hadoop_path(
        spark, re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", folder) + "/" + pattern
    )
    return sorted(
        status.getPath().toString() for status in file_system.globStatus(path) or ()
    )


def completed_folders(spark: SparkSession, parent: str, pattern: str) -> list[str]:
    """List the matching subfolders that contain a ``_SUCCESS`` marker."""
    return [
        marker.rpartition("/")[0]
        for marker in glob_paths(spark, parent, f"{pattern}/_SUCCESS")
    ]


def get_folder_size_bytes(spark: SparkSession, location: str) -> int:
    """Return the total size in bytes of all files under the folder."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.getContentSummary(path).getLength()


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
