"""Directory and marker file utilities for any Hadoop-compatible file system."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Spark's own _SUCCESS file can be disabled, and is written before the output has been validated.
_COMPLETE_MARKER = "_COMPLETE"

# Matches Spark output: part files, partition directories, markers and checksums.
_SPARK_OUTPUT_GLOB = "{part-*,*=*,_*,.*.crc,.spark-staging-*}"

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def _hadoop_class(spark: SparkSession, class_name: str):
    return getattr(spark._jvm, f"org.apache.hadoop.fs.{class_name}")


def _resolve_path(spark: SparkSession, path: str):
    """Return the Hadoop FileSystem and Path objects for a path string."""
    hadoop_path = _hadoop_class(spark, "Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def file_sizes(spark: SparkSession, folder: str, pattern: str) -> dict[str, int]:
    """Map file name to size in bytes for the files in a directory that match a glob pattern."""
    fs, hadoop_path = _resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return {}
    statuses = fs.listStatus(hadoop_path, _hadoop_class(spark, "GlobFilter")(pattern))
    return {
        status.getPath().getName(): status.getLen()
        for status in statuses
        if status.isFile()
    }


def address(spark: SparkSession, path: str) -> str:
    """Return the path as a fully qualified URI, which resolves the same way on every node."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def check_replaceable(spark: SparkSession, path: str) -> None:
    """Raise if the path contains anything but Spark output, so a typo cannot overwrite data."""
    fs, hadoop_path = _resolve_path(spark, path)
    if not fs.exists(hadoop_path):
        return
    output_filter = _hadoop_class(spark, "GlobFilter")(_SPARK_OUTPUT_GLOB)
    if len(fs.listStatus(hadoop_path, output_filter)) < len(fs.listStatus(hadoop_path)):
        raise FileExistsError(f"{path} holds files that are not an earlier result.")


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Create the marker file indicating that the directory has been fully written."""
    fs, marker_path = _resolve_path(spark, f"{folder}/{_COMPLETE_MARKER}")
    fs.create(marker_path, True).close()


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether the directory contains the completion marker."""
    return exists(spark, f"{folder}/{_COMPLETE_MARKER}")


def shared_root(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, which must be accessible to all executors.

    A local session without one falls back to a temporary directory that is deleted on exit.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise ValueError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
        )
    temp_dir = tempfile.mkdtemp(prefix="plyworks-")
    fs, hadoop_path = _resolve_path(spark, temp_dir)
    fs.deleteOnExit(hadoop_path)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Generate a unique path under the shared checkpoint directory."""
    return f"{shared_root(spark)}/{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch directories created inside a `with` block when it exits.

    Write or collect results inside the block, since a lazy DataFrame may still read from them.
    """
    with ExitStack() as stack:
        stack.callback(_scope.reset, _scope.set(stack))
        yield


class ScratchFolder:
    """A temporary directory for intermediate results.

    It is deleted when its own `with` block, the enclosing `scratch_scope` or the application
    exits, whichever comes first.
    """

    def __init__(self, spark: SparkSession):
        self.path = new_scratch_path(spark, "scratch")
        self._file_system, self._location = _resolve_path(spark, self.path)
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)
        if scope := _scope.get():
            scope.callback(self.remove)

    def __enter__(self) -> "ScratchFolder":
        return self

    def __exit__(self, *error) -> None:
        self.remove()

    def remove(self) -> None:
        """Delete the directory to free space early. Call only once nothing will read it again."""
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)
