"""Shared storage utilities for small control files and for scratch tables that survive executor loss."""

import atexit
import shutil
import tempfile
import uuid
from contextlib import suppress
from threading import Lock
from typing import Self

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

_scratch_root_lock = Lock()
_scratch_roots: dict[str, str] = {}


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``, so any storage that Spark can read is supported."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def is_directory(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists and is a directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def ensure_directory(spark: SparkSession, path: str) -> str:
    """Create a directory if it does not exist, and return its fully qualified path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    return fs.makeQualified(hadoop_path).toString()


def get_directory_size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under a directory, recursively."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small control file as text."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small control file."""
    write_bytes(spark, path, text.encode())


def get_checkpoint_root(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names. Only a single-machine session may go without one."""
    sc = spark.sparkContext
    with _scratch_root_lock:
        configured_dir = (
            spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        )
        if configured_dir:
            return configured_dir.rstrip("/")
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        temp_dir = tempfile.mkdtemp(prefix="chartloom-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        sc.setCheckpointDir(temp_dir)
        return sc.getCheckpointDir()


def resolve_output_dir(spark: SparkSession, output: str | None, job: str) -> str:
    """Return ``<output>/<job>``, or a unique directory under the checkpoint root if no ``output`` is given."""
    return (
        f"{output}/{job}"
        if output
        else f"{get_checkpoint_root(spark)}/chartloom/{job}-{uuid.uuid4().hex}"
    )


def _remove_scratch_dir(store, located) -> None:
    """Delete a scratch directory created by this process. It is left behind if the JVM has already shut down."""
    with suppress(Py4JError, OSError):
        store.delete(located, True)


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in this process's scratch directory (under the checkpoint root, deleted on exit)."""
    root = get_checkpoint_root(spark)
    with _scratch_root_lock:
        if root not in _scratch_roots:
            _scratch_roots[root] = f"{root}/chartloom/scratch-{uuid.uuid4().hex}"
            atexit.register(
                _remove_scratch_dir, *_resolve_hadoop_path(spark, _scratch_roots[root])
            )
    return f"{_scratch_roots[root]}/{uuid.uuid4().hex}"


def materialize_at(frame: DataFrame, path: str) -> DataFrame:
    """Write ``frame`` as Parquet to ``path``, which must not exist yet, and read it back."""
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def stage(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` in scratch storage to truncate its lineage and give the planner accurate size stats."""
    return materialize_at(frame, new_scratch_path(frame.sparkSession))


class RollingCheckpoint:
    """Checkpoints the state of an iterative computation, deleting each checkpoint once the next is written."""

    def __init__(self) -> None:
        self._current: str | None = None

    def advance(self, state_df: DataFrame) -> DataFrame:
        """Checkpoint ``state_df`` and return it. DataFrames returned by earlier calls can no longer be read."""
        spark = state_df.sparkSession
        previous_path, self._current = self._current, new_scratch_path(spark)
        checkpointed_df = materialize_at(state_df, self._current)
        if previous_path:
            _remove_scratch_dir(*_resolve_hadoop_path(spark, previous_path))
        return checkpointed_df


class ScratchSpace:
    """Context manager that stages a computation's intermediate tables and deletes them on exit.

    Tables are written to a new subdirectory of ``under`` if given, or under the checkpoint root otherwise.
    """

    def __init__(self, spark: SparkSession, under: str | None = None) -> None:
        self._spark = spark
        self._folder = (
            f"{under}/_scratch-{uuid.uuid4().hex}" if under else new_scratch_path(spark)
        )

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        _remove_scratch_dir(*_resolve_hadoop_path(self._spark, self._folder))

    def new_path(self) -> str:
        """Return a unique scratch path for the caller to write a table to."""
        return f"{self._folder}/{uuid.uuid4().hex}"

    def stage(self, frame: DataFrame) -> DataFrame:
        """Materialize ``frame`` and return it. The result is readable until the ``with`` block exits."""
        frame.write.parquet(path := self.new_path())
        return self._spark.read.schema(frame.schema).parquet(path)

    def keep(self, path: str, destination: str) -> None:
        """Move a scratch directory to a permanent ``destination``, which must not exist yet."""
        (fs, src_path), (_, dst_path) = _resolve_hadoop_path(
            self._spark, path
        ), _resolve_hadoop_path(self._spark, destination)
        fs.mkdirs(dst_path.getParent())
        if fs.exists(dst_path) or not fs.rename(src_path, dst_path):
            raise OSError(f"Could not move {path} to {destination}.")
