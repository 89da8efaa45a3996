"""Manage checkpoints and intermediate results on storage shared by all executors."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Self

from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

Store = Callable[[DataFrame], DataFrame]

_setup_lock = threading.Lock()
_collector: ContextVar[Store] = ContextVar("collector", default=lambda df: df)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, made ready for checkpoints.

    Only a session that runs on one machine may leave the setting out; it gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_SETTING, None)
    with _setup_lock:
        if sc.getCheckpointDir() is None:
            if not configured_dir and not sc.master.startswith("local"):
                raise RuntimeError(
                    f"Set {CHECKPOINT_DIR_SETTING} to a folder that every executor can reach."
                )
            sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="wagescope-"))
    return configured_dir or sc.getCheckpointDir()


def new_run_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage, where it survives executor loss, and truncate its lineage."""
    ensure_checkpoint_dir(df.sparkSession)
    return _collector.get()(df.checkpoint())


def checkpoint_and_release_shuffles(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` and delete its upstream shuffle files, which Spark would keep until garbage collection."""
    checkpointed_df = checkpoint(df)
    executed_rdd = df._jdf.queryExecution().toRdd()
    # Spark only cleans up dependencies it has already resolved; toDebugString() forces it to resolve them.
    executed_rdd.toDebugString()
    executed_rdd.cleanShuffleDependencies(True)
    return checkpointed_df


class CheckpointScope:
    """Track a loop's checkpoints so they do not accumulate. Use as a context manager to delete any left on exit."""

    def __init__(self, spark: SparkSession):
        self._spark, self._folders = spark, {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        for checkpointed_df in list(self._folders):
            self.release(checkpointed_df)

    def keep(self, df: DataFrame) -> DataFrame:
        """Checkpoint ``df`` with ``checkpoint_and_release_shuffles`` and track the result in this scope."""
        return self._own(checkpoint_and_release_shuffles(df))

    @contextmanager
    def collecting(self) -> Iterator[None]:
        """Track every checkpoint that the current thread creates inside the ``with`` block."""
        token = _collector.set(self._own)
        try:
            yield
        finally:
            _collector.reset(token)

    def release(self, checkpointed_df: DataFrame) -> None:
        """Delete a checkpoint tracked by this scope."""
        fs, hadoop_path = _resolve_hadoop_path(
            self._spark, self._folders.pop(checkpointed_df)
        )
        fs.delete(hadoop_path, True)

    def _own(self, df: DataFrame) -> DataFrame:
        self._folders[df] = (
            df._jdf.queryExecution().analyzed().rdd().getCheckpointFile().get()
        )
        return df


class RollingCheckpoint:
    """Checkpoint successive versions of an RDD, retaining only the latest."""

    def __init__(self, spark: SparkSession):
        self._spark, self._marked = spark, []

    def mark(self, rdd: RDD) -> None:
        """Mark ``rdd`` to be checkpointed by the next job that computes it."""
        rdd.checkpoint()
        self._marked.append(rdd)

    def prune(self) -> None:
        """Delete older checkpoints if the latest has been written."""
        while len(self._marked) > 1 and self._marked[-1].isCheckpointed():
            self._delete_oldest()

    def clear(self) -> None:
        """Delete all checkpoints."""
        while self._marked:
            self._delete_oldest()

    def _delete_oldest(self) -> None:
        if checkpoint_path := self._marked.pop(0).getCheckpointFile():
            fs, hadoop_path = _resolve_hadoop_path(self._spark, checkpoint_path)
            fs.delete(hadoop_path, True)


def store(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet, which is far smaller than a checkpoint for wide rows and allows column pruning."""
    return materialize_parquet(df, new_run_path(df.sparkSession, "intermediate"))


def materialize_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and read it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a function like ``store`` that writes to a new temporary directory, which is deleted on exit."""
    temp_dir = new_run_path(spark, "temporary")
    try:
        yield lambda df: materialize_parquet(df, f"{temp_dir}/{uuid.uuid4().hex}")
    finally:
        fs, hadoop_path = _resolve_hadoop_path(spark, temp_dir)
        fs.delete(hadoop_path, True)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI that is unambiguous across machines and libraries.

    A path without a scheme resolves to the cluster's default file system, and a relative path to its working directory.
    """
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def path_exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or directory exists. Supports any file system that the session can access."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def find_files(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def replace_file(spark: SparkSession, source: str, target: str) -> None:
    """Move ``source`` to ``target``, overwriting any existing file. Atomic where the file system supports it."""
    sc, (_, dst), (_, src) = (
        spark.sparkContext,
        _resolve_hadoop_path(spark, target),
        _resolve_hadoop_path(spark, source),
    )
    hadoop = sc._jvm.org.apache.hadoop.fs
    options = sc._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    hadoop.FileContext.getFileContext(
        src.toUri(), sc._jsc.hadoopConfiguration()
    ).rename(src, dst, options)


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    sc = spark.sparkContext
    hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()), hadoop_path
