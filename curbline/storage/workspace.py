"""Shared scratch space that survives executor loss.

All data is stored under ``spark.checkpoint.dir``. If that is unset, a local session uses a
temporary directory for the lifetime of the process; a cluster session raises an error, because a
local directory on one node is not accessible from the others.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from curbline.storage.files import join_path, resolve_hadoop_path, write_table

CHECKPOINT_SETTING = "spark.checkpoint.dir"

Stage = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in single-process local mode."""
    return spark.sparkContext.master.split("[")[0] == "local"


def get_shared_root(spark: SparkSession) -> str:
    """Return the root scratch directory, which is accessible to all executors."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    return Path(_get_local_root().name).as_uri()


def new_work_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared root, so that concurrent runs do not collide."""
    return join_path(get_shared_root(spark), f"{purpose}-{uuid.uuid4().hex}")


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, truncating the lineage."""
    spark_context = rows.sparkSession.sparkContext
    if spark_context.getCheckpointDir() is None:
        spark_context.setCheckpointDir(get_shared_root(rows.sparkSession))
    return rows.checkpoint()


def staged(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet in the shared directory.

    Use instead of :func:`checkpoint` for large results that benefit from compression and pruning.
    """
    return _materialize(rows, new_work_folder(rows.sparkSession, "staged"))


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Stage]:
    """Yield a function like :func:`staged` whose tables are deleted when the context exits.

    Each context writes to its own unique directory and deletes only that directory.
    """
    folder = new_work_folder(spark, "scratch")
    try:
        yield lambda rows: _materialize(rows, join_path(folder, uuid.uuid4().hex))
    finally:
        file_system, hadoop_path = resolve_hadoop_path(spark, folder)
        file_system.delete(hadoop_path, True)


def _materialize(rows: DataFrame, folder: str) -> DataFrame:
    """Write a table and clean up its shuffle files without waiting for garbage collection."""
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_SETTING)
    conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        return write_table(rows, folder)
    finally:
        if previous_value != "true":
            conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


@cache
def _get_local_root() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="curbline-", ignore_cleanup_errors=True)
