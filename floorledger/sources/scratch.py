"""Materialize intermediate results to shared storage, where they survive executor loss."""

import atexit
import functools
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from floorledger.sources.filesystem import FileSystem

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the cluster's shared scratch folder."""
    return f"{_scope_folder.get() or _get_application_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, *partition_by: str) -> DataFrame:
    """Write ``df`` to Parquet in shared storage and read it back, so that it is computed only once.

    This truncates the lineage, survives executor loss, allows column pruning downstream, and gives the
    optimizer accurate size statistics, so that it broadcasts the result only when it really is small.
    """
    path = scratch_path(df.sparkSession, "rows")
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Store results materialized within the block in a temporary folder that is deleted on exit.

    Use it around work that commits all its results, so that a long-running application does not leak scratch files.
    """
    parent = _get_application_folder(spark)
    with FileSystem(spark, parent).temporary_folder(parent) as folder:
        token = _scope_folder.set(folder)
        try:
            yield
        finally:
            _scope_folder.reset(token)


def _get_application_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    shared_folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not shared_folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
            )
        shared_folder = _get_local_folder()
    return f"{shared_folder.rstrip('/')}/floorledger-{sc.applicationId}"


@functools.cache
def _get_local_folder() -> str:
    folder = tempfile.mkdtemp(prefix="floorledger-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder
