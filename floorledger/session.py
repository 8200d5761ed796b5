"""Spark session setup and utilities."""

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

Result = TypeVar("Result")

_MAX_OPEN_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"

SETTINGS = {
    # Fail on numeric overflow instead of wrapping around.
    "spark.sql.ansi.enabled": "true",
    # Joins rely on AQE to split partitions skewed by a very large venue, game or file.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Each task writes to only a few month partitions, so concurrent writers avoid a sort.
    _MAX_OPEN_WRITERS_SETTING: "8",
    # Successive builds reuse more generated classes than fit in the default 100-entry cache.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Capturing the Python call site of every column expression makes plans ten times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A daily build runs hundreds of small tasks, each of which would otherwise zero a 64 MB memory page.
    "spark.buffer.pageSize": "4m",
    # No session adds its own artifacts, and looking them up slows compilation of every plan.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def get_session(overrides: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended settings. The master and resources come from ``spark-submit``."""
    return (
        SparkSession.builder.appName("floorledger")
        .config(map={**SETTINGS, **(overrides or {})})
        .getOrCreate()
    )


def enable_concurrent_output_writers(spark: SparkSession) -> None:
    """Set the recommended number of concurrent file writers per task, unless already configured.

    By default, Spark sorts and spills a task's rows before a partitioned write, even if they all belong to one partition.
    """
    if spark.conf.get(_MAX_OPEN_WRITERS_SETTING, None) is None:
        spark.conf.set(_MAX_OPEN_WRITERS_SETTING, SETTINGS[_MAX_OPEN_WRITERS_SETTING])


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run a few independent Spark actions concurrently and return their results in order.

    The threads inherit the caller's job group and tags, so cancelling the caller cancels them too.
    """
    thread_targets = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(max_workers=max(len(thread_targets), 1)) as pool:
        futures = [pool.submit(copy_context().run, action) for action in thread_targets]
        return [future.result() for future in futures]


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from local rows. Reading it does not require a Python worker."""
    if not rows:
        null_exprs = [
            f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
            for field in schema
        ]
        return spark.range(1).selectExpr(*null_exprs).limit(0)
    columns = {
        name: [row[index] for row in rows] for index, name in enumerate(schema.names)
    }
    return spark.createDataFrame(pa.table(columns), schema)
