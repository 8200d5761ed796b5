"""Checkpointed corpus pipeline runner. An interrupted run resumes after its last completed stage."""

import logging
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from floorledger.llm.tables import read_documents
from floorledger.sources.filesystem import FileSystem
from floorledger.sources.scratch import scratch_scope
from floorledger.sources.table import Table

log = logging.getLogger(__name__)

INPUT = "input"
_LINEAGE_KEY = "made_from"

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]


def run_stages(
    spark: SparkSession, stages: Sequence[Stage], data_dir: str, out_dir: str
) -> dict[str, DataFrame]:
    """Run the stages in order on the documents in ``data_dir`` and return ``INPUT`` and each output, keyed by name.

    Each output is committed atomically to ``out_dir/<name>``, then the stage's scratch files are removed. A stage
    is skipped if its checkpoint has the same lineage: the same data directory, or the same output of the previous
    stage. Data contents and code are not compared, so use a new ``out_dir`` when either changes.
    """
    if len({INPUT, *(name for name, _ in stages)}) <= len(stages):
        raise ValueError(f"Each stage needs a name of its own, other than {INPUT!r}.")
    docs = read_documents(spark, data_dir)
    lineage = [FileSystem(spark, data_dir).absolute(data_dir)]
    results = {INPUT: docs}
    for name, stage in stages:
        path = f"{out_dir}/{name}"
        snapshot = Table(spark, path, StructType()).current()
        if snapshot.notes.get(_LINEAGE_KEY) == lineage:
            log.info("Stage %s was finished by an earlier run.", name)
        else:
            with scratch_scope(spark):
                output = stage(spark, docs, data_dir)
                snapshot = Table(spark, path, output.schema).replace(
                    output, **{_LINEAGE_KEY: lineage}
                )
            log.info("Stage %s is finished.", name)
        results[name] = docs = snapshot.rows()
        lineage = list(snapshot.portable_folders.values())
    return results


def summarize_stages(results: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``documents`` and ``text_bytes`` (null without a text column) totals for each ``stage``, in order."""
    stage_metrics = [
        df.select(
            F.lit(position).alias("position"),
            F.lit(name).alias("stage"),
            F.count("*").alias("documents"),
            (
                F.sum(F.octet_length("text"))
                if "text" in df.columns
                else F.lit(None).cast("long")
            ).alias("text_bytes"),
        )
        for position, (name, df) in enumerate(results.items())
    ]
    return reduce(DataFrame.union, stage_metrics).orderBy("position").drop("position")
