"""Column expressions shared by the corpus operators."""

from collections.abc import Callable, Iterator, Sequence
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

WHITE_SPACE = " \t\n\x0b\x0c\r"
SLICE_BYTES = 1 << 20
# By default, batches can reach 64 MB, and both Spark and the Python worker hold several copies in memory.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 7 * SLICE_BYTES // 2

BatchFunction = Callable[[pa.Array], Sequence]


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return F.coalesce("text", F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def document_key() -> Column:
    """Build the ``document`` join key, which matches a result to its text even if ``doc_id`` is null or duplicated."""
    return F.struct(
        F.col("doc_id").alias("doc_id"), F.xxhash64("text").alias("text_hash")
    ).alias("document")


def batch_udf(
    return_type: str, make_batch_fn: Callable[[], BatchFunction]
) -> Callable[[Column], Column]:
    """Create a UDF that applies a Python function to Arrow batches.

    ``make_batch_fn`` is called once per task. The function it returns receives slices of at most ``SLICE_BYTES``,
    or a single larger value. Sets ``BATCH_SETTING`` on the session if it is not already set.
    """
    conf = SparkSession.active().conf
    if conf.get(BATCH_SETTING, None) is None:
        conf.set(BATCH_SETTING, BATCH_BYTES)
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def evaluate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batch_fn = make_batch_fn()
        for batch in batches:
            for values in _iter_slices(batch):
                yield pa.array(batch_fn(values), arrow_type)

    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it for each use of its result.
    return F.arrow_udf(evaluate, spark_type).asNondeterministic()


def _iter_slices(values: pa.Array) -> Iterator[pa.Array]:
    if values.nbytes <= SLICE_BYTES or len(values) <= 1:
        yield values
    else:
        yield from _iter_slices(values[: len(values) // 2])
        yield from _iter_slices(values[len(values) // 2 :])
