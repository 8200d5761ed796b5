"""Line-level deduplication of long boilerplate lines shared by many documents. Uses only DataFrame functions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floorledger.llm.columns import (
    WHITE_SPACE,
    ascii_lower,
    document_key,
    text_or_empty,
)
from floorledger.llm.lookups import join_sparse, materialize_lookup
from floorledger.sources.scratch import materialize


def drop_repeated_lines(
    docs: DataFrame, min_length: int = 40, min_documents: int = 5
) -> DataFrame:
    """Return every row of ``docs`` with repeated lines removed from ``text``, adding ``n_lines`` and ``n_dropped``.

    Text is split on line feeds, and lines are compared after trimming whitespace and lowercasing ASCII letters.
    A line of at least ``min_length`` characters that occurs in at least ``min_documents`` documents is kept only
    in the one with the largest ``doc_id``. Lines are counted by 128-bit hash, with partial aggregation before the
    shuffle, so very common lines do not cause skew.

    Null or empty text counts as one empty line and is returned unchanged. Rows that share a ``doc_id`` count as
    one document and are all returned. Rows with a null ``doc_id`` are not counted, but still have repeated lines
    removed. Other columns pass through, except that existing ``n_lines`` and ``n_dropped`` columns are replaced.
    """
    lines_df = materialize(_hash_lines(docs, min_length))
    repeated_lines_df = (
        lines_df.groupBy("line_hash")
        .agg(
            F.count_distinct("document.doc_id").alias("documents"),
            F.max("document.doc_id").alias("keeper"),
        )
        .filter(F.col("documents") >= min_documents)
    )
    dropped_positions_df = (
        join_sparse(lines_df, repeated_lines_df, "line_hash")
        .filter(~F.col("document.doc_id").eqNullSafe(F.col("keeper")))
        .groupBy("document")
        .agg(F.collect_set("position").alias("dropped"))
    )
    keyed_df = docs.drop("n_lines", "n_dropped").select(
        document_key(), F.struct("*").alias("row")
    )
    return _reassemble_documents(
        keyed_df.join(materialize_lookup(dropped_positions_df), "document", "left")
    )


def _hash_lines(docs: DataFrame, min_length: int) -> DataFrame:
    lines_df = docs.select(document_key(), "text").select(
        "document",
        F.posexplode_outer(F.split(text_or_empty(), "\n")).alias("position", "line"),
    )
    trimmed_df = lines_df.withColumn(
        "line", F.btrim("line", F.lit(WHITE_SPACE))
    ).filter(F.length("line") >= min_length)
    line_hash = F.unhex(F.left(F.sha2(ascii_lower(F.col("line")), 256), F.lit(32)))
    return trimmed_df.select("document", "position", line_hash.alias("line_hash"))


def _reassemble_documents(df: DataFrame) -> DataFrame:
    df = df.select(
        "row",
        "dropped",
        F.split(F.coalesce("row.text", F.lit("")), "\n").alias("lines"),
    )
    dropped_positions = F.col("dropped")
    lines = F.col("lines")
    text = F.when(dropped_positions.isNull(), F.col("row.text")).otherwise(
        _join_remaining_lines(lines, dropped_positions)
    )
    return df.select(
        F.col("row").withField("text", text).alias("row"),
        F.array_size(lines).cast("long").alias("n_lines"),
        F.coalesce(F.array_size(dropped_positions), F.lit(0))
        .cast("long")
        .alias("n_dropped"),
    ).select("row.*", "n_lines", "n_dropped")


def _join_remaining_lines(lines: Column, dropped_positions: Column) -> Column:
    remaining_positions = F.array_except(
        F.sequence(F.lit(0), F.array_size(lines) - 1), dropped_positions
    )
    return F.array_join(
        F.transform(remaining_positions, lambda position: lines[position]), "\n"
    )
