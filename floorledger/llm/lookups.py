"""Lookup join helpers that choose between a broadcast join and a shuffle join based on the lookup's measured size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from floorledger.llm.bloom import BloomFilter
from floorledger.sources.scratch import materialize

MAX_BROADCAST_BYTES_KEY = "spark.floorledger.llm.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 16 << 20
MAX_FILTER_BYTES_KEY = "spark.floorledger.llm.maxFilterBytes"
DEFAULT_FILTER_BYTES = 64 << 20


def materialize_lookup(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared scratch storage and apply :func:`broadcast_if_small`."""
    return broadcast_if_small(materialize(df))


def broadcast_if_small(materialized_df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the uncompressed size is within the limit set by ``MAX_BROADCAST_BYTES_KEY``.

    Deciding before the join starts avoids shuffling the other side, which is often the whole corpus. A larger
    lookup gives the same result through a shuffle join, where Spark can split skewed keys.
    """
    return (
        F.broadcast(materialized_df)
        if _fits_broadcast(materialized_df)
        else materialized_df
    )


def join_sparse(
    df: DataFrame, lookup_df: DataFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    """Join a large ``df`` to a lookup that few of its rows match, using ``inner``, ``left_semi`` or ``left_anti``.

    The lookup is materialized, and broadcast if small enough. Otherwise a Bloom filter of its keys, limited in size
    by ``MAX_FILTER_BYTES_KEY``, is broadcast and only rows that pass it are shuffled; an anti join then reads ``df``
    twice. If there are too many keys for the filter, all rows are shuffled. Every strategy gives the same result.
    """
    if how not in ("inner", "left_semi", "left_anti"):
        raise ValueError(f"A {how!r} join cannot be filtered.")
    materialized_df = materialize(lookup_df)
    # Joining by column name would move the join key ahead of the other columns.
    join_condition = (
        join_key if how == "inner" else df[join_key] == materialized_df[join_key]
    )
    if _fits_broadcast(materialized_df):
        return df.join(F.broadcast(materialized_df), join_condition, how)
    max_bytes = int(
        materialized_df.sparkSession.conf.get(
            MAX_FILTER_BYTES_KEY, str(DEFAULT_FILTER_BYTES)
        )
    )
    bloom = BloomFilter.of(
        materialized_df.select(join_key), materialized_df.count(), max_bytes
    )
    if bloom is None:
        return df.join(materialized_df, join_condition, how)
    candidates_df, unmatched_df = bloom.split(
        df, df[join_key].try_cast(materialized_df.schema[join_key].dataType)
    )
    joined_df = candidates_df.join(materialized_df, join_condition, how)
    return joined_df.union(unmatched_df) if how == "left_anti" else joined_df


def _fits_broadcast(df: DataFrame) -> bool:
    max_bytes = int(
        df.sparkSession.conf.get(MAX_BROADCAST_BYTES_KEY, str(DEFAULT_BROADCAST_BYTES))
    )
    size_bytes = (
        df.select(F.struct("*").alias("row"))
        .agg(F.sum(_estimate_bytes(F.col("row"), df.schema)))
        .first()[0]
    )
    return (size_bytes or 0) <= max_bytes


def _estimate_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate the in-memory size of a value within a row, in bytes."""
    slot_bytes = F.lit(8).cast("long")
    if isinstance(data_type, StructType):
        return sum(
            (_estimate_bytes(value[field.name], field.dataType) for field in data_type),
            slot_bytes * 2,
        )
    if isinstance(data_type, ArrayType):
        array_bytes = F.aggregate(
            value,
            slot_bytes * 3,
            lambda acc, x: acc + _estimate_bytes(x, data_type.elementType),
        )
        return F.coalesce(array_bytes, slot_bytes)
    if isinstance(data_type, StringType | BinaryType):
        return F.coalesce(slot_bytes * 2 + F.octet_length(value), slot_bytes)
    return slot_bytes
