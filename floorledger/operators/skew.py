"""Helpers for joins on skewed keys."""

from pyspark.sql import DataFrame


def as_lookup(aggregate: DataFrame) -> DataFrame:
    """Prepare an aggregate for a join on its grouping key, so that a hot key on the other side can be split.

    Spark splits a skewed partition only when both sides of the join come directly from a shuffle. An
    aggregate is already partitioned by its key and would not be shuffled again. ``coalesce`` discards
    that partitioning without moving any rows. A lookup that turns out to be small is still broadcast.
    """
    return aggregate.coalesce(get_shuffle_partitions(aggregate))


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
