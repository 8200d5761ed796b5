"""Tests that a sparse join matches a regular join with the broadcast, Bloom filter and shuffle strategies."""

import pytest
from pyspark.sql import functions as F

from floorledger.llm.bloom import BLOCK_BYTES, BloomFilter
from floorledger.llm.lookups import (
    MAX_BROADCAST_BYTES_KEY,
    MAX_FILTER_BYTES_KEY,
    join_sparse,
)
from tests.llm.support import make_documents_df, table
from tests.support import to_multiset, get_physical_plan

JOIN_STRATEGIES = {
    "broadcast": (1 << 20, 0),
    "filtered": (-1, BLOCK_BYTES),
    "shuffled": (-1, 0),
}


@pytest.mark.parametrize("how", ["inner", "left_semi", "left_anti"])
@pytest.mark.parametrize("way", JOIN_STRATEGIES)
def test_each_strategy_matches_regular_join(shuffling, way, how):
    for config_key, limit in zip(
        (MAX_BROADCAST_BYTES_KEY, MAX_FILTER_BYTES_KEY), JOIN_STRATEGIES[way]
    ):
        shuffling.conf.set(config_key, limit)
    df = make_documents_df(
        shuffling,
        [(doc_id, "x") for doc_id in [*range(-500, 500), *[3] * 50, 4, None, None]],
    )
    df = df.withColumn("doc_id", F.col("doc_id").cast("int")).selectExpr(
        "1 AS block", "*"
    )
    # Use enough keys that many unmatched rows pass the Bloom filter as false positives.
    lookup_df = table(
        shuffling,
        "doc_id long",
        [(doc_id,) for doc_id in [*range(-300, 30_000, 3), 3, 2**40, None]],
    )

    joined_df = join_sparse(df, lookup_df, "doc_id", how)
    plan = get_physical_plan(joined_df)
    assert ("BroadcastHashJoin" in plan, "SortMergeJoin" in plan) == (
        way != "shuffled",
        way != "broadcast",
    )
    assert how == "inner" or joined_df.columns == df.columns
    assert to_multiset(joined_df.select("doc_id", "text")) == to_multiset(
        df.join(lookup_df, "doc_id", how).select("doc_id", "text")
    )


def test_rejects_left_outer_join(spark):
    with pytest.raises(ValueError, match="cannot be filtered"):
        join_sparse(spark.range(1), spark.range(1), "id", "left")


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(300_000)
    candidates_df, unmatched_df = BloomFilter.of(
        spark.range(20_000), 20_000, 1 << 20
    ).split(df, df["id"])
    assert candidates_df.filter("id < 20000").count() == 20_000
    assert 0.99 * 280_000 < unmatched_df.count() == 300_000 - candidates_df.count()


def test_bloom_filter_respects_size_limit_and_is_skipped_when_ineffective(spark):
    bloom = BloomFilter.of(spark.range(20_000), 20_000, 3 * BLOCK_BYTES - 1)
    assert sum(8 * len(row.words) for row in bloom.blocks.collect()) == 2 * BLOCK_BYTES
    assert BloomFilter.of(spark.range(20_000), 20_000, BLOCK_BYTES) is None
    assert BloomFilter.of(spark.range(0), 0, BLOCK_BYTES) is None
