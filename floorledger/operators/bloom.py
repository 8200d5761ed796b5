"""A size-bounded Bloom filter that is built and probed using only DataFrame functions.

All bits of a key lie in one 64-bit word, so a probe is one hash and one lookup (Putze, Sanders and Singler, 2007).
"""

import math
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floorledger.sources.scratch import materialize

MAX_FILTER_BYTES = 64 << 20
BLOCK_WORDS = 512
BLOCK_BYTES = 8 * BLOCK_WORDS
_BITS_PER_KEY = 4
# Keys per word. The false positive rate is about 0.5% at the target load and about 50% at the maximum load.
_WANTED_LOAD, _HIGHEST_LOAD = 4, 32


@dataclass(frozen=True)
class BloomFilter:
    """A bit array of ``n_words`` 64-bit words, stored as rows of a ``block`` index and its ``words``."""

    blocks: DataFrame
    n_words: int

    @classmethod
    def of(cls, keys: DataFrame, n_keys: int, max_bytes: int) -> "BloomFilter | None":
        """Build a filter of at most ``max_bytes`` over single-column ``keys``. Return None if empty or saturated."""
        n_words = BLOCK_WORDS * min(
            math.ceil(n_keys / _WANTED_LOAD / BLOCK_WORDS), max_bytes // BLOCK_BYTES
        )
        if not 0 < n_keys <= _HIGHEST_LOAD * n_words:
            return None
        word_index, mask = _get_word_index_and_mask(keys[0], n_words)
        zero_words = keys.sparkSession.range(n_words).selectExpr(
            "id AS word", "0L AS bits"
        )
        words = (
            zero_words.union(keys.select(word_index, mask))
            .groupBy("word")
            .agg(F.bit_or("bits").alias("bits"))
        )
        sorted_words = F.sort_array(F.collect_list(F.struct("word", "bits")))["bits"]
        return cls(
            words.groupBy(_get_block_index(F.col("word")).alias("block")).agg(
                sorted_words.alias("words")
            ),
            n_words,
        )

    def split(self, df: DataFrame, key: Column) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into possible matches and non-matches without a shuffle. ``key`` must have the filter's type."""
        word_index, mask = _get_word_index_and_mask(key, self.n_words)
        stored_word = F.get(
            self.blocks["words"], (word_index % BLOCK_WORDS).cast("int")
        )
        might_contain = (self.blocks["block"] == _get_block_index(word_index)) & (
            stored_word.bitwiseAND(mask) == mask
        )
        blocks = F.broadcast(self.blocks)
        return df.join(blocks, might_contain, "left_semi"), df.join(
            blocks, might_contain, "left_anti"
        )


def split_by_bloom_filter(
    df: DataFrame, keys: DataFrame, n_keys: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches and non-matches on the columns of ``keys``, which has at most ``n_keys`` rows.

    Neither is shuffled. All rows are possible matches if the filter saturates or the key types (and so hashes) differ.
    """
    if not n_keys:
        return df.limit(0), df
    key_hash = F.xxhash64(*keys.columns)
    bloom = BloomFilter.of(keys.select(key_hash), n_keys, MAX_FILTER_BYTES)
    if bloom is None or df.select(*keys.columns).dtypes != keys.dtypes:
        return df, df.limit(0)
    return replace(bloom, blocks=materialize(bloom.blocks)).split(df, key_hash)


def _get_word_index_and_mask(key: Column, n_words: int) -> tuple[Column, Column]:
    """Return a key's word index and its bitmask within that word, derived from disjoint bits of a single hash."""
    key_hash = F.xxhash64(key)
    positions = (
        F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_KEY)
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in positions
    )
    return F.shiftrightunsigned(key_hash, 6 * _BITS_PER_KEY) % n_words, reduce(
        lambda acc, x: acc.bitwiseOR(x), bits
    )


def _get_block_index(word_index: Column) -> Column:
    return F.call_function("div", word_index, F.lit(BLOCK_WORDS))
