"""Re-export of the Bloom filter for sparse joins, shared by the corpus operators and the rest of the library."""

from floorledger.operators.bloom import BLOCK_BYTES, BLOCK_WORDS, BloomFilter

__all__ = ["BLOCK_BYTES", "BLOCK_WORDS", "BloomFilter"]
