"""Per-task logic for the near-duplicate join: shingling, MinHash signatures and the similarity join within a tile."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
import xxhash

_MAX_CELLS_PER_BATCH = 1 << 20
_VERIFY_BATCH_SIZE = 64


@dataclass(frozen=True)
class MinHash:
    """MinHash configuration: the similarity threshold and signature size.

    Two sets are similar if their Jaccard similarity is at least ``min_percent`` percent. ``miss_rate`` bounds
    the false negative rate: the probability that sets exactly at the threshold have too few signature
    collisions. That probability falls steeply as similarity increases.
    """

    shingle_words: int = 5
    min_percent: int = 75
    coordinates: int = 96
    miss_rate: float = 1e-6
    seed: int = 1

    @cached_property
    def min_collisions(self) -> int:
        """The collision threshold, derived from the binomial CDF to keep false negatives within ``miss_rate``."""
        n, p = self.coordinates, self.min_percent / 100
        cdf = accumulate(math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return max(sum(probability <= self.miss_rate for probability in cdf), 1)

    @cached_property
    def _draws(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        rng = np.random.default_rng(self.seed)
        multipliers, offsets = rng.integers(
            1 << 32, size=(2, self.coordinates, 1), dtype=np.uint32
        )
        return (
            multipliers | 1,
            offsets,
            rng.integers(1 << 64, size=self.coordinates, dtype=np.uint64),
        )

    def shingles(self, text: bytes | None) -> np.ndarray:
        """Return sorted, distinct 64-bit shingle hashes of UTF-8 text. Text shorter than a shingle yields one hash."""
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, (text or b"").lower().split()), np.uint64
        )
        if not len(word_hashes):
            return word_hashes
        shingle_count = max(len(word_hashes) - self.shingle_words + 1, 1)
        hashes = np.zeros(shingle_count, np.uint64)
        for offset in range(len(word_hashes) - shingle_count + 1):
            hashes = (
                hashes + word_hashes[offset : offset + shingle_count]
            ) * np.uint64(0x9E3779B97F4A7C15)
        hashes.sort()
        return hashes[np.append(True, hashes[1:] != hashes[:-1])]

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return one 64-bit key per coordinate, identifying both the coordinate and its minimum-hash shingle."""
        if not len(shingles):
            return np.empty(0, np.int64)
        multipliers, offsets, salts = self._draws
        high_bits = (shingles >> np.uint64(32)).astype(np.uint32)
        batch_size = max(_MAX_CELLS_PER_BATCH // len(high_bits), 1)
        min_indices = [
            (
                multipliers[start : start + batch_size] * high_bits
                + offsets[start : start + batch_size]
            ).argmin(axis=1)
            for start in range(0, self.coordinates, batch_size)
        ]
        return (shingles[np.concatenate(min_indices)] ^ salts).view(np.int64)


class Tile:
    """A bounded set of documents with an inverted index on their signature keys.

    ``groups`` labels documents already known to be connected. Only those in ``indexed_docs`` can be found by a probe.
    """

    def __init__(
        self,
        minhash: MinHash,
        texts: Sequence[bytes],
        groups: np.ndarray,
        indexed_docs: np.ndarray,
    ):
        self._minhash = minhash
        self._groups = groups.copy()
        shingle_sets = [minhash.shingles(text) for text in texts]
        self._signatures = np.stack(
            [minhash.signature(shingles) for shingles in shingle_sets]
        )

        keys = self._signatures[indexed_docs].ravel()
        order = np.argsort(keys)
        self._keys = keys[order]
        self._postings = indexed_docs[order // minhash.coordinates]

        self._sizes = np.array([len(shingles) for shingles in shingle_sets])
        vocabulary, shingle_ids = np.unique(
            np.concatenate(shingle_sets), return_inverse=True
        )
        self._sets = np.split(shingle_ids, np.cumsum(self._sizes)[:-1])
        self._in_probe = np.zeros(len(vocabulary), bool)

    def link(self, probe: int) -> Iterator[tuple[int, int]]:
        """Merge the probe's group with every group containing a similar document, and yield each merged pair.

        The most likely candidates are verified first. Once a group is merged, its remaining members are skipped.
        """
        probe_group = self._groups[probe]
        candidates = self._colliding(probe)
        while len(candidates):
            batch = candidates[:_VERIFY_BATCH_SIZE]
            candidates = candidates[_VERIFY_BATCH_SIZE:]
            for matched_group in set(
                self._groups[self._confirmed(probe, batch)].tolist()
            ):
                self._groups[self._groups == matched_group] = probe_group
                yield matched_group, int(probe_group)
            candidates = candidates[self._groups[candidates] != probe_group]

    def _colliding(self, probe: int) -> np.ndarray:
        """Return documents in other groups that meet the collision threshold, by descending collision count.

        Any such document must appear in one of the probe's shortest posting lists, so only those are merged.
        Keys with longer lists are checked only against the resulting candidates (Li, Lu and Lu, 2008).
        """
        signature = self._signatures[probe]
        min_collisions = self._minhash.min_collisions
        starts = self._keys.searchsorted(signature, "left")
        ends = self._keys.searchsorted(signature, "right")
        short_lists, long_lists = np.split(
            np.argsort(ends - starts), [len(signature) - min_collisions + 1]
        )
        postings = np.concatenate(
            [
                self._postings[start:end]
                for start, end in zip(starts[short_lists], ends[short_lists])
            ]
        )
        counts = np.bincount(postings, minlength=len(self._groups))
        candidates = np.flatnonzero(
            (counts > 0) & (self._groups != self._groups[probe])
        )
        collisions = counts[candidates] + (
            self._signatures[np.ix_(candidates, long_lists)] == signature[long_lists]
        ).sum(axis=1)
        order = np.argsort(-collisions, kind="stable")
        return candidates[order[collisions[order] >= min_collisions]]

    def _confirmed(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        sizes = self._sizes[candidates]
        self._in_probe[self._sets[probe]] = True
        hits = self._in_probe[
            np.concatenate([self._sets[candidate] for candidate in candidates])
        ]
        self._in_probe[self._sets[probe]] = False
        overlap = np.add.reduceat(hits, np.cumsum(sizes) - sizes, dtype=np.int64)
        return candidates[
            100 * overlap
            >= self._minhash.min_percent * (sizes + self._sizes[probe] - overlap)
        ]
