"""Tests for near-duplicate detection against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np

from floorledger.llm import near_dedup
from floorledger.llm.minhash import MinHash, Tile
from floorledger.llm.near_dedup import find_near_duplicates
from tests.llm.support import make_documents_df, generate_text
from tests.support import to_multiset


def brute_force_dedup(rows: list[tuple]) -> list[tuple]:
    def get_shingles(text):
        words = (text or "").encode().lower().split()
        return {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        }

    shingle_sets = {
        doc_id: get_shingles(text) for doc_id, text in rows if doc_id is not None
    }
    components = {doc_id: {doc_id} for doc_id in shingle_sets}
    for (a, shingles_a), (b, shingles_b) in combinations(shingle_sets.items(), 2):
        if shingles_a and 100 * len(shingles_a & shingles_b) >= 75 * len(
            shingles_a | shingles_b
        ):
            components |= dict.fromkeys(
                components[a] | components[b], components[a] | components[b]
            )
    min_ids = {doc_id: min(component) for doc_id, component in components.items()}
    return [
        (
            doc_id,
            len(get_shingles(text)),
            min_ids.get(doc_id),
            doc_id == min_ids.get(doc_id),
        )
        for doc_id, text in rows
    ]


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(0, len(words), 4)] = rng.choice(["x", "y"])
    return " ".join(words)


def make_edge_case_corpus() -> list[tuple]:
    rng = random.Random(5)
    base = generate_text(rng, 80)
    prefix = generate_text(rng, 60)
    long_text = generate_text(rng, 30_000)
    chain_words = generate_text(rng, 200).split()
    unique_words = [f"w{i}" for i in range(30)]
    texts = [
        *[base] * 40,
        # Many of these are not similar enough to the base text, so they are linked only transitively or not at all.
        *(apply_random_edits(rng, base, rng.randint(1, 6)) for _ in range(200)),
        *(f"{prefix} {generate_text(rng, rng.randint(4, 25))}" for _ in range(60)),
        # A chain of overlapping windows where the first and last do not overlap.
        *(" ".join(chain_words[start : start + 60]) for start in range(0, 140, 7)),
        # One pair exactly at the Jaccard threshold and one just below it.
        *(
            " ".join(unique_words[start:end])
            for start, end in ((0, 8), (0, 7), (10, 21), (10, 19))
        ),
        *(
            long_text,
            apply_random_edits(rng, long_text, 300),
            "Two\x0bWords",
            "two  words",
            "two words",
            "É",
            "é",
            "",
            " \n",
            None,
            None,
        ),
    ]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    return [*rows, rows[50], rows[-1], (None, base), (None, None)]


def test_components_match_brute_force_across_multiple_tiles(shuffling, monkeypatch):
    monkeypatch.setattr(near_dedup, "LARGE_BLOCK", 4_000)
    rows = make_edge_case_corpus()
    assert to_multiset(
        find_near_duplicates(make_documents_df(shuffling, rows).repartition(3))
    ) == to_multiset(brute_force_dedup(rows))


def test_collision_counts_are_binomial_and_exceed_match_threshold():
    minhash = MinHash()
    samples = np.random.default_rng(1).integers(
        1 << 64, size=(3_000, 80), dtype=np.uint64
    )
    counts = np.array(
        [
            (minhash.signature(hashes[:70]) == minhash.signature(hashes[10:])).sum()
            for hashes in samples
        ]
    )
    assert abs(counts.mean() - 72) < 0.3 and abs(counts.var() - 18) < 1.5
    assert 48 <= minhash.min_collisions < counts.min()


def test_tile_emits_one_edge_per_merge_and_none_within_a_component():
    tile = Tile(MinHash(), [b"a b c"] * 100, np.arange(100) // 2, np.arange(100))
    assert len([edge for probe in range(100) for edge in tile.link(probe)]) == 49
