"""Tests for exact deduplication, checked against a dictionary-based reference implementation."""

import random
from collections import defaultdict
from hashlib import sha256

import pytest

from floorledger.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    tree_merge,
)
from tests.llm.support import make_documents_df, table
from tests.support import to_multiset, get_physical_plan


@pytest.mark.parametrize("fan_in", [2, 8])
def test_keeps_longest_text_and_breaks_ties_by_smallest_id(shuffling, fan_in):
    rng = random.Random(3)
    texts = [
        "".join(rng.choices("aé🎲 \t\x0b ", k=rng.randrange(5))) for _ in range(400)
    ]
    texts += [None, None, "a" * 300_000, "a " * 300_000, *["hot"] * 200]
    rows = list(zip(rng.sample(range(-(2**61), 2**61), len(texts)), texts))
    rows += [rows[0], (2**63 - 1, "z"), (-(2**63), "z")]
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[b"".join((text or "").encode().split())].append(
            (-len(text or ""), doc_id)
        )
    expected = [
        (
            doc_id,
            min(group)[1],
            len(group),
            doc_id == min(group)[1],
            sha256(normalized_text).hexdigest(),
        )
        for normalized_text, group in groups.items()
        for _, doc_id in group
    ]

    actual_df = find_exact_duplicates(
        make_documents_df(shuffling, [*rows, (None, "z ")]).repartition(7), fan_in
    )
    assert to_multiset(actual_df) == to_multiset(
        [*expected, (None, None, 1, True, sha256(b"z").hexdigest())]
    )


def test_deduplication_preserves_distinct_texts_and_all_columns(spark):
    expected_rows = [(2, "a  b"), (3, ""), (5, "ab"), (5, "its own"), (None, "ab")]
    docs_df = make_documents_df(spark, [*expected_rows, (1, "a b"), (4, None)])
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert to_multiset(deduplicated_df.select("doc_id", "text")) == to_multiset(
        expected_rows
    )
    assert drop_exact_duplicates(make_documents_df(spark, [])).isEmpty()


def test_tree_merge_has_logarithmic_depth_and_handles_hash_collisions(spark):
    # Simulate a hash collision: two fingerprints with the same digest but different verification bytes.
    fingerprint_a = bytes(43) + b"\1"
    fingerprint_b = bytes(44)
    rows = [
        (leaf, (fingerprint_a, fingerprint_b)[leaf % 2], 1, leaf) for leaf in range(9)
    ]
    merged_df = tree_merge(
        table(spark, "leaf int, fingerprint binary, characters int, doc_id long", rows),
        fan_in=3,
    )
    assert (
        get_physical_plan(merged_df).partition("\n\n")[0].count("FlatMapGroupsInArrow")
        == 2
    )
    assert to_multiset(merged_df) == to_multiset(
        [(fingerprint_a, 0, 5), (fingerprint_b, 1, 4)]
    )
