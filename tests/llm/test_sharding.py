"""Tests that sharding gives balanced shards with contiguous slots for any graph, and cuts few edges."""

import random
from collections import defaultdict

from floorledger.llm.sharding import assign_shards, link_by_column, write_shards
from tests.llm.support import make_documents_df, table
from tests.support import to_multiset


def assert_balanced_and_contiguous(assignments: list, n_shards: int) -> None:
    slots_by_shard = defaultdict(list)
    for row in assignments:
        slots_by_shard[row.shard].append(row.slot)
    sizes = [len(slots_by_shard[shard]) for shard in range(n_shards)]
    assert sum(sizes) == len(assignments) and max(sizes) - min(sizes) <= 1
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_colocates_duplicates_and_splits_oversized_groups(shuffling, tmp_path):
    texts = (
        ["hot"] * 100
        + [f"pair {i // 2}" for i in range(40)]
        + [str(i) for i in range(155)]
    )
    rows = [*enumerate([*texts, "", None, None]), (7, "hot"), (None, "hot")]
    docs_df = make_documents_df(shuffling, rows).selectExpr("*", "-1 AS shard")
    assignments_df = assign_shards(docs_df, link_by_column(docs_df, "text"), shards=7)

    assignments = assignments_df.collect()
    assert to_multiset(row[:2] for row in assignments) == to_multiset(rows)
    assert_balanced_and_contiguous(assignments, 7)
    assert (
        len(
            {
                (row.text, row.shard)
                for row in assignments
                if str(row.text).startswith("pair")
            }
        )
        == 20
    )
    assert (
        max(
            to_multiset(
                (row.shard,) for row in assignments if row.text == "hot"
            ).values()
        )
        >= 35
    )

    write_shards(docs_df, assignments_df, str(tmp_path / "shards"))
    written_df = shuffling.read.parquet(str(tmp_path / "shards")).select(
        "doc_id", "text", "shard", "slot"
    )
    assert (
        to_multiset(written_df)
        - to_multiset(
            (row.doc_id, row.text, row.shard, row.slot) for row in assignments
        )
    ).total() == 1


def test_swaps_between_full_shards_reduce_edge_cut(spark):
    rng = random.Random(4)
    edges = [
        (node, rng.randrange(node % 2, 400, 2)) for node in range(400) for _ in range(2)
    ]
    degenerate_edges = [(1, 1), (1, None), (1, 999), edges[0]]
    docs_df = make_documents_df(spark, [(node, "") for node in range(400)])
    assignments = assign_shards(
        docs_df,
        table(spark, "a long, b long", edges + degenerate_edges),
        shards=2,
        max_passes=3,
    ).collect()

    assert_balanced_and_contiguous(assignments, 2)
    shard_by_doc_id = {row.doc_id: row.shard for row in assignments}
    assert sum(shard_by_doc_id[a] != shard_by_doc_id[b] for a, b in edges) < 0.33 * len(
        edges
    )


def test_supports_more_shards_than_documents(spark):
    docs_df = make_documents_df(spark, [(1, "a"), (2, "a")])
    assert_balanced_and_contiguous(
        assign_shards(
            docs_df, link_by_column(docs_df, "text"), shards=5, max_passes=1
        ).collect(),
        5,
    )
