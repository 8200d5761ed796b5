"""Near-duplicate detection using an inverted-index join on MinHash signature coordinates.

1. Collapse documents with identical shingle sets into one node, identified by their smallest ID.
2. Index each node by every (coordinate, value) in its signature, then apply prefix filtering: two nodes that meet
   the collision threshold must share one of their rarest keys, so only those keys are kept.
3. Choose the most central node of each posting list as its leader. Lists with the same leader form a neighbourhood.
4. Compare each node with its best leader only. This resolves most of a duplicate group in linear time.
5. In neighbourhoods that still have multiple groups, compare nodes outside the largest group with all members.
6. Merge the linked groups into connected components.

Steps 4 and 5 run in tiles of bounded size, which count collisions and verify each edge on the full shingle sets.
They emit one edge per merge rather than all pairs. Candidates are not capped, so the cost of step 5 is the number
of nodes outside a neighbourhood's largest group times the neighbourhood's size.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from floorledger.functions.expressions import aliased_exprs
from floorledger.llm.columns import WHITE_SPACE, batch_udf
from floorledger.llm.lookups import join_sparse, materialize_lookup
from floorledger.llm.minhash import MinHash, Tile
from floorledger.operators.components import connected_components
from floorledger.operators.skew import as_lookup, get_shuffle_partitions
from floorledger.sources.scratch import materialize

# Block sizes, measured in shingles plus signature keys. A tile is two blocks; larger neighbourhoods get more tiles.
SMALL_BLOCK, LARGE_BLOCK = 20_000, 1_000_000


def find_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    Text is tokenized on ASCII whitespace, with ASCII letters lowercased. Documents with similar shingle sets are
    linked. ``component_id`` is the smallest ``doc_id`` in the connected component, and that document is kept.

    Null, empty or blank text has no shingles and is never linked. Rows with a null ``doc_id`` are excluded from
    matching and kept with a null component. Rows that share a ``doc_id`` are all returned, and may be linked
    transitively through one another. Other columns are ignored.
    """
    sketches_df = _with_node_ids(materialize(_compute_sketches(docs, minhash)))
    members_df = materialize(
        _build_neighbourhoods(
            materialize(
                _select_prefix_keys(sketches_df.filter("node = doc_id"), minhash)
            )
        )
    )
    texts_df = materialize(_get_member_texts(members_df, docs))
    leader_edges_df = materialize(
        _similarity_join(_assign_to_best_leaders(members_df), texts_df, minhash).toDF(
            "node", "group"
        )
    )
    group_edges_df = _similarity_join(
        _with_minority_probes(members_df, leader_edges_df), texts_df, minhash
    )

    component_id = F.coalesce("component_id", "node")
    return sketches_df.join(
        materialize_lookup(_assign_component_ids(leader_edges_df, group_edges_df)),
        "node",
        "left",
    ).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        F.col("doc_id").eqNullSafe(component_id).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Remove rows whose ``doc_id`` is marked as a duplicate by ``find_near_duplicates``, preserving all columns."""
    duplicate_ids_df = (
        find_near_duplicates(docs, minhash).filter("NOT kept").select("doc_id")
    )
    return join_sparse(docs, duplicate_ids_df, "doc_id", "left_anti")


def _compute_sketches(docs: DataFrame, minhash: MinHash) -> DataFrame:
    def sketch_batch(texts: pa.Array) -> list[tuple]:
        shingle_sets = map(minhash.shingles, texts.to_pylist())
        return [
            (
                len(shingles),
                xxhash.xxh3_128_digest(shingles),
                minhash.signature(shingles),
            )
            for shingles in shingle_sets
        ]

    sketch_udf = batch_udf(
        "n_shingles long, set_digest binary, signature array<long>",
        lambda: sketch_batch,
    )
    sketches_df = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        sketch_udf(F.col("text").cast("binary")).alias("s"),
    )
    return sketches_df.select("doc_id", "s.*").withColumn(
        "set_digest",
        F.when(
            F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0), F.col("set_digest")
        ),
    )


def _with_node_ids(sketches_df: DataFrame) -> DataFrame:
    by_digest = sketches_df.filter("set_digest IS NOT NULL").groupBy("set_digest")
    duplicates_df = (
        by_digest.agg(F.min("doc_id").alias("node"), F.count("*").alias("rows"))
        .filter("rows > 1")
        .drop("rows")
    )
    return sketches_df.join(
        materialize_lookup(duplicates_df), "set_digest", "left"
    ).withColumn("node", F.coalesce("node", "doc_id"))


def _select_prefix_keys(nodes_df: DataFrame, minhash: MinHash) -> DataFrame:
    """Select the prefix ``keys`` of each node that can meet the collision threshold. Any match must share one.

    Keys unique to a node are the rarest, so they count towards the prefix length but are not returned.
    """
    postings_df = _find_shared_postings(nodes_df.select("node", "signature"))
    sorted_lists_df = postings_df.groupBy("node").agg(
        F.sum("length").alias("centrality"),
        F.sort_array(F.collect_set(F.struct("length", "key"))).alias("lists"),
    )
    prefix_length = F.array_size("lists") - minhash.min_collisions + 1
    prefix_keys = F.slice("lists.key", 1, prefix_length).alias("keys")
    weights_df = nodes_df.groupBy("node").agg(
        (F.max("n_shingles") + minhash.coordinates).alias("weight")
    )
    return (
        sorted_lists_df.filter(prefix_length > 0)
        .select("node", "centrality", prefix_keys)
        .join(weights_df, "node")
    )


def _find_shared_postings(nodes_df: DataFrame) -> DataFrame:
    """Return ``key``, ``node`` and list ``length`` for postings in multi-entry lists, shuffling the keys once.

    To avoid skew, only the first posting of each key in a batch is sent to that key's task, with a partial count.
    Even a hot key shared by a third of all nodes therefore arrives as few rows. The remaining postings are rare;
    they are spread across partitions and joined with the list lengths afterwards.
    """

    def count_keys_per_batch(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch["signature"].flatten().to_numpy()
            _, first_indices, counts = np.unique(
                keys, return_index=True, return_counts=True
            )
            partial_counts = np.zeros(len(keys), np.int32)
            partial_counts[first_indices] = counts
            node_ids = np.repeat(
                batch["node"].to_numpy(), batch["signature"].value_lengths().to_numpy()
            )
            yield pa.record_batch(
                {"key": keys, "node": node_ids, "count": partial_counts}
            )

    # Sort so that a retried task produces the same batches.
    postings_df = nodes_df.sortWithinPartitions("node").mapInArrow(
        count_keys_per_batch, "key long, node long, count int"
    )
    list_length = F.sum("count").over(
        Window.partitionBy("key", F.expr("IF(count = 0, node, NULL)"))
    )
    shared_df = materialize(
        postings_df.withColumn("length", list_length).filter("length != 1")
    )
    lengths_df = as_lookup(
        shared_df.filter("count > 1").select("key", "length").distinct()
    )
    remaining_df = shared_df.filter("count = 0").select("key", "node")
    return (
        shared_df.filter("count > 0")
        .drop("count")
        .union(remaining_df.join(lengths_df, "key"))
    )


def _build_neighbourhoods(prefixes_df: DataFrame) -> DataFrame:
    """Return one row per ``leader`` and ``node`` in its posting lists. ``best`` is the node's most central leader."""
    postings_df = prefixes_df.select(
        "node", "weight", "centrality", F.explode("keys").alias("key")
    )
    posting_lists_df = postings_df.groupBy("key").agg(
        F.max(F.struct("centrality", F.col("node").alias("leader"))).alias("head"),
        F.count("*").alias("length"),
    )
    postings_with_leader_df = postings_df.join(
        as_lookup(posting_lists_df.filter("length > 1")), "key"
    )
    leaders_df = postings_with_leader_df.groupBy("node", "weight").agg(
        F.collect_set("head").alias("heads")
    )
    return leaders_df.selectExpr(
        "node",
        "weight",
        "array_max(heads).leader AS best",
        "explode(heads.leader) AS leader",
    )


def _get_member_texts(members_df: DataFrame, docs: DataFrame) -> DataFrame:
    texts_df = docs.select(F.col("doc_id").cast("long").alias("node"), "text")
    member_texts_df = join_sparse(
        texts_df, members_df.select("node").distinct(), "node", "left_semi"
    )
    return member_texts_df.filter(F.col("text").rlike(f"[^{WHITE_SPACE}]")).distinct()


def _assign_to_best_leaders(members_df: DataFrame) -> DataFrame:
    """Assign each node to its best leader's neighbourhood, with that leader as the only probe."""
    return members_df.filter("leader IN (best, node)").selectExpr(
        "*", "node AS group", "node = leader AS probe"
    )


def _with_minority_probes(
    members_df: DataFrame, leader_edges_df: DataFrame
) -> DataFrame:
    """Add each member's group, and mark members outside the neighbourhood's highest-weight group as probes.

    If all members share another best leader, the neighbourhood is a subset of that leader's and is skipped.
    """
    member_groups_df = members_df.join(leader_edges_df, "node", "left").withColumn(
        "group", F.coalesce("group", "node")
    )
    unresolved_df = (
        member_groups_df.groupBy("leader", "group")
        .agg(
            *aliased_exprs(
                weight="sum(weight)", lowest="min(best)", highest="max(best)"
            )
        )
        .groupBy("leader")
        .agg(
            *aliased_exprs(
                heaviest="max(struct(weight, group)).group", groups="count(*)"
            ),
            *aliased_exprs(lowest="min(lowest)", highest="max(highest)"),
        )
        .filter("groups > 1 AND (lowest < highest OR lowest = leader)")
    )
    candidates_df = member_groups_df.join(as_lookup(unresolved_df), "leader")
    return materialize(
        candidates_df.selectExpr(
            "leader", "node", "weight", "group", "group != heaviest AS probe"
        )
    )


def _similarity_join(
    members_df: DataFrame, texts_df: DataFrame, minhash: MinHash
) -> DataFrame:
    """Compare each neighbourhood's probes with all its members, and return (``found``, ``probing``) group edges."""

    def join_tile(table: pa.Table) -> pa.Table:
        indexed_docs = np.flatnonzero(table["posted"].to_numpy())
        tile = Tile(
            minhash, table["text"].to_pylist(), table["group"].to_numpy(), indexed_docs
        )
        edges = [
            edge
            for probe in np.flatnonzero(table["probe"].to_numpy())
            for edge in tile.link(probe)
        ]
        matched_groups, probe_groups = np.array(edges, np.int64).reshape(-1, 2).T
        return pa.table({"found": matched_groups, "probing": probe_groups})

    tiles_df = _assign_tiles(members_df).join(texts_df, "node")
    tiles_df = tiles_df.select(
        "leader", "group", F.col("text").cast("binary").alias("text"), F.inline("tiles")
    )
    return tiles_df.groupBy("leader", "first_block", "second_block").applyInArrow(
        join_tile, "found long, probing long"
    )


def _assign_tiles(members_df: DataFrame) -> DataFrame:
    """Hash-partition each neighbourhood into probe blocks, then non-probe blocks, and list each node's ``tiles``.

    A tile pairs a probe block with a later block. Probes within the same block are compared with each other in the
    tile that pairs it with the first non-probe block.
    """
    is_probe, weight = F.col("probe"), F.col("weight")
    target_blocks = math.ceil(math.sqrt(get_shuffle_partitions(members_df)))
    block_counts_df = members_df.groupBy("leader").agg(
        _weight_to_blocks(F.sum(F.when(is_probe, weight)), target_blocks).alias(
            "probe_blocks"
        ),
        _weight_to_blocks(F.sum(F.when(~is_probe, weight)), target_blocks).alias(
            "other_blocks"
        ),
    )
    probe_blocks = F.col("probe_blocks")
    other_blocks = F.col("other_blocks")
    node_hash = F.xxhash64("node")
    assigned_df = members_df.join(
        as_lookup(block_counts_df.filter((probe_blocks > 0) & (other_blocks > 0))),
        "leader",
    ).withColumn(
        "block",
        F.when(is_probe, F.pmod(node_hash, probe_blocks)).otherwise(
            probe_blocks + F.pmod(node_hash, other_blocks)
        ),
    )
    block = F.col("block")
    paired_blocks = F.array_remove(
        F.sequence(
            F.lit(0),
            F.when(is_probe, probe_blocks + other_blocks).otherwise(probe_blocks) - 1,
        ),
        block,
    )
    tiles = F.transform(
        paired_blocks,
        lambda paired_block: F.struct(
            F.least(block, paired_block).alias("first_block"),
            F.greatest(block, paired_block).alias("second_block"),
            (block < paired_block).alias("probe"),
            ((block > paired_block) | (paired_block == probe_blocks)).alias("posted"),
        ),
    )
    return assigned_df.select("leader", "node", "group", tiles.alias("tiles"))


def _weight_to_blocks(weight: Column, target_blocks: int) -> Column:
    """Return the block count. Blocks stay small until every task has a tile, then grow up to ``LARGE_BLOCK``."""
    weight = F.coalesce(weight, F.lit(0))
    return F.greatest(
        F.ceil(weight / LARGE_BLOCK),
        F.least(F.ceil(weight / SMALL_BLOCK), F.lit(target_blocks)),
    )


def _assign_component_ids(
    leader_edges_df: DataFrame, group_edges_df: DataFrame
) -> DataFrame:
    """Return each linked ``node`` with its ``component_id``, running connected components on inter-group edges only."""
    leaders_df = leader_edges_df.select(F.col("group").alias("node")).distinct()
    components_df = materialize(
        connected_components(
            group_edges_df.union(leader_edges_df.join(leaders_df, "node", "left_semi"))
        )
    )
    self_edges_df = leaders_df.union(components_df.select("node")).selectExpr(
        "node", "node AS group"
    )
    labelled_df = materialize(
        leader_edges_df.union(self_edges_df)
        .join(components_df.toDF("group", "component"), "group", "left")
        .select("node", F.coalesce("component", "group").alias("component"))
        .distinct()
    )
    component_ids_df = labelled_df.groupBy("component").agg(
        F.min("node").alias("component_id")
    )
    return labelled_df.join(as_lookup(component_ids_df), "component").select(
        "node", "component_id"
    )
