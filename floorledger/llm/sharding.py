"""Sharding that co-locates linked documents using balanced label propagation. Uses only the DataFrame API.

Linked documents are first assigned round-robin. In each pass they move to the shard with most of their
neighbours, subject to quotas (Ugander and Backstrom, 2013). Unlinked documents fill the remaining capacity.
"""

from collections.abc import Iterable
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from floorledger.functions.expressions import aliased_exprs
from floorledger.llm.lookups import broadcast_if_small, materialize_lookup
from floorledger.operators.running import with_running_total
from floorledger.operators.skew import as_lookup
from floorledger.sources.scratch import materialize


def assign_shards(
    docs: DataFrame, links: DataFrame, shards: int, max_passes: int = 5
) -> DataFrame:
    """Add a zero-based ``shard`` and ``slot`` (position within the shard) to every row of ``docs``.

    Shard row counts differ by at most one regardless of the links; a connected component that exceeds a shard's
    capacity is split. ``links`` is an undirected edge list with two id columns. Neighbours never move in the same
    pass, so every move reduces the number of cross-shard edges.

    Duplicate links, self-loops and links to null, unknown or non-unique ids are ignored. Rows with a non-unique
    id still get a slot each. Existing ``shard`` and ``slot`` columns are overwritten. Other columns are preserved
    and carried through the shuffles, so drop the text first and use ``write_shards`` to write it afterwards.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard.")
    nodes = materialize(
        docs.drop("shard", "slot").select(
            F.col("doc_id").alias("node"),
            F.monotonically_increasing_id().alias("serial"),
            F.struct("*").alias("row"),
        )
    )
    base_capacity, remainder = divmod(nodes.count(), shards)
    capacities = [base_capacity + (shard < remainder) for shard in range(shards)]
    edges = materialize(_build_edges(links, nodes))
    placement = materialize(_build_initial_placement(edges, shards))
    for _ in range(max_passes):
        moves = _plan_moves(edges, placement, capacities)
        if moves is None:
            break
        with_targets = placement.join(materialize_lookup(moves), "node", "left")
        placement = materialize(
            with_targets.select(
                "node", "degree", F.coalesce("target", "shard").alias("shard")
            )
        )
    return _assign_slots(nodes, placement, capacities)


def link_by_column(docs: DataFrame, column: str) -> DataFrame:
    """Link each document to the minimum ``doc_id`` with the same non-null value, avoiding all-pairs links."""
    values = docs.select("doc_id", F.col(column).alias("value"))
    groups = values.groupBy("value").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("rows")
    )
    duplicates = values.join(materialize_lookup(groups.filter("rows > 1")), "value")
    return duplicates.filter("doc_id != first_id").select("doc_id", "first_id")


def write_shards(docs: DataFrame, assignments: DataFrame, path: str) -> None:
    """Write the documents to a new Parquet dataset partitioned by ``shard``, with each file sorted by ``slot``.

    ``assignments`` comes from ``assign_shards``. Rows that share a ``doc_id`` all get its lowest (shard, slot).
    """
    join_key = F.struct(F.col("doc_id").alias("doc_id")).alias("key")
    locations = assignments.groupBy(join_key).agg(
        F.min(F.struct("shard", "slot")).alias("place")
    )
    keyed_docs = docs.drop("shard", "slot").select(join_key, F.struct("*").alias("row"))
    sharded_docs = keyed_docs.join(as_lookup(locations), "key").select(
        "row.*", "place.*"
    )
    sharded_docs.orderBy("shard", "slot").write.parquet(path, partitionBy="shard")


def _with_rank(df: DataFrame, *order_by: Column | str) -> DataFrame:
    return with_running_total(df, "rank", F.lit(1), order_by).withColumn(
        "rank", F.col("rank") - 1
    )


def _build_edges(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the distinct valid links in both directions, as ``node`` and ``neighbour``."""
    unique = materialize_lookup(
        nodes.groupBy("node").count().filter("count = 1").select("node")
    )
    pairs = links.toDF("node", "neighbour").filter("node != neighbour")
    valid_pairs = pairs.join(unique, "node", "left_semi").join(
        unique.toDF("neighbour"), "neighbour", "left_semi"
    )
    bidirectional_expr = "inline(array(struct(node, neighbour), struct(neighbour AS node, node AS neighbour)))"
    return valid_pairs.selectExpr(bidirectional_expr).distinct()


def _build_initial_placement(edges: DataFrame, shards: int) -> DataFrame:
    degrees = edges.groupBy("node").agg(F.count("*").alias("degree"))
    shard = (F.col("rank") % shards).cast("int").alias("shard")
    return _with_rank(degrees, F.desc("degree"), F.xxhash64("node"), "node").select(
        "node", "degree", shard
    )


def _count_nodes_per_shard(placement: DataFrame, shards: int) -> list[int]:
    """Return the number of linked documents in each shard."""
    counts = dict(placement.groupBy("shard").count().coalesce(1).collect())
    return [counts.get(shard, 0) for shard in range(shards)]


def _plan_moves(
    edges: DataFrame, placement: DataFrame, capacities: list[int]
) -> DataFrame | None:
    """Return the ``target`` shard of each ``node`` to move in this pass, or None if no improving move is allowed."""
    candidates = materialize(_find_candidate_moves(edges, placement))
    if candidates.isEmpty():
        return None
    loads = _count_nodes_per_shard(placement, len(capacities))
    free_capacity = _long_array_lit(
        capacity - load for capacity, load in zip(capacities, loads)
    )[F.col("target")]
    moves = materialize(_resolve_move_conflicts(candidates, edges, free_capacity))
    quotas = materialize(_compute_move_quotas(moves, free_capacity))
    n_requested, n_allowed = quotas.selectExpr("sum(wanted)", "sum(quota)").first()
    if not n_allowed:
        return None
    if n_allowed < n_requested:
        ranked_moves = _with_rank(moves, "shard", "target", F.desc("gain"), "node")
        moves = ranked_moves.join(
            broadcast_if_small(quotas), ["shard", "target"]
        ).filter("rank < ahead + quota")
    return moves.select("node", "target")


def _find_candidate_moves(edges: DataFrame, placement: DataFrame) -> DataFrame:
    """Find nodes with more neighbours in a ``target`` than in their current ``shard``; ``gain`` is the difference."""
    placement = broadcast_if_small(placement)
    neighbours = placement.select(
        F.col("node").alias("neighbour"), F.col("shard").alias("target")
    )
    votes = (
        edges.join(neighbours, "neighbour")
        .groupBy("node", "target")
        .agg(F.count("*").alias("votes"))
    )
    best_target_expr = "max(struct(votes, xxhash64(node, target), target))"
    return (
        votes.join(placement, "node")
        .groupBy("node", "degree", "shard")
        .agg(
            *aliased_exprs(
                best=best_target_expr, at_home="sum(IF(target = shard, votes, 0))"
            )
        )
        .selectExpr(
            "node", "degree", "shard", "best.target", "best.votes - at_home AS gain"
        )
        .filter("gain > 0")
    )


def _resolve_move_conflicts(
    candidates: DataFrame, edges: DataFrame, free_capacity: Column
) -> DataFrame:
    """Defer one of any two neighbouring candidates, since moving both could just swap their shards.

    The node whose target is full is deferred, or otherwise the one with the higher degree.
    """
    priority = F.struct(free_capacity == 0, "degree", F.xxhash64("node"), "node")
    priorities = broadcast_if_small(candidates.select("node", priority.alias("turn")))
    conflicts = edges.join(priorities, "node").join(
        priorities.toDF("neighbour", "rival_turn"), "neighbour"
    )
    return candidates.join(
        conflicts.filter("rival_turn < turn").select("node").distinct(),
        "node",
        "left_anti",
    )


def _compute_move_quotas(moves: DataFrame, free_capacity: Column) -> DataFrame:
    """Return the requested moves (``wanted``), ``quota`` and rank offset (``ahead``) per ``shard`` and ``target``.

    Swaps leave shard sizes unchanged and are always allowed. Other moves share the target's free capacity. There
    is at most one row per ordered shard pair regardless of corpus size, so a single task computes all quotas.
    """
    flows = (
        moves.groupBy("shard", "target").agg(F.count("*").alias("wanted")).coalesce(1)
    )
    pair_window = Window.partitionBy(
        F.least("shard", "target"), F.greatest("shard", "target")
    )
    swaps = F.when(
        F.count("*").over(pair_window) == 2, F.min("wanted").over(pair_window)
    ).otherwise(0)
    net_moves = F.col("wanted") - F.col("swaps")
    reserved = (
        F.sum(net_moves).over(Window.partitionBy("target").orderBy("shard")) - net_moves
    )
    quota = F.col("swaps") + F.greatest(
        F.least(net_moves, free_capacity - reserved), F.lit(0)
    )
    rank_offset = F.sum("wanted").over(Window.orderBy("shard", "target")) - F.col(
        "wanted"
    )
    return flows.withColumn("swaps", swaps).select(
        *flows.columns, quota.alias("quota"), rank_offset.alias("ahead")
    )


def _assign_slots(
    nodes: DataFrame, placement: DataFrame, capacities: list[int]
) -> DataFrame:
    """Rank all rows, with linked rows first in shard order, and map contiguous rank ranges to shard slots.

    Range ``s`` contains the linked rows of shard ``s``, and range ``shards + s`` the unlinked rows that fill it.
    """
    loads = _count_nodes_per_shard(placement, len(capacities))
    lengths = loads + [capacity - load for capacity, load in zip(capacities, loads)]
    starts = _long_array_lit(accumulate(lengths[:-1], initial=0))
    offsets = _long_array_lit([0] * len(loads) + loads)

    rank, range_id = F.col("rank"), F.col("stretch")
    steps = F.array(
        *(F.lit(1 << bit) for bit in reversed(range(len(lengths).bit_length())))
    )
    search = F.aggregate(
        steps,
        F.lit(0),
        lambda acc, x: F.when(F.get(starts, acc + x) <= rank, acc + x).otherwise(acc),
    )
    ranked = _with_rank(
        nodes.join(broadcast_if_small(placement), "node", "left"),
        F.asc_nulls_last("shard"),
        "node",
        "serial",
    )
    return ranked.withColumn("stretch", search).select(
        "row.*",
        (range_id % len(loads)).alias("shard"),
        (offsets[range_id] + rank - starts[range_id]).alias("slot"),
    )


def _long_array_lit(values: Iterable[int]) -> Column:
    return F.expr(f"array({', '.join(f'{value}L' for value in values)})")
