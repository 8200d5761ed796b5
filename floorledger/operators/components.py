"""Connected components of arbitrary graphs using randomised contraction (Bögeholz et al., 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floorledger.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return one row per ``node`` with its ``component``, given a two-column DataFrame of undirected ``edges``.

    Each component is identified by one of its nodes. Nodes that have only self-loops are omitted.

    Each iteration maps every node to the minimum of its closed neighbourhood, ordered by a reseeded hash,
    and drops the resulting self-loops. This shrinks even a long chain by a constant factor, so the number
    of iterations is logarithmic in the size of the largest component. Neighbours are aggregated rather
    than collected into a list, so a high-degree node costs no more than its edges.
    """
    edges = materialize(edges.toDF("a", "b").filter("a != b"))
    mappings: list[DataFrame] = []
    while not edges.isEmpty():
        mapping = materialize(_find_min_neighbours(edges, seed=len(mappings)))
        mappings.append(mapping)
        edges = materialize(_contract_edges(edges, mapping))

    labels = edges.selectExpr("a AS node", "b AS component")
    for mapping in reversed(mappings):
        target_labels = labels.toDF("target", "component")
        labels = mapping.join(target_labels, "target", "left").selectExpr(
            "node", "coalesce(component, target) AS component"
        )
    return labels


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    min_endpoint = f"least(struct(xxhash64({seed}, a) AS draw, a AS node), struct(xxhash64({seed}, b) AS draw, b AS node))"
    candidates = edges.selectExpr(
        "explode(array(a, b)) AS node", f"{min_endpoint} AS offer"
    )
    return candidates.groupBy("node").agg(F.expr("min(offer).node AS target"))


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    remapped = edges.join(mapping.toDF("a", "new_a"), "a").join(
        mapping.toDF("b", "new_b"), "b"
    )
    return (
        remapped.selectExpr("least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b")
        .filter("a != b")
        .distinct()
    )
