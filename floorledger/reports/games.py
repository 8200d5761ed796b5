"""Reports on games, manufacturers and game name variants, built from staged rows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from floorledger.functions.expressions import aliased_exprs
from floorledger.functions.names import normalize_name
from floorledger.operators.components import connected_components
from floorledger.operators.skew import as_lookup, get_shuffle_partitions
from floorledger.sources.scratch import materialize

_VENUE_GAME_KEY = ["venue_code", "egm_description"]
_SEGMENT_LENGTH = 64


def get_top_games(staged: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each venue's top games by revenue, split by manufacturer. Tasks apply the limit before the final shuffle."""
    grouped_games = staged.filter("gmp_sum IS NOT NULL").groupBy(
        *_VENUE_GAME_KEY, "manufacturer"
    )
    rank_window = Window.partitionBy("venue_code").orderBy(
        F.desc("total_revenue"), "egm_description", F.asc_nulls_last("manufacturer")
    )
    return (
        grouped_games.agg(*aliased_exprs(total_revenue="sum(gmp_sum)"))
        .withColumn("revenue_rank", F.row_number().over(rank_window))
        .filter(f"revenue_rank <= {top_n}")
        .select(
            "venue_code",
            "revenue_rank",
            "egm_description",
            "manufacturer",
            "total_revenue",
        )
    )


def find_manufacturer_conflicts(staged: DataFrame) -> DataFrame:
    """Find games that a venue reports under multiple manufacturers; ``is_main`` flags the one with the most rows."""
    manufacturer_stats = materialize(
        staged.filter("manufacturer IS NOT NULL")
        .groupBy(*_VENUE_GAME_KEY, "manufacturer")
        .agg(
            *aliased_exprs(
                row_count="count(*)",
                first_date="min(bus_date)",
                last_date="max(bus_date)",
            )
        )
    )
    conflicts = as_lookup(
        manufacturer_stats.groupBy(_VENUE_GAME_KEY)
        .agg(
            *aliased_exprs(
                makers="count(*)",
                main="min(struct(-row_count, manufacturer)).manufacturer",
            )
        )
        .filter("makers > 1")
    )
    return manufacturer_stats.join(conflicts, _VENUE_GAME_KEY).selectExpr(
        *manufacturer_stats.columns, "manufacturer = main AS is_main"
    )


def group_name_variants(staged: DataFrame) -> DataFrame:
    """Cluster game name variants, using each cluster's most frequent spelling as its canonical name.

    Clusters are the connected components of a graph that links normalized names within an edit distance of 1.
    """
    name_counts = staged.groupBy("egm_description").agg(
        *aliased_exprs(row_count="count(*)")
    )
    normalized_names = name_counts.withColumn("form", normalize_name("egm_description"))
    name_nodes = materialize(
        normalized_names.withColumn("node", F.expr(_digest_sql("form")))
    )
    components = connected_components(
        _build_single_edit_edges(name_nodes.select("node", "form").distinct())
    )
    members = materialize(
        name_nodes.join(components, "node", "left").selectExpr(
            "egm_description", "row_count", "coalesce(component, node) AS component"
        )
    )
    clusters = members.groupBy("component").agg(
        *aliased_exprs(
            canonical_name="min(struct(-row_count, egm_description)).egm_description",
            group_size="count(*)",
        )
    )
    return members.join(as_lookup(clusters), "component").drop("component")


def _build_single_edit_edges(normalized_names: DataFrame) -> DataFrame:
    """Build enough edges to connect all names that are one edit apart, without pairwise comparison.

    A name's blocking keys are the patterns formed by replacing one character with a wildcard or inserting a wildcard.
    Two names share a pattern if and only if they are one edit apart, so it suffices to link each name
    to the pattern's minimum node. The cost is linear in the number of names, however similar they are.
    """
    node_patterns = materialize(
        _hash_wildcard_patterns(
            normalized_names.repartition(
                get_shuffle_partitions(normalized_names), "node"
            )
        )
    )
    shared_patterns = (
        node_patterns.groupBy("pattern")
        .agg(*aliased_exprs(first="min(node)", forms="count(*)"))
        .filter("forms > 1")
    )
    return node_patterns.join(as_lookup(shared_patterns), "pattern").select(
        "node", "first"
    )


def _hash_wildcard_patterns(normalized_names: DataFrame) -> DataFrame:
    """Hash each name's wildcard patterns. The wildcard's ``width`` is 1 for a substitution and 0 for an insertion.

    Each hash combines the short segment containing the wildcard with a digest of the rest of the name, computed
    once per segment. This avoids rehashing a long name in full for each of its characters.
    """
    remainder_hash_sql = _digest_sql(
        f"concat(start, ':', left(form, start), substr(form, start + {_SEGMENT_LENGTH} + width))"
    )
    pattern_hash_sql = _digest_sql(
        "concat(hex(rest), at, ':', left(stretch, at), substr(stretch, at + 1 + width))"
    )
    return (
        normalized_names.selectExpr("*", "explode(array(0, 1)) AS width")
        .filter("width <= length(form)")
        .selectExpr(
            "*",
            f"explode(sequence(0, length(form) - width, {_SEGMENT_LENGTH})) AS start",
        )
        .selectExpr(
            "node",
            "width",
            f"substr(form, start + 1, {_SEGMENT_LENGTH} - 1 + width) AS stretch",
            f"{remainder_hash_sql} AS rest",
        )
        .selectExpr("*", "explode(sequence(0, length(stretch) - width)) AS at")
        .selectExpr("node", f"{pattern_hash_sql} AS pattern")
    )


def _digest_sql(text_sql: str) -> str:
    """Return SQL that hashes a string with SHA-256 truncated to 128 bits, enough to make collisions negligible."""
    return f"unhex(left(sha2({text_sql}, 256), 32))"
