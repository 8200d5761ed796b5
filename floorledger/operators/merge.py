"""Merge incoming rows into stored rows by key.

Stored rows are always on the probe side of an anti or semi join against the incoming keys. A batch measured as
``small`` is broadcast, so the stored rows are not shuffled. For a larger batch with a known ``n_rows``, a Bloom
filter is broadcast instead, and only the stored rows that pass it are joined. These use a sort-merge join against
one row per key, which lets Spark split partitions skewed by a hot key.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floorledger.operators.bloom import split_by_bloom_filter
from floorledger.operators.skew import as_lookup
from floorledger.sources.scratch import materialize


@dataclass(frozen=True)
class Merge:
    """A merge, defined by the rows it adds and the stored rows they replace.

    ``bystanders`` holds additional stored rows that are known to match no incoming key and so bypass the joins.
    """

    stored: DataFrame
    added: DataFrame
    incoming_keys: DataFrame
    displaces: Column
    is_broadcast: bool = False
    bystanders: DataFrame | None = None

    @property
    def removed(self) -> DataFrame:
        """The stored rows removed by the merge."""
        return self.stored.join(self.incoming_keys, self.displaces, "left_semi")

    @property
    def kept(self) -> DataFrame:
        """The stored rows retained by the merge."""
        return (
            self._survivors
            if self.bystanders is None
            else self.bystanders.union(self._survivors)
        )

    @property
    def result(self) -> DataFrame:
        """The rows after the merge."""
        return self.kept.unionByName(self.added)

    def split_result(self) -> tuple[DataFrame, DataFrame]:
        """Split the result into the stored rows that need no shuffle and all other rows."""
        if self.is_broadcast:
            return self.kept, self.added
        unshuffled = (
            self.stored.limit(0) if self.bystanders is None else self.bystanders
        )
        return unshuffled, self._survivors.unionByName(self.added)

    @property
    def _survivors(self) -> DataFrame:
        return self.stored.join(self.incoming_keys, self.displaces, "left_anti")


def replace_by_key(
    stored: DataFrame,
    incoming: DataFrame,
    key_columns: Sequence[str],
    unique_keys: bool = False,
    small: bool = False,
    n_rows: int | None = None,
) -> Merge:
    """Remove every stored row that matches an incoming key, and add all incoming rows. Null keys never match.

    Set ``unique_keys`` to skip deduplication when the incoming keys are known to be unique.
    """
    keys = incoming.select(*key_columns)
    unmatched = None
    if small:
        return Merge(
            stored,
            incoming,
            F.broadcast(keys.selectExpr(*_alias_join_keys(key_columns))),
            _build_join_condition(key_columns),
            is_broadcast=True,
        )
    if n_rows and not stored.isEmpty():
        stored, keys, unmatched = _split_match_candidates(stored, keys, n_rows)
    keys = keys.selectExpr(*_alias_join_keys(key_columns))
    lookup = keys if unique_keys else as_lookup(keys.distinct())
    return Merge(
        stored,
        incoming,
        lookup,
        _build_join_condition(key_columns),
        bystanders=unmatched,
    )


def merge_latest_by_key(
    stored: DataFrame,
    incoming: DataFrame,
    key_columns: Sequence[str],
    recency: str,
    keep_ties: bool,
    rivals: Column,
    small: bool = False,
    n_rows: int | None = None,
) -> Merge:
    """For each incoming key, keep the stored or incoming rows with the highest value of the SQL expression ``recency``.

    The result is independent of the order in which batches are merged. With ``keep_ties``, all tied rows
    are kept. Otherwise, ``incoming`` must have one row per key and wins ties, so replays are idempotent.
    ``rivals`` is a cheap pre-filter that must be true for any stored row that could be newer than an incoming one.
    """
    prepare_lookup = F.broadcast if small else as_lookup
    unmatched = None
    if n_rows and not small and not stored.isEmpty():
        stored, unmatched = split_by_bloom_filter(
            stored, incoming.select(*key_columns), n_rows
        )
    latest_incoming = prepare_lookup(
        incoming.groupBy(*map(F.expr, _alias_join_keys(key_columns))).agg(
            F.expr(f"max({recency}) AS _newest")
        )
    )
    newer_stored = stored.filter(rivals).join(
        latest_incoming,
        _build_join_condition(key_columns, f"{recency} > _newest"),
        "left_semi",
    )
    if keep_ties:
        incoming = incoming.join(
            latest_incoming,
            _build_join_condition(key_columns, f"{recency} = _newest"),
            "left_semi",
        )
    added = incoming.join(
        prepare_lookup(
            newer_stored.selectExpr(*_alias_join_keys(key_columns)).distinct()
        ),
        _build_join_condition(key_columns),
        "left_anti",
    )
    is_outdated = _build_join_condition(
        key_columns, f"{recency} {'<' if keep_ties else '<='} _newest"
    )
    return Merge(stored, added, latest_incoming, is_outdated, small, unmatched)


def _split_match_candidates(
    stored: DataFrame, keys: DataFrame, n_keys: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Bloom-filter both sides and return the candidate stored rows, candidate incoming keys and unmatched stored rows."""
    candidate_rows, unmatched = split_by_bloom_filter(stored, keys, n_keys)
    candidate_rows = materialize(candidate_rows)
    candidate_keys, _ = split_by_bloom_filter(
        keys, candidate_rows.select(*keys.columns), candidate_rows.count()
    )
    return candidate_rows, candidate_keys, unmatched


def _alias_join_keys(key_columns: Sequence[str]) -> list[str]:
    return [f"{name} AS _other_{name}" for name in key_columns]


def _build_join_condition(key_columns: Sequence[str], *conditions: str) -> Column:
    return F.expr(
        " AND ".join(
            [*(f"{name} = _other_{name}" for name in key_columns), *conditions]
        )
    )
