"""Exact deduplication by merging sorted runs of digests up a binomial tree.

Each input partition is a leaf that sorts its digests into runs. At each level, the runs of ``fan_in`` adjacent
nodes are shuffled and merged into one node, which keeps one record per text. As the node count shrinks, each node
is split into proportionally more lanes (range partitions of the digest space), so every merge, including at the
root, holds about as many records as one leaf. From the leaves on, each text takes at most one record per run,
however many duplicates it has.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floorledger.llm.columns import WHITE_SPACE, text_or_empty
from floorledger.llm.lookups import join_sparse, materialize_lookup
from floorledger.sources.scratch import materialize

# The text's SHA-256, followed by its XXH64 and length as an independent collision check.
FINGERPRINT_BYTES = 32 + 8 + 4
# Fields are big-endian and unsigned so records sort bytewise: by fingerprint, with the canonical row first.
RECORD = np.dtype(
    [
        ("fingerprint", f"V{FINGERPRINT_BYTES}"),
        ("brevity", ">u4"),
        ("id", ">u8"),
        ("rows", ">u8"),
    ]
)
_SIGN_BIT = np.uint64(1 << 63)
_SORTED_RUN_SCHEMA = "node long, lane long, run binary"


def find_exact_duplicates(docs: DataFrame, fan_in: int = 8) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row of ``docs``.

    Texts are duplicates if they are identical after removing whitespace; ``text_sha256`` is the digest of that
    normalized form. Each group keeps the text with the most characters, breaking ties by smallest ``doc_id``.
    Records are merged only if their SHA-256, XXH64 and normalized length all match. No text is shuffled.

    Null text is treated as empty. Every copy of a repeated row counts towards ``group_size``, and all copies are
    ``kept`` if their ID is the canonical one. Rows with a null ``doc_id`` are excluded from deduplication: each is
    kept in its own group with a null ``keep_id``. Other columns are ignored.
    """
    if fan_in < 2:
        raise ValueError("A merge takes at least two runs.")
    fingerprints = materialize(_compute_fingerprints(docs))
    canonical_records = tree_merge(
        fingerprints.filter(F.col("doc_id").isNotNull()), fan_in
    )
    join_key = F.when(F.col("doc_id").isNotNull(), F.col("fingerprint"))
    digest = F.lower(F.hex(F.substring("fingerprint", 1, 32)))
    keep_id = F.coalesce("keep_id", "doc_id")
    return (
        fingerprints.select(
            "doc_id", join_key.alias("fingerprint"), digest.alias("text_sha256")
        )
        .join(
            materialize_lookup(canonical_records.filter("group_size > 1")),
            "fingerprint",
            "left",
        )
        .select(
            "doc_id",
            keep_id.alias("keep_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
            F.col("doc_id").eqNullSafe(keep_id).alias("kept"),
            "text_sha256",
        )
    )


def drop_exact_duplicates(docs: DataFrame, fan_in: int = 8) -> DataFrame:
    """Drop the IDs for which ``find_exact_duplicates`` keeps no row, preserving all columns of ``docs``.

    Every distinct text is retained, even if different texts share a ``doc_id``. Rows with a null ID are all kept.
    """
    keep_flags = (
        find_exact_duplicates(docs, fan_in)
        .groupBy("doc_id")
        .agg(F.bool_or("kept").alias("kept"))
    )
    return join_sparse(
        docs, keep_flags.filter("NOT kept").select("doc_id"), "doc_id", "left_anti"
    )


def tree_merge(fingerprints: DataFrame, fan_in: int) -> DataFrame:
    """Reduce rows of ``leaf``, ``fingerprint``, ``characters`` and ``doc_id`` to one row per fingerprint."""
    n_leaves = (fingerprints.agg(F.max("leaf")).first()[0] or 0) + 1
    leaves_per_node = fan_in
    runs = _build_leaf_runs(fingerprints, fan_in, lanes=min(leaves_per_node, n_leaves))
    while leaves_per_node < n_leaves:
        leaves_per_node *= fan_in
        runs = _merge_next_level(runs, fan_in, lanes=min(leaves_per_node, n_leaves))
    return runs.groupBy("lane").applyInArrow(
        _select_canonical_records, "fingerprint binary, keep_id long, group_size long"
    )


def _compute_fingerprints(docs: DataFrame) -> DataFrame:
    normalized = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.length(text_or_empty()).alias("characters"),
        F.regexp_replace(text_or_empty(), f"[{WHITE_SPACE}]+", "").alias("text"),
    )
    checksum = F.concat(
        F.lpad(F.hex(F.xxhash64("text")), 16, "0"),
        F.lpad(F.hex(F.octet_length("text")), 8, "0"),
    )
    fingerprint = F.unhex(F.concat(F.sha2("text", 256), checksum)).alias("fingerprint")
    return normalized.select(
        F.spark_partition_id().alias("leaf"), fingerprint, "characters", "doc_id"
    )


def _build_leaf_runs(fingerprints: DataFrame, fan_in: int, lanes: int) -> DataFrame:
    def sort_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            records = _batch_to_records(batch)
            leaves = batch["leaf"].to_numpy()
            for leaf in np.unique(leaves).tolist():
                yield from _partition_run(
                    _merge_runs(records[leaves == leaf]), leaf // fan_in, lanes
                ).to_batches()

    return fingerprints.mapInArrow(sort_batches, _SORTED_RUN_SCHEMA)


def _merge_next_level(runs: DataFrame, fan_in: int, lanes: int) -> DataFrame:
    def merge_group(received: pa.Table) -> pa.Table:
        return _partition_run(
            _merge_runs(_deserialize_runs(received)),
            received["node"][0].as_py() // fan_in,
            lanes,
        )

    return runs.groupBy("node", "lane").applyInArrow(merge_group, _SORTED_RUN_SCHEMA)


def _select_canonical_records(received: pa.Table) -> pa.Table:
    run = _merge_runs(_deserialize_runs(received))
    return pa.table(
        {
            "fingerprint": pa.array(run["fingerprint"].tolist(), pa.binary()),
            "keep_id": (run["id"] ^ _SIGN_BIT).view(np.int64),
            "group_size": run["rows"].astype(np.int64),
        }
    )


def _batch_to_records(batch: pa.RecordBatch) -> np.ndarray:
    records = np.empty(len(batch), RECORD)
    records["fingerprint"] = np.frombuffer(
        b"".join(batch["fingerprint"].to_pylist()), RECORD["fingerprint"]
    )
    records["brevity"] = ~batch["characters"].to_numpy().astype(np.uint32)
    records["id"] = batch["doc_id"].to_numpy().view(np.uint64) ^ _SIGN_BIT
    records["rows"] = 1
    return records


def _deserialize_runs(received: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(received["run"].to_pylist()), RECORD)


def _merge_runs(records: np.ndarray) -> np.ndarray:
    """Merge concatenated runs into one, keeping the first record per fingerprint and summing the row counts."""
    # NumPy's stable sort on byte strings detects already sorted runs and merges them.
    sorted_records = np.sort(records.view(f"S{RECORD.itemsize}"), kind="stable").view(
        RECORD
    )
    group_starts = np.flatnonzero(
        np.append(
            True,
            sorted_records["fingerprint"][1:] != sorted_records["fingerprint"][:-1],
        )
    )
    run = sorted_records[group_starts]
    run["rows"] = np.add.reduceat(sorted_records["rows"], group_starts)
    return run


def _partition_run(run: np.ndarray, node: int, lanes: int) -> pa.Table:
    """Range-partition a run by digest prefix into the lanes of the node that merges it next."""
    prefixes = np.ndarray(len(run), ">u4", run, strides=RECORD.itemsize).astype(
        np.int64
    )
    lane_ids, starts = np.unique(prefixes * lanes >> 32, return_index=True)
    slices = [part.tobytes() for part in np.split(run, starts[1:])]
    return pa.table(
        {
            "node": np.full(len(lane_ids), node),
            "lane": lane_ids,
            "run": pa.array(slices, pa.binary()),
        }
    )
