"""Batch statistics that determine which month partitions a merge rewrites and its join and shuffle strategy."""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import datetime
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floorledger.functions.casts import timestamp_ntz_lit
from floorledger.jobs.stamps import MIN_WATERMARK
from floorledger.operators.merge import Merge
from floorledger.schema import KEY_COLUMNS, INGESTED_AT_COLUMN
from floorledger.sources.table import Version, part_name

# Broadcast threshold for the in-memory size of a batch's keys. It does not affect the result.
SMALL_BATCH_BYTES = 32 << 20

_KEY_BYTES = f"sum(96 + octet_length(concat_ws('', {', '.join(KEY_COLUMNS)})))"


@dataclass(frozen=True)
class BatchStats:
    """A batch's business months, ingestion timestamp range, invalid row count, estimated key size and row count."""

    months: frozenset[str] = frozenset()
    earliest: datetime = MIN_WATERMARK
    latest: datetime = MIN_WATERMARK
    faulty_rows: int = 0
    key_bytes: int = 0
    n_rows: int = 0

    @property
    def is_small(self) -> bool:
        """True if the keys are small enough to broadcast."""
        return self.key_bytes <= SMALL_BATCH_BYTES

    @property
    def may_outdate(self) -> Column:
        """Predicate for existing rows that may be newer than a batch row. Matches none if batches arrive in order."""
        return F.col(INGESTED_AT_COLUMN) >= timestamp_ntz_lit(self.earliest)


def compute_batch_stats(
    df: DataFrame, month_expr: str, is_invalid: Column | None = None
) -> BatchStats:
    """Compute batch statistics. Only one row per month is collected to the driver, so the result is bounded."""
    invalid_count = F.count_if(F.lit(False) if is_invalid is None else is_invalid)
    count_exprs = invalid_count, F.expr(_KEY_BYTES), F.count("*")
    monthly_stats = (
        df.groupBy(F.expr(month_expr))
        .agg(F.min(INGESTED_AT_COLUMN), F.max(INGESTED_AT_COLUMN), *count_exprs)
        .collect()
    )
    if not monthly_stats:
        return BatchStats()
    month_starts, earliest, latest, *counts = zip(*monthly_stats)
    return BatchStats(
        frozenset(map(part_name, month_starts)),
        min(earliest),
        max(latest),
        *map(sum, counts),
    )


def write_uncommitted_merge(
    base: Version, months: Collection[str], merge: Merge, **notes: Any
) -> Version:
    """Write a merge result to the given month partitions of ``base`` as an uncommitted version.

    Existing rows that were not shuffled are still grouped by month in their read tasks, so only shuffled
    and new rows need repartitioning. A table not yet partitioned by month gets a one-time full repartition.
    """
    if not base.is_split:
        return base.table.draft(base, months, merge.result, **notes)
    unshuffled_df, remaining_df = merge.split_result()
    repartitioned_df = base.table.gathered(remaining_df).select(*unshuffled_df.columns)
    return base.table.draft(
        base, months, unshuffled_df.union(repartitioned_df), gather=False, **notes
    )
