"""Checkpoint tracking for incremental loads from raw to staging.

Timestamps are not a reliable checkpoint: arrival times can tie, backfills are backdated, and concurrent writers
commit out of order. Instead, each raw row carries a write sequence number, and staging records the last one
processed for each monthly raw partition. Only rows imported from an external table have no sequence number.
For those, the first merge uses staging's latest ingestion timestamp as a watermark.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floorledger.functions.casts import timestamp_ntz_lit
from floorledger.jobs.stamps import get_max_timestamp
from floorledger.schema import INGESTED_AT_COLUMN, WRITE_NO_COLUMN
from floorledger.sources.table import Version
from floorledger.sources.warehouse import month_filter_sql

_CHECKPOINT_KEY = "raw_writes_staged"


@dataclass(frozen=True)
class PendingRows:
    """The rows of a raw version that match ``condition``. If ``months`` is not ``None``, it covers all of them."""

    raw: Version
    condition: Column
    months: list[str] | None = None

    @property
    def rows(self) -> DataFrame:
        """The pending rows, read with partition pruning on ``months``."""
        return self.raw.rows(self.months).filter(self.condition)

    def excluded_from(self, raw_df: DataFrame) -> DataFrame:
        """Return the rows of ``raw_df`` that are not pending."""
        return raw_df.filter(~self.condition.eqNullSafe(True))


def with_write_sequence(df: DataFrame, base: Version) -> DataFrame:
    """Add the write sequence column, set to the version number after ``base``."""
    return df.withColumn(WRITE_NO_COLUMN, F.expr(f"{base.number + 1}L"))


def checkpoint_metadata(raw: Version) -> dict[str, dict[str, int]]:
    """Return the checkpoint metadata that staging commits after fully processing this raw version."""
    return {_CHECKPOINT_KEY: raw.written_in}


def get_pending_rows(
    raw: Version, staging: Version, default_watermark: datetime | None = None
) -> PendingRows:
    """Return the raw rows not yet staged. ``default_watermark`` applies to an empty imported staging table."""
    if (checkpoint := staging.notes.get(_CHECKPOINT_KEY)) is not None:
        months = [
            month
            for month, write_no in raw.written_in.items()
            if write_no > checkpoint.get(month, 0)
        ]
        if raw.is_split or not months:
            predicates = [
                f"{month_filter_sql([month])} AND {WRITE_NO_COLUMN} > {checkpoint.get(month, 0)}"
                for month in months
            ]
            return PendingRows(raw, F.expr(" OR ".join(predicates) or "false"), months)
    watermark = (
        (get_max_timestamp(staging.rows()) or default_watermark)
        if staging.folders
        else None
    )
    if watermark is None:
        return PendingRows(raw, F.lit(True))
    is_after_watermark = F.col(INGESTED_AT_COLUMN) > timestamp_ntz_lit(watermark)
    return PendingRows(
        raw,
        (
            is_after_watermark | F.col(WRITE_NO_COLUMN).isNotNull()
            if raw.is_split
            else is_after_watermark
        ),
    )
