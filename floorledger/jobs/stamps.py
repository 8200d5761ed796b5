"""Helpers for ingestion timestamps (when each row was last written) and watermarks."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floorledger.functions.casts import timestamp_ntz_lit
from floorledger.schema import INGESTED_AT_COLUMN
from floorledger.sources.table import Version

# The watermark reported for an empty table.
MIN_WATERMARK = datetime(1900, 1, 1)

_WATERMARK_KEY = "high_water_mark"


def get_max_timestamp(df: DataFrame) -> datetime | None:
    """Return the latest ingestion timestamp, or ``None`` if there are no rows."""
    return df.selectExpr(f"max({INGESTED_AT_COLUMN})").first()[0]


def filter_after_watermark(df: DataFrame, watermark: datetime | None) -> DataFrame:
    """Return the rows ingested strictly after ``watermark``, or all rows if it is ``None``.

    Comparing against a literal lets predicate pushdown skip older Parquet row groups.
    """
    return (
        df
        if watermark is None
        else df.filter(F.col(INGESTED_AT_COLUMN) > timestamp_ntz_lit(watermark))
    )


def get_stored_watermark(version: Version) -> datetime | None:
    """Return an upper bound on the table's ingestion timestamps, or ``None`` if that would require a scan."""
    if stored_watermark := version.notes.get(_WATERMARK_KEY):
        return datetime.fromisoformat(stored_watermark)
    return None if version.folders else MIN_WATERMARK


def watermark_metadata(watermark: datetime) -> dict[str, str]:
    """Return the commit metadata that records ``watermark``."""
    return {_WATERMARK_KEY: watermark.isoformat()}


def next_load_timestamp(
    version: Version, requested_ts: datetime | None = None
) -> datetime:
    """Return the next raw load timestamp: ``requested_ts`` or the current UTC time, kept above the watermark."""
    requested_ts = requested_ts or datetime.now(UTC).replace(tzinfo=None)
    watermark = (
        get_stored_watermark(version)
        or get_max_timestamp(version.rows())
        or MIN_WATERMARK
    )
    return max(requested_ts, watermark + timedelta(microseconds=1))
