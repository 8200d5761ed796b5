"""Incrementally update staging and its downstream marts from a stream of raw rows."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from floorledger.jobs.marts import Mart, refresh_all
from floorledger.jobs.staging import (
    CAST_FAILURES,
    merge_latest_records,
    split_castable_rows,
    get_type_config,
)
from floorledger.jobs.stamps import get_max_timestamp, filter_after_watermark
from floorledger.schema import DELIVERY_ID_COLUMN, BIGINT
from floorledger.sources.warehouse import Warehouse
from floorledger.streaming.batches import Batch, start_stream

_INITIAL_WATERMARK_KEY = "mark_before_stream"


def stage_stream(
    warehouse: Warehouse,
    raw_rows: DataFrame,
    marts: Sequence[Mart] = (),
    every: str | None = None,
) -> StreamingQuery:
    """Cast incoming raw rows and keep those with the latest timestamp per typed key. No quality checks are applied.

    Rows may arrive in any order. Rows at or before staging's watermark from before the stream's first run are
    ignored, and rows that fail to cast are quarantined. ``marts`` are refreshed incrementally after each batch.
    """

    def process_batch(batch: Batch) -> None:
        if not batch.is_in(warehouse.staging):
            _stage_batch(warehouse, batch)
        refresh_all(warehouse, marts)

    if DELIVERY_ID_COLUMN not in raw_rows.columns:
        raw_rows = raw_rows.withColumn(DELIVERY_ID_COLUMN, F.lit(None).cast(BIGINT))
    return start_stream(warehouse, "staging", raw_rows, process_batch, every)


def _stage_batch(warehouse: Warehouse, batch: Batch) -> None:
    snapshot = warehouse.staging.current()
    initial_watermark = snapshot.notes.get(_INITIAL_WATERMARK_KEY)
    if initial_watermark is None:
        initial_watermark = str(get_max_timestamp(snapshot.rows()) or "")
    new_df = filter_after_watermark(
        batch.rows,
        datetime.fromisoformat(initial_watermark) if initial_watermark else None,
    )
    typed_df, cast_failures_df = split_castable_rows(new_df, get_type_config(warehouse))
    warehouse.table(CAST_FAILURES).put(batch.name, cast_failures_df)
    merge_latest_records(
        warehouse, typed_df, **batch.note, **{_INITIAL_WATERMARK_KEY: initial_watermark}
    )
