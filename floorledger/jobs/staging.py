"""Cast raw rows and keep the staging table up to date.

Casting is strict: a single invalid value fails the step and leaves staging unchanged. With
``set_aside``, rows that fail to cast go to an audit table instead and the rest are staged.
"""

from dataclasses import astuple, dataclass, field
from datetime import datetime
from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floorledger.functions.casts import DEFAULT_TYPE_CONFIG, Typing, strict_cast
from floorledger.functions.faults import has_cast_failure
from floorledger.jobs.extents import (
    BatchStats,
    write_uncommitted_merge,
    compute_batch_stats,
)
from floorledger.jobs.progress import PendingRows, get_pending_rows, checkpoint_metadata
from floorledger.operators.merge import Merge, merge_latest_by_key, replace_by_key
from floorledger.schema import KEY_COLUMNS, MEASURES, INGESTED_AT_COLUMN
from floorledger.session import run_concurrently
from floorledger.sources.scratch import materialize
from floorledger.sources.table import Version
from floorledger.sources.warehouse import (
    RAW,
    STAGED_PARTITION_SQL,
    STAGING,
    TableSpec,
    Warehouse,
    month_start_sql,
)

# Raw rows that failed to cast, stored unchanged.
CAST_FAILURES = TableSpec("audit", "set_aside", RAW.schema)

_TYPE_CONFIG_KEY = "typing"


class RowCastError(ValueError):
    """Raised when pending raw rows contain an invalid date or an unparseable measure."""


@dataclass(frozen=True)
class StagingChange:
    """A merge into staging version ``base``, with its commit metadata."""

    base: Version
    extent: BatchStats
    merge: Merge
    notes: dict[str, Any] = field(default_factory=dict)

    def publish(self) -> "StagingChange":
        """Write the affected monthly partitions and commit them as the version after ``base``."""
        self.base.table.publish(
            write_uncommitted_merge(
                self.base, self.extent.months, self.merge, **self.notes
            )
        )
        return self


def get_type_config(warehouse: Warehouse) -> Typing:
    """Return the type config from staging's last full refresh, which all later merges also use."""
    return Typing(*warehouse.staging.current().notes.get(_TYPE_CONFIG_KEY, ()))


def cast_columns(raw_df: DataFrame, typing: Typing = DEFAULT_TYPE_CONFIG) -> DataFrame:
    """Cast the date and measure columns, without trimming, filtering or deduplicating."""
    return raw_df.select(*STAGING.schema.names).withColumns(
        {name: strict_cast(name, typing) for name in typing.sql}
    )


def full_refresh(
    warehouse: Warehouse,
    set_aside: bool = False,
    raw: Version | None = None,
    typing: Typing | None = None,
) -> None:
    """Cast the entire raw table and overwrite staging with it. ``raw`` pins the version to read."""
    raw = raw or warehouse.raw.current()
    typing = typing or get_type_config(warehouse)
    replace_staging = partial(
        warehouse.staging.replace,
        **checkpoint_metadata(raw),
        **{_TYPE_CONFIG_KEY: astuple(typing)},
    )
    if set_aside:
        valid_df, invalid_df = split_castable_rows(raw.rows(), typing)
        write_failures = partial(warehouse.table(CAST_FAILURES).replace, invalid_df)
        run_concurrently(
            warehouse.spark, [write_failures, partial(replace_staging, valid_df)]
        )
    else:
        replace_staging(cast_columns(raw.rows(), typing))


def merge_pending(
    warehouse: Warehouse,
    set_aside: bool = False,
    raw: Version | None = None,
    mark_if_empty: datetime | None = None,
) -> StagingChange | None:
    """Commit the result of :func:`compute_pending_change`, returning ``None`` if there are no rows to merge.

    The first call builds staging in full.
    """
    change = compute_pending_change(warehouse, set_aside, raw, mark_if_empty)
    if change.extent.months:
        return change.publish()
    if not change.notes.items() <= change.base.notes.items():
        warehouse.staging.publish(change.base.followed_by({}, **change.notes))
    return None


def compute_pending_change(
    warehouse: Warehouse,
    set_aside: bool = False,
    raw: Version | None = None,
    mark_if_empty: datetime | None = None,
) -> StagingChange:
    """Compute the staging merge for raw rows written since the last checkpoint.

    Incoming rows replace all staged rows with the same key after casting. The batch itself is not deduplicated,
    so the same date in two formats within one batch produces two rows.
    """
    base = warehouse.staging.current()
    typing = get_type_config(warehouse)
    pending = get_pending_rows(raw or warehouse.raw.current(), base, mark_if_empty)
    updates_df, stats = (
        _cast_and_store_failures(warehouse, pending, typing)
        if set_aside
        else _cast_or_fail(pending.rows, typing)
    )
    merge = replace_by_key(
        base.rows(stats.months),
        updates_df,
        KEY_COLUMNS,
        small=stats.is_small,
        n_rows=stats.n_rows,
    )
    return StagingChange(base, stats, merge, checkpoint_metadata(pending.raw))


def merge_latest_records(
    warehouse: Warehouse, updates_df: DataFrame, **notes: Any
) -> StagingChange:
    """Merge typed rows that may arrive out of order, keeping those with the latest ingestion timestamp per key."""
    base = warehouse.staging.current()
    stats = compute_batch_stats(updates_df, STAGED_PARTITION_SQL)
    existing_df = base.rows(stats.months)
    merge = merge_latest_by_key(
        existing_df,
        updates_df,
        KEY_COLUMNS,
        INGESTED_AT_COLUMN,
        keep_ties=True,
        rivals=stats.may_outdate,
        small=stats.is_small,
        n_rows=stats.n_rows,
    )
    return StagingChange(base, stats, merge, notes).publish()


def split_castable_rows(
    raw_df: DataFrame, typing: Typing = DEFAULT_TYPE_CONFIG
) -> tuple[DataFrame, DataFrame]:
    """Return the successfully cast rows and the unchanged rows that failed to cast. Each value is parsed once."""
    columns = [name for name in STAGING.schema.names if name in raw_df.columns]
    parsed_df = raw_df.selectExpr(
        *[f"{typing.sql.get(name, name)} AS {name}" for name in columns],
        "struct(*) AS text",
    )
    failure_conditions = [
        f"{name} IS NULL AND text.{name} IS NOT NULL" for name in MEASURES
    ]
    flagged_df = parsed_df.withColumn(
        "untypable", F.expr(" OR ".join(["bus_date IS NULL", *failure_conditions]))
    )
    parsed_df = materialize(
        flagged_df.withColumn("text", F.expr("IF(untypable, text, NULL)"))
    )
    return parsed_df.filter("NOT untypable").drop(
        "untypable", "text"
    ), parsed_df.filter("untypable").select("text.*")


def _cast_or_fail(
    pending_df: DataFrame, typing: Typing
) -> tuple[DataFrame, BatchStats]:
    """Return the cast batch and its statistics, or raise :class:`RowCastError`.

    Cast failures are detected while computing the statistics, which is cheaper than failing mid-write.
    """
    stats = compute_batch_stats(
        pending_df, month_start_sql(typing.sql["bus_date"]), has_cast_failure(typing)
    )
    if stats.faulty_rows:
        raise RowCastError(
            f"{stats.faulty_rows} of the raw rows to be staged cannot be typed."
        )
    return cast_columns(pending_df, typing), stats


def _cast_and_store_failures(
    warehouse: Warehouse, pending: PendingRows, typing: Typing
) -> tuple[DataFrame, BatchStats]:
    valid_df, invalid_df = split_castable_rows(pending.rows, typing)
    failures_table = warehouse.table(CAST_FAILURES)
    # Avoid duplicates: a merge interrupted before its commit may have already stored some of these rows.
    prior_failures_df = pending.excluded_from(failures_table.current().rows())
    stats, _ = run_concurrently(
        warehouse.spark,
        [
            lambda: compute_batch_stats(valid_df, STAGED_PARTITION_SQL),
            lambda: failures_table.replace(prior_failures_df.unionByName(invalid_df)),
        ],
    )
    return valid_df, stats
