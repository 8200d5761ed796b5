"""Definitions, data quality checks and refresh logic for the three data marts."""

import threading
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floorledger.operators.checks import ERROR, Check, not_null, run_checks, unique
from floorledger.operators.totals import VENUE_DAY_AGGREGATE, AggregateSpec
from floorledger.schema import BIGINT
from floorledger.session import run_concurrently
from floorledger.sources.scratch import materialize
from floorledger.sources.table import Version, collect_partition_values
from floorledger.sources.warehouse import (
    STAGED_PARTITION_SQL,
    SUMMED_FOLDERS,
    TableSpec,
    Warehouse,
)

# Marts without a date are partitioned by venue hash, so correcting a few venues rewrites only their buckets.
VENUE_BUCKET = "pmod(xxhash64(venue_code), 4)"

_ADJUSTED_IN = "_adjusted_in"


class ChecksFailedError(Exception):
    """Raised when a check with severity ``error`` fails or a model cannot be built."""


class SharedSubtotals:
    """Cache of venue-day aggregates that lets marts rebuilt together share one scan of staging."""

    def __init__(self) -> None:
        self._lock = threading.Lock()
        self._by_version: dict[int, DataFrame] = {}

    def totals_of(self, staging: Version, agg_spec: AggregateSpec) -> DataFrame:
        """Aggregate this staging version, rolling up from the cached subtotals where possible."""
        if {*agg_spec.grain, *agg_spec.distinct_counts.values()} != set(
            VENUE_DAY_AGGREGATE.grain
        ):
            return agg_spec.aggregate(staging.rows())
        with self._lock:
            if staging.number not in self._by_version:
                self._by_version[staging.number] = materialize(
                    VENUE_DAY_AGGREGATE.aggregate(staging.rows())
                )
        return agg_spec.roll_up(self._by_version[staging.number])


@dataclass(frozen=True)
class Mart:
    """An aggregate table built from staging and partitioned by ``part_sql``."""

    name: str
    totals: AggregateSpec
    checks: tuple[Check, ...]
    part_sql: str

    @property
    def spec(self) -> TableSpec:
        """The table spec for this mart, in the marts namespace."""
        return TableSpec(
            "marts",
            self.name,
            self.totals.schema.add(_ADJUSTED_IN, BIGINT),
            self.part_sql,
        )

    def read(self, warehouse: Warehouse) -> DataFrame:
        """Return the latest committed version of the mart, or an empty DataFrame if there is none."""
        return warehouse.table(self.spec).read()

    def read_with_flags(self, warehouse: Warehouse) -> DataFrame:
        """Read the mart with a ``refreshed`` flag for rows the last write updated. A rebuild flags no rows."""
        mart = warehouse.table(self.spec).current()
        return mart.rows().selectExpr(
            *mart.table.visible_columns,
            f"{_ADJUSTED_IN} <=> {mart.number} AS refreshed",
        )

    def rebuild(
        self, warehouse: Warehouse, subtotals: SharedSubtotals | None = None
    ) -> Version:
        """Overwrite the mart by aggregating the full staging table."""
        staging = warehouse.staging.current()
        aggregated_df = (
            subtotals.totals_of(staging, self.totals)
            if subtotals
            else self.totals.aggregate(staging.rows())
        )
        return warehouse.table(self.spec).replace(
            aggregated_df, gather=False, **{SUMMED_FOLDERS: staging.portable_folders}
        )

    def refresh(
        self, warehouse: Warehouse, subtotals: SharedSubtotals | None = None
    ) -> Version:
        """Sync the mart with staging, regardless of any intervening merges, blocked builds or crashes.

        The refresh is incremental if at least one staging partition is unchanged and the superseded folders
        still exist. If every partition has changed, a full rebuild reads no more data.
        """
        mart = warehouse.table(self.spec).current()
        staging = warehouse.staging.current()
        aggregated_folders = self._summed(warehouse).folders
        if mart.notes.get(SUMMED_FOLDERS) == staging.portable_folders:
            return mart
        stale_folders = set(aggregated_folders.values()) - set(staging.folders.values())
        if len(stale_folders) < len(aggregated_folders) and all(
            map(warehouse.staging.files.exists, stale_folders)
        ):
            return self.adjust(warehouse)
        return self.rebuild(warehouse, subtotals)

    def adjust(self, warehouse: Warehouse) -> Version:
        """Incrementally update the groups that changed in staging, rewriting only the affected mart partitions."""
        mart = warehouse.table(self.spec).current()
        current = warehouse.staging.current()
        previous = self._summed(warehouse)
        changed_months = {
            month for month, _ in previous.folders.items() ^ current.folders.items()
        }
        if not changed_months:
            return mart
        changes_df = materialize(
            self.totals.changes(
                previous.rows(changed_months), current.rows(changed_months)
            )
        )
        partitions = collect_partition_values(changes_df, self.part_sql)
        unchanged_df, updated_df = self.totals.apply(mart.rows(partitions), changes_df)
        merged_df = unchanged_df.unionByName(
            updated_df.withColumn(_ADJUSTED_IN, F.lit(mart.number + 1))
        )
        return mart.table.rewrite(
            mart,
            partitions,
            merged_df,
            gather=False,
            **{SUMMED_FOLDERS: current.portable_folders},
        )

    def publish(self, warehouse: Warehouse) -> DataFrame:
        """Rebuild only this mart, run its checks and return its rows."""
        self.rebuild(warehouse)
        mart_df = self.read(warehouse)
        if (
            errors := run_checks(mart_df, self.checks)
            .filter(f"status = '{ERROR}'")
            .collect()
        ):
            raise ChecksFailedError(f"{self.name}: {errors}")
        return mart_df

    def _summed(self, warehouse: Warehouse) -> Version:
        """Return the staging snapshot that the mart was last computed from."""
        source_folders = (
            warehouse.table(self.spec).current().notes.get(SUMMED_FOLDERS, {})
        )
        return replace(
            warehouse.staging.current(),
            folders=warehouse.staging.located(source_folders),
        )


# All-time totals per venue. A day with zero or null turnover still counts as active.
VENUE_TURNOVER = Mart(
    "venue_turnover",
    AggregateSpec(
        grain=("venue_code",),
        sums={
            "total_turnover": "turnover_sum",
            "total_games_played": "games_played_sum",
        },
        distinct_counts={"days_active": "bus_date"},
    ),
    (unique("venue_code"), not_null("venue_code")),
    VENUE_BUCKET,
)

# Totals per venue, game and manufacturer, across positions and dates. A game with two manufacturers has two rows.
EGM_REVENUE_BY_VENUE = Mart(
    "egm_revenue_by_venue",
    AggregateSpec(
        grain=("venue_code", "egm_description", "manufacturer"),
        sums={
            "total_revenue": "gmp_sum",
            "total_turnover": "turnover_sum",
            "total_games_played": "games_played_sum",
        },
        distinct_counts={},
    ),
    (not_null("venue_code"), not_null("egm_description")),
    VENUE_BUCKET,
)

# Totals per business day across all venues. Days without rows are not filled in.
DAILY_SUMMARY = Mart(
    "daily_summary",
    AggregateSpec(
        grain=("bus_date",),
        sums={
            "daily_turnover": "turnover_sum",
            "daily_revenue": "gmp_sum",
            "daily_games_played": "games_played_sum",
        },
        distinct_counts={"venues_reporting": "venue_code"},
    ),
    (unique("bus_date"), not_null("bus_date")),
    STAGED_PARTITION_SQL,
)

MARTS = (VENUE_TURNOVER, EGM_REVENUE_BY_VENUE, DAILY_SUMMARY)


def refresh_all(warehouse: Warehouse, marts: Sequence[Mart] = MARTS) -> None:
    """Refresh the marts concurrently, without running quality gates."""
    subtotals = SharedSubtotals()
    run_concurrently(
        warehouse.spark, [partial(mart.refresh, warehouse, subtotals) for mart in marts]
    )
