"""Incremental table counts and sums that scan only the partitions written since the last computation.

Committed partition folders are immutable, and counts and sums are additive. Partial aggregates are therefore
cached in an audit table, one row per folder and aggregate, and summed over the current folders.
"""

from collections.abc import Sequence
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from floorledger.schema import MONEY_TOTAL, STRING, build_schema
from floorledger.session import create_local_dataframe
from floorledger.sources.table import PARTITION_COLUMN, Version, part_name
from floorledger.sources.warehouse import TableSpec, Warehouse

_PART_TOTALS = build_schema(folder=STRING, aggregate=STRING, value=MONEY_TOTAL)
_FOLDERS = build_schema(part=STRING, folder=STRING)


class TableAggregate(NamedTuple):
    """A table-level aggregate (``None`` if no partition has a value) and the partitions where it is non-zero."""

    value: Decimal | None = None
    parts: Sequence[str] = ()


def aggregate_by_partition(
    warehouse: Warehouse, table_name: str, version: Version, aggregates: Sequence[str]
) -> list[TableAggregate]:
    """Return the total of each SQL aggregate (a count or a sum) across the table's partitions."""
    if not (folders := version.portable_folders):
        return [TableAggregate() for _ in aggregates]
    cache_table = warehouse.table(
        TableSpec("audit", f"{table_name}_part_totals", _PART_TOTALS)
    )
    folders_df = create_local_dataframe(
        warehouse.spark, list(folders.items()), _FOLDERS
    )
    requested = sorted(set(aggregates))
    cached = cache_table.current()
    sums = _summed(cached.rows(), folders_df) if cached.folders else {}
    if uncached := [
        partition
        for partition in folders
        if not all(sql in sums and partition in sums[sql].measured for sql in requested)
    ]:
        is_recomputed = F.col("folder").isin(
            [folders[partition] for partition in uncached]
        ) & F.col("aggregate").isin(requested)
        retained_df = cached.rows().filter(
            F.col("folder").isin(*folders.values()) & ~is_recomputed
        )
        written = cache_table.write(
            retained_df.unionByName(
                _compute_partition_aggregates(version, uncached, requested)
            ).coalesce(1)
        )
        cache_table.publish_retrying(
            lambda base: Version(cache_table, base.number).followed_by(written.folders)
        )
        sums = _summed(written.rows(), folders_df)
    return [
        (
            TableAggregate(sums[sql].value, sorted(sums[sql].parts))
            if sql in sums
            else TableAggregate()
        )
        for sql in aggregates
    ]


def _summed(totals_df: DataFrame, folders_df: DataFrame) -> dict[str, Row]:
    """Sum each cached aggregate over the current folders.

    Each row holds the total (``value``), the non-zero partitions (``parts``) and all cached ones (``measured``).
    """
    # The folder count is bounded by the date range, so the data is too small to justify a shuffle.
    by_aggregate = (
        totals_df.coalesce(1)
        .join(F.broadcast(folders_df), "folder")
        .groupBy("aggregate")
    )
    sums_df = by_aggregate.agg(
        F.sum("value").alias("value"),
        F.collect_list(F.when(F.col("value") != 0, F.col("part"))).alias("parts"),
        F.collect_list("part").alias("measured"),
    )
    return {row.aggregate: row for row in sums_df.collect()}


def _compute_partition_aggregates(
    version: Version, partitions: list[str], aggregates: Sequence[str]
) -> DataFrame:
    folders = {
        partition: F.lit(version.portable_folders[partition])
        for partition in partitions
    }
    map_args = [
        column
        for sql in aggregates
        for column in (F.lit(sql), F.expr(sql).cast(MONEY_TOTAL))
    ]
    aggregate_map = F.create_map(*map_args).alias("figures")
    if version.is_split:
        aggregated_df = (
            version.table.with_part(version.rows(partitions))
            .groupBy(PARTITION_COLUMN)
            .agg(aggregate_map)
        )
        folder_by_partition = F.map_from_arrays(
            F.lit(partitions), F.array(*folders.values())
        )
        folder = folder_by_partition[
            F.coalesce(F.col(PARTITION_COLUMN).cast(STRING), F.lit(part_name(None)))
        ]
    else:
        aggregated_df = version.rows().agg(aggregate_map)
        folder = folders[partitions[0]]
    return aggregated_df.select(
        folder.alias("folder"), F.explode("figures").alias("aggregate", "value")
    )
