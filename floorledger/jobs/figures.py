"""Control totals for the stored tables, used by operators to verify the output of a run."""

from collections.abc import Sequence
from decimal import Decimal
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from floorledger.jobs.marts import MARTS
from floorledger.jobs.part_totals import aggregate_by_partition
from floorledger.schema import MONEY_TOTAL, BIGINT
from floorledger.session import run_concurrently
from floorledger.sources.warehouse import RAW, STAGING, TableSpec, Warehouse

METRIC_TYPES = {"row_count": BIGINT, "turnover": MONEY_TOTAL, "venue_days": BIGINT}


class TableMetrics(NamedTuple):
    """A table's row count, total turnover and venue-day count. Metrics that do not apply are ``None``."""

    row_count: int | None = None
    turnover: Decimal | None = None
    venue_days: int | None = None


def compute_table_metrics(
    warehouse: Warehouse, table_names: Sequence[str]
) -> dict[str, TableMetrics]:
    """Compute full-table metrics, keyed by build report table name. Only partitions without cached metrics are read."""
    tasks = [
        partial(_compute_metrics, warehouse, name, *_get_metric_spec(name))
        for name in table_names
    ]
    return dict(zip(table_names, run_concurrently(warehouse.spark, tasks)))


def query_catalog_metrics(
    spark: SparkSession, catalog_names: dict[str, str]
) -> DataFrame:
    """Query each table by its catalog name and return its ``table_name``, ``row_count`` and ``turnover``."""
    queries = [
        f"SELECT '{name}' AS table_name, count(*) AS row_count, {_money_sum_sql(_get_metric_spec(name)[1])} AS turnover FROM {table}"
        for name, table in catalog_names.items()
    ]
    return spark.sql(" UNION ALL ".join(queries))


def _get_metric_spec(name: str) -> tuple[TableSpec, str | None, str | None]:
    """Return a table's spec, turnover column and venue-day count column, with ``None`` for absent columns."""
    for mart in MARTS:
        if mart.name == name:
            (turnover,) = (
                column
                for column, source in mart.totals.sums.items()
                if source == "turnover_sum"
            )
            return mart.spec, turnover, next(iter(mart.totals.distinct_counts), None)
    return {"raw": (RAW, None, None), "staging": (STAGING, "turnover_sum", None)}[name]


def _money_sum_sql(col_name: str | None) -> str:
    return f"CAST(sum({col_name or 'NULL'}) AS {MONEY_TOTAL.simpleString()})"


def _compute_metrics(
    warehouse: Warehouse,
    name: str,
    spec: TableSpec,
    turnover: str | None,
    days: str | None,
) -> TableMetrics:
    aggregates = ["count(*)", _money_sum_sql(turnover), f"sum({days or 'NULL'})"]
    row_count, total_turnover, venue_days = aggregate_by_partition(
        warehouse, name, warehouse.table(spec).current(), aggregates
    )
    return TableMetrics(
        int(row_count.value or 0),
        total_turnover.value,
        int(venue_days.value or 0) if days else None,
    )
