"""Validate and combine deliveries, the files or loads in which rows arrive.

Each delivery is accepted or rejected as a whole. The number of shuffles is independent of the number of
deliveries. All shuffles use the row key and map-side aggregation, so neither a large delivery nor a hot key
ends up in a single task. ``delivery_column`` names the integer column that identifies a delivery.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from floorledger.operators.running import with_running_total
from floorledger.schema import BUSINESS_COLUMNS, KEY_COLUMNS

NULL_KEY = "null_key"
DUPLICATE_KEY = "repeated_key"
LOADED = "loaded"

# Maximum number of delivery ids to inline in a filter; above this, use a join.
MAX_LISTED_IDS = 2_000

_HAS_NULL_KEY = " OR ".join(f"{name} IS NULL" for name in KEY_COLUMNS)
# xxhash64 skips nulls, so also hash a null indicator for each column.
_ROW_HASH = f"CAST(xxhash64({', '.join(f'{name}, {name} IS NULL' for name in BUSINESS_COLUMNS)}) AS DECIMAL(28))"


def find_key_violations(df: DataFrame, delivery_column: str) -> DataFrame:
    """Return the null and duplicate keys in each delivery, with their ``reason`` and ``row_count``."""
    return (
        _count_rows_per_key(df, delivery_column)
        .filter(f"{_HAS_NULL_KEY} OR row_count > 1")
        .selectExpr(
            delivery_column,
            *KEY_COLUMNS,
            f"IF({_HAS_NULL_KEY}, '{NULL_KEY}', '{DUPLICATE_KEY}') AS reason",
            "row_count",
        )
    )


def validate_delivery_keys(
    df: DataFrame, delivery_column: str, with_digest: bool = False
) -> DataFrame:
    """Return ``csv_rows`` and ``status`` per non-empty delivery, and optionally an order-independent ``digest`` of its rows."""
    status_sql = (
        f"CASE WHEN bool_or({_HAS_NULL_KEY}) THEN '{NULL_KEY}' "
        f"WHEN max(row_count) > 1 THEN '{DUPLICATE_KEY}' ELSE '{LOADED}' END AS status"
    )
    key_aggs = [F.expr(f"sum({_ROW_HASH}) AS digest")] if with_digest else []
    delivery_aggs = [F.expr("xxhash64(sum(digest)) AS digest")] if with_digest else []
    counts = _count_rows_per_key(df, delivery_column, *key_aggs)
    return counts.groupBy(delivery_column).agg(
        F.expr("sum(row_count) AS csv_rows"), F.expr(status_sql), *delivery_aggs
    )


def drop_rejected_deliveries(
    df: DataFrame, verdicts: DataFrame, delivery_column: str
) -> DataFrame:
    """Drop the rows of deliveries whose ``status`` is not ``loaded``.

    A short list of ids is applied as a filter, which is pushed down to the scan and avoids a shuffle by delivery.
    """
    rejected = verdicts.filter(f"status != '{LOADED}'").select(delivery_column)
    rejected_ids = [str(row[0]) for row in rejected.limit(MAX_LISTED_IDS + 1).collect()]
    if len(rejected_ids) > MAX_LISTED_IDS:
        return df.join(rejected, delivery_column, "left_anti").select(*df.columns)
    return (
        df.filter(f"{delivery_column} NOT IN ({', '.join(rejected_ids)})")
        if rejected_ids
        else df
    )


def get_accepted_rows(df: DataFrame, delivery_column: str) -> DataFrame:
    """Return the rows of deliveries that have no null or duplicate keys."""
    return drop_rejected_deliveries(
        df, validate_delivery_keys(df, delivery_column), delivery_column
    )


def get_latest_per_key(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Return the latest row per key, equivalent to upserting accepted deliveries in ``order_by`` order."""
    struct_fields = ", ".join(
        [
            *order_by,
            *(name for name in df.columns if name not in (*KEY_COLUMNS, *order_by)),
        ]
    )
    latest = _group_by_key(df).agg(F.expr(f"max(struct({struct_fields})) AS last"))
    return latest.selectExpr(
        *[name if name in KEY_COLUMNS else f"last.{name}" for name in df.columns]
    )


def compute_upsert_statistics(
    verdicts: DataFrame,
    accepted: DataFrame,
    order_by: Sequence[str],
    stored: DataFrame,
    rows_before: int,
) -> DataFrame:
    """Add ``inserted``, ``updated`` and ``total_in_table`` to each delivery's validation result.

    ``order_by`` lists the columns that order deliveries, ending with the delivery id, and ``accepted`` holds
    the rows of the loaded deliveries. The target table starts with ``rows_before`` rows, one per key; ``stored``
    must include all of those that could match an accepted row. A new key counts as an insert for the first
    delivery that contains it. Every other row counts as an update, even if its values are unchanged.
    """
    delivery_column = order_by[-1]
    first_seen = _group_by_key(accepted).agg(
        F.expr(
            f"min_by({delivery_column}, {_build_order_expr(order_by)}) AS {delivery_column}"
        )
    )
    # Subtract the count of existing keys instead of using an anti join, so that a small delivery can be broadcast.
    existing_keys = first_seen.join(stored.select(*KEY_COLUMNS), list(KEY_COLUMNS))
    insert_deltas = first_seen.selectExpr(delivery_column, "1 AS new").union(
        existing_keys.selectExpr(delivery_column, "-1")
    )
    counts = (
        verdicts.join(
            insert_deltas.groupBy(delivery_column).agg(F.expr("sum(new) AS inserted")),
            delivery_column,
            "left",
        )
        .fillna(0, "inserted")
        .withColumn(
            "updated", F.expr(f"IF(status = '{LOADED}', csv_rows - inserted, 0)")
        )
    )
    running_totals = with_running_total(
        counts, "total_in_table", F.col("inserted"), order_by
    )
    return running_totals.withColumn(
        "total_in_table", F.col("total_in_table") + rows_before
    )


def _count_rows_per_key(
    df: DataFrame, delivery_column: str, *more: Column
) -> DataFrame:
    return df.groupBy(delivery_column, *KEY_COLUMNS).agg(
        F.expr("count(*) AS row_count"), *more
    )


def _group_by_key(df: DataFrame) -> GroupedData:
    """Group by key hash, then key, for cheaper comparisons: string aggregates are sort-based and keys share long prefixes."""
    return df.groupBy(F.xxhash64(*KEY_COLUMNS).alias("_key_hash"), *KEY_COLUMNS)


def _build_order_expr(order_by: Sequence[str]) -> str:
    return order_by[0] if len(order_by) == 1 else f"struct({', '.join(order_by)})"
