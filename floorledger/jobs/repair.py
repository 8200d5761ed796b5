"""Remove build-blocking rows from the raw table.

A later delivery can correct an invalid measure, but not an invalid date, because the date is part of the
key. Both repairs back up the rows before removing them atomically. The remaining rows keep their
ingestion metadata, so they are not staged again. An interrupted repair is safe to rerun.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from floorledger.functions.casts import DEFAULT_TYPE_CONFIG, Typing, safe_cast
from floorledger.functions.faults import BLOCKING_VIOLATIONS, with_violation_flags
from floorledger.jobs.build import BuildReport, build
from floorledger.jobs.staging import get_type_config
from floorledger.schema import (
    DELIVERY_ID_COLUMN,
    RAW_TYPES,
    STRING,
    BIGINT,
    build_schema,
)
from floorledger.sources.warehouse import RAW, NULL_DATE_PARTITION, TableSpec, Warehouse

PURGED = TableSpec("audit", "purged", RAW.schema)
QUARANTINE = TableSpec(
    "audit",
    "quarantine",
    build_schema(
        **RAW_TYPES, reasons=ArrayType(STRING), **{DELIVERY_ID_COLUMN: BIGINT}
    ),
)


def purge_invalid_dates(warehouse: Warehouse) -> DataFrame:
    """Move raw rows with an invalid date to an audit table and return them.

    With the default date formats these rows have their own partition, so no other partition is read or rewritten.
    """
    base = warehouse.raw.current()
    typing = get_type_config(warehouse)
    partitions = (
        [NULL_DATE_PARTITION]
        if typing.date_formats == DEFAULT_TYPE_CONFIG.date_formats
        else base.folders
    )
    candidates_df = base.rows(partitions)
    is_invalid_date = safe_cast("bus_date", typing).isNull()
    purged_df = warehouse.table(PURGED).put(
        f"raw-{base.number}", candidates_df.filter(is_invalid_date)
    )
    if not purged_df.isEmpty():
        warehouse.raw.rewrite(base, partitions, candidates_df.filter(~is_invalid_date))
    return purged_df


def quarantine(warehouse: Warehouse, typing: Typing | None = None) -> DataFrame:
    """Move all build-blocking raw rows to the quarantine table and return them with their ``reasons``."""
    base = warehouse.raw.current()
    flagged_df = with_violation_flags(base.rows(), typing or get_type_config(warehouse))
    reasons_sql = ", ".join(
        f"IF({violation}, '{violation}', NULL)" for violation in BLOCKING_VIOLATIONS
    )
    # Use explode to prevent pushdown of the filters below, which would cast each value again.
    validated_df = flagged_df.selectExpr(
        "*", f"explode(array(concat_ws(',', {reasons_sql}))) AS reasons"
    )
    blocking_df = validated_df.filter("reasons != ''").withColumn(
        "reasons", F.split("reasons", ",")
    )
    quarantined_df = warehouse.table(QUARANTINE).put(f"raw-{base.number}", blocking_df)
    if not quarantined_df.isEmpty():
        warehouse.raw.rewrite(base, base.folders, validated_df.filter("reasons = ''"))
    return quarantined_df


def quarantine_and_build(
    warehouse: Warehouse, typing: Typing | None = None
) -> BuildReport:
    """Quarantine blocking rows, then build with a full refresh, since staging may also contain them."""
    quarantine(warehouse, typing)
    return build(warehouse, full_refresh=True, typing=typing)
