"""Columns, keys and types of the daily machine metrics.

One row describes one electronic gaming machine on one business day. ``fp`` is the machine's floor
position (an opaque string, so ``01`` differs from ``1``) and ``gmp_sum`` is its gross machine profit (revenue).
Columns prefixed with an underscore are internal metadata and are hidden from readers.
"""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Columns required in every delivery, in storage order.
BUSINESS_COLUMNS = (
    "bus_date",
    "venue_code",
    "egm_description",
    "manufacturer",
    "fp",
    "turnover_sum",
    "gmp_sum",
    "games_played_sum",
)
MACHINE_KEY_COLUMNS = ("venue_code", "egm_description", "fp")
KEY_COLUMNS = ("bus_date", *MACHINE_KEY_COLUMNS)
MEASURES = ("turnover_sum", "gmp_sum", "games_played_sum")
NOT_NULL_COLUMNS = tuple(name for name in BUSINESS_COLUMNS if name not in MEASURES)
NON_KEY_COLUMNS = tuple(name for name in BUSINESS_COLUMNS if name not in KEY_COLUMNS)

# Audit columns: a row's last write time, source file or load, and raw table write number.
INGESTED_AT_COLUMN = "ingested_at"
DELIVERY_ID_COLUMN = "_delivery_id"
WRITE_NO_COLUMN = "_write_no"
COLUMNS_WITH_INGESTED_AT = (*BUSINESS_COLUMNS, INGESTED_AT_COLUMN)

# Upper bound on games per machine per day. Higher counts indicate a faulty meter.
MAX_PLAUSIBLE_GAMES = 1_000_000

STRING = StringType()
BOOLEAN = BooleanType()
BIGINT = LongType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()
MONEY = DecimalType(28, 6)
MONEY_TOTAL = DecimalType(38, 6)


def build_schema(**column_types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


STRING_COLUMN_TYPES = dict.fromkeys(BUSINESS_COLUMNS, STRING)
RAW_TYPES = {**STRING_COLUMN_TYPES, INGESTED_AT_COLUMN: TIMESTAMP_NTZ}
STAGED_TYPES = {
    **RAW_TYPES,
    "bus_date": DATE,
    "turnover_sum": MONEY,
    "gmp_sum": MONEY,
    "games_played_sum": BIGINT,
}
