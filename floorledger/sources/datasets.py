"""Readers for the input tables, stored in a folder with one Parquet file or directory per table."""

from pyspark.sql import DataFrame, SparkSession

from floorledger.schema import (
    TIMESTAMP_NTZ,
    MONEY,
    RAW_TYPES,
    STAGED_TYPES,
    STRING,
    STRING_COLUMN_TYPES,
    BIGINT,
    build_schema,
)

SCHEMAS = {
    "egm_csv_files": build_schema(
        file_id=BIGINT, file_name=STRING, arrived_at=TIMESTAMP_NTZ, content=STRING
    ),
    "egm_loads": build_schema(
        load_id=BIGINT, file_name=STRING, loaded_at=TIMESTAMP_NTZ
    ),
    "egm_load_rows": build_schema(load_id=BIGINT, **STRING_COLUMN_TYPES),
    "egm_raw": build_schema(**RAW_TYPES),
    "egm_staged": build_schema(**STAGED_TYPES),
    "egm_check_rules": build_schema(
        rule_id=BIGINT,
        column_name=STRING,
        check_name=STRING,
        min_value=MONEY,
        max_value=MONEY,
        severity=STRING,
    ),
}
# Datasets for a second network: three years of raw history and the daily loads that follow it.
SCHEMAS |= {
    "egm_history": SCHEMAS["egm_raw"],
    "egm_daily_loads": SCHEMAS["egm_loads"],
    "egm_daily_rows": SCHEMAS["egm_load_rows"],
}


def dataset_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(dataset_path(data_dir, name))


def stream_dataset(
    spark: SparkSession, data_dir: str, name: str, **options: str | int
) -> DataFrame:
    """Read a table as a file stream. Use ``options`` such as ``maxBytesPerTrigger`` for rate limiting."""
    # The file stream source treats a plain path as a directory; a glob also works for a single file.
    glob = f"{str(data_dir).rstrip('/')}/{{{name}.parquet}}"
    return spark.readStream.schema(SCHEMAS[name]).options(**options).parquet(glob)
