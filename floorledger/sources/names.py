"""Keep each table's Spark catalog entry pointing at its current version."""

import threading
from collections import defaultdict

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from floorledger.functions.expressions import sql_string
from floorledger.sources.table import Table, Version

_locks: dict[str, threading.Lock] = defaultdict(threading.Lock)
# Cache of the columns this process last registered for each table, so most writes skip the catalog lookup.
_declared_columns: dict[tuple[str, str], list[tuple[str, str]]] = {}


def create_namespace(spark: SparkSession, namespace: str, location: str) -> None:
    """Create a database if it does not exist."""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS `{namespace}` LOCATION {sql_string(location)}"
    )


def register_external_table(table: Table, namespace: str, name: str) -> str:
    """Register ``namespace.name`` as an external table over the current version and return its qualified name.

    One location covers all folders, so readers get a single scan and switch between versions atomically.
    """
    spark = table.spark
    full_name = f"`{namespace}`.`{name}`"
    cache_key = spark.sparkContext.applicationId, full_name
    with _locks[full_name]:
        version = table.current()
        columns = [
            (column, version.schema[column].dataType.simpleString())
            for column in table.visible_columns
        ]
        location = sql_string(_build_location_glob(version))
        if columns != (
            _declared_columns.get(cache_key) or _get_table_columns(spark, full_name)
        ) or not _try_set_location(spark, full_name, location):
            create_namespace(spark, namespace, table.path.rpartition("/")[0])
            if _get_table_columns(spark, full_name):
                spark.sql(f"DROP TABLE {full_name}")
            columns_ddl = ", ".join(
                f"`{column}` {data_type}" for column, data_type in columns
            )
            spark.sql(
                f"CREATE TABLE {full_name} ({columns_ddl}) USING parquet LOCATION {location}"
            )
        _declared_columns[cache_key] = columns
    return full_name


def _try_set_location(spark: SparkSession, full_name: str, location: str) -> bool:
    """Update a table's location. Return False if that fails, for example because the table was dropped."""
    try:
        spark.sql(f"ALTER TABLE {full_name} SET LOCATION {location}")
    except AnalysisException:
        return False
    return True


def _get_table_columns(spark: SparkSession, full_name: str) -> list[tuple[str, str]]:
    """Return a catalog table's column names and types, or an empty list if it does not exist.

    Raise ``ValueError`` if the table is not external, as only external tables may be replaced.
    """
    if not spark.catalog.tableExists(full_name):
        return []
    if spark.catalog.getTable(full_name).tableType != "EXTERNAL":
        raise ValueError(
            f"{full_name} belongs to someone else; give the warehouse other namespaces."
        )
    return [
        (row.col_name, row.data_type)
        for row in spark.sql(f"DESCRIBE TABLE {full_name}").collect()
    ]


def _build_location_glob(version: Version) -> str:
    """Build a glob over the version's folders, even if there is only one.

    Readers expand globs and writers do not, so SQL statements cannot overwrite the data.
    """
    table = version.table
    if not version.folders:
        table.files.create_folder(f"{table.path}/empty")
        return f"{table.path}/{{empty}}"
    folders = sorted(version.folders.values())
    parent = (
        f"{table.path}/data"
        if version.is_split or len(folders) > 1
        else folders[0].rpartition("/")[0]
    )
    return f"{parent}/{{{','.join(folder.removeprefix(f'{parent}/') for folder in folders)}}}"
