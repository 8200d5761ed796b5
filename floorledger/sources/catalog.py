"""Publish custom tables and views alongside the standard ones so they can be queried with SQL."""

from pyspark.sql import DataFrame

from floorledger.sources.names import create_namespace
from floorledger.sources.warehouse import TableSpec, Warehouse


def create_view(warehouse: Warehouse, layer: str, name: str, query: str) -> str:
    """Create or replace a non-materialized view and return its qualified name."""
    view_name = _qualify_name(warehouse, layer, name)
    warehouse.spark.sql(f"CREATE OR REPLACE VIEW {view_name} AS {query}")
    return view_name


def create_appendable_table(
    warehouse: Warehouse, layer: str, name: str, df: DataFrame
) -> str:
    """Save a DataFrame as a new plain Parquet table that supports appends, and return its qualified name."""
    table_name = _qualify_name(warehouse, layer, name)
    df.write.saveAsTable(
        table_name, format="parquet", path=f"{warehouse.folder(layer)}/{name}"
    )
    return table_name


def publish_table(warehouse: Warehouse, layer: str, name: str, df: DataFrame) -> str:
    """Atomically create or replace a table from a DataFrame and return its qualified name."""
    spec = TableSpec(layer, name, df.schema)
    warehouse.table(spec).replace(df)
    return warehouse.name_of(spec)


def _qualify_name(warehouse: Warehouse, layer: str, name: str) -> str:
    create_namespace(
        warehouse.spark, warehouse.namespace(layer), warehouse.folder(layer)
    )
    return f"`{warehouse.namespace(layer)}`.`{name}`"
