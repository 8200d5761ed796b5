"""Scratch warehouse setup for predefined queries."""

import uuid

from pyspark.sql import SparkSession

from floorledger.sources.datasets import dataset_path
from floorledger.sources.scratch import scratch_path
from floorledger.sources.warehouse import Namespaces, Warehouse


def create_warehouse(
    spark: SparkSession, raw_from: str | None = None, staging_from: str | None = None
) -> Warehouse:
    """Create a warehouse, optionally seeding its raw or staging table from an input directory.

    Each warehouse gets unique namespaces to avoid catalog name collisions between queries that share a session.
    """
    namespaces = Namespaces.prefixed(f"run_{uuid.uuid4().hex[:12]}")
    warehouse = Warehouse(spark, scratch_path(spark, "warehouse"), namespaces)
    if raw_from:
        warehouse.raw.adopt(dataset_path(raw_from, "egm_raw"))
    if staging_from:
        warehouse.staging.adopt(dataset_path(staging_from, "egm_staged"))
    return warehouse
