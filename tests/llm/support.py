"""Helpers for building small test corpora. All text is synthetic."""

import random

import duckdb
from pyspark.sql.types import StructType

from floorledger.session import create_local_dataframe
from floorledger.sources.datasets import dataset_path

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row",
    "document",
    "node",
    "words",
    "lines",
    "spans",
    "score",
    "rank",
    "prediction",
    "s",
    "a.b",
)


def table(spark, schema_ddl: str, rows):
    """Create a DataFrame from tuples and a DDL schema string."""
    return create_local_dataframe(spark, list(rows), StructType.fromDDL(schema_ddl))


def make_documents_df(spark, rows):
    """Create a DataFrame from (doc_id, text) pairs, adding columns that collide with the operators' internal names."""
    return table(spark, "doc_id long, text string", rows).selectExpr(
        "*", *[f"'x' AS `{name}`" for name in CONFLICTING_COLUMNS]
    )


def generate_text(
    rng: random.Random,
    num_words: int,
    syllables=("ka", "lo", "mi", "nu", "pe", "ra", "si", "to"),
) -> str:
    """Generate random words of one to four syllables, separated by spaces."""
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def run_reference_sql(data_dir: str, sql: str):
    """Run SQL in DuckDB over the corpus tables and return its cursor."""
    connection = duckdb.connect()
    for table_name in ("documents", "benchmark", "labels"):
        connection.execute(
            f"CREATE VIEW {table_name} AS FROM '{dataset_path(data_dir, table_name)}'"
        )
    return connection.execute(sql)
