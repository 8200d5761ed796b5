"""The warehouse tables of one deployment, stored as a folder per namespace with a subfolder per table."""

from collections.abc import Collection
from dataclasses import astuple, dataclass, fields
from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from floorledger.functions.casts import TYPED_SQL
from floorledger.schema import (
    DATE,
    DELIVERY_ID_COLUMN,
    RAW_TYPES,
    STAGED_TYPES,
    BIGINT,
    WRITE_NO_COLUMN,
    build_schema,
)
from floorledger.session import enable_concurrent_output_writers
from floorledger.sources.filesystem import FileSystem
from floorledger.sources.names import register_external_table
from floorledger.sources.table import PARTITION_COLUMN, Table, part_name

# The raw table partition for rows with an invalid date.
NULL_DATE_PARTITION = part_name(None)
# Commit metadata key for the staging folders that a summary table has aggregated.
# The summary needs those folders for its next incremental update.
SUMMED_FOLDERS = "summed_folders"


def month_start_sql(date_sql: str) -> str:
    """Return SQL that truncates a date to the first day of its month, which is used as the partition value."""
    return f"trunc({date_sql}, 'month')"


def month_filter_sql(months: Collection[str]) -> str:
    """Return a SQL predicate that matches raw rows in the given month partitions."""
    predicates = [
        (
            f"{PARTITION_COLUMN} IS NULL"
            if month == NULL_DATE_PARTITION
            else f"{PARTITION_COLUMN} = DATE '{month}'"
        )
        for month in months
    ]
    return f"({' OR '.join(predicates)})"


# The date is part of the key, so a row never moves between month partitions.
RAW_PARTITION_SQL = month_start_sql(TYPED_SQL["bus_date"])
STAGED_PARTITION_SQL = month_start_sql("bus_date")


@dataclass(frozen=True)
class Namespaces:
    """The namespace of each layer, used as both its folder name and its catalog database name."""

    raw: str = "raw"
    staging: str = "staging"
    marts: str = "marts"
    audit: str = "audit"

    def __post_init__(self) -> None:
        if self.raw == self.staging:
            raise ValueError(
                "Raw and staging need different namespaces, because their tables have the same name."
            )

    @classmethod
    def prefixed(cls, prefix: str) -> "Namespaces":
        """Return the default namespaces with a prefix, such as ``analytics_marts``."""
        return cls(*(f"{prefix}_{name}" for name in astuple(cls())))


@dataclass(frozen=True)
class TableSpec:
    """A table's layer, name, schema and optional SQL partition expression."""

    layer: str
    name: str
    schema: StructType
    part_sql: str | None = None


RAW = TableSpec(
    "raw",
    "machine_days",
    build_schema(
        **RAW_TYPES,
        **{DELIVERY_ID_COLUMN: BIGINT, WRITE_NO_COLUMN: BIGINT, PARTITION_COLUMN: DATE},
    ),
    RAW_PARTITION_SQL,
)
STAGING = TableSpec(
    "staging",
    "machine_days",
    build_schema(**STAGED_TYPES, **{DELIVERY_ID_COLUMN: BIGINT}),
    STAGED_PARTITION_SQL,
)


class Warehouse:
    """The tables under ``root``. Nothing is created until a job first writes.

    All state is persisted in files, so a new instance with the same root resumes where another stopped.
    Each commit updates the table's Spark catalog entry to point at the new version.
    """

    def __init__(
        self, spark: SparkSession, root: str, namespaces: Namespaces = Namespaces()
    ):
        enable_concurrent_output_writers(spark)
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.namespaces = namespaces
        self._files = FileSystem(spark, self.root)
        self._tables: dict[str, Table] = {}

    @property
    def raw(self) -> Table:
        """The raw table: source values as strings, one row per key, with the timestamp of its last write."""
        return self.table(RAW)

    @property
    def staging(self) -> Table:
        """The staging table: the typed rows that the marts are built from."""
        return self.table(STAGING)

    def namespace(self, layer: str) -> str:
        """Return the namespace configured for a layer."""
        return getattr(self.namespaces, layer)

    def folder(self, layer: str) -> str:
        """Return the absolute path of a layer's namespace."""
        return self._files.absolute(f"{self.root}/{self.namespace(layer)}")

    def table(self, spec: TableSpec) -> Table:
        """Return the table that ``spec`` describes. Each job declares the tables that it owns."""
        path = f"{self.folder(spec.layer)}/{spec.name}"
        if path not in self._tables or self._tables[path].schema != spec.schema:
            self._tables[path] = Table(
                self.spark,
                path,
                spec.schema,
                spec.part_sql,
                partial(self.register, spec),
            )
        return self._tables[path]

    def name_of(self, spec: TableSpec) -> str:
        """Return a table's qualified name for use in SQL."""
        return f"`{self.namespace(spec.layer)}`.`{spec.name}`"

    def register(self, spec: TableSpec) -> str:
        """Register a table in the catalog and return its qualified name.

        Commits do this automatically, so call it only for tables that this application has not written yet.
        """
        return register_external_table(
            self.table(spec), self.namespace(spec.layer), spec.name
        )

    def superseded_folders(self) -> list[str]:
        """List the data folders, across all tables, that no current version references.

        Call this only when no write is in progress.
        """
        namespace_folders = filter(
            self._files.exists,
            {self.folder(layer.name) for layer in fields(Namespaces)},
        )
        table_paths = [
            f"{folder}/{name}"
            for folder in namespace_folders
            for name in self._files.names(folder)
        ]
        tables = [Table(self.spark, path, StructType()) for path in table_paths]
        aggregated_folders = [
            self.staging.located(table.current().notes.get(SUMMED_FOLDERS, {}))
            for table in tables
        ]
        referenced_folders = {
            folder for folders in aggregated_folders for folder in folders.values()
        }
        return sorted(
            {folder for table in tables for folder in table.superseded_folders()}
            - referenced_folders
        )

    def checkpoint_path(self, stream_name: str) -> str:
        """Return a stream's checkpoint location, next to the tables so that both are retained or lost together."""
        return f"{self.root}/checkpoints/{stream_name}"
