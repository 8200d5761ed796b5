"""Versioned Parquet tables with atomic commits.

Overwriting Parquet in place deletes the old rows before the new ones exist. Instead, Spark always writes to
a new folder, and the write is committed by adding a numbered manifest that lists the table's folders::

    <table>/data/<write id>/part=2024-03-01/*.parquet
    <table>/versions/7/manifest.json

Readers use the latest manifest and never see a failed or incomplete write. Large tables are partitioned,
for example by business month, and a new version reuses the partitions that it did not modify.
This module never deletes files; :meth:`Table.superseded_folders` lists what a retention job may remove.
"""

from __future__ import annotations

import json
import random
import time
import uuid
from collections.abc import Callable, Collection
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from floorledger.session import create_local_dataframe
from floorledger.sources.filesystem import FileSystem

# A row's partition value. Tables with an expensive partition expression store this column to compute it only once.
PARTITION_COLUMN = "_part"
# When a log table would exceed the maximum, all but its most recent entries are compacted into one.
MAX_LOG_ENTRIES, KEPT_LOG_ENTRIES = 32, 8

# Partition name for unpartitioned data, which may contain rows from any month.
_UNPARTITIONED = "*"


def part_name(value: object) -> str:
    """Format a value of a table's ``part_sql`` as Spark writes it in a partition folder name."""
    return "__HIVE_DEFAULT_PARTITION__" if value is None else str(value)


def collect_partition_values(df: DataFrame, part_sql: str) -> list[str]:
    """Collect the distinct partition values of ``df``. With monthly partitions, the result stays small."""
    return [
        part_name(value) for (value,) in df.selectExpr(part_sql).distinct().collect()
    ]


class ConcurrentWriteError(Exception):
    """Another writer committed first. The table is intact; retry the change against its latest version."""


class Table:
    """A versioned Parquet table. ``part_sql`` is the SQL expression for each row's partition value."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        part_sql: str | None = None,
        on_publish: Callable[[], object] = lambda: None,
    ):
        self.spark = spark
        self.schema = schema
        self.files = FileSystem(spark, path)
        self.path = self.files.absolute(path)
        self._part_sql = part_sql
        self._on_publish = on_publish
        self._last_seen = Version(self)

    @property
    def visible_columns(self) -> list[str]:
        """The columns exposed to readers, excluding internal metadata columns."""
        return [name for name in self.schema.names if not name.startswith("_")]

    def current(self) -> Version:
        """Return the latest committed version, or an empty version 0 if there is none."""
        version = self._last_seen
        # Version numbers are contiguous, so an exponential search finds the latest without listing them all.
        version_number, step = version.number, 1
        while step:
            if self.files.exists(self._manifest_path(version_number + step)):
                version_number = version_number + step
                step = step * 2
            else:
                step //= 2
        if version_number != version.number:
            self._last_seen = version = self._load(version_number)
        return version

    def exists(self) -> bool:
        """Return whether any version has been committed, even an empty one."""
        return self.current().number > 0

    def read(self) -> DataFrame:
        """Read a snapshot of the current version. Later commits do not affect the result."""
        return self.current().rows().select(*self.visible_columns)

    def with_part(self, df: DataFrame) -> DataFrame:
        """Add ``PARTITION_COLUMN``, computing it only for rows that do not already have a value."""
        has_partition_column = PARTITION_COLUMN in df.columns
        return df.withColumn(
            PARTITION_COLUMN,
            F.expr(
                f"coalesce({PARTITION_COLUMN}, {self._part_sql})"
                if has_partition_column
                else self._part_sql
            ),
        )

    def gathered(self, df: DataFrame) -> DataFrame:
        """Rebalance each partition across tasks by size, so that the file count scales with the data volume."""
        return (
            self.with_part(df).hint("rebalance", PARTITION_COLUMN)
            if self._part_sql
            else df.hint("rebalance")
        )

    def write(self, df: DataFrame, gather: bool = True) -> Version:
        """Write ``df`` to new, uncommitted folders. Missing metadata columns are filled with null.

        Each task writes one file per table partition that it holds. Set ``gather=False`` to skip the rebalance
        if that already produces few files.
        """
        folder = f"{self.path}/data/{uuid.uuid4().hex[:12]}"
        if self._part_sql:
            df = self.gathered(df) if gather else self.with_part(df)
        input_columns = {*df.columns, *self.visible_columns}
        select_exprs = [
            (
                f"`{name}`"
                if name in input_columns
                else f"CAST(NULL AS {self.schema[name].dataType.simpleString()}) AS {name}"
            )
            for name in self.schema.names
        ]
        schema = StructType(
            [
                (df.schema if name in input_columns else self.schema)[name]
                for name in self.schema.names
            ]
        )
        if not self._part_sql:
            df.selectExpr(*select_exprs).write.parquet(folder)
            return Version(self, folders={_UNPARTITIONED: folder}, own_schema=schema)
        df.selectExpr(*select_exprs, f"{PARTITION_COLUMN} AS part").write.partitionBy(
            "part"
        ).parquet(folder)
        return Version(self, folders=self._parts_in(folder), own_schema=schema)

    def adopt(self, path: str) -> Version:
        """Initialize the table as a shallow clone of existing Parquet data.

        The source files are never modified. The first change rewrites the table in its own layout.
        """
        folders = {_UNPARTITIONED: FileSystem(self.spark, path).absolute(path)}
        return self.publish(Version(self, self.current().number).followed_by(folders))

    def replace(self, df: DataFrame, gather: bool = True, **notes: Any) -> Version:
        """Overwrite the table with ``df`` and its column types, replacing all commit metadata with ``notes``."""
        version_number = self.current().number
        written = self.write(df, gather)
        return self.publish(
            Version(self, version_number, own_schema=written.schema).followed_by(
                written.folders, **notes
            )
        )

    def draft(
        self,
        base: Version,
        partitions: Collection[str],
        df: DataFrame,
        gather: bool = True,
        **notes: Any,
    ) -> Version:
        """Write, but do not commit, a version that replaces ``base.rows(partitions)`` with ``df``.

        Other partitions are left unchanged. ``notes`` are committed atomically with the data,
        so they can track progress exactly.
        """
        unchanged = base.without(partitions)
        new_folders = self.write(df, gather).folders
        if conflicting_partitions := new_folders.keys() & unchanged.folders.keys():
            raise ValueError(
                f"Rows for {sorted(conflicting_partitions)} lie outside the parts being rewritten."
            )
        return unchanged.followed_by(new_folders, **notes)

    def publish(self, draft: Version) -> Version:
        """Commit a draft by renaming its manifest folder to the version number. Only one writer can succeed."""
        writer_id = f"draft-{uuid.uuid4().hex}"
        contents = {
            "folders": draft.portable_folders,
            "written_in": draft.written_in,
            "notes": draft.notes,
        }
        manifest = json.dumps(
            {"writer": writer_id, **contents, "schema": draft.schema.jsonValue()},
            indent=1,
        )
        self.files.create_text(self._manifest_path(writer_id), manifest)
        self.files.rename(
            f"{self.path}/versions/{writer_id}", f"{self.path}/versions/{draft.number}"
        )
        if self.files.read_text(self._manifest_path(draft.number)) != manifest:
            raise ConcurrentWriteError(
                f"Version {draft.number} of {self.path} was published by another writer."
            )
        self._last_seen = draft
        self._on_publish()
        return draft

    def publish_retrying(self, build_draft: Callable[[Version], Version]) -> Version:
        """Commit a draft built from the current version, rebuilding it and retrying after each write conflict.

        A conflict means that another writer committed, so overall progress is guaranteed. Writers back off
        for a random fraction of the elapsed time, so that their retries do not collide again.
        """
        start_time = time.monotonic()
        while True:
            try:
                return self.publish(build_draft(self.current()))
            except ConcurrentWriteError:
                time.sleep(random.random() * (time.monotonic() - start_time))

    def rewrite(
        self,
        base: Version,
        partitions: Collection[str],
        df: DataFrame,
        gather: bool = True,
        **notes: Any,
    ) -> Version:
        """Overwrite ``partitions`` with ``df`` by creating a :meth:`draft` and committing it."""
        return self.publish(self.draft(base, partitions, df, gather, **notes))

    def compact(self) -> Version:
        """Compact the table into fewer, evenly sized files. Each small merge adds a file to the months it touches."""
        base = self.current()
        return self.rewrite(
            base, base.folders, self.gathered(base.rows()), gather=False
        )

    def put(self, name: str, df: DataFrame, **notes: Any) -> DataFrame:
        """Append ``df`` to a log table as a named entry and return the stored rows.

        Reusing a recent entry's name replaces that entry, so retries are idempotent.
        """
        entry = self.write(df)
        self.enter({name: entry.folders[_UNPARTITIONED]}, **notes)
        return entry.rows()

    def enter(self, entries: dict[str, str], **notes: Any) -> None:
        """Commit already written folders to a log table as named entries, compacting older entries if needed."""

        def build_draft(base: Version) -> Version:
            if len(base.folders) < MAX_LOG_ENTRIES:
                return base.followed_by(entries, **notes)
            older_entries = [
                name
                for name in list(base.folders)[:-KEPT_LOG_ENTRIES]
                if name not in entries
            ]
            compacted_folders = self.write(
                self.gathered(base.rows(older_entries)), gather=False
            ).folders
            compacted_entries = {
                f"before-{base.number}-{partition}": folder
                for partition, folder in compacted_folders.items()
            }
            return base.without(base.folders).followed_by(
                compacted_entries | base.without(older_entries).folders | entries,
                **notes,
            )

        self.publish_retrying(build_draft)

    def located(self, portable_folders: dict[str, str]) -> dict[str, str]:
        """Resolve the paths from :attr:`Version.portable_folders` to absolute paths."""
        return {
            partition: f"{self.path}/{folder}" if folder.startswith("data/") else folder
            for partition, folder in portable_folders.items()
        }

    def superseded_folders(self) -> list[str]:
        """List the table's own data folders that the current version does not reference.

        Call this only when no write is in progress.
        """
        data_folder = f"{self.path}/data"
        if not (self.exists() and self.files.exists(data_folder)):
            return []
        write_folders = [
            f"{data_folder}/{name}" for name in self.files.names(data_folder)
        ]
        folders = {
            folder
            for write_folder in write_folders
            for folder in self._parts_in(write_folder).values() or [write_folder]
        }
        return sorted(folders - set(self.current().folders.values()))

    def _parts_in(self, folder: str) -> dict[str, str]:
        names = [name for name in self.files.names(folder) if name.startswith("part=")]
        return {name.removeprefix("part="): f"{folder}/{name}" for name in names}

    def _load(self, version_number: int) -> Version:
        manifest = json.loads(self.files.read_text(self._manifest_path(version_number)))
        schema = (
            StructType.fromJson(manifest["schema"]) if "schema" in manifest else None
        )
        folders = self.located(manifest["folders"])
        return Version(
            self,
            version_number,
            folders,
            manifest["notes"],
            manifest.get("written_in", {}),
            schema,
        )

    def _manifest_path(self, version: int | str) -> str:
        return f"{self.path}/versions/{version}/manifest.json"


@dataclass(frozen=True)
class Version:
    """A table snapshot: each partition's folder, the version that wrote it, and the commit metadata (``notes``)."""

    table: Table
    number: int = 0
    folders: dict[str, str] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)
    written_in: dict[str, int] = field(default_factory=dict)
    own_schema: StructType | None = None

    @property
    def schema(self) -> StructType:
        """The table's schema, with the column types from its last full overwrite."""
        return self.own_schema or self.table.schema

    @property
    def is_split(self) -> bool:
        """Whether each folder holds exactly one partition."""
        return _UNPARTITIONED not in self.folders

    @property
    def portable_folders(self) -> dict[str, str]:
        """Folder paths relative to the table root, so that the table can be moved. External paths stay absolute."""
        return {
            partition: folder.removeprefix(f"{self.table.path}/")
            for partition, folder in self.folders.items()
        }

    def folders_of(self, partitions: Collection[str] | None) -> dict[str, str]:
        """Return the folders that may contain rows of ``partitions``, or all folders for ``None``."""
        return {
            partition: folder
            for partition, folder in self.folders.items()
            if partitions is None
            or partition in partitions
            or partition == _UNPARTITIONED
        }

    def rows(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read all columns from the folders for ``partitions``. Other partitions are pruned before file listing."""
        spark = self.table.spark
        folders = self.folders_of(partitions).values()
        return (
            spark.read.schema(self.schema).parquet(*folders)
            if folders
            else create_local_dataframe(spark, [], self.schema)
        )

    def without(self, partitions: Collection[str]) -> Version:
        """Return a copy of this version without the folders that may contain rows of ``partitions``."""
        excluded = self.folders_of(partitions)
        folders = {
            partition: folder
            for partition, folder in self.folders.items()
            if partition not in excluded
        }
        return Version(
            self.table,
            self.number,
            folders,
            self.notes,
            self.written_in,
            self.own_schema,
        )

    def followed_by(self, folders: dict[str, str], **notes: Any) -> Version:
        """Return the next, uncommitted version with ``folders`` and ``notes`` merged in, replacing existing keys."""
        next_number = self.number + 1
        written_in = {
            partition: self.written_in.get(partition, 0) for partition in self.folders
        } | dict.fromkeys(folders, next_number)
        return Version(
            self.table,
            next_number,
            self.folders | folders,
            self.notes | notes,
            written_in,
            self.own_schema,
        )
