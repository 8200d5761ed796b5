"""Tests for table storage, the shared scratch folder and the catalog."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from urllib.parse import urlparse

import pytest

from floorledger.schema import STRING, BIGINT, build_schema
from floorledger.session import create_local_dataframe, run_concurrently
from floorledger.sources import catalog, scratch
from floorledger.sources.table import (
    MAX_LOG_ENTRIES,
    ConcurrentWriteError,
    Table,
    Version,
)
from floorledger.sources.warehouse import RAW, Namespaces, Warehouse
from tests.support import to_multiset

SCHEMA = build_schema(shelf=STRING, amount=BIGINT)


@pytest.fixture
def rows(spark):
    return lambda *values: create_local_dataframe(spark, values, SCHEMA)


@pytest.fixture
def table(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path / "table"), SCHEMA, part_sql="shelf")
    table.replace(rows(("a", 1), ("b", 2)), note="first")
    return table


def reopen_table(table: Table) -> Table:
    return Table(table.spark, table.path, SCHEMA, part_sql="shelf")


def test_unwritten_table_reads_as_empty(spark, tmp_path):
    table = Table(spark, str(tmp_path / "table"), SCHEMA)
    assert (table.exists(), table.read().collect(), table.read().dtypes[1]) == (
        False,
        [],
        ("amount", "bigint"),
    )


def test_failed_write_leaves_table_unchanged(spark, table):
    failing_df = spark.range(100).selectExpr(
        "'a' AS shelf", "IF(id < 99, id, raise_error('x')) AS amount"
    )
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        table.replace(failing_df)
    assert to_multiset(reopen_table(table).read()) == to_multiset([("a", 1), ("b", 2)])


def test_rewrite_reuses_untouched_partitions_and_preserves_reader_snapshots(
    table, rows
):
    old_version = table.current()
    snapshot_df = table.read()
    new_version = table.rewrite(old_version, ["b", "c"], rows(("c", 3)), more="second")

    assert new_version.folders["a"] == old_version.folders["a"]
    assert to_multiset(reopen_table(table).read()) == to_multiset([("a", 1), ("c", 3)])
    assert reopen_table(table).current().notes == {"note": "first", "more": "second"}
    assert to_multiset(snapshot_df) == to_multiset([("a", 1), ("b", 2)])
    assert table.superseded_folders() == [old_version.folders["b"]]


def test_rewrite_rejects_rows_outside_target_partitions(table, rows):
    with pytest.raises(ValueError, match="outside the parts"):
        table.rewrite(table.current(), ["b"], rows(("a", 9)))


def test_publishing_stale_draft_raises_concurrent_write_error(table, rows):
    other_writer = reopen_table(table)
    stale_draft = other_writer.draft(other_writer.current(), ["a"], rows(("a", 8)))
    table.replace(rows(("a", 7)))
    with pytest.raises(ConcurrentWriteError):
        other_writer.publish(stale_draft)
    assert to_multiset(other_writer.read()) == to_multiset([("a", 7)])


def test_concurrent_writers_do_not_lose_updates(table):
    def increment_counter(_):
        writer = reopen_table(table)
        writer.publish_retrying(
            lambda base: Version(
                writer, base.number + 1, {}, {"n": base.notes.get("n", 0) + 1}
            )
        )

    with ThreadPoolExecutor(8) as pool:
        list(pool.map(increment_counter, range(40)))
    assert reopen_table(table).current().notes == {"n": 40}


def test_adopted_files_are_read_in_place_and_never_modified(spark, tmp_path, rows):
    source_dir = tmp_path / "source"
    rows(("a", 1), ("b", 2)).write.parquet(str(source_dir))
    original_contents = {path: path.read_bytes() for path in source_dir.iterdir()}
    table = Table(spark, str(tmp_path / "table"), SCHEMA, part_sql="shelf")
    table.adopt(str(source_dir))

    assert sorted(table.compact().folders) == ["a", "b"]
    assert to_multiset(table.read()) == to_multiset([("a", 1), ("b", 2)])
    assert {
        path: path.read_bytes() for path in source_dir.iterdir()
    } == original_contents


def test_default_write_avoids_small_files_and_compaction_preserves_rows_and_metadata(
    spark, table
):
    multi_partition_df = spark.range(0, 40, numPartitions=10).selectExpr(
        "string(id % 2) AS shelf", "id AS amount"
    )
    assert len(table.replace(multi_partition_df).rows().inputFiles()) == 2

    table.replace(multi_partition_df, gather=False, note="x")
    uncompacted_df = table.read()
    assert table.compact().notes == {"note": "x"}
    assert (len(uncompacted_df.inputFiles()), len(table.read().inputFiles())) == (20, 2)
    assert to_multiset(table.read()) == to_multiset(uncompacted_df)


def test_put_replaces_existing_log_entry(spark, tmp_path, rows):
    log = Table(spark, str(tmp_path / "log"), SCHEMA)
    for name, amount in [("x", 1), ("y", 2), ("x", 3)]:
        log.put(name, rows((name, amount)))
    assert to_multiset(log.read()) == to_multiset([("x", 3), ("y", 2)])


def test_long_log_compacts_older_entries_without_data_loss(spark, tmp_path, rows):
    log = Table(spark, str(tmp_path / "log"), SCHEMA)
    amounts = range(MAX_LOG_ENTRIES + 2)
    for amount in (*amounts, amounts[-3]):
        log.put(str(amount), rows(("a", amount)))
    assert len(log.current().folders) < MAX_LOG_ENTRIES / 2
    assert to_multiset(log.read()) == to_multiset(("a", amount) for amount in amounts)


def test_materialize_writes_to_shared_folder(spark):
    shared_uri = Path(spark.conf.get(scratch.SHARED_FOLDER_SETTING)).as_uri()
    assert all(
        uri.startswith(shared_uri)
        for uri in scratch.materialize(spark.range(9)).inputFiles()
    )


def test_scratch_scope_deletes_only_its_own_files(spark):
    unscoped_files = scratch.materialize(spark.range(9)).inputFiles()
    with scratch.scratch_scope(spark):
        (scoped_files,) = run_concurrently(
            spark, [lambda: scratch.materialize(spark.range(9)).inputFiles()]
        )
    assert [
        Path(urlparse(uris[0]).path).exists() for uris in (unscoped_files, scoped_files)
    ] == [True, False]


def test_tables_are_registered_in_configured_namespaces(spark, tmp_path, rows):
    warehouse = Warehouse(
        spark, tmp_path / "the team's folder", Namespaces(raw="landing", marts="board")
    )
    warehouse.register(RAW)
    assert spark.table("landing.machine_days").dtypes == warehouse.raw.read().dtypes

    catalog.publish_table(warehouse, "marts", "stock", rows(("a", 1)))
    catalog.publish_table(warehouse, "marts", "stock", rows(("b", 2)).select("amount"))
    assert to_multiset(spark.table("board.stock")) == to_multiset([(2,)])


def test_register_does_not_overwrite_unrelated_table_with_same_name(
    spark, tmp_path, rows
):
    spark.sql("CREATE DATABASE taken")
    rows(("theirs", 1)).write.saveAsTable("taken.machine_days")
    with pytest.raises(ValueError, match="someone else"):
        Warehouse(spark, tmp_path, Namespaces(raw="taken")).register(RAW)
    assert to_multiset(spark.table("taken.machine_days")) == to_multiset(
        [("theirs", 1)]
    )


def test_raw_and_staging_require_different_namespaces():
    with pytest.raises(ValueError, match="different namespaces"):
        Namespaces(raw="staging")
