"""End-to-end tests from CSV ingestion to the marts, covering two sample deliveries and later failure scenarios."""

import shutil
from datetime import date
from decimal import Decimal

import pytest

from floorledger.functions.casts import Typing
from floorledger.jobs import repair, staging
from floorledger.jobs.build import OFFENDING_ROWS, build
from floorledger.jobs.file_ingest import FILE_LOG, ingest_csv
from floorledger.jobs.marts import (
    DAILY_SUMMARY,
    EGM_REVENUE_BY_VENUE,
    MARTS,
    VENUE_TURNOVER,
    ChecksFailedError,
)
from floorledger.jobs.quality import STAGING_CHECKS, Gates
from floorledger.jobs.runs import run_files
from floorledger.operators.checks import unique
from floorledger.plans.workspace import create_warehouse
from floorledger.schema import KEY_COLUMNS
from floorledger.sources.warehouse import Warehouse
from tests.support import (
    FIRST_DELIVERY,
    HEADER,
    SECOND_DELIVERY,
    SimulatedCrash,
    to_multiset,
    crash_before_publishing,
    drop,
    corrupt_month_partition,
)

QUOTED_GAME_NAME = 'Gold, "Deluxe"'
NEW_ROW = "2025-01-09,V1,Comet,Acme,01,1,1,1\n"


@pytest.fixture(scope="module")
def two_deliveries(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("two_deliveries")
    warehouse = Warehouse(spark, folder / "warehouse")
    runs = [
        run_files(warehouse, drop(folder, "day.csv", text))
        for text in (FIRST_DELIVERY, SECOND_DELIVERY)
    ]
    return warehouse, runs


@pytest.fixture
def built(spark, tmp_path, two_deliveries):
    """Return a per-test copy of the warehouse built from the two sample deliveries."""
    return Warehouse(
        spark, shutil.copytree(two_deliveries[0].root, tmp_path / "warehouse")
    )


@pytest.fixture
def deliver(tmp_path):
    return lambda warehouse, lines: ingest_csv(
        warehouse, drop(tmp_path, "day.csv", HEADER + lines)
    )


def get_ingest_stats(ingest) -> tuple:
    return tuple(
        ingest.report()
        .select("csv_rows", "inserted", "updated", "total_in_table")
        .first()
    )


def read_marts(warehouse) -> list:
    return [to_multiset(mart.read(warehouse)) for mart in MARTS]


def test_each_delivery_reports_ingest_stats_and_build_results(two_deliveries):
    (first_ingest, first_build), (second_ingest, second_build) = two_deliveries[1]
    assert (get_ingest_stats(first_ingest), first_build.tally) == (
        (7, 7, 0, 7),
        {"pass": 23, "warn": 1, "error": 0, "skip": 0},
    )
    assert (get_ingest_stats(second_ingest), second_build.tally) == (
        (3, 1, 2, 8),
        {"pass": 24, "warn": 0, "error": 0, "skip": 0},
    )
    assert to_multiset(
        first_build.offending_rows("staging").select("games_played_sum")
    ) == to_multiset([(4294247914,)])
    first_build.raise_on_error()


def test_marts_include_new_late_and_corrected_rows(built):
    assert to_multiset(VENUE_TURNOVER.read(built)) == to_multiset(
        [
            ("V1", Decimal("390.50"), 353, 3),
            ("V2", Decimal("320.25"), 1000400, 3),
            ("V3", None, None, 1),
        ]
    )
    assert to_multiset(EGM_REVENUE_BY_VENUE.read(built)) == to_multiset(
        [
            ("V1", "Comet", "Acme", Decimal("-5.75"), Decimal("340.50"), 340),
            ("V1", "Comet", "Borealis", 5, 50, 13),
            ("V2", QUOTED_GAME_NAME, "Acme", 0, 0, 0),
            ("V2", QUOTED_GAME_NAME, "Borealis", 31, Decimal("310.25"), 400),
            ("V2", "Reef", "Acme", 1, 10, 1000000),
            ("V3", "Reef", "Acme", None, None, None),
        ]
    )
    assert to_multiset(DAILY_SUMMARY.read(built)) == to_multiset(
        [
            (date(2024, 12, 31), 40, 4, 40, 1),
            (date(2025, 1, 1), Decimal("300.50"), Decimal("-9.75"), 300, 2),
            (date(2025, 1, 2), Decimal("360.25"), 36, 413, 2),
            (date(2025, 1, 3), 10, 1, 1000000, 2),
        ]
    )


def test_replayed_delivery_is_restaged_and_leaves_marts_unchanged(built, tmp_path):
    marts_before = read_marts(built)
    assert staging.merge_pending(built) is None
    assert get_ingest_stats(
        ingest_csv(built, drop(tmp_path, "day.csv", SECOND_DELIVERY))
    ) == (3, 0, 3, 8)
    assert staging.merge_pending(built).merge.added.count() == 3
    assert build(built).ok and read_marts(built) == marts_before


def test_rejected_files_are_logged_and_load_no_rows(built, tmp_path):
    rows_before = to_multiset(built.raw.read())
    landing_dir = tmp_path / "drop"
    drop(landing_dir, "missing_columns", HEADER.replace("fp", "FP") + NEW_ROW)
    drop(
        landing_dir,
        "malformed",
        HEADER + NEW_ROW + "2025-01-09,V2,Comet,Acme,01,1,1,1,\n",
    )
    drop(landing_dir, "null_key", HEADER + NEW_ROW + NEW_ROW.replace("V1", "NA"))
    drop(landing_dir, "repeated_key", HEADER + NEW_ROW * 2)
    drop(landing_dir, "loaded", HEADER)

    ingest = ingest_csv(built, landing_dir)
    assert [
        row.file_name.endswith(f"/{row.status}") for row in ingest.verdicts.collect()
    ] == [True] * 5
    assert to_multiset(ingest.rejected) == to_multiset(
        built.table(FILE_LOG).read().filter("status != 'loaded'")
    )
    assert to_multiset(built.raw.read()) == rows_before


@pytest.mark.parametrize(
    ("line", "failed_step", "passed", "reaches_staging"),
    [
        (
            "2025-02-30,V1,Comet,Acme,01,1,1,1",
            ("raw", "valid_date", "bus_date", 1),
            5,
            False,
        ),
        (
            "2025-01-09,V1,Comet,,01,1,1,1",
            ("raw", "not_null", "manufacturer", 1),
            5,
            False,
        ),
        (
            "2025-01-09,V1,Comet,Acme,01,abc,1,1",
            ("staging", "model", None, None),
            6,
            False,
        ),
        (
            "2025-01-09,V1,Comet,Acme,01,-0.01,1,1",
            ("staging", "range_min", "turnover_sum", 1),
            14,
            True,
        ),
    ],
)
def test_error_skips_downstream_stages_and_preserves_their_tables(
    built, deliver, line, failed_step, passed, reaches_staging
):
    marts_before = read_marts(built)
    deliver(built, line)
    report = build(built)

    assert report.tally == {"pass": passed, "warn": 0, "error": 1, "skip": 23 - passed}
    assert (*failed_step, "error") in report.steps
    assert (built.raw.read().count(), built.staging.read().count()) == (
        9,
        8 + reaches_staging,
    )
    assert read_marts(built) == marts_before
    with pytest.raises(ChecksFailedError):
        report.raise_on_error()


def test_aggregate_overflow_fails_only_affected_mart(built, deliver):
    rows_before = to_multiset(DAILY_SUMMARY.read(built))
    deliver(
        built,
        "".join(
            f"2025-01-09,{venue},Comet,Acme,01,1,1,{2**62}\n" for venue in ("V7", "V8")
        ),
    )
    steps = build(built).steps

    statuses = [
        [step.status for step in steps if step.table_name == mart.name]
        for mart in MARTS
    ]
    assert statuses == [["pass"] * 3, ["pass"] * 3, ["error", "skip", "skip"]]
    assert to_multiset(DAILY_SUMMARY.read(built)) == rows_before


def test_cast_error_fails_full_refresh_and_preserves_staging(built, deliver):
    rows_before = to_multiset(built.staging.read())
    deliver(built, "2025-01-09,V1,Comet,Acme,01,abc,1,1")
    assert ("staging", "model", None, None, "error") in build(
        built, full_refresh=True
    ).steps
    assert to_multiset(built.staging.read()) == rows_before


def test_custom_check_fails_build_and_offending_rows_are_saved(built, deliver):
    deliver(built, NEW_ROW + NEW_ROW.replace("2025-01-09", "2025-1-9"))
    report = build(built, Gates(staging=[*STAGING_CHECKS, unique(*KEY_COLUMNS)]))
    report.save_offending_rows(built)

    (violation,) = built.table(OFFENDING_ROWS).read().collect()
    assert (report.ok, violation.table_name, violation.check_name) == (
        False,
        "staging",
        "unique",
    )
    assert '"row_count":2' in violation.offending_row


def test_incremental_builds_match_full_builds(spark, built, deliver, tmp_path):
    incremental_warehouse = Warehouse(
        spark, shutil.copytree(built.root, tmp_path / "twin")
    )
    for lines in (
        "2024-12-31,V1,Comet,Acme,01,,,2000000\n2025-01-03,V3,Reef,Borealis,1,1,1,1",
        "2025-02-01,V1,Comet,Acme,01,-1,1,1",
        "2025-02-01,V1,Comet,Acme,01,1,1,3000000",
    ):
        for warehouse in (built, incremental_warehouse):
            deliver(warehouse, lines)
        assert (
            build(incremental_warehouse).steps == build(built, incremental=False).steps
        )
        assert read_marts(incremental_warehouse) == read_marts(built)


def test_build_does_not_read_unchanged_partitions_even_after_failed_build(
    warehouse, deliver
):
    deliver(warehouse, "2024-11-01,V1,Comet,Acme,01,1,1,2000000\n" + NEW_ROW)
    build(warehouse)
    corrupt_month_partition(warehouse, "2024-11-01")

    deliver(
        warehouse,
        "2025-01-10,V1,Comet,Acme,01,1,1,1\n2025-02-01,V1,Comet,Acme,01,-1,1,1",
    )
    failed_build = build(warehouse)
    failed_build.save_offending_rows(warehouse)
    assert (failed_build.ok, warehouse.table(OFFENDING_ROWS).read().count()) == (
        False,
        1,
    )
    assert not [
        folder for folder in warehouse.superseded_folders() if "/staging/" in folder
    ]

    deliver(warehouse, "2025-02-01,V1,Comet,Acme,01,4,1,1")
    assert build(warehouse).tally == {"pass": 23, "warn": 1, "error": 0, "skip": 0}
    assert to_multiset(VENUE_TURNOVER.read(warehouse)) == to_multiset(
        [("V1", 7, 2000003, 4)]
    )


def test_update_rewrites_only_affected_partitions_and_rebuild_is_noop(built, deliver):
    tables = [built.table(mart.spec) for mart in MARTS]
    folders_before = [table.current().folders for table in tables]
    deliver(built, "2024-12-31,V1,Comet,Acme,01,40.00,4.00,40")
    build(built)

    versions_after = [table.current() for table in (*tables, built.staging)]
    for mart, folders, version in zip(MARTS, folders_before, versions_after):
        assert len(folders) > 1 and len(folders.items() - version.folders.items()) == 1
        assert mart.read_with_flags(built).filter("refreshed").count() == 1
    assert (
        build(built).ok
        and [version.table.current() for version in versions_after] == versions_after
    )


def test_date_formats_and_decimal_scale_persist_across_builds(spark, built, deliver):
    tiny_amount = Decimal("0.00000000000001")
    deliver(built, f"27/4/2025,V4,Comet,Acme,01,{tiny_amount:f},1,1")
    assert not build(built).ok
    assert build(built, typing=Typing(["yyyy-M-d", "d/M/yyyy"], 20, 14)).ok

    reopened = Warehouse(spark, built.root)
    deliver(reopened, f"4/5/2025,V4,Comet,Acme,01,{tiny_amount:f},1,1")
    assert build(reopened).ok and repair.purge_invalid_dates(reopened).isEmpty()
    assert ("V4", 2 * tiny_amount, 2, 2) in to_multiset(
        spark.table("marts.venue_turnover")
    )
    assert (date(2025, 5, 4), tiny_amount, 1, 1, 1) in to_multiset(
        DAILY_SUMMARY.read(reopened)
    )


def test_pending_change_scans_only_modified_partitions_even_after_compaction(
    built, deliver
):
    built.raw.compact()
    assert staging.merge_pending(built) is None
    deliver(built, NEW_ROW)
    pending_df = staging.compute_pending_change(built).merge.added
    assert pending_df.count() == 1 and all(
        "part=2025-01-01" in path for path in pending_df.inputFiles()
    )


def test_crashed_merge_can_be_retried_without_rewriting_unchanged_partitions(
    built, deliver
):
    version_before = built.staging.current()
    rows_before = to_multiset(built.staging.read())
    deliver(built, NEW_ROW)
    with crash_before_publishing(built.staging), pytest.raises(SimulatedCrash):
        staging.merge_pending(built)
    assert to_multiset(built.staging.read()) == rows_before

    staging.merge_pending(built)
    assert (to_multiset(built.staging.read()) - rows_before).total() == 1
    assert dict(
        version_before.folders.items() & built.staging.current().folders.items()
    ).keys() == {"2024-12-01"}


def test_purging_invalid_dates_unblocks_build_without_rewriting_valid_rows(
    built, deliver
):
    rows_before = to_multiset(built.raw.read())
    folders_before = built.raw.current().folders
    deliver(built, "2025-02-30,V1,Comet,Acme,01,1,1,1")
    with crash_before_publishing(built.raw), pytest.raises(SimulatedCrash):
        repair.purge_invalid_dates(built)
    assert built.table(repair.PURGED).read().count() == 1

    assert [repair.purge_invalid_dates(built).count() for _ in range(2)] == [1, 0]
    assert built.table(repair.PURGED).read().count() == 1
    assert (to_multiset(built.raw.read()), built.raw.current().folders) == (
        rows_before,
        folders_before,
    )
    assert build(built).ok


def test_quarantine_stores_blocking_rows_unchanged_with_all_failure_reasons(
    built, deliver
):
    deliver(
        built, "soon,V1,Comet,,01,abc,1,-1\n2025-01-09,V1,Comet,Acme,01,,-5,2000000"
    )
    assert repair.quarantine_and_build(built).ok

    (row,) = built.table(repair.QUARANTINE).read().collect()
    assert row[:8] == ("soon", "V1", "Comet", None, "01", "abc", "1", "-1")
    assert row.reasons == [
        "null_maker",
        "invalid_date",
        "unreadable_measure",
        "negative_measure",
    ]
    assert built.staging.read().count() == 9


def test_merge_routes_each_raw_row_to_staging_or_cast_failures_exactly_once(
    spark, awkward_dir
):
    warehouse = create_warehouse(spark, raw_from=awkward_dir)
    staging.merge_pending(warehouse, set_aside=True)
    assert staging.merge_pending(warehouse, set_aside=True) is None
    merge_outputs = to_multiset(warehouse.staging.read()), to_multiset(
        warehouse.table(staging.CAST_FAILURES).read()
    )
    assert (
        merge_outputs[0].total() + merge_outputs[1].total()
        == warehouse.raw.read().count()
    )

    staging.full_refresh(warehouse, set_aside=True)
    assert (
        to_multiset(warehouse.staging.read()),
        to_multiset(warehouse.table(staging.CAST_FAILURES).read()),
    ) == merge_outputs
