"""Tests for the watch job and its logs, using a real drop folder."""

import os
from datetime import timedelta

import pytest

from floorledger.cli import main
from floorledger.jobs import watch
from floorledger.jobs.file_ingest import FILE_LOG
from floorledger.jobs.marts import VENUE_TURNOVER
from floorledger.sources import drop_folder
from tests.support import (
    FIRST_DELIVERY,
    HEADER,
    SECOND_DELIVERY,
    SimulatedCrash,
    to_multiset,
    crash_before_publishing,
    drop,
    make_text_row,
)


@pytest.fixture
def folder(tmp_path):
    return tmp_path / "drop"


def get_file_statuses(warehouse) -> list[str]:
    return sorted(row.status for row in warehouse.table(FILE_LOG).read().collect())


def test_files_are_loaded_once_in_arrival_order_across_batches(
    warehouse, folder, monkeypatch
):
    monkeypatch.setattr(drop_folder, "FILES_PER_BATCH", 1)
    os.utime(drop(folder, "z first [a] 100%.csv", FIRST_DELIVERY), (1, 1))
    drop(folder, "a second.csv", SECOND_DELIVERY)
    runs = watch.watch(warehouse, folder, timedelta(0))

    assert [(run.files_loaded, run.ok) for run in (next(runs), next(runs))] == [
        (2, True),
        (0, True),
    ]
    assert (
        get_file_statuses(warehouse) == ["loaded"] * 2
        and watch.read_run_history(warehouse).count() == 1
    )
    games_played_df = VENUE_TURNOVER.read(warehouse).select(
        "venue_code", "total_games_played"
    )
    assert dict(games_played_df.collect()) == {"V1": 353, "V2": 1000400, "V3": None}


def test_blocked_watch_returns_exit_code_one_until_file_is_corrected_in_place(
    spark, warehouse, folder
):
    command = ["--warehouse", warehouse.root, "watch", "--folder", str(folder)]
    drop(folder, "day.csv", HEADER + ",".join(make_text_row(turnover="-1")))
    assert [main(command, spark) for _ in range(2)] == [1, 1]

    drop(folder, "day.csv", HEADER + ",".join(make_text_row(turnover="12")))
    assert main(command, spark) == 0
    assert to_multiset(
        watch.read_run_history(warehouse).drop("run_date")
    ) == to_multiset([(1, 0, 1, 1, False, None, True), (1, 0, 1, 1, True, 12, False)])


def test_every_csv_gets_a_status_and_loaded_is_logged_only_after_raw_commit(
    warehouse, folder
):
    for name in ("a.csv", "_b.csv", ".c.CSV"):
        drop(folder, name, FIRST_DELIVERY)
    drop(folder, "_SUCCESS", "")
    with crash_before_publishing(warehouse.raw), pytest.raises(SimulatedCrash):
        watch.process_new_files(warehouse, folder)
    assert get_file_statuses(warehouse) == ["hidden_name"] * 2

    assert watch.process_new_files(warehouse, folder).files_loaded == 1
    assert get_file_statuses(warehouse) == ["hidden_name", "hidden_name", "loaded"]
