"""Tests for the CLI commands and their exit codes."""

import pytest

from floorledger.cli import main
from tests.support import FIRST_DELIVERY, HEADER, drop


@pytest.fixture
def command(spark, warehouse):
    return lambda *args: main(["--warehouse", warehouse.root, *map(str, args)], spark)


def test_warning_exits_zero_and_error_exits_one_until_resolved(
    command, warehouse, tmp_path, capsys
):
    assert command("run", "--csv", drop(tmp_path, "first.csv", FIRST_DELIVERY)) == 0
    assert "{'pass': 23, 'warn': 1, 'error': 0, 'skip': 0}" in capsys.readouterr().out

    invalid_csv = (
        HEADER + "2025-02-30,V1,Comet,Acme,01,1,1,1\n2025-01-09,V1,Comet,,01,1,1,1"
    )
    assert command("ingest", "--csv", drop(tmp_path, "faulty.csv", invalid_csv)) == 0
    assert [
        command(name) for name in ("check", "purge", "build", "quarantine", "check")
    ] == [1, 0, 1, 0, 0]

    assert [command(name) for name in ("compact", "build")] == [0, 0]
    assert (
        command(
            "sql",
            "SELECT total_turnover FROM marts.venue_turnover WHERE venue_code = 'V1'",
        )
        == 0
    )
    assert "350.500000" in capsys.readouterr().out

    assert command("superseded") == 0
    superseded_folders = set(capsys.readouterr().out.splitlines())
    assert superseded_folders and superseded_folders.isdisjoint(
        warehouse.raw.current().folders.values()
    )


def test_missing_or_rejected_file_exits_one_and_skips_build(
    command, warehouse, tmp_path, capsys
):
    assert command("run", "--csv", tmp_path / "absent.csv") == 1
    assert (
        command("run", "--csv", drop(tmp_path, "short.csv", HEADER.replace(",fp", "")))
        == 1
    )
    assert command("run", "--csv", drop(tmp_path, "empty.csv", "")) == 1
    assert "|missing_columns|fp " in capsys.readouterr().out
    assert not warehouse.staging.exists()


def test_raw_namespace_is_configurable(command, tmp_path):
    drop(tmp_path / "drop", "first.csv", FIRST_DELIVERY)
    assert (
        command("--raw-namespace", "landing", "watch", "--folder", tmp_path / "drop")
        == 0
    )
    assert {"landing", "marts"} <= {
        path.name for path in (tmp_path / "warehouse").iterdir()
    } - {"raw"}
