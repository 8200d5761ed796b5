"""Load daily gaming-machine figures into a warehouse and build its marts.

Exits with 1 if a file is missing or rejected or if a check or model has an error; warnings exit with 0.
"""

import argparse
import logging
import sys
from collections.abc import Sequence
from dataclasses import fields, replace
from functools import partial

from pyspark.sql import SparkSession

from floorledger.functions.casts import Typing, register_sql_functions
from floorledger.functions.expressions import sql_string
from floorledger.jobs import file_ingest, quality, repair, runs, staging, watch
from floorledger.jobs.build import OFFENDING_ROWS, build, tally
from floorledger.jobs.marts import MARTS
from floorledger.operators.checks import ERROR
from floorledger.session import get_session, create_local_dataframe
from floorledger.sources import jdbc
from floorledger.sources.scratch import scratch_scope
from floorledger.sources.warehouse import RAW, STAGING, Namespaces, Warehouse

MAX_DISPLAY_ROWS = 50

_LOG_TABLES = (file_ingest.FILE_LOG, runs.RUN_LOG, watch.WATCH_LOG)
_AUDIT_TABLES = (
    OFFENDING_ROWS,
    runs.LATE_ROWS,
    staging.CAST_FAILURES,
    repair.PURGED,
    repair.QUARANTINE,
)
_TABLES = (RAW, STAGING, *(mart.spec for mart in MARTS), *_LOG_TABLES, *_AUDIT_TABLES)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return the exit code."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("floorledger").setLevel(logging.INFO)
    warehouse = Warehouse(
        spark or get_session(), options.warehouse, Namespaces(raw=options.raw_namespace)
    )
    try:
        with scratch_scope(warehouse.spark):
            return 0 if options.command(warehouse, options) else 1
    except FileNotFoundError as error:
        print(error, file=sys.stderr)
        return 1


def _ingest(warehouse: Warehouse, options: argparse.Namespace) -> bool:
    """Load CSV files into the raw table."""
    return _load(warehouse, options.csv).rejected.isEmpty()


def _build(warehouse: Warehouse, options: argparse.Namespace) -> bool:
    """Check raw, update staging, check it, and publish the marts."""
    type_config = _resolve_type_config(warehouse, options)
    report = build(
        warehouse,
        full_refresh=options.full_refresh,
        incremental=not options.rescan,
        typing=type_config,
    )
    report.save_offending_rows(warehouse)
    report.to_dataframe(warehouse.spark).show(len(report.steps), truncate=False)
    print(report.tally)
    return report.ok


def _run(warehouse: Warehouse, options: argparse.Namespace) -> bool:
    """Ingest, then build unless every file was rejected."""
    ingest_result = _load(warehouse, options.csv)
    rejected_count = ingest_result.rejected.count()
    return (
        rejected_count < ingest_result.verdicts.count()
        and _build(warehouse, options)
        and not rejected_count
    )


def _watch(warehouse: Warehouse, options: argparse.Namespace) -> bool:
    """Ingest and build whatever is new in a drop folder."""
    builder = partial(build, typing=_resolve_type_config(warehouse, options))
    if options.every:
        (interval,) = warehouse.spark.sql(
            f"SELECT INTERVAL {sql_string(options.every)}"
        ).first()
        file_runs = watch.watch(warehouse, options.folder, interval, builder)
    else:
        file_runs = [watch.process_new_files(warehouse, options.folder, builder)]
    for run in file_runs:
        print(
            f"{run.files_loaded} files loaded, {run.files_rejected} rejected; build: {run.report.tally}"
        )
    return run.ok


def _check(warehouse: Warehouse, _options: argparse.Namespace) -> bool:
    """Run all checks on the stored tables without changing any."""
    marts = {mart.name: mart.read(warehouse) for mart in MARTS}
    report = quality.check_layers(warehouse.raw.read(), warehouse.staging.read(), marts)
    results = report.collect()
    create_local_dataframe(warehouse.spark, results, report.schema).show(
        len(results), truncate=False
    )
    print(status_counts := tally(result.status for result in results))
    return not status_counts[ERROR]


def _purge(warehouse: Warehouse, _options: argparse.Namespace) -> bool:
    """Move raw rows with an invalid date to audit.purged."""
    print(f"{repair.purge_invalid_dates(warehouse).count()} rows purged")
    return True


def _quarantine(warehouse: Warehouse, options: argparse.Namespace) -> bool:
    """Move all raw rows that block a build to audit.quarantine, and build from the rest."""
    report = repair.quarantine_and_build(
        warehouse, _resolve_type_config(warehouse, options)
    )
    print(report.tally)
    return report.ok


def _sql(warehouse: Warehouse, options: argparse.Namespace) -> bool:
    """Show the result of a query on tables such as marts.daily_summary."""
    register_sql_functions(
        warehouse.spark, staging.get_type_config(warehouse).date_formats
    )
    for spec in _TABLES:
        warehouse.register(spec)
    warehouse.spark.sql(options.query).show(MAX_DISPLAY_ROWS, truncate=False)
    return True


def _export(warehouse: Warehouse, _options: argparse.Namespace) -> bool:
    """Copy the published marts, all or none, to the relational database that the environment names."""
    database = jdbc.Database.from_environment()
    if database is None:
        print(f"Set {jdbc.ENVIRONMENT['url']}.", file=sys.stderr)
        return False
    database.replace_tables({mart.name: mart.read(warehouse) for mart in MARTS})
    return True


def _compact(warehouse: Warehouse, _options: argparse.Namespace) -> bool:
    """Rewrite raw, staging and the logs in few, large files. Run it while nothing else writes."""
    for spec in (RAW, STAGING, *_LOG_TABLES):
        if warehouse.table(spec).exists():
            warehouse.table(spec).compact()
    return True


def _list_unreferenced_folders(
    warehouse: Warehouse, _options: argparse.Namespace
) -> bool:
    """List the data folders that no current table uses, for a retention job to remove."""
    for folder in warehouse.superseded_folders():
        print(folder)
    return True


def _resolve_type_config(warehouse: Warehouse, options: argparse.Namespace) -> Typing:
    overrides = {
        setting.name: getattr(options, setting.name) for setting in fields(Typing)
    }
    return replace(
        staging.get_type_config(warehouse),
        **{name: value for name, value in overrides.items() if value is not None},
    )


def _load(warehouse: Warehouse, path: str) -> file_ingest.Ingest:
    ingest_result = file_ingest.ingest_csv(warehouse, path)
    ingest_result.report().orderBy(*ingest_result.order).drop(
        "file_id", "arrived_at"
    ).show(MAX_DISPLAY_ROWS, truncate=False)
    return ingest_result


_OPTIONS = {
    "--csv": {"required": True, "help": "a CSV file, or a folder or glob of them"},
    "--folder": {"required": True, "help": "the drop folder"},
    "--every": {
        "help": "keep watching at this interval, such as '5 minutes', instead of ending when caught up"
    },
    "--full-refresh": {
        "action": "store_true",
        "help": "stage the whole raw table again",
    },
    "--rescan": {
        "action": "store_true",
        "help": "check and sum all months again, not only those that changed",
    },
    "--date-formats": {
        "nargs": "+",
        "help": "the spellings of a business date, such as yyyy-M-d d/M/yyyy",
    },
    "--money-precision": {
        "type": int,
        "help": "how many digits an amount of money may have",
    },
    "--money-scale": {"type": int, "help": "how many of them follow the point"},
    "query": {"help": "Spark SQL"},
}
_TYPING_OPTIONS = ("--date-formats", "--money-precision", "--money-scale")
_COMMANDS = {
    "ingest": (_ingest, ["--csv"]),
    "build": (_build, ["--full-refresh", "--rescan", *_TYPING_OPTIONS]),
    "run": (_run, ["--csv", "--full-refresh", "--rescan", *_TYPING_OPTIONS]),
    "watch": (_watch, ["--folder", "--every", *_TYPING_OPTIONS]),
    "check": (_check, []),
    "purge": (_purge, []),
    "quarantine": (_quarantine, _TYPING_OPTIONS),
    "sql": (_sql, ["query"]),
    "export": (_export, []),
    "compact": (_compact, []),
    "superseded": (_list_unreferenced_folders, []),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="floorledger", description=__doc__)
    parser.add_argument(
        "--warehouse", required=True, help="the folder that holds the tables"
    )
    parser.add_argument(
        "--raw-namespace", default=Namespaces.raw, help="the namespace of the raw table"
    )
    subparsers = parser.add_subparsers(required=True)
    for name, (command, option_names) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for option in option_names:
            subparser.add_argument(option, **_OPTIONS[option])
    return parser
