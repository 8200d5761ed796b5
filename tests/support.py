"""Shared test helpers and two sample CSV deliveries. All venues, games and figures are synthetic."""

from collections import Counter
from contextlib import contextmanager, redirect_stdout
from datetime import date, datetime
from decimal import Decimal
from io import StringIO
from pathlib import Path
from unittest.mock import patch

import duckdb

from floorledger.session import create_local_dataframe
from floorledger.sources.datasets import SCHEMAS, dataset_path
from floorledger.sources.table import Table

HEADER = "bus_date,venue_code,egm_description,manufacturer,fp,turnover_sum,gmp_sum,games_played_sum\n"

FIRST_DELIVERY = '''\
bus_date, venue_code ,egm_description,manufacturer,fp,turnover_sum,gmp_sum,games_played_sum,note
2025-01-01,V1,Comet,Acme,01,100.50,10.25,100,plain
2025-01-01,V1,Comet,Acme,1,200.00,-20.00,200.0,fp 1 is not fp 01; negative revenue
2025-01-02,V1,Comet,Borealis,01,50.00,5.00,12.5,second maker; half a game counts as one
2025-01-01,V2,"Gold, ""Deluxe""",Acme,7,0,0,0,quoting; on the lower bound
2025-01-02,V2,"Gold, ""Deluxe""",Acme,7,300.25,30.00,4294247914,outlier
2025-01-03,V2,Reef,Acme,8,10.00,1.00,1000000,on the upper bound
2025-01-03,V3,Reef,Acme,1,,NA,null,all measures missing
'''

# An unchanged row, a correction and a late-arriving row.
SECOND_DELIVERY = f'''{HEADER}\
2025-01-01,V1,Comet,Acme,01,100.50,10.25,100
2025-01-02,V2,"Gold, ""Deluxe""",Borealis,7,310.25,31.00,400
2024-12-31,V1,Comet,Acme,01,40.00,4.00,40
'''


class SimulatedCrash(Exception):
    """Raised to simulate the process being killed."""


def to_multiset(rows) -> Counter:
    """Return the rows of a DataFrame or iterable as a multiset for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if hasattr(rows, "collect") else rows))


def make_input_df(spark, table: str, rows):
    """Create a DataFrame with the schema of the given input table."""
    return create_local_dataframe(spark, list(rows), SCHEMAS[table])


def make_staged_row(
    day=date(2024, 1, 1), game="Comet", turnover=100, revenue=10, played=50
) -> tuple:
    """Return a typed staging row for one machine position."""
    return (
        day,
        "V1",
        game,
        "Acme",
        "1",
        Decimal(turnover),
        Decimal(revenue),
        played,
        datetime(2024, 4, 1),
    )


def make_text_row(
    day="2024-01-01", venue="V1", turnover="1", manufacturer="Acme"
) -> tuple:
    """Return a raw input row of strings for one machine position."""
    return day, venue, "Comet", manufacturer, "1", turnover, "1", "1"


def drop(folder: Path, name: str, text: str) -> str:
    """Write a file and return its path."""
    folder.mkdir(exist_ok=True)
    (folder / name).write_bytes(text.encode())
    return str(folder / name)


def run_duckdb_sql(data_dir: str, sql: str):
    """Run SQL in DuckDB over the input tables and return its cursor."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS FROM '{dataset_path(data_dir, name)}'"
        )
    return connection.execute(sql)


def get_physical_plan(df) -> str:
    """Return the formatted physical plan of a DataFrame."""
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def corrupt_month_partition(warehouse, month: str) -> None:
    """Corrupt a month's partition in the raw and staging tables so that any read of it fails."""
    paths = list(
        Path(warehouse.root).glob(f"*/machine_days/data/*/part={month}/*.parquet")
    )
    assert paths
    for path in paths:
        path.write_bytes(b"not parquet")


@contextmanager
def crash_before_publishing(table: Table, after: int = 0):
    """Allow ``after`` writes to the table, then crash the next one between writing its files and publishing them."""
    original_publish, drafts = Table.publish, []

    def publish_or_crash(self, draft):
        if self.path == table.path:
            drafts.append(draft)
            if len(drafts) > after:
                raise SimulatedCrash
        return original_publish(self, draft)

    with patch.object(Table, "publish", publish_or_crash):
        yield
