"""Small input tables covering edge cases. All data, including the malformed text, is synthetic."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from floorledger.schema import BUSINESS_COLUMNS
from floorledger.sources.datasets import SCHEMAS
from tests.by_hand import key_of

VENUES = ("V1", "v1", "V1 ", "007")
UNICODE_GAMES = ("Caf\u00e9", "Cafe\u0301", "\U0001f3b2", "\uff21")
GAMES = ("Comet", "comet ", "Comets", 'Gold, "Deluxe"', "Two\r\nlines", *UNICODE_GAMES)
MAKERS = ("Acme", "Borealis", "acme")
POSITIONS = ("1", "01")
MAX_DECIMAL = Decimal("9999999999999999999999.999999")
LAST_STAGED_AT = datetime(2024, 4, 1, 3, 0, 0, 1)

_DATE_FORMATS = (
    "%Y-%m-%d",
    "%Y-%m-%d",
    "%Y/%m/%d",
    "%Y%m%d",
    "%m/%d/%Y",
    "%d-%b-%Y",
    " %b %d, %Y 23:59\t",
)
_NUMBERS = (
    "0",
    "-0.0000004",
    "12.5",
    "7.4999997",
    "40.",
    ".5",
    "1e3",
    "125E-2",
    " +3.25 ",
    "1000001",
    None,
)
_BAD_NUMBERS = ("abc", "1,000", "", " ", "Infinity", "1e22", "-1", "-0.5")
_BAD_DATES = (
    "2024-02-30",
    "27/04/2024",
    "2024",
    "0000-01-01",
    "2024-04-01 24:00",
    " ",
    "",
)


def write(output_dir: Path, rows_by_table: dict[str, list[tuple]]) -> str:
    """Write all input tables, empty where no rows are given, and return the output directory."""
    for table_name in SCHEMAS:
        write_rows(
            output_dir / f"{table_name}.parquet",
            table_name,
            rows_by_table.get(table_name, []),
        )
    return str(output_dir)


def write_rows(path: Path, table_name: str, rows: list[tuple]) -> None:
    schema = to_arrow_schema(SCHEMAS[table_name])
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def generate_tables(seed: int) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    return {
        "egm_staged": _generate_staged_rows(rng),
        "egm_raw": _raw(rng),
        "egm_load_rows": _generate_load_rows(rng),
        # Timestamps decrease, load 2 has no rows, and load 9 has rows but is not listed.
        "egm_loads": [
            (load_id, "x.csv", datetime(2024, 5, 24 - load_id))
            for load_id in range(-1, 9)
        ],
        "egm_csv_files": _files(rng),
        "egm_check_rules": _build_rule_rows(),
        "egm_history": _generate_history_rows(rng),
        # The first load predates the history, two loads share a timestamp, and the last has no rows.
        "egm_daily_loads": [
            (load_id, "x.csv", datetime(2024, 3 + load_id // 2, 1))
            for load_id in range(1, 6)
        ],
        "egm_daily_rows": _generate_daily_rows(rng),
    }


def _generate_text_rows(
    rng: random.Random, max_rows: int, faulty: bool = False
) -> list[tuple]:
    """Generate rows whose keys are distinct as strings but often collide after casting."""
    number_strings = _NUMBERS * 4 + _BAD_NUMBERS * faulty
    rows = []
    for _ in range(max_rows):
        day = rng.choice(
            [date(2011, 12, 30), date(2024, 2, 29), date(2024, 3, 31), date(2024, 4, 1)]
        )
        date_string = (
            rng.choice(_BAD_DATES)
            if faulty and rng.random() < 0.1
            else f"{day:{rng.choice(_DATE_FORMATS)}}"
        )
        dimensions = [
            rng.choice(choices)
            for choices in (
                VENUES[:3],
                GAMES[:5],
                MAKERS * 3 + (None,) * faulty,
                POSITIONS,
            )
        ]
        rows.append((date_string, *dimensions, *rng.choices(number_strings, k=3)))
    return list({key_of(row): row for row in rows}.values())


def _generate_staged_rows(rng: random.Random) -> list[tuple]:
    rows = []
    for venue in VENUES:
        for game in rng.sample(GAMES, 6):
            position = rng.choice(POSITIONS)
            start_offset = rng.randrange(40)
            for offset in range(start_offset, rng.choice([50, 77, 77])):
                day = date(2024, 1, 15) + timedelta(offset)
                turnover = (
                    0
                    if offset % 20 < 4
                    else rng.choice([None, -5, 9_000, *range(90, 110)])
                )
                revenue = None if venue == "007" else Decimal(rng.randrange(-3, 9)) / 8
                games_played = rng.choice(
                    [None, -1, 0, 1_000_000, 2**32, *range(40, 60)]
                )
                ingested_at = min(
                    datetime(*day.timetuple()[:3])
                    + timedelta(hours=rng.randrange(-30, 90)),
                    LAST_STAGED_AT,
                )
                row = (
                    day,
                    venue,
                    game,
                    rng.choice([*MAKERS, None]),
                    position,
                    turnover,
                    revenue,
                    games_played,
                    ingested_at,
                )
                rows += [row] * rng.choice([0, 2, *[1] * 10])
    rows.append(
        (
            date(2024, 3, 31),
            "only nulls",
            "Reef",
            None,
            "1",
            None,
            None,
            None,
            LAST_STAGED_AT,
        )
    )
    rows.append((date(2024, 3, 31), "V9", "Reef", "Acme", "1", 5, 1, 2, LAST_STAGED_AT))
    rows.append((date(2024, 3, 30), "V8", "Reef", "Acme", "1", 5, 1, 2, LAST_STAGED_AT))
    # An idle streak spanning the Unix epoch, the minimum year, and amounts at maximum decimal precision.
    historical_dates = [
        date(1969, 12, 29) + timedelta(offset) for offset in range(6)
    ] + [date(1, 3, 1), date(1582, 10, 10)]
    rows += [
        (day, "old", "Reef", "Acme", "1", 0, 0, 0, LAST_STAGED_AT)
        for day in historical_dates
    ]
    rows += [
        (
            date(2024, 3, 1),
            "rich",
            game,
            "Acme",
            "1",
            MAX_DECIMAL,
            MAX_DECIMAL,
            2**60,
            LAST_STAGED_AT,
        )
        for game in "aab"
    ]
    # Skew the data so that one key accounts for a third of the rows.
    return rows + [rows[0]] * (len(rows) // 2)


def _raw(rng: random.Random) -> list[tuple]:
    timestamps = [
        LAST_STAGED_AT + timedelta(microseconds=offset) for offset in (-1, 0, 1, 1, 2)
    ]
    return [
        (*row, rng.choice(timestamps))
        for row in _generate_text_rows(rng, 400, faulty=True)
    ] + [
        # Moves the only row of a mart group to another manufacturer and sets its measures to null.
        ("2024-03-31", "V9", "Reef", "Borealis", "1", None, None, None, timestamps[-1]),
        # Has the same values as its staged row, formatted differently.
        ("3/30/2024", "V8", "Reef", "Acme", "1", "5.0", "1e0", "1.5", timestamps[0]),
        ("3/1/0001", "old", "Reef", "Acme", "1", "1", "1", "1", timestamps[-1]),
        (
            "1-Mar-2024",
            "rich",
            "a",
            "Acme",
            "1",
            f"-{MAX_DECIMAL}",
            "0.000001",
            f"{2**60}.5",
            timestamps[-1],
        ),
        # The row with the latest timestamp fails to cast.
        (
            "2024-04-01",
            "V7",
            "Reef",
            "Acme",
            "1",
            "tbc",
            "1",
            "1",
            datetime(2024, 5, 1),
        ),
    ]


def _generate_load_rows(rng: random.Random) -> list[tuple]:
    def make_extra_rows(manufacturer: str | None, turnover: str) -> list[tuple]:
        return [("2024-04-02", "V5", "Reef", manufacturer, "1", turnover, "1", "1")]

    extra_rows_by_load = {
        -1: make_extra_rows("Acme", "1"),
        0: make_extra_rows("Acme", "1") * 2,
        1: make_extra_rows("Acme", "-1"),
        3: make_extra_rows("Acme", "abc"),
        4: make_extra_rows(None, "1"),
        5: [(None, "V5", "Reef", "Acme", None, "1", "1", "1")] * 2,
        6: make_extra_rows("Acme", "1"),
        7: make_extra_rows("Acme", "-2"),
        8: [("2024-02-30", "V5", "", "Acme", "1", "", "1", "1")],
        9: [("2024-02-30", "V5", "", "Acme", "1", "2", "1", "1")],
    }
    return [
        (load_id, *row)
        for load_id, extra_rows in extra_rows_by_load.items()
        for row in _generate_text_rows(rng, 60) + extra_rows
    ]


def _generate_history_rows(rng: random.Random) -> list[tuple]:
    # One year before two of the generated dates, so that only some dates have a prior-year match.
    prior_year_dates = ("2023-04-02", "3/2/2023")
    prior_year_rows = [
        (day, venue, "Reef", "Acme", "1", "3", "2", "1")
        for day in prior_year_dates
        for venue in VENUES
    ]
    return [
        (*row, LAST_STAGED_AT)
        for row in _generate_text_rows(rng, 150) + prior_year_rows[1:]
    ]


def _generate_daily_rows(rng: random.Random) -> list[tuple]:
    turnover_by_load = {1: "-1", 2: "abc", 3: "5", 4: "6"}
    return [
        (load_id, *row)
        for load_id, turnover in turnover_by_load.items()
        for row in [
            *_generate_text_rows(rng, 25),
            ("2024-05-02", "V5", "Reef", MAKERS[load_id % 3], "1", turnover, "1", "1"),
        ]
    ]


def _files(rng: random.Random) -> list[tuple]:
    def encode_field(text: str | None) -> str:
        text = rng.choice(["", "NA", "null"]) if text is None else text
        quoted = '"' + text.replace('"', '""') + '"'
        return quoted if rng.random() < 0.2 or set(text) & set(',"\r\n') else text

    def render_csv(rows: list[tuple]) -> str:
        column_order = rng.sample(range(8), 8)
        line_ending = rng.choice(["\n", "\r\n", "\r", "\n \t\n"])
        header = ",".join(
            rng.choice(["", " ", "\u00a0"]) + BUSINESS_COLUMNS[index]
            for index in column_order
        )
        lines = [
            ",".join(encode_field(row[index]) for index in column_order) for row in rows
        ]
        return rng.choice(["", "\ufeff"]) + line_ending.join(
            [header + rng.choice(["", ",note,fp,note"]), *lines]
        )

    header = ",".join(BUSINESS_COLUMNS)
    single_row = _generate_text_rows(rng, 1)
    contents = [render_csv(_generate_text_rows(rng, 40)) for _ in range(12)] + [
        "",
        " \n\n",
        '"' + header,
        header,
        header.replace("fp", "FP") + "\n1",
        header + "\n1,2,3,4,5,6,7,8,",
        header + '\n1,2,"3',
        header + "\n2024-04-01,V6,Reef,Acme,1",
        header + "\n2024-04-01,NA,Reef,Acme,1,1,1,1",
        render_csv(single_row * 2),
    ]
    file_ids = rng.sample(range(100), len(contents))
    return [
        (file_id, "x.csv", datetime(2024, 6, rng.randint(1, 3)), text)
        for file_id, text in zip(file_ids, contents)
    ]


def _build_rule_rows() -> list[tuple]:
    rules = [
        ("manufacturer", "not_null", None, None, "WARN"),
        ("manufacturer", "not_null", None, None, "warn"),
        ("Manufacturer", "not_null", None, None, None),
        ("fp", "accepted_range", 1, 2, None),
        ("fp", "is_recent", None, None, None),
        ("ingested_at", "unique", None, None, None),
        ("gmp_sum", "unique", None, None, "warn"),
        ("gmp_sum", "accepted_range", None, None, None),
        ("gmp_sum", "accepted_range", Decimal("-0.125"), Decimal("0.000001"), None),
        ("games_played_sum", "accepted_range", Decimal("40.5"), MAX_DECIMAL, None),
        ("turnover_sum", "accepted_range", 100, 0, None),
    ]
    return [(rule_id, *rule) for rule_id, rule in enumerate(rules)]
