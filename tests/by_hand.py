"""Pure-Python reference implementation of the library's rules, used to verify the Spark jobs."""

import re
from collections import defaultdict
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Context, Decimal

from floorledger.functions.csv_text import MISSING_VALUE_TOKENS
from floorledger.schema import BUSINESS_COLUMNS

WHITESPACE = " \t\r\n"


def parse_date(text: str | None) -> date | None:
    if text is None or not text.isascii():
        return None
    text = re.sub(
        r"[ T]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?)?\Z", "", text.strip(WHITESPACE)
    )
    pattern = re.sub(
        "[A-Za-z]",
        "a",
        re.sub(r"\d+", lambda digits: str(max(len(digits[0]), 2)), text),
    )
    formats_by_pattern = {
        "4-2-2": "%Y-%m-%d",
        "4/2/2": "%Y/%m/%d",
        "8": "%Y%m%d",
        "2/2/4": "%m/%d/%Y",
        "2-aaa-4": "%d-%b-%Y",
        "aaa 2, 4": "%b %d, %Y",
    }
    try:
        return datetime.strptime(text, formats_by_pattern[pattern]).date()
    except (KeyError, ValueError):
        return None


def parse_money(text: str | None) -> Decimal | None:
    value = _parse_decimal(text, "0.000001")
    return value if value is not None and value.copy_abs() < 10**22 else None


def parse_count(text: str | None) -> int | None:
    value = _parse_decimal(text, "1")
    return int(value) if value is not None and -(2**63) <= value < 2**63 else None


def _parse_decimal(text: str | None, rounding_step: str) -> Decimal | None:
    if text is None or not re.fullmatch(
        r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text.strip(WHITESPACE)
    ):
        return None
    mantissa, _, exponent = text.strip(WHITESPACE).lower().partition("e")
    value = Decimal(f"{mantissa}e{max(-999, min(int(exponent or 0), 999))}")
    return (
        value.quantize(Decimal(rounding_step), ROUND_HALF_UP, Context(prec=99))
        if value.copy_abs() < 10**30
        else None
    )


def parse_csv(text: str) -> list[list[str]] | None:
    """Parse CSV text into records, or return ``None`` if a quoted field is unterminated."""
    records = []
    fields = []
    field = ""
    line = ""
    state = "start"
    for char in text.removeprefix("\ufeff") + "\n":
        line += char
        if state == "quoted":
            state, field = ("closed", field) if char == '"' else (state, field + char)
        elif char == '"' and state in ("start", "closed"):
            state, field = "quoted", field + '"' * (state == "closed")
        elif char in ",\r\n":
            fields = [*fields, field]
            field = ""
            state = "start"
            if char != ",":
                records += [fields] if line.strip(WHITESPACE) else []
                fields, line = [], ""
        else:
            state, field = "plain", field + char
    return None if state == "quoted" else records


def read_csv(text: str) -> tuple[str | None, list[tuple]]:
    """Return the file's rejection reason (``None`` if it is readable) and its rows."""
    records = parse_csv(text)
    if records is None or any(len(record) > len(records[0]) for record in records):
        return "malformed", []
    header = [name.strip() for name in records[0]] if records else []
    if not set(BUSINESS_COLUMNS) <= set(header):
        return "missing_columns", []
    padded_records = [record + [""] * len(header) for record in records[1:]]
    rows = [
        [record[header.index(name)] for name in BUSINESS_COLUMNS]
        for record in padded_records
    ]
    return None, [
        tuple(None if text in MISSING_VALUE_TOKENS else text for text in row)
        for row in rows
    ]


def key_of(row: tuple) -> tuple:
    return row[0], row[1], row[2], row[4]


def cast_row(row: tuple) -> tuple | None:
    """Cast the row's date and measures, preserving other columns. Return ``None`` if a cast fails."""
    day = parse_date(row[0])
    measures = (parse_money(row[5]), parse_money(row[6]), parse_count(row[7]))
    if day is None or any(
        text is not None and value is None for text, value in zip(row[5:8], measures)
    ):
        return None
    return day, *row[1:5], *measures, *row[8:]


def total(values):
    non_null_values = [value for value in values if value is not None]
    return sum(non_null_values) if non_null_values else None


def compute_daily_mart(staged_rows: list[tuple]) -> list[tuple]:
    rows_by_day = defaultdict(list)
    for row in staged_rows:
        rows_by_day[row[0]].append(row)
    return [
        (
            day,
            *(total(row[index] for row in rows) for index in (5, 6, 7)),
            len({row[1] for row in rows}),
        )
        for day, rows in rows_by_day.items()
    ]


def simulate_loads(
    load_rows: list[tuple],
) -> tuple[dict[int, str], list[tuple], list[tuple]]:
    """Return each load's outcome, the final staged rows with their load IDs, and the last published staged rows."""
    outcomes, raw_by_key, pending_keys, staged_rows, published_rows = (
        {},
        {},
        set(),
        [],
        [],
    )
    for load_id in sorted({row[0] for row in load_rows}):
        rows = [(*row[1:], load_id) for row in load_rows if row[0] == load_id]
        keys = set(map(key_of, rows))
        if any(None in key for key in keys) or len(keys) < len(rows):
            outcomes[load_id] = (
                "null_key" if any(None in key for key in keys) else "repeated_key"
            )
            continue
        raw_by_key |= {key_of(row): row for row in rows}
        pending_keys |= keys
        outcomes[load_id] = "blocked"
        if any(row[3] is None or cast_row(row) is None for row in raw_by_key.values()):
            continue
        delta, pending_keys = [cast_row(raw_by_key[key]) for key in pending_keys], set()
        staged_rows = [
            row for row in staged_rows if key_of(row) not in set(map(key_of, delta))
        ] + delta
        if not any((row[5] or 0) < 0 or (row[7] or 0) < 0 for row in staged_rows):
            outcomes[load_id], published_rows = "published", staged_rows
    return outcomes, staged_rows, published_rows
