"""Parse dates and numbers from raw strings.

Spark's built-in casts are both too lenient (``2025-01``, ``2025-01-05 junk``, non-ASCII digits) and too strict
(``01/05/2025``), so strings are validated against a regex before casting. The expressions are
SQL strings, so the DataFrame code, the checks and user queries share one definition. None
of them depends on the session's time zone or locale.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from floorledger.schema import MONEY

# Business date formats sent by venues.
DATE_FORMATS = (
    "yyyy-M-d",
    "yyyy/M/d",
    "yyyyMMdd",
    "M/d/yyyy",
    "d-MMM-yyyy",
    "MMM d, yyyy",
)
MONTH_NAMES = (
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
)
ISO_DATE = r"\A(?!0000)\d{4}-\d\d-\d\d\z"

_FORMAT_TOKEN_PATTERNS = {
    "yyyy": r"((?!0000)\d{4})",
    "MMM": r"[A-Za-z]{3}",
    "MM": r"(\d\d)",
    "M": r"(\d\d?)",
    "dd": r"(\d\d)",
    "d": r"(\d\d?)",
}
_TIME_OF_DAY = r"(?:[ T](?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d(?:\.\d+)?)?)?"


def _anchor_pattern(pattern: str) -> str:
    """Anchor ``pattern`` to the whole string, allowing leading and trailing whitespace."""
    return rf"\A[ \t\r\n]*+(?:{pattern})[ \t\r\n]*+\z"


# Fast path: nearly every value has this format, which is cheap to match.
_PLAIN_NUMBER = r"\A-?\d++\.?\d*+\z"
_MANTISSA = r"[+-]?(?:\d++\.?\d*+|\.\d++)"
_ANY_NUMBER = _anchor_pattern(rf"{_MANTISSA}(?:[eE][+-]?\d++)?")
# Spark's cast fails on very long exponents, so they are handled before casting: such a number either
# overflows every type or evaluates to zero (underflow or a zero mantissa).
_CASTABLE_NUMBER = _anchor_pattern(rf"{_MANTISSA}(?:[eE][+-]?0*\d{{1,4}})?")
_ZERO_OR_UNDERFLOW_NUMBER = _anchor_pattern(
    r"[+-]?(?=\.?\d)(?:0*+\.?0*+[eE][+-]?\d++|\d{0,9000}+(?:\.\d*+)?[eE]-0*+\d{5,}+)"
)


def date_sql(expr: str, formats: Sequence[str] = DATE_FORMATS) -> str:
    """Return SQL that parses the SQL expression ``expr`` as a date, or null if invalid. A trailing time is ignored.

    The formats are combined into one regex alternation that rewrites the string as year-month-day; capture
    groups of unmatched alternatives are empty. ISO dates, the common case, skip the rewrite and are
    accepted regardless of ``formats``.
    """
    alternatives, group_fields = [], []
    for date_format in formats:
        tokens = re.findall("|".join(_FORMAT_TOKEN_PATTERNS) + "|.", date_format)
        alternatives.append(
            "".join(
                _FORMAT_TOKEN_PATTERNS.get(token, re.escape(token)) for token in tokens
            )
        )
        group_fields += [
            token[0]
            for token in tokens
            if token in _FORMAT_TOKEN_PATTERNS and token != "MMM"
        ]
    pattern = _anchor_pattern(f"(?:{'|'.join(alternatives)}){_TIME_OF_DAY}")
    year, month, day = (
        "".join(
            f"${group}"
            for group, symbol in enumerate(group_fields, 1)
            if symbol == field
        )
        for field in "yMd"
    )
    month_entries = ", ".join(
        f"'{name}', '{number}'" for number, name in enumerate(MONTH_NAMES, 1)
    )
    month_lookup = f"try_element_at(map('', '', {month_entries}), lower(regexp_extract({expr}, '[A-Za-z]{{3}}', 0)))"
    return (
        f"try_cast(CASE WHEN {expr} RLIKE r'{ISO_DATE}' THEN {expr} WHEN {expr} RLIKE r'{pattern}' "
        f"THEN regexp_replace({expr}, r'{pattern}', concat('{year}-', {month_lookup}, '{month}-{day}')) END AS DATE)"
    )


def decimal_sql(expr: str, target_type: DecimalType = MONEY) -> str:
    """Return SQL that parses a decimal, rounding once, half away from zero. Invalid input or overflow yields null."""
    return (
        f"try_cast(CASE WHEN {expr} RLIKE r'{_PLAIN_NUMBER}' THEN {expr} "
        f"WHEN {expr} RLIKE r'{_ZERO_OR_UNDERFLOW_NUMBER}' THEN '0' "
        f"WHEN {expr} RLIKE r'{_CASTABLE_NUMBER}' THEN {expr} END AS {target_type.simpleString()})"
    )


def bigint_sql(expr: str) -> str:
    """Like :func:`decimal_sql`, but for a 64-bit integer: ``12.0`` becomes 12 and ``12.5`` becomes 13."""
    return f"try_cast({decimal_sql(expr, DecimalType(19, 0))} AS BIGINT)"


@dataclass(frozen=True)
class Typing:
    """Type casting settings for a build: date formats (the first match is used) and money precision and scale."""

    date_formats: tuple[str, ...] = DATE_FORMATS
    money_precision: int = MONEY.precision
    money_scale: int = MONEY.scale

    def __post_init__(self) -> None:
        object.__setattr__(self, "date_formats", tuple(self.date_formats))
        if not (
            self.date_formats and 0 <= self.money_scale <= self.money_precision <= 38
        ):
            raise ValueError(
                "Typing needs a date format, and 0 <= money_scale <= money_precision <= 38."
            )

    @cached_property
    def sql(self) -> dict[str, str]:
        """The SQL cast expression for each typed staging column. Unparseable strings yield null."""
        money_type = DecimalType(self.money_precision, self.money_scale)
        return {
            "bus_date": date_sql("bus_date", self.date_formats),
            "turnover_sum": decimal_sql("turnover_sum", money_type),
            "gmp_sum": decimal_sql("gmp_sum", money_type),
            "games_played_sum": bigint_sql("games_played_sum"),
        }


DEFAULT_TYPE_CONFIG = Typing()
TYPED_SQL = DEFAULT_TYPE_CONFIG.sql


def safe_cast(col_name: str, typing: Typing = DEFAULT_TYPE_CONFIG) -> Column:
    """Cast the string column ``col_name`` to its staging type. Unparseable values become null."""
    return F.expr(typing.sql[col_name])


def strict_cast(col_name: str, typing: Typing = DEFAULT_TYPE_CONFIG) -> Column:
    """Cast the string column ``col_name`` to its staging type. Nulls are preserved; unparseable values fail the job."""
    error_sql = f"raise_error(concat('cannot type {col_name}: ', {col_name}))"
    return F.expr(
        f"CASE WHEN {col_name} IS NOT NULL THEN coalesce({typing.sql[col_name]}, {error_sql}) END"
    )


def is_number_text(text: Column) -> Column:
    """Return whether the string is numeric, regardless of magnitude."""
    return text.rlike(_ANY_NUMBER)


def timestamp_ntz_lit(value: datetime) -> Column:
    """Return a ``TIMESTAMP_NTZ`` literal; ``lit`` would apply the session time zone."""
    return F.expr(f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'")


def register_sql_functions(
    spark: SparkSession, date_formats: Sequence[str] = DATE_FORMATS
) -> None:
    """Register ``safe_cast_to_date``, ``safe_cast_to_money`` and ``safe_cast_to_count`` as temporary SQL functions."""
    for name, return_type, body in (
        ("safe_cast_to_date", "DATE", date_sql("text", date_formats)),
        ("safe_cast_to_money", MONEY.simpleString(), decimal_sql("text")),
        ("safe_cast_to_count", "BIGINT", bigint_sql("text")),
    ):
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(text STRING) RETURNS {return_type} RETURN {body}"
        )
