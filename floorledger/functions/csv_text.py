"""Split CSV text into records and fields.

Spark's CSV reader applies one header to every file by position, truncates records with extra fields and
treats text after a closing quote differently from the programs that write these files. Source files
have varying headers and must be rejected when malformed, so they are parsed with regexes instead.

CSV dialect: records end in LF, CRLF or CR, and blank lines are skipped. A field that starts with a
quote is quoted up to the closing quote, a doubled quote inside is an escaped quote, and any trailing text is
appended. Other quotes and backslashes are literal. A leading byte order mark is ignored.

Every quantifier is possessive, so matching takes linear time and constant stack space.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field values treated as missing, whether quoted or not.
MISSING_VALUE_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

_QUOTED = r'(?:[^"]++|"")*+'
_PLAIN = r"[^,\r\n]*+"
_FIELD = rf'(?:"{_QUOTED}"|(?!")){_PLAIN}'
_BYTE_ORDER_MARK = r"(?:\A\x{FEFF})?+"
_BLANK_LINES = r"(?:[ \t]*+[\r\n])*+"
_RECORD = rf"\G{_BYTE_ORDER_MARK}{_BLANK_LINES}(?![ \t]*+\z)({_FIELD}(?:,{_FIELD})*+)(?:[\r\n]|\z)"


def split_records(content: Column) -> Column:
    """Split file content into records, header first, stopping at the first record with an unclosed quote."""
    return F.regexp_extract_all(content, F.lit(_RECORD), 1)


def extract_header(content: Column) -> Column:
    """Return the header record, or an empty string if it is missing or has an unclosed quote."""
    return F.regexp_extract(content, _RECORD, 1)


def split_fields(record: Column) -> Column:
    """Split a record into fields and unquote them. Records without quotes use a plain comma split."""
    quoted_fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_FIELD})"), 1
    )
    return F.when(record.contains('"'), F.transform(quoted_fields, _unquote)).otherwise(
        F.split(record, ",")
    )


def parse_header_names(header: Column) -> Column:
    """Return the header's column names, trimmed of Unicode whitespace. An empty header yields an empty array."""
    trim_pattern = r"\A\p{IsWhite_Space}++|\p{IsWhite_Space}++\z"
    names = F.transform(
        split_fields(header), lambda name: F.regexp_replace(name, trim_pattern, "")
    )
    return F.when(header != "", names).otherwise(F.array())


def is_well_formed(content: Column, max_fields: Column) -> Column:
    """Return whether the text is valid UTF-8, all quotes are closed and no record exceeds ``max_fields`` fields."""
    pattern = F.concat(
        F.lit(rf"\A{_BYTE_ORDER_MARK}(?:{_FIELD}(?:,{_FIELD}){{0,"),
        F.greatest(max_fields - 1, F.lit(0)).cast("string"),
        F.lit(r"}+(?:[\r\n]++|\z))*+\z"),
    )
    return F.is_valid_utf8(content) & F.rlike(content, pattern)


def has_unclosed_quote(text: Column) -> Column:
    """Return whether the text has an unclosed quote. The text must start at a field boundary."""
    return text.contains('"') & ~text.rlike(rf"\A{_FIELD}(?:[,\r\n]{_FIELD})*+\z")


def _unquote(field: Column) -> Column:
    pattern = rf'\A"({_QUOTED})"({_PLAIN})'
    unescaped = F.replace(F.regexp_extract(field, pattern, 1), F.lit('""'), F.lit('"'))
    return F.when(
        field.startswith('"'), F.concat(unescaped, F.regexp_extract(field, pattern, 2))
    ).otherwise(field)
