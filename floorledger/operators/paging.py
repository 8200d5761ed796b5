"""Keyset pagination over DataFrames of any size, such as pending loads or declared rules."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F


def iter_pages(df: DataFrame, key_column: str, page_size: int) -> Iterator[list[Row]]:
    """Yield pages of at most ``page_size`` rows, ordered by ``key_column``, which must be unique and non-null."""
    remaining = df
    while page := remaining.orderBy(key_column).limit(page_size).collect():
        yield page
        if len(page) < page_size:
            return
        remaining = df.filter(F.col(key_column) > page[-1][key_column])
