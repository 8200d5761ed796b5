"""Normalize game names for comparison."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_name(name: Column | str) -> Column:
    """Lowercase ASCII letters, collapse consecutive whitespace to a single space, and trim both ends."""
    return F.trim(
        F.regexp_replace(
            F.translate(name, ascii_uppercase, ascii_lowercase), r"[ \t\r\n]+", " "
        )
    )
