"""SQL expressions that encode sets of business dates as bitmasks.

Grouped by :data:`BLOCK`, ``bit_or`` of :data:`DAY_BIT` gives the exact set of days as one 64-bit integer. This
allows map-side aggregation, whereas a distinct count per machine would shuffle a row for every machine and day.
"""

BLOCK = "shiftright(unix_date(bus_date), 6)"
DAY_BIT = "shiftleft(1L, unix_date(bus_date) & 63)"


def bitmask_to_dates_sql(block: str, bitmask: str) -> str:
    """Return SQL that decodes a block's bitmask into an array of dates."""
    bit_positions = f"filter(sequence(0, 63), place -> bit_get({bitmask}, place) = 1)"
    return f"transform({bit_positions}, place -> date_from_unix_date({block} * 64 + place))"
