"""Tests for casting strings to dates and numbers. The malformed values are synthetic."""

import random
from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.types import DecimalType

from floorledger.functions import casts
from floorledger.schema import STRING, build_schema
from floorledger.session import create_local_dataframe
from tests import by_hand


def evaluate_cast(spark, sql: str, texts) -> dict:
    df = create_local_dataframe(
        spark, [(text,) for text in texts], build_schema(text=STRING)
    )
    return dict(df.repartition(2).selectExpr("text", sql).collect())


def mutate_strings(seeds: list[str], alphabet: str) -> set[str]:
    rng, texts = random.Random(5), set(seeds)
    for _ in range(6_000):
        text = rng.choice(seeds)
        for _ in range(rng.randint(1, 2)):
            pos = rng.randint(0, len(text))
            text = (
                text[:pos]
                + rng.choice(["", *alphabet])
                + text[pos + rng.randint(0, 1) :]
            )
        texts.add(text)
    return texts


DATE_STRINGS = [
    "2025-01-05",
    "2025-1-5",
    "2025/01/05",
    "20250105",
    "01/05/2025",
    "5-jAN-2025",
    "Jan 5, 2025",
]


def test_parses_all_date_formats_with_optional_whitespace_and_time(spark):
    texts = [
        f"{prefix}{text}{suffix}"
        for text in DATE_STRINGS
        for prefix in ("", " \t")
        for suffix in ("", "T23:59:59.5\n")
    ]
    assert set(evaluate_cast(spark, casts.date_sql("text"), texts).values()) == {
        date(2025, 1, 5)
    }


def test_invalid_dates_cast_to_null(spark):
    texts = [
        "2025-02-29",
        "1900-02-29",
        "13/05/2025",
        "2025",
        "2025-01",
        "2025-01-05 junk",
        "0000-01-01",
        "today",
    ]
    texts += [
        "2025-01-05 24:00",
        "2025-01/05",
        "5-Jam-2025",
        "\u0662025-01-05",
        "\u00a02025-01-05",
        "",
        None,
    ]
    assert set(evaluate_cast(spark, casts.date_sql("text"), texts).values()) == {None}


def test_dates_use_proleptic_gregorian_calendar_in_any_time_zone(spark):
    expected = {
        "30-Dec-2011": date(2011, 12, 30),
        "1582-10-10": date(1582, 10, 10),
        "00010101": date(1, 1, 1),
    }
    assert evaluate_cast(spark, casts.date_sql("text"), expected) == expected


def test_date_formats_are_configurable(spark):
    day_first_sql = casts.date_sql("text", ["d.M.yyyy"])
    expected = {
        "4.5.2024": date(2024, 5, 4),
        "4/5/2024": None,
        "2024-05-04": date(2024, 5, 4),
    }
    assert evaluate_cast(spark, day_first_sql, expected) == expected


def test_fuzzed_dates_match_reference_parser(spark):
    texts = mutate_strings(
        [*DATE_STRINGS, "2024-02-29 10:00:59", "Dec 31, 0001T00:00"],
        "0123456789-/ ,:.TaJ\n",
    )
    assert evaluate_cast(spark, casts.date_sql("text"), texts) == {
        text: by_hand.parse_date(text) for text in texts
    }


def test_bigint_cast_rounds_half_away_from_zero_without_double_rounding(spark):
    expected = {
        "12.0": 12,
        "12.4999996": 12,
        "12.5": 13,
        "-12.5": -13,
        "-0.4": 0,
        "1e3": 1000,
        f"{2**32}": 2**32,
    }
    expected |= {
        "12.4" + "9" * 50: 12,
        f"{2**63 - 1}.4": 2**63 - 1,
        f"{2**63 - 1}.5": None,
        f"{-(2**63)}": -(2**63),
    }
    assert evaluate_cast(spark, casts.bigint_sql("text"), expected) == expected


def test_decimal_cast_is_exact_to_six_places(spark):
    expected = {
        "0.1234565": Decimal("0.123457"),
        "9" * 22: Decimal("9" * 22),
        "9" * 22 + ".9999995": None,
    }
    expected |= dict.fromkeys(
        [
            "abc",
            "1,000",
            "Infinity",
            "NAN",
            "1d",
            "\u0663",
            "1\x0b",
            "",
            ".",
            "1e2147483647",
        ]
    )
    expected |= dict.fromkeys(["0e99", "1e-99999999999"], 0)
    assert evaluate_cast(spark, casts.decimal_sql("text"), expected) == expected
    assert evaluate_cast(
        spark, casts.decimal_sql("text", DecimalType(5, 2)), ["1.005"]
    ) == {"1.005": Decimal("1.01")}


def test_fuzzed_numbers_match_reference_parser(spark):
    texts = mutate_strings(
        ["12.5", "-.0000005", "+40.", "125E-2", "0e1", " 1e18 ", "9" * 19],
        "0159.eE+- ,\t",
    )
    assert evaluate_cast(spark, casts.decimal_sql("text"), texts) == {
        text: by_hand.parse_money(text) for text in texts
    }
    assert evaluate_cast(spark, casts.bigint_sql("text"), texts) == {
        text: by_hand.parse_count(text) for text in texts
    }


@pytest.mark.parametrize("column", casts.TYPED_SQL)
def test_strict_cast_preserves_null_and_raises_on_invalid_input(spark, column):
    df = create_local_dataframe(
        spark, [(None,), ("abc",)], build_schema(**{column: STRING})
    )
    assert (
        df.filter(f"{column} IS NULL").select(casts.strict_cast(column)).first()[0]
        is None
    )
    with pytest.raises(SparkRuntimeException, match=f"cannot type {column}: abc"):
        df.select(casts.strict_cast(column)).collect()


def test_registered_casts_are_callable_from_sql(spark):
    casts.register_sql_functions(spark)
    query = "SELECT safe_cast_to_date('Jan 5, 2025'), safe_cast_to_money('x'), safe_cast_to_count('7.5')"
    assert tuple(spark.sql(query).first()) == (date(2025, 1, 5), None, 8)
