"""Tests for reconciling raw data against a long staging history. All data is synthetic."""

import re
from datetime import date, datetime, timedelta

from floorledger.reports.reconciliation import find_unstaged_rows
from tests.support import (
    to_multiset,
    make_input_df,
    get_physical_plan,
    make_staged_row,
    make_text_row,
)


def test_staging_is_filtered_before_shuffle(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    staged_df = make_input_df(
        session,
        "egm_staged",
        [
            make_staged_row(date(2024, 1, 1) + timedelta(offset))
            for offset in range(200)
        ],
    )
    matching_row = ("2024/1/2", "V1", "Comet", "Acme", "1", "100", "10", "50")
    raw_rows = [
        matching_row,
        make_text_row(),
        make_text_row("2023-01-01"),
        make_text_row("2024-02-30"),
    ]

    result_df = find_unstaged_rows(
        make_input_df(
            session, "egm_raw", [(*row, datetime(2024, 3, 1)) for row in raw_rows]
        ),
        staged_df,
    )
    assert re.search(
        r"- Exchange \(\d+\)\n(.*Project.*\n)?.*BroadcastHashJoin LeftSemi",
        get_physical_plan(result_df),
    )
    assert to_multiset(result_df.select("bus_date", "problem")) == to_multiset(
        [
            ("2024-01-01", "differs"),
            ("2023-01-01", "missing"),
            ("2024-02-30", "untypable"),
        ]
    )
