"""One test case per report, small enough to verify by hand."""

from datetime import date, timedelta

import pytest

from floorledger.reports import growth, load_history, machines, venues
from tests.support import to_multiset, make_input_df, make_staged_row, make_text_row


def nth_day(n: int) -> date:
    return date(2024, 3, 1) + timedelta(n - 1)


def with_venue(venue: str, row: tuple) -> tuple:
    return row[0], venue, *row[2:]


@pytest.fixture
def staged(spark):
    return lambda rows: make_input_df(spark, "egm_staged", rows)


@pytest.fixture
def four_loads(spark):
    """Return four loads of one record: the original, an unchanged resend, a correction and a different date format."""
    rows = [
        (1, *make_text_row(turnover="10")),
        (2, *make_text_row(turnover="10")),
        (3, *make_text_row(turnover="12.5")),
    ]
    return make_input_df(
        spark, "egm_load_rows", [*rows, (4, *make_text_row("2024/1/1", turnover="20"))]
    )


def test_trend_windows_use_date_ranges_not_row_counts(staged):
    rows = [
        make_staged_row(nth_day(day), turnover=amount)
        for day, amount in ((1, 1), (7, 2), (8, 4), (29, 8))
    ]
    assert to_multiset(
        venues.compute_turnover_trend(staged(rows)).drop("venue_code")
    ) == to_multiset(
        [
            (nth_day(1), 1, 1, 1, None),
            (nth_day(7), 2, 3, 3, None),
            (nth_day(8), 4, 6, 7, 3),
            (nth_day(29), 8, 8, 14, None),
        ]
    )


def test_finds_gaps_between_reports_and_after_last_report(staged):
    rows = [
        make_staged_row(nth_day(1)),
        make_staged_row(nth_day(4)),
        with_venue("V2", make_staged_row(nth_day(7))),
    ]
    assert to_multiset(venues.find_reporting_gaps(staged(rows))) == to_multiset(
        [
            ("V1", nth_day(2), nth_day(3), 2, False),
            ("V1", nth_day(5), nth_day(7), 3, True),
        ]
    )


def test_machine_counts_as_missing_only_between_its_first_and_last_day(staged):
    rows = [make_staged_row(nth_day(day)) for day in range(1, 6)] + [
        make_staged_row(nth_day(day), "Reef") for day in (2, 4)
    ]
    assert to_multiset(venues.find_partial_days(staged(rows))) == to_multiset(
        [("V1", nth_day(3), 2, 1)]
    )


def test_late_arrivals_report_cumulative_share_by_lag(staged):
    rows = [make_staged_row(nth_day(31))] * 3 + [make_staged_row(nth_day(22))]
    assert to_multiset(venues.summarize_late_arrivals(staged(rows))) == to_multiset(
        [(1, 3, 1, 300, 0.75), (10, 1, 1, 100, 1.0)]
    )


def test_outlier_impact_excludes_outliers_from_venue_total(staged):
    rows = [
        make_staged_row(played=games) for games in (1_000_000, 2_000_000, 3_000_000)
    ] + [with_venue("V2", make_staged_row())]
    assert to_multiset(venues.compute_outlier_impact(staged(rows))) == to_multiset(
        [("V1", 2, 1, 6_000_000, 1_000_000)]
    )


def test_rollup_counts_distinct_machines_at_every_level(staged):
    rollup_df = venues.compute_revenue_rollup(
        staged(
            [
                make_staged_row(nth_day(1)),
                make_staged_row(nth_day(2)),
                make_staged_row(nth_day(32)),
            ]
        )
    )
    levels = [level for level in venues.ROLLUP_LEVELS if level != "total"]
    assert to_multiset(
        rollup_df.select("level_name", "turnover", "machines")
    ) == to_multiset(
        [
            ("total", 300, 1),
            *((level, turnover, 1) for level in levels for turnover in (200, 100)),
        ]
    )


def test_performance_index_compares_machine_to_venue_daily_average(staged):
    rows = [
        make_staged_row(nth_day(1)),
        make_staged_row(nth_day(2)),
        make_staged_row(nth_day(1), "Reef", turnover=80, revenue=40),
    ]
    assert to_multiset(
        machines.compute_performance_index(staged(rows)).drop("venue_code", "fp")
    ) == to_multiset(
        [("Comet", 2, 200, 20, 0.1, 10.0, 0.5), ("Reef", 1, 80, 40, 0.5, 40.0, 2.0)]
    )


def test_turnover_or_missing_day_ends_idle_streak(staged):
    rows = [
        make_staged_row(nth_day(day), turnover=int(day == 4))
        for day in (1, 2, 3, 4, 5, 6, 8)
    ]
    assert to_multiset(machines.find_idle_streaks(staged(rows))) == to_multiset(
        [("V1", "Comet", "1", nth_day(1), nth_day(3), 3)]
    )


def test_outlier_days_exceed_ten_median_absolute_deviations(staged):
    amounts = [99, 100, 101] * 9 + [110, 111]
    rows = [
        make_staged_row(nth_day(day), turnover=amount)
        for day, amount in enumerate(amounts, 1)
    ]
    assert to_multiset(machines.find_outlier_days(staged(rows))) == to_multiset(
        [(nth_day(29), "V1", "Comet", "1", 111, 100, 1)]
    )


def test_swap_day_is_assigned_to_game_with_higher_turnover(staged):
    daily_turnover = [
        (1, "Comet", 9),
        (3, "Comet", 9),
        (4, "Comet", 1),
        (4, "Reef", 2),
        (5, "Comet", 9),
    ]
    spells_df = machines.find_game_spells(
        staged(
            make_staged_row(nth_day(day), game, amount)
            for day, game, amount in daily_turnover
        )
    )
    assert to_multiset(spells_df.drop("venue_code", "fp")) == to_multiset(
        [
            (nth_day(1), nth_day(3), "Comet", 2, None),
            (nth_day(4), nth_day(4), "Reef", 1, "Comet"),
            (nth_day(5), nth_day(5), "Comet", 1, "Reef"),
        ]
    )


def test_like_for_like_growth_separates_opened_and_closed_venues(staged):
    revenues = [
        ("V1", 1, 10),
        ("V1", 365, 12),
        ("closed", 1, 5),
        ("opened", 365, 7),
        ("opened", 397, 3),
    ]
    rows = [
        with_venue(venue, make_staged_row(nth_day(day), revenue=revenue))
        for venue, day, revenue in revenues
    ]
    assert to_multiset(
        growth.compute_like_for_like_growth(staged(rows))
    ) == to_multiset(
        [
            (date(2025, 2, 1), 1, 12, 10, 7, 5, 1.2),
            (date(2025, 3, 1), 0, 0, 0, 0, 0, None),
            (date(2025, 4, 1), 0, 0, 0, 3, 0, None),
        ]
    )


def test_unchanged_resend_does_not_create_version(four_loads):
    versions_df = load_history.build_version_history(four_loads).select(
        "turnover_sum", "version_no", "from_load_id", "to_load_id"
    )
    assert to_multiset(versions_df) == to_multiset(
        [("10", 1, 1, 3), ("12.5", 2, 3, None), ("20", 1, 4, None)]
    )


def test_change_summary_counts_new_changed_and_unchanged_rows(four_loads):
    summary_df = load_history.summarize_changes(four_loads).drop(
        "maker_changes", "revenue_changes", "games_changes"
    )
    assert to_multiset(summary_df) == to_multiset(
        [(1, 1, 0, 0, 0), (2, 0, 0, 1, 0), (3, 0, 1, 0, 1), (4, 1, 0, 0, 0)]
    )


def test_restatement_is_difference_from_previous_value(four_loads):
    assert to_multiset(
        load_history.compute_restatements(four_loads).drop("bus_date")
    ) == to_multiset([(2, 1, 0, 0), (3, 1, 2.5, 0)])


def test_reformatted_date_is_double_counted_only_in_full_refresh(four_loads):
    assert to_multiset(load_history.find_full_refresh_drift(four_loads)) == to_multiset(
        [(date(2024, 1, 1), "V1", "Comet", "1", 1, 2, 20, 32.5)]
    )
