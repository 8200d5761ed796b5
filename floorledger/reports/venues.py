"""Reports on venues, built from staged rows.

The data can be heavily skewed toward one venue, so rows are always pre-aggregated before being grouped by venue
alone, and per-venue windows process one row per calendar day.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from floorledger.functions.day_bits import BLOCK, DAY_BIT, bitmask_to_dates_sql
from floorledger.functions.expressions import (
    TOTALS,
    sum_measures,
    aliased_exprs,
    sum_subtotals,
)
from floorledger.schema import (
    MACHINE_KEY_COLUMNS,
    MAX_PLAUSIBLE_GAMES,
    INGESTED_AT_COLUMN,
)

ROLLUP_LEVELS = {
    "month_venue_maker": ("month_start", "venue_code", "manufacturer"),
    "month_venue": ("month_start", "venue_code"),
    "month_maker": ("month_start", "manufacturer"),
    "month": ("month_start",),
    "total": (),
}


def venue_day_totals_sql(table_name: str) -> str:
    """Return SQL that computes totals per venue and day from the given staging table."""
    totals_sql = ", ".join(
        f"sum({measure}) AS {alias}" for alias, measure in TOTALS.items()
    )
    return f"SELECT venue_code, bus_date, {totals_sql} FROM {table_name} GROUP BY venue_code, bus_date"


def compute_daily_turnover(staged: DataFrame) -> DataFrame:
    """Compute ``turnover`` for each venue and day present in the data."""
    return staged.groupBy("venue_code", "bus_date").agg(
        *aliased_exprs(turnover="sum(turnover_sum)")
    )


def compute_turnover_trend(staged: DataFrame) -> DataFrame:
    """Compute daily turnover per venue, with rolling totals over 7 and 28 calendar days and the week-over-week change."""
    venue_window = Window.partitionBy("venue_code").orderBy(F.unix_date("bus_date"))
    total_turnover = F.sum("turnover")
    return compute_daily_turnover(staged).withColumns(
        {
            "turnover_7d": total_turnover.over(venue_window.rangeBetween(-6, 0)),
            "turnover_28d": total_turnover.over(venue_window.rangeBetween(-27, 0)),
            "week_change": F.col("turnover")
            - total_turnover.over(venue_window.rangeBetween(-7, -7)),
        }
    )


def find_reporting_gaps(staged: DataFrame) -> DataFrame:
    """Find each venue's missing date ranges between its first reported day and the latest day reported by any venue."""
    return (
        staged.select("venue_code", "bus_date")
        .distinct()
        .withColumns(
            {
                "next_report": F.lead("bus_date").over(
                    Window.partitionBy("venue_code").orderBy("bus_date")
                ),
                "last_day": staged.agg(F.max("bus_date")).scalar(),
            }
        )
        .selectExpr("*", "coalesce(date_sub(next_report, 1), last_day) AS gap_end")
        .filter("gap_end > bus_date")
        .selectExpr(
            "venue_code",
            "date_add(bus_date, 1) AS gap_start",
            "gap_end",
            "datediff(gap_end, bus_date) AS missing_days",
            "next_report IS NULL AS still_open",
        )
    )


def find_partial_days(staged: DataFrame) -> DataFrame:
    """Find days on which a venue reported data for fewer machines than expected.

    A machine is expected from its first reported day to its last. Partial days pass every check and count as active,
    but understate the totals. A running count of machines added and removed avoids enumerating the missing ones.
    """
    machine_blocks = staged.groupBy(
        *MACHINE_KEY_COLUMNS, *aliased_exprs(block=BLOCK)
    ).agg(
        *aliased_exprs(
            days=f"bit_or({DAY_BIT})",
            first_day="min(bus_date)",
            last_day="max(bus_date)",
        )
    )
    machine_window = Window.partitionBy(*MACHINE_KEY_COLUMNS)
    date_bounds = {
        "first_day": F.min("first_day").over(machine_window),
        "last_day": F.max("last_day").over(machine_window),
    }
    machine_days = machine_blocks.withColumns(date_bounds).selectExpr(
        "*", f"explode({bitmask_to_dates_sql('block', 'days')}) AS bus_date"
    )
    daily_counts = machine_days.groupBy("venue_code", "bus_date").agg(
        F.count("*").alias("machines_reported"),
        *aliased_exprs(
            came="count_if(bus_date = first_day)", went="count_if(bus_date = last_day)"
        ),
    )
    running_machine_count = F.sum(F.expr("came - went")).over(
        Window.partitionBy("venue_code").orderBy("bus_date")
    )
    return daily_counts.select(
        "venue_code",
        "bus_date",
        (running_machine_count + F.col("went")).alias("machines_expected"),
        "machines_reported",
    ).filter("machines_reported < machines_expected")


def summarize_late_arrivals(staged: DataFrame) -> DataFrame:
    """Summarize rows by the lag in days from business date to last write, with the cumulative share of rows."""
    lag_stats = staged.groupBy(
        *aliased_exprs(lag_days=f"datediff(date({INGESTED_AT_COLUMN}), bus_date)")
    ).agg(
        *aliased_exprs(
            row_count="count(*)",
            venues="count(DISTINCT venue_code)",
            turnover="sum(turnover_sum)",
        )
    )
    # Unpartitioned windows are safe here: there is one row per lag value, regardless of table size.
    return lag_stats.selectExpr(
        "*",
        "sum(row_count) OVER (ORDER BY lag_days) / sum(row_count) OVER () AS settled_share",
    )


def compute_outlier_impact(staged: DataFrame) -> DataFrame:
    """For venues with implausible game counts, compare the published games total with the total excluding outliers."""
    is_outlier_sql = f"games_played_sum > {MAX_PLAUSIBLE_GAMES}"
    return (
        staged.groupBy("venue_code")
        .agg(
            *aliased_exprs(
                outlier_rows=f"count_if({is_outlier_sql})",
                machines_affected=f"count(DISTINCT IF({is_outlier_sql}, egm_description, NULL), IF({is_outlier_sql}, fp, NULL))",
                total_games_played="sum(games_played_sum)",
                games_without_outliers=f"sum(IF({is_outlier_sql}, 0, games_played_sum))",
            )
        )
        .filter("outlier_rows > 0")
    )


def compute_revenue_rollup(staged: DataFrame) -> DataFrame:
    """Roll up monthly totals and distinct machine counts by venue and manufacturer to each of :data:`ROLLUP_LEVELS`."""
    dimensions = ROLLUP_LEVELS["month_venue_maker"]
    machine_months = staged.groupBy(
        *aliased_exprs(month_start="trunc(bus_date, 'month')"),
        "manufacturer",
        *MACHINE_KEY_COLUMNS,
    ).agg(*sum_measures())
    level_cases_sql = " ".join(
        f"WHEN {' AND '.join(f'grouping({name}) = {int(name not in grouping_set)}' for name in dimensions)} THEN '{level}'"
        for level, grouping_set in ROLLUP_LEVELS.items()
    )
    return (
        machine_months.selectExpr(
            "*", f"struct({', '.join(MACHINE_KEY_COLUMNS)}) AS machine"
        )
        .groupingSets(
            [list(grouping_set) for grouping_set in ROLLUP_LEVELS.values()], *dimensions
        )
        .agg(
            *sum_subtotals(),
            *aliased_exprs(
                machines="count(DISTINCT machine)",
                level_name=f"CASE {level_cases_sql} END",
            ),
        )
        .select("level_name", *dimensions, *TOTALS, "machines")
    )
