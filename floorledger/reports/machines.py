"""Reports on individual machines and floor positions, built from staged rows.

Staging can contain any number of duplicates per key, so each report first aggregates to one row per day.
This bounds a machine's row count by the number of calendar days.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from floorledger.functions.day_bits import BLOCK, DAY_BIT, bitmask_to_dates_sql
from floorledger.functions.expressions import aliased_exprs
from floorledger.operators.skew import as_lookup
from floorledger.schema import KEY_COLUMNS, MACHINE_KEY_COLUMNS
from floorledger.sources.scratch import materialize

POSITION_KEY_COLUMNS = ("venue_code", "fp")


def compute_performance_index(staged: DataFrame) -> DataFrame:
    """Compute each machine's hold rate and its revenue per active day, both absolute and relative to the venue average."""
    block_totals = staged.groupBy(
        *MACHINE_KEY_COLUMNS, *aliased_exprs(block=BLOCK)
    ).agg(
        *aliased_exprs(
            days=f"bit_or({DAY_BIT})",
            turnover="sum(turnover_sum)",
            revenue="sum(gmp_sum)",
        )
    )
    total_exprs = aliased_exprs(
        days_active="sum(bit_count(days))",
        turnover="sum(turnover)",
        revenue="sum(revenue)",
    )
    machine_totals = materialize(
        block_totals.groupBy(*MACHINE_KEY_COLUMNS).agg(*total_exprs)
    )
    venue_averages = machine_totals.groupBy("venue_code").agg(
        *aliased_exprs(venue_average="double(sum(revenue)) / sum(days_active)")
    )
    return machine_totals.join(as_lookup(venue_averages), "venue_code").selectExpr(
        *machine_totals.columns,
        "try_divide(double(revenue), double(turnover)) AS hold_rate",
        "double(revenue) / days_active AS revenue_per_day",
        "try_divide(double(revenue) / days_active, venue_average) AS venue_index",
    )


def find_idle_streaks(staged: DataFrame, min_days: int = 3) -> DataFrame:
    """Find runs of consecutive days on which a machine reported zero turnover. Missing turnover does not count as zero."""
    idle_mask_sql = f"bit_or(IF(turnover_sum = 0, {DAY_BIT}, 0)) & ~bit_or(IF(turnover_sum != 0, {DAY_BIT}, 0))"
    idle_blocks = (
        staged.groupBy(*MACHINE_KEY_COLUMNS, *aliased_exprs(block=BLOCK))
        .agg(*aliased_exprs(idle=idle_mask_sql))
        .filter("idle != 0")
    )
    idle_days = idle_blocks.selectExpr(
        *MACHINE_KEY_COLUMNS,
        f"explode({bitmask_to_dates_sql('block', 'idle')}) AS bus_date",
    )
    # Gaps and islands: the date minus its row number is constant across consecutive idle days.
    streak_id = F.unix_date("bus_date") - F.row_number().over(
        Window.partitionBy(*MACHINE_KEY_COLUMNS).orderBy("bus_date")
    )
    return (
        idle_days.withColumn("streak", streak_id)
        .groupBy(*MACHINE_KEY_COLUMNS, "streak")
        .agg(
            *aliased_exprs(
                first_date="min(bus_date)",
                last_date="max(bus_date)",
                idle_days="int(count(*))",
            )
        )
        .filter(f"idle_days >= {min_days}")
        .drop("streak")
    )


def find_outlier_days(
    staged: DataFrame, min_days: int = 28, mad_threshold: int = 10
) -> DataFrame:
    """Find days whose turnover is more than ``mad_threshold`` median absolute deviations from the machine's median.

    Both medians are exact and use the lower middle value when the count is even.
    """

    def median_sql(array_sql: str) -> str:
        return f"sort_array({array_sql})[int((size(days) - 1) DIV 2)]"

    daily_turnover = (
        staged.filter("turnover_sum IS NOT NULL")
        .groupBy(*KEY_COLUMNS)
        .agg(*aliased_exprs(turnover="sum(turnover_sum)"))
    )
    turnover_series = daily_turnover.groupBy(*MACHINE_KEY_COLUMNS).agg(
        *aliased_exprs(days="collect_list(struct(bus_date, turnover))")
    )
    deviation_sql = "abs(day.turnover - median_turnover)"
    outliers_sql = f"filter(days, day -> median_deviation > 0 AND {deviation_sql} > {mad_threshold} * median_deviation)"
    return (
        turnover_series.filter(f"size(days) >= {min_days}")
        .selectExpr("*", f"{median_sql('days.turnover')} AS median_turnover")
        .selectExpr(
            "*",
            f"{median_sql(f'transform(days, day -> {deviation_sql})')} AS median_deviation",
        )
        .selectExpr(
            *MACHINE_KEY_COLUMNS,
            f"inline({outliers_sql})",
            "median_turnover",
            "median_deviation",
        )
        .select(*KEY_COLUMNS, "turnover", "median_turnover", "median_deviation")
    )


def find_game_spells(staged: DataFrame) -> DataFrame:
    """Find the date ranges (spells) in which each game occupied a floor position. Missing days do not end a spell.

    If a day has multiple games, the one with the highest turnover is used, with ties broken by name in ascending order.
    """
    daily_games = _get_daily_game_per_position(staged)
    position_window = Window.partitionBy(*POSITION_KEY_COLUMNS).orderBy("bus_date")
    running_change_count = F.count_if(
        F.expr("NOT egm_description <=> game_before")
    ).over(position_window)
    spells = (
        daily_games.withColumn(
            "game_before", F.lag("egm_description").over(position_window)
        )
        .withColumn("spell", running_change_count)
        .groupBy(*POSITION_KEY_COLUMNS, "spell", "egm_description")
        .agg(
            *aliased_exprs(
                first_date="min(bus_date)",
                last_date="max(bus_date)",
                days_reported="count(*)",
            )
        )
    )
    previous_game = F.lag("egm_description").over(
        Window.partitionBy(*POSITION_KEY_COLUMNS).orderBy("spell")
    )
    return spells.select(
        *POSITION_KEY_COLUMNS,
        "first_date",
        "last_date",
        "egm_description",
        "days_reported",
        previous_game.alias("previous_game"),
    )


def _get_daily_game_per_position(staged: DataFrame) -> DataFrame:
    """Return one game per position and day. Turnover is summed only for the few date blocks in which games overlap."""
    block_key = [*POSITION_KEY_COLUMNS, "block"]
    rows = staged.selectExpr("*", f"{BLOCK} AS block")
    game_day_masks = materialize(
        rows.groupBy(*block_key, "egm_description").agg(
            *aliased_exprs(days=f"bit_or({DAY_BIT})")
        )
    )
    overlap_exprs = aliased_exprs(
        shared_days="sum(bit_count(days)) > bit_count(bit_or(days))"
    )
    overlap_blocks = materialize(
        game_day_masks.groupBy(block_key)
        .agg(*overlap_exprs)
        .filter("shared_days")
        .select(block_key)
    )

    single_game_days = game_day_masks.join(
        overlap_blocks, block_key, "left_anti"
    ).selectExpr(
        *POSITION_KEY_COLUMNS,
        f"explode({bitmask_to_dates_sql('block', 'days')}) AS bus_date",
        "egm_description",
    )
    top_game_per_day = (
        rows.join(overlap_blocks, block_key, "left_semi")
        .groupBy(*KEY_COLUMNS)
        .agg(*aliased_exprs(turnover="sum(turnover_sum)"))
        .groupBy(*POSITION_KEY_COLUMNS, "bus_date")
        .agg(
            *aliased_exprs(
                egm_description="min(struct(turnover IS NULL, -turnover, egm_description)).egm_description"
            )
        )
    )
    return single_game_days.unionByName(top_game_per_day)
