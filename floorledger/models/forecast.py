"""Daily turnover forecasts per venue."""

from datetime import date

from pyspark.sql import DataFrame

from floorledger.functions.expressions import aliased_exprs
from floorledger.reports.venues import compute_daily_turnover


def forecast_turnover(
    staged: DataFrame,
    start: date,
    days: int = 28,
    min_history: int = 28,
    half_life: float = 21.0,
) -> DataFrame:
    """Forecast ``days`` days from ``start`` using only earlier rows, and join the actual turnover where available.

    The forecast is the venue's weekday mean, scaled by the exponentially weighted ratio of its observed turnover
    to its weekday means. A day's weight halves every ``half_life`` days, so the level adapts when a venue
    adds or removes machines. Venues with fewer than ``min_history`` days of history are excluded.
    """
    start_sql = f"DATE '{start}'"
    history = compute_daily_turnover(
        staged.filter(f"bus_date < {start_sql} AND turnover_sum IS NOT NULL")
    ).selectExpr(
        "venue_code",
        "weekday(bus_date) AS weekday",
        "double(turnover) AS turnover",
        f"pow(0.5, datediff({start_sql}, bus_date) / {half_life}) AS weight",
    )
    weekday_stats = history.groupBy("venue_code", "weekday").agg(
        *aliased_exprs(
            days="count(*)",
            usual="avg(turnover)",
            recent="sum(weight * turnover)",
            weight="sum(weight)",
        )
    )
    venue_stats = weekday_stats.groupBy("venue_code").agg(
        *aliased_exprs(
            days="sum(days)",
            week="map_from_entries(collect_list(struct(weekday, usual)))",
            any_day="sum(days * usual) / sum(days)",
            level="coalesce(try_divide(sum(recent), sum(weight * usual)), 1)",
        )
    )
    forecast = (
        venue_stats.filter(f"days >= {min_history}")
        .selectExpr("*", f"explode(sequence(0, {days - 1})) AS ahead")
        .selectExpr("*", f"date_add({start_sql}, ahead) AS bus_date")
        .selectExpr(
            "venue_code",
            "bus_date",
            "greatest(level * coalesce(try_element_at(week, weekday(bus_date)), any_day), 0) AS forecast_turnover",
        )
    )
    actuals = compute_daily_turnover(
        staged.filter(
            f"bus_date BETWEEN {start_sql} AND date_add({start_sql}, {days - 1})"
        )
    )
    return forecast.join(actuals, ["venue_code", "bus_date"], "left").selectExpr(
        "venue_code", "bus_date", "turnover AS actual_turnover", "forecast_turnover"
    )
