"""Year-over-year revenue, separating like-for-like growth from venue openings, closures and missing days."""

from pyspark.sql import DataFrame

from floorledger.functions.expressions import aliased_exprs
from floorledger.sources.scratch import materialize

# 52 weeks, so that each day is compared with the same weekday of the prior year.
YEAR_DAYS = 364


def compute_like_for_like_growth(staged: DataFrame) -> DataFrame:
    """Compute monthly growth over the days for which both the current and prior-year dates are within the data range.

    A venue-day is matched if it has revenue in both years. ``gained_revenue`` has no prior-year counterpart and
    ``lost_revenue`` has no current-year counterpart. ``growth_factor`` compares matched days only.
    """
    daily_revenue = materialize(
        staged.groupBy("venue_code", "bus_date")
        .agg(*aliased_exprs(revenue="sum(gmp_sum)"))
        .filter("revenue IS NOT NULL")
    )
    first_day, last_day = daily_revenue.selectExpr(
        f"coalesce(unix_date(min(bus_date)), 0) + {YEAR_DAYS}",
        "coalesce(unix_date(max(bus_date)), 0)",
    ).first()
    # Emit each venue-day under both its own date and the date 52 weeks later to avoid a self-join.
    revenue_pairs = (
        daily_revenue.selectExpr("*", f"explode(array(0, {YEAR_DAYS})) AS age")
        .selectExpr("*", "unix_date(bus_date) + age AS day")
        .filter(f"day BETWEEN {first_day} AND {last_day}")
        .groupBy("venue_code", "day")
        .agg(
            *aliased_exprs(
                now="max(IF(age = 0, revenue, NULL))",
                before="max(IF(age > 0, revenue, NULL))",
            )
        )
    )
    date_spine = staged.sparkSession.range(
        first_day, last_day + 1, numPartitions=1
    ).selectExpr("int(id) AS day")
    sum_exprs = {
        "matched_revenue": "sum(now) FILTER (WHERE before IS NOT NULL)",
        "matched_revenue_before": "sum(before) FILTER (WHERE now IS NOT NULL)",
        "gained_revenue": "sum(now) FILTER (WHERE before IS NULL)",
        "lost_revenue": "sum(before) FILTER (WHERE now IS NULL)",
    }
    growth_sql = "IF(matched_revenue_before > 0, double(matched_revenue) / double(matched_revenue_before), NULL)"
    return (
        revenue_pairs.unionByName(date_spine, allowMissingColumns=True)
        .groupBy(*aliased_exprs(month_start="trunc(date_from_unix_date(day), 'month')"))
        .agg(
            *aliased_exprs(
                matched_days="count(now, before)",
                **{name: f"coalesce({sql}, 0)" for name, sql in sum_exprs.items()},
            )
        )
        .selectExpr("*", f"{growth_sql} AS growth_factor")
    )
