"""Approximate aggregations using fixed-size sketches, which combine map-side to avoid shuffling the input rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from floorledger.functions.expressions import aliased_exprs
from floorledger.schema import (
    BUSINESS_COLUMNS,
    DATE,
    MACHINE_KEY_COLUMNS,
    MEASURES,
    MONEY,
    build_schema,
)
from floorledger.sources.scratch import materialize
from floorledger.sources.warehouse import TableSpec

# 2^14 registers: about 8 KB per sketch and a standard error of 0.8 percent.
REGISTER_BITS = 14
# The relative rank error of a percentile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
# Below this limit, a double has enough precision to distinguish all amounts with six decimal places.
_EXACT_DOUBLE_LIMIT = 1e9

ACTIVE_MACHINE_SKETCHES = TableSpec(
    "marts",
    "active_machine_sketches",
    build_schema(bus_date=DATE, machines=BinaryType()),
)


def profile_columns(
    raw: DataFrame, columns: Sequence[str] = BUSINESS_COLUMNS
) -> DataFrame:
    """Profile string columns in one scan, returning exact counts and lengths and an approximate distinct count."""

    def column_stats_sql(name: str) -> str:
        # Hash values first because the sketch ignores empty strings.
        sketch_sql = f"hll_sketch_agg(IF({name} IS NULL, NULL, xxhash64({name})), {REGISTER_BITS})"
        return (
            f"struct('{name}' AS column_name, count(*) AS row_count, count_if({name} IS NULL) AS null_count, "
            f"min(length({name})) AS min_length, max(length({name})) AS max_length, "
            f"hll_sketch_estimate({sketch_sql}) AS distinct_estimate)"
        )

    return raw.selectExpr(
        f"array({', '.join(map(column_stats_sql, columns))}) AS profile"
    ).selectExpr("inline(profile)")


def build_daily_machine_sketches(staged: DataFrame) -> DataFrame:
    """Build a daily HyperLogLog sketch of the machines with positive turnover."""
    active_machines = staged.filter("turnover_sum > 0").select(
        "bus_date", F.xxhash64(*MACHINE_KEY_COLUMNS).alias("machine")
    )
    return active_machines.groupBy("bus_date").agg(
        F.hll_sketch_agg("machine", REGISTER_BITS).alias("machines")
    )


def estimate_active_machines(sketches: DataFrame, window_days: int = 28) -> DataFrame:
    """Estimate active machines per day and over the trailing ``window_days`` days, using only the daily sketches."""
    estimate_exprs = {
        "machines_day": "max(IF(age = 0, hll_sketch_estimate(machines), NULL))",
        f"machines_{window_days}d": "hll_sketch_estimate(hll_union_agg(machines))",
    }
    return (
        sketches.selectExpr("*", f"explode(sequence(0, {window_days - 1})) AS age")
        .groupBy(*aliased_exprs(bus_date="date_add(bus_date, age)"))
        .agg(*aliased_exprs(**estimate_exprs))
        .filter("machines_day IS NOT NULL")
    )


def estimate_measure_quantiles(
    staged: DataFrame, percentiles: Sequence[int] = (1, 50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of each measure per manufacturer. Every ``estimate`` is a value present in the data."""
    group_columns = ["manufacturer", "column_name"]
    fractions_sql = (
        f"array({', '.join(f'{percentile / 100}D' for percentile in percentiles)})"
    )
    measure_exprs = [
        f"struct('{name}' AS column_name, count({name}) AS value_count, "
        f"percentile_approx(double({name}), {fractions_sql}, {QUANTILE_ACCURACY}) AS nearest)"
        for name in MEASURES
    ]
    approx_quantiles = materialize(
        staged.groupBy("manufacturer")
        .agg(*aliased_exprs(measures=f"array({', '.join(measure_exprs)})"))
        .selectExpr("manufacturer", "inline(measures)")
        .selectExpr(
            *group_columns, "value_count", "posexplode(nearest) AS (place, nearest)"
        )
        .select(
            *group_columns,
            F.lit(list(percentiles))[F.col("place")].alias("pct"),
            "value_count",
            "nearest",
        )
    )
    columns = [*group_columns, "pct", "value_count"]
    is_lossless = F.abs("nearest") < _EXACT_DOUBLE_LIMIT
    estimates = approx_quantiles.filter(is_lossless).select(
        *columns, F.col("nearest").cast(MONEY).alias("estimate")
    )
    if approx_quantiles.filter(~is_lossless).isEmpty():
        return estimates

    # The sketch stores doubles, which lose precision for very large values. Rescan to recover the original values.
    measure_values = staged.unpivot(
        F.col("manufacturer").alias("maker"), list(MEASURES), "measure", "value"
    )
    join_condition = F.expr(
        "maker <=> manufacturer AND measure = column_name AND double(value) = nearest"
    )
    recovered_estimates = (
        measure_values.join(approx_quantiles.filter(~is_lossless), join_condition)
        .groupBy(columns)
        .agg(F.min("value").cast(MONEY))
    )
    return estimates.union(recovered_estimates)
