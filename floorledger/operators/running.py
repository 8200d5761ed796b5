"""Global running totals and row numbers that avoid the single-task bottleneck of an unpartitioned window."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from floorledger.sources.scratch import materialize


def with_running_total(
    df: DataFrame, output_column: str, value: Column, order_by: Sequence[Column | str]
) -> DataFrame:
    """Add ``output_column`` with the cumulative sum of the integer ``value``, including the current row.

    ``order_by`` must have no ties. Rows are split into range partitions of similar size. Each partition is
    summed independently and offset by the total of the preceding ones. Only one total per partition is
    collected, so at most ``spark.sql.shuffle.partitions`` in all. Range boundaries are sampled, so the
    partitions are materialized to keep them identical in both passes.
    """
    partitioned = materialize(
        df.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id())
    )
    totals = dict(partitioned.groupBy("_range").agg(F.sum(value)).collect())
    offsets = accumulate(
        (
            totals.get(partition_id) or 0
            for partition_id in range(max(totals, default=0))
        ),
        initial=0,
    )
    offset = F.expr(f"array({', '.join(f'{total}L' for total in offsets)})[_range]")
    window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return partitioned.withColumn(
        output_column, offset + F.sum(value).over(window)
    ).drop("_range")


def select_with_row_number(
    df: DataFrame,
    output_column: str,
    order_by: Sequence[Column | str],
    columns: Sequence[str],
) -> DataFrame:
    """Select ``columns`` and add ``output_column`` with consecutive 1-based row numbers in ``order_by`` order.

    Unlike a running total, this needs no window and therefore only one shuffle: each range partition is numbered
    by the task that sorts it. One row per partition is collected.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    id_columns = F.spark_partition_id().alias(
        "_range"
    ), F.monotonically_increasing_id().alias("_number")
    partitioned = materialize(sorted_df.select(*columns, *id_columns))
    partition_stats = {
        row[0]: row[1:]
        for row in partitioned.groupBy("_range")
        .agg(F.count("*"), F.min("_number"))
        .collect()
    }
    sizes, min_ids = zip(
        *(
            partition_stats.get(partition_id, (0, 0))
            for partition_id in range(max(partition_stats, default=0) + 1)
        )
    )
    offsets = ", ".join(
        f"{start - min_id}L"
        for start, min_id in zip(accumulate(sizes, initial=1), min_ids)
    )
    return partitioned.select(
        *columns, F.expr(f"_number + array({offsets})[_range]").alias(output_column)
    )
