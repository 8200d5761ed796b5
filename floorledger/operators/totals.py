"""Aggregates that can be maintained incrementally from the changed months of their source.

Sums are exact decimals, so subtracting a month's old values and adding its new ones gives the same total as a
full rebuild. A sum alone does not show whether a group still has rows, or whether it still has non-null values
(without which its total is null). Internal count columns track both.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, StructType

from floorledger.functions.expressions import aliased_exprs
from floorledger.schema import (
    MEASURES,
    MONEY_TOTAL,
    STAGED_TYPES,
    INGESTED_AT_COLUMN,
    BIGINT,
    build_schema,
)


@dataclass(frozen=True)
class AggregateSpec:
    """An aggregation of staged rows at a given ``grain``.

    ``sums`` and ``distinct_counts`` map each output column to its staged source column. The business date must
    be part of the grain or be the distinct-counted column, so that distinct counts are also additive across months.
    """

    grain: tuple[str, ...]
    sums: dict[str, str]
    distinct_counts: dict[str, str]

    @property
    def schema(self) -> StructType:
        """The output schema of :meth:`aggregate`, assuming the standard staging types."""
        return build_schema(
            **{name: STAGED_TYPES[name] for name in self.grain},
            **{
                name: _get_sum_type(STAGED_TYPES[source])
                for name, source in self.sums.items()
            },
            **dict.fromkeys(self._counts, BIGINT),
        )

    def aggregate(self, staged: DataFrame) -> DataFrame:
        """Compute the totals from scratch. Sums ignore nulls and are null if all values are null; counts are exact."""
        return staged.groupBy(*self.grain).agg(
            *aliased_exprs(**self._aggregates(staged))
        )

    def roll_up(self, subtotals: DataFrame) -> DataFrame:
        """Roll up :data:`VENUE_DAY_AGGREGATE` subtotals. The grain and distinct counts must use only venue and day."""
        return subtotals.groupBy(*self.grain).agg(
            *aliased_exprs(
                **{name: f"sum({source})" for name, source in self.sums.items()}
            ),
            *aliased_exprs(
                **{
                    name: f"count({source})"
                    for name, source in self.distinct_counts.items()
                }
            ),
            *aliased_exprs(_rows="sum(_rows)"),
            *aliased_exprs(
                **{
                    f"_{name}_values": f"sum(_{source}_values)"
                    for name, source in self.sums.items()
                }
            ),
        )

    def changes(self, before: DataFrame, after: DataFrame) -> DataFrame:
        """Compute the column deltas for each group affected by replacing whole months of rows.

        A group is affected if any aggregate changes, or if it gains a newer row that leaves all aggregates unchanged.
        """
        combined = before.selectExpr("*", "false AS is_after").unionByName(
            after.selectExpr("*", "true AS is_after")
        )
        snapshot_totals = combined.groupBy(*self.grain, "is_after").agg(
            *aliased_exprs(
                **self._aggregates(after), latest=f"max({INGESTED_AT_COLUMN})"
            )
        )
        delta_exprs = {
            name: f"sum(IF(is_after, {name}, -{name}))"
            for name in (*self.sums, *self._counts)
        }
        deltas = snapshot_totals.groupBy(*self.grain).agg(
            *aliased_exprs(**delta_exprs, rewritten="min(latest) != max(latest)")
        )
        return deltas.filter(
            " OR ".join(["rewritten", *(f"{name} != 0" for name in delta_exprs)])
        ).drop("rewritten")

    def apply(
        self, totals: DataFrame, deltas: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Apply ``deltas`` and return the unaffected groups and the updated groups. Groups left empty are dropped.

        Only the affected groups are shuffled, unless the deltas are too large to broadcast.
        """
        changed_keys = deltas.selectExpr(
            *[f"{name} AS changed_{name}" for name in self.grain]
        )
        join_condition = F.expr(
            " AND ".join(f"{name} <=> changed_{name}" for name in self.grain)
        )
        updated = (
            totals.join(changed_keys, join_condition, "left_semi")
            .select(*deltas.columns)
            .union(deltas)
            .groupBy(*self.grain)
            .agg(
                *aliased_exprs(
                    **{
                        name: f"IF(sum(_{name}_values) > 0, sum({name}), NULL)"
                        for name in self.sums
                    }
                ),
                *aliased_exprs(**{name: f"sum({name})" for name in self._counts}),
            )
        )
        return totals.join(changed_keys, join_condition, "left_anti"), updated.filter(
            "_rows > 0"
        )

    @property
    def _counts(self) -> dict[str, str]:
        return {
            **{
                name: f"count(DISTINCT {source})"
                for name, source in self.distinct_counts.items()
            },
            "_rows": "count(1)",
            **{
                f"_{name}_values": f"count({source})"
                for name, source in self.sums.items()
            },
        }

    def _aggregates(self, staged: DataFrame) -> dict[str, str]:
        sum_types = {
            source: _get_sum_type(staged.schema[source].dataType).simpleString()
            for source in self.sums.values()
        }
        return {
            name: f"CAST(sum({source}) AS {sum_types[source]})"
            for name, source in self.sums.items()
        } | self._counts


VENUE_DAY_AGGREGATE = AggregateSpec(
    ("venue_code", "bus_date"), dict(zip(MEASURES, MEASURES)), {}
)


def _get_sum_type(data_type: DataType) -> DataType:
    return (
        DecimalType(MONEY_TOTAL.precision, data_type.scale)
        if isinstance(data_type, DecimalType)
        else data_type
    )
