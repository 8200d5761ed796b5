"""Tests for aggregates stored per partition folder and summed over a table's current partitions."""

from decimal import Decimal

from floorledger.jobs.part_totals import aggregate_by_partition
from floorledger.schema import MONEY_TOTAL, STRING, build_schema
from floorledger.session import create_local_dataframe
from floorledger.sources.table import part_name
from floorledger.sources.warehouse import TableSpec


def test_totals_are_stored_as_rows_and_summed_exactly_over_current_partitions(
    spark, warehouse
):
    table = warehouse.table(
        TableSpec(
            "marts", "takings", build_schema(shelf=STRING, amount=MONEY_TOTAL), "shelf"
        )
    )
    large_amount = Decimal("9" * 30 + ".000001")
    null_partition = part_name(None)
    aggregates = ["count(*)", "sum(amount)", "count_if(amount < 0)", "count(*)"]

    def compute_totals(version):
        return aggregate_by_partition(warehouse, "takings", version, aggregates)

    first_version = table.replace(
        create_local_dataframe(
            spark, [("a", large_amount), ("b", Decimal(-9)), (None, None)], table.schema
        )
    )
    results = compute_totals(first_version)
    assert spark.table("audit.takings_part_totals").count() == 9
    expected_count = (3, [null_partition, "a", "b"])
    assert results == [
        expected_count,
        (Decimal("9" * 29 + "0.000001"), ["a", "b"]),
        (1, ["b"]),
        expected_count,
    ]

    second_version = table.rewrite(
        first_version,
        ["b"],
        create_local_dataframe(spark, [("b", Decimal(0))] * 2, table.schema),
    )
    assert compute_totals(second_version)[:3] == [
        (4, [null_partition, "a", "b"]),
        (large_amount, ["a"]),
        (0, []),
    ]
    stored_totals = spark.table("audit.takings_part_totals").collect()
    assert len(stored_totals) == 9 and {row.folder for row in stored_totals} == set(
        second_version.portable_folders.values()
    )
