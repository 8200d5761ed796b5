"""Compare the DataFrame operators with plain Python reference results."""

import random
from itertools import accumulate, permutations

import pytest
from pyspark.sql import functions as F

from floorledger.operators import checks, deliveries
from floorledger.operators.components import connected_components
from floorledger.operators.merge import merge_latest_by_key, replace_by_key
from floorledger.operators.running import with_running_total
from floorledger.schema import STRING, BIGINT, build_schema
from floorledger.session import create_local_dataframe
from floorledger.sources.datasets import read_dataset
from tests.support import to_multiset

SCHEMA = build_schema(name=STRING, amount=BIGINT)


@pytest.fixture
def rows(spark):
    return lambda values: create_local_dataframe(spark, list(values), SCHEMA)


def test_replace_by_key_removes_all_matching_rows_and_inserts_all_incoming_rows(rows):
    merge = replace_by_key(
        rows([("a", 1), ("a", 1), ("b", 2), ("b", 2)]),
        rows([("a", None), ("a", 4)]),
        ["name"],
    )
    assert to_multiset(merge.removed) == to_multiset([("a", 1), ("a", 1)])
    assert to_multiset(merge.result) == to_multiset(
        [("a", None), ("a", 4), ("b", 2), ("b", 2)]
    )


@pytest.mark.parametrize("keep_ties", [True, False])
def test_merge_keeps_latest_rows_regardless_of_batch_order(rows, keep_ties):
    for batches in permutations(
        [[("a", 1), ("b", 5)], [("a", 2)], [("a", 2), ("b", 4)]]
    ):
        existing_rows = []
        for batch in batches:
            merge = merge_latest_by_key(
                rows(existing_rows),
                rows(batch),
                ["name"],
                "amount",
                keep_ties,
                F.lit(True),
            )
            existing_rows = merge.result.collect()
        assert to_multiset(existing_rows) == to_multiset(
            [("a", 2)] * (1 + keep_ties) + [("b", 5)]
        )


def test_running_totals_continue_across_range_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "7")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    values = [(f"{i:03}", i % 11 - 3) for i in range(500)]

    result_df = with_running_total(
        create_local_dataframe(session, values[::-1], SCHEMA),
        "total",
        F.col("amount"),
        ["name"],
    )
    assert [row.total for row in sorted(result_df.collect())] == list(
        accumulate(amount for _, amount in values)
    )


def test_connected_components_of_path_star_and_random_graphs(spark):
    rng = random.Random(2)
    edges = [(node, node + 1) for node in range(600)] + [
        (1_000, node) for node in range(1_001, 1_400)
    ]
    edges += [
        (rng.randrange(2_000, 2_500), rng.randrange(2_000, 2_500)) for _ in range(250)
    ]
    components = {}
    for src, dst in edges:
        if src != dst:
            merged = components.get(src, frozenset([src])) | components.get(
                dst, frozenset([dst])
            )
            components |= dict.fromkeys(merged, merged)

    labels_df = connected_components(
        create_local_dataframe(spark, edges, build_schema(one=BIGINT, other=BIGINT))
    )
    results = (
        labels_df.groupBy("component")
        .agg(F.sort_array(F.collect_list("node")))
        .collect()
    )
    assert sorted(nodes for _, nodes in results) == sorted(
        map(sorted, set(components.values()))
    )


def test_excluding_rejected_deliveries_by_join_matches_id_filter(
    spark, awkward_dir, monkeypatch
):
    load_rows_df = read_dataset(spark, awkward_dir, "egm_load_rows")
    filtered = to_multiset(deliveries.get_accepted_rows(load_rows_df, "load_id"))
    monkeypatch.setattr(deliveries, "MAX_LISTED_IDS", 1)
    assert (
        to_multiset(deliveries.get_accepted_rows(load_rows_df, "load_id")) == filtered
    )
    assert filtered == to_multiset(load_rows_df.filter("load_id NOT IN (0, 5)"))


def test_unique_check_counts_duplicates_and_ignores_nulls(rows):
    input_df = rows(
        [("a", 1), ("a", 1), ("a", 2), ("b", None), ("b", None), (None, 3), (None, 3)]
    )
    assert to_multiset(checks.unique("name").offenders(input_df)) == to_multiset(
        [("a", 3), ("b", 2)]
    )
    assert to_multiset(
        checks.unique("name", "amount").offenders(input_df)
    ) == to_multiset([("a", 1, 2)])


def test_suite_supports_built_in_and_custom_checks(rows):
    input_df = rows([("a", 0), ("b", 9), ("B", 10), (None, None), ("", -1)])
    suite = [
        checks.not_null("name"),
        checks.accepted_range("amount", 0, 9, severity=checks.WARN),
        checks.unique("name"),
        checks.TableCheck(
            "isn't upper",
            "name",
            lambda df, column: df.filter(F.col(column).rlike("[A-Z]")),
        ),
    ]
    assert to_multiset(
        checks.run_checks(input_df, suite).select("check_name", "failures", "status")
    ) == to_multiset(
        [
            ("not_null", 1, "error"),
            ("accepted_range", 2, "warn"),
            ("unique", 0, "pass"),
            ("isn't upper", 1, "error"),
        ]
    )
    assert to_multiset(
        checks.offending_rows(input_df, suite).select("check_name", "amount")
    ) == to_multiset(
        [
            ("not_null", None),
            ("accepted_range", 10),
            ("accepted_range", -1),
            ("isn't upper", 10),
        ]
    )


def test_rejects_duplicate_check_names_on_same_column(rows):
    with pytest.raises(ValueError, match="same name"):
        checks.run_checks(
            rows([]),
            [checks.accepted_range("amount", 0), checks.accepted_range("amount", 1)],
        )
