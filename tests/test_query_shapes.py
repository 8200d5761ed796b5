"""Tests for physical plan properties that affect performance on large tables."""

import re

from floorledger.jobs.quality import STAGING_CHECKS, run_declared_rules
from floorledger.operators.checks import run_checks
from floorledger.operators.merge import replace_by_key
from floorledger.plans import staging
from floorledger.schema import KEY_COLUMNS
from floorledger.sources.datasets import read_dataset
from floorledger.sources.table import Table
from tests.support import to_multiset, make_input_df, get_physical_plan, make_staged_row


def count_plan_nodes(df, node_name: str) -> int:
    return len(
        re.findall(rf"^\(\d+\) {node_name}\b", get_physical_plan(df), re.MULTILINE)
    )


def test_high_water_mark_filter_is_pushed_down_to_scan(spark, sample_dir):
    delta_df = staging.incremental_delta(spark, sample_dir)
    assert re.search(
        r"PushedFilters: .*GreaterThan\(ingested_at", get_physical_plan(delta_df)
    )


def test_row_checks_share_single_scan_with_column_pruning(spark, sample_dir):
    report_df = run_checks(
        read_dataset(spark, sample_dir, "egm_staged"), STAGING_CHECKS
    )
    assert count_plan_nodes(report_df, "Scan") == 1
    assert "gmp_sum" not in get_physical_plan(report_df)


def test_suite_supports_large_number_of_rules(spark):
    rules = [
        (bound, "games_played_sum", "accepted_range", bound, None, None)
        for bound in range(1_001)
    ]
    report_df = run_declared_rules(
        make_input_df(spark, "egm_staged", [make_staged_row()]),
        make_input_df(spark, "egm_check_rules", rules),
    )
    assert to_multiset(report_df.select("rule_id", "failures")) == to_multiset(
        (bound, int(bound > 50)) for bound in range(1_001)
    )


def test_merge_avoids_shuffle_for_small_batch_and_broadcast_for_large_batch(
    spark, sample_dir
):
    session = spark.newSession()
    raw_df = read_dataset(session, sample_dir, "egm_raw")
    assert (
        count_plan_nodes(
            replace_by_key(raw_df, raw_df, KEY_COLUMNS, unique_keys=True).result,
            "Exchange",
        )
        == 0
    )

    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1k")
    assert (
        count_plan_nodes(
            replace_by_key(raw_df, raw_df, KEY_COLUMNS, unique_keys=True).result,
            "BroadcastExchange",
        )
        == 0
    )


def test_merge_uses_skew_join_for_skewed_existing_key(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "24")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "8k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "8k"
    )
    existing_df = session.range(30_000).selectExpr(
        "IF(id % 3 = 0, 0, id) AS name", "xxhash64(id) AS amount"
    )
    incoming_df = session.range(5_000).selectExpr("id DIV 2 AS name", "0L AS amount")
    merged_df = replace_by_key(existing_df, incoming_df, ["name"]).result

    merged_df.collect()
    assert "SortMergeJoin(skew=true)" in get_physical_plan(merged_df)
