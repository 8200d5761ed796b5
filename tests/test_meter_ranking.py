"""Tests for ranking all machine-days with a single shuffle. All data is synthetic."""

from datetime import date

from pyspark.sql import functions as F

from floorledger.models.meters import compute_anomaly_scores
from floorledger.operators import running
from tests.support import to_multiset, make_input_df, get_physical_plan, make_staged_row


def test_row_numbers_continue_across_range_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "7")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(500).selectExpr("id", "id * 37 % 500 AS score")
    result_df = running.select_with_row_number(df, "place", [F.desc("score")], ["id"])
    assert to_multiset(result_df) == to_multiset(
        (row_id, 500 - row_id * 37 % 500) for row_id in range(500)
    )


def test_sums_duplicate_machine_days_without_reshuffling_ranked_rows(spark):
    rows = [
        make_staged_row(),
        make_staged_row(),
        make_staged_row(date(2024, 1, 2), played=None),
    ]
    scores_df = compute_anomaly_scores(make_input_df(spark, "egm_staged", rows))
    assert ") Exchange" not in get_physical_plan(scores_df)
    assert to_multiset(
        scores_df.select("bus_date", "turnover", "games", "audit_rank")
    ) == to_multiset(
        [(date(2024, 1, 2), 100, None, 1), (date(2024, 1, 1), 200, 100, 2)]
    )
    assert dict(scores_df.dtypes)["turnover"] == "decimal(38,6)"
