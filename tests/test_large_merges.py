"""Tests for merging batches too large to broadcast, joining only the existing rows they update. Data is synthetic."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from floorledger.jobs import extents
from floorledger.operators import bloom, merge
from floorledger.sources.table import Table
from floorledger.sources.warehouse import Warehouse
from tests import awkward_data
from tests.support import to_multiset, make_text_row

EARLIER = datetime(2024, 1, 2)
LATER = datetime(2024, 1, 3)
HISTORY = [make_text_row(venue=f"V{i}") for i in range(200)]
BATCH = [make_text_row(venue="V0", turnover="7"), make_text_row(venue="W0")]

MERGING_QUERIES = [
    "stream_load_and_build",
    "month_scoped_merge",
    "stream_daily_summary",
    "incremental_egm_revenue",
    "incremental_daily_summary",
    "incremental_merge",
    "incremental_venue_turnover",
]


@pytest.fixture(autouse=True)
def no_batch_is_small(monkeypatch):
    monkeypatch.setattr(extents, "SMALL_BATCH_BYTES", 0)


@pytest.fixture(scope="module")
def corrected_dir(tmp_path_factory):
    tables = {
        "egm_loads": [(1, "first.csv", EARLIER), (2, "second.csv", LATER)],
        "egm_load_rows": [(1, *row) for row in HISTORY] + [(2, *row) for row in BATCH],
        "egm_staged": [
            (date(2024, 1, 1), *row[1:5], Decimal(1), Decimal(1), 1, EARLIER)
            for row in HISTORY
        ],
        "egm_raw": [(*row, LATER) for row in BATCH],
    }
    return awkward_data.write(tmp_path_factory.mktemp("corrected"), tables)


@pytest.mark.parametrize("filter_bytes", [0, bloom.BLOCK_BYTES, bloom.MAX_FILTER_BYTES])
def test_merge_is_exact_regardless_of_bloom_filter_saturation(
    spark, monkeypatch, filter_bytes
):
    monkeypatch.setattr(bloom, "MAX_FILTER_BYTES", filter_bytes)
    existing_df = spark.range(12_000).selectExpr(
        "nullif(id DIV 2, 7) AS name", "id % 3 AS amount"
    )
    incoming_df = spark.range(10_000, 22_000).selectExpr(
        "nullif(id DIV 2, 5007) AS name", "id % 4 AS amount"
    )

    unfiltered = merge.replace_by_key(existing_df, incoming_df, ["name"])
    filtered = merge.replace_by_key(existing_df, incoming_df, ["name"], n_rows=12_000)
    assert (to_multiset(filtered.result), to_multiset(filtered.removed)) == (
        to_multiset(unfiltered.result),
        to_multiset(unfiltered.removed),
    )


def test_bloom_filter_excludes_no_rows_on_key_type_mismatch(spark):
    candidates_df, excluded_df = bloom.split_by_bloom_filter(
        spark.range(9), spark.range(3).selectExpr("int(id) AS id"), 3
    )
    assert (candidates_df.count(), excluded_df.count()) == (9, 0)


def test_warehouse_enables_concurrent_writers_unless_already_configured(
    spark, tmp_path
):
    session = spark.newSession()
    max_writers_key = "spark.sql.maxConcurrentOutputFileWriters"
    session.conf.unset(max_writers_key)
    Warehouse(session, tmp_path)
    assert session.conf.get(max_writers_key) == "8"

    session.conf.set(max_writers_key, "0")
    Warehouse(session, tmp_path)
    assert session.conf.get(max_writers_key) == "0"


@pytest.mark.parametrize("keep_ties", [True, False])
def test_merge_keeps_latest_rows_with_bloom_filter(spark, keep_ties):
    existing_df = spark.range(600).selectExpr(
        "nullif(id DIV 2, 7) AS name", "id % 3 AS amount"
    )
    incoming_df = spark.range(250, 350).selectExpr("id AS name", "id % 4 AS amount")
    merge_args = (
        existing_df,
        incoming_df,
        ["name"],
        "amount",
        keep_ties,
        existing_df.amount >= 0,
    )

    unfiltered = merge.merge_latest_by_key(*merge_args)
    filtered = merge.merge_latest_by_key(*merge_args, n_rows=100)
    assert to_multiset(filtered.result) == to_multiset(unfiltered.result)
    assert filtered.stored.count() == 100
