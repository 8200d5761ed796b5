"""Check load and build sequences against a pure Python reference, including crash recovery at each layer."""

import pytest

from floorledger.jobs import runs
from floorledger.jobs.marts import DAILY_SUMMARY
from floorledger.jobs.runs import LATE_ROWS, RUN_LOG, run_loads
from floorledger.schema import BUSINESS_COLUMNS, DELIVERY_ID_COLUMN
from floorledger.sources.warehouse import RAW, STAGING, Warehouse
from tests import awkward_data, by_hand
from tests.support import (
    SimulatedCrash,
    to_multiset,
    crash_before_publishing,
    make_input_df,
    make_text_row,
)

# Loads 2 and 4 repeat a date in different formats, so the staged rows show whether each load had exactly one build.
LOAD_ROWS = [
    (1, "2024-04-01", "V1", "Comet", "Acme", "1", "1", "1", "1"),
    (1, "2024-03-01", "V1", "Comet", "Acme", "1", "2", "2", "2"),
    (2, "2024-4-1", "V1", "Comet", "Acme", "1", "4", "4", "4"),
    (3, "2024-04-02", None, "Comet", "Acme", "1", "8", "8", "8"),
    (4, "20240401", "V1", "Comet", "Acme", "1", "-16", "16", "16"),
]


def assert_matches_reference(warehouse, load_rows):
    outcomes, staged_rows, published_rows = by_hand.simulate_loads(load_rows)
    log_df = warehouse.table(RUN_LOG).read()
    step_counts = {"published": 24, "blocked": 24}
    assert to_multiset(log_df.select("load_id", "outcome")) == {
        entry: step_counts.get(entry[1], 1) for entry in outcomes.items()
    }
    assert to_multiset(
        warehouse.staging.current().rows().select(*BUSINESS_COLUMNS, DELIVERY_ID_COLUMN)
    ) == to_multiset(staged_rows)
    assert to_multiset(DAILY_SUMMARY.read(warehouse)) == to_multiset(
        by_hand.compute_daily_mart(published_rows)
    )


def test_rejected_and_blocked_loads_are_reported_without_stopping_later_loads(
    spark, warehouse
):
    load_rows = awkward_data.generate_tables(seed=2)["egm_load_rows"]
    outcomes = run_loads(warehouse, make_input_df(spark, "egm_load_rows", load_rows))

    assert [load.load_id for load in outcomes if load.ok] == [-1, 6]
    assert [load.load_id for load in outcomes if load.report is None] == [0, 5]
    assert_matches_reference(warehouse, load_rows)
    assert run_loads(warehouse, make_input_df(spark, "egm_load_rows", load_rows)) == []


@pytest.mark.parametrize(
    "spec", [RAW, STAGING, DAILY_SUMMARY.spec, RUN_LOG], ids=lambda spec: spec.layer
)
def test_restart_after_crash_in_second_load_applies_each_load_exactly_once(
    spark, warehouse, spec
):
    loads_df = make_input_df(spark, "egm_load_rows", LOAD_ROWS)
    with crash_before_publishing(warehouse.table(spec), after=1), pytest.raises(
        SimulatedCrash
    ):
        run_loads(warehouse, loads_df)

    restarted = Warehouse(spark, warehouse.root)
    assert [load.load_id for load in run_loads(restarted, loads_df)] == [2, 3, 4]
    assert restarted.raw.current().number == 3
    assert_matches_reference(restarted, LOAD_ROWS)


def test_stop_before_build_leaves_load_in_raw_and_paginated_restart_stages_it(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(runs, "LOADS_PER_PAGE", 2)
    loads_df = make_input_df(spark, "egm_load_rows", LOAD_ROWS)
    assert run_loads(warehouse, loads_df, stop_before_build=lambda load_id: True) == []
    assert (warehouse.raw.read().count(), warehouse.staging.exists()) == (2, False)

    run_loads(Warehouse(spark, warehouse.root), loads_df)
    assert_matches_reference(warehouse, LOAD_ROWS)


def test_late_load_and_remainder_of_split_load_are_quarantined_and_reported(
    spark, warehouse
):
    first_half = (5, *make_text_row())
    second_half = (5, *make_text_row(venue="V2"))
    out_of_order_row = (3, *make_text_row(turnover="9"))
    run_loads(warehouse, make_input_df(spark, "egm_load_rows", [first_half]))
    late_df = make_input_df(spark, "egm_load_rows", [second_half, out_of_order_row])

    outcomes = run_loads(warehouse, late_df)
    assert [(load.load_id, load.outcome, load.ok) for load in outcomes] == [
        (3, "late", False),
        (5, "late", False),
    ]
    assert run_loads(warehouse, late_df) == []
    assert to_multiset(warehouse.table(LATE_ROWS).read()) == to_multiset(
        [second_half, out_of_order_row]
    )
    assert to_multiset(warehouse.raw.read().drop("ingested_at")) == to_multiset(
        [make_text_row()]
    )
