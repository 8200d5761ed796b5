"""Compare each exact query with its reference SQL on realistic, edge-case and empty tables."""

import re
from datetime import datetime

import pytest

from floorledger.plans import (
    files,
    loads,
    marts,
    staging,
)
from tests import awkward_data
from tests.support import make_text_row


def comparable(rows) -> list[tuple]:
    return [
        tuple(
            float(f"{value:.10g}") if isinstance(value, float) else value
            for value in row
        )
        for row in rows
    ]


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_empty_staging_is_not_treated_as_1900_high_water_mark(spark, tmp_path):
    data_dir = awkward_data.write(
        tmp_path, {"egm_raw": [(*make_text_row(), datetime(1899, 12, 31))]}
    )
    queries = (
        marts.incremental_daily_summary,
        staging.month_scoped_merge,
        staging.raw_staging_reconciliation,
    )
    assert [query(spark, data_dir).count() for query in queries] == [1, 1, 0]
    assert staging.incremental_merge(spark, data_dir).count() == 0
