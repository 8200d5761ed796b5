"""Fixtures for the corpus tests."""

import pytest

from floorledger.llm.lookups import MAX_BROADCAST_BYTES_KEY


@pytest.fixture
def shuffling(spark):
    """Return a session with broadcasting disabled, so lookups use shuffle joins as on a large corpus."""
    session = spark.newSession()
    session.conf.set(MAX_BROADCAST_BYTES_KEY, "-1")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session
