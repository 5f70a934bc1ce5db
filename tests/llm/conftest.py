"""Spark session fixture that runs the corpus tests with the query plans used for large data."""

from __future__ import annotations

import pytest


@pytest.fixture(scope="session")
def uncoalesced_spark(spark):
    """Create a session with AQE partition coalescing and automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session
