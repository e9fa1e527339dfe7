import pytest

from groundswell.llm import staging


@pytest.fixture
def shuffled_joins(spark, monkeypatch, many_slices):
    """Force shuffle joins, as if the tables were too large to broadcast."""
    monkeypatch.setattr(staging, "BROADCAST_ENTRIES", 0)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
