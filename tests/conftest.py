import os
from pathlib import Path

import pytest

from tests.support import odd_tables
from trinket.scaling import joins
from trinket.session import build_session
from trinket.storage.location import Location


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[4]", settings, memory="4g")
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """Directory of realistic sample tables with about two thousand products."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    """Directory of small tables in which most rows are edge cases."""
    return odd_tables.write(
        tmp_path_factory.mktemp("odd"), odd_tables.build_edge_case_rows()
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    """Directory of tables that are all empty except ``accessory_types`` and ``checkpoints``."""
    static_tables = ("accessory_types", "checkpoints")
    tables = {
        name: rows if name in static_tables else []
        for name, rows in odd_tables.build_edge_case_rows().items()
    }
    return odd_tables.write(tmp_path_factory.mktemp("empty"), tables)


@pytest.fixture(params=["sample", "odd", "empty"])
def data_dir(request):
    """Parametrize over the three datasets; the edge-case one uses the large-data code paths."""
    if request.param == "odd":
        request.getfixturevalue("beyond_the_limits")
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def output(spark, tmp_path):
    """Temporary output location for a job."""
    return Location(spark, tmp_path / "output")


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of a test."""
    original_settings = {}

    def apply_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture
def like_a_cluster(configure):
    """Force cluster-scale query plans on small inputs: many tasks and no automatic broadcasts."""
    configure(
        {
            "spark.sql.shuffle.partitions": "7",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "13",
        }
    )


@pytest.fixture
def beyond_the_limits(like_a_cluster, monkeypatch):
    """Extend ``like_a_cluster`` with a zero broadcast limit and a three-row hot-key threshold."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "SAMPLE_FRACTION", 1.0)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 3)
