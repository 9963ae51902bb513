import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from larder.operators import components, labelling, numbering, skew
from larder.sources import objects, versioned
from larder.sources.bronze import BronzeFolder
from larder.sources.warehouse import Warehouse
from tests.odd_tables import generate_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        # Deliberately far from UTC: results must not depend on the session time zone.
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def tiny_limits(spark, monkeypatch):
    """Lower every size threshold so that small inputs exercise the large-table code paths."""
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 0)
    monkeypatch.setattr(numbering, "MAX_SLICES", 60)
    monkeypatch.setattr(numbering, "ROWS_PER_SLICE", 5)
    monkeypatch.setattr(components, "EDGES_PER_TASK", 25)
    monkeypatch.setattr(labelling, "MAX_INLINE_RULES", 1)
    monkeypatch.setattr(versioned, "BUCKET_BYTES", 4_000)
    monkeypatch.setattr(objects, "MAX_DRIVER_FILES", 0)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def bronze(spark, tmp_path):
    return BronzeFolder(spark, str(tmp_path / "bucket"))


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))
