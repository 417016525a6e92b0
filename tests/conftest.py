import os
from contextlib import ExitStack
from pathlib import Path

import pytest

from grantbook import Catalog, session
from grantbook.plans import bloom
from tests.support.crowd import generate_tables
from tests.support.settings import CLUSTER_LIKE_CONF, session_settings
from tests.support.tables import write_tables


@pytest.fixture(scope="session")
def spark():
    spark = (
        session.create_session_builder("tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    yield spark
    spark.stop()


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def crowd(tmp_path_factory):
    """Return the path of a small synthetic catalog with edge-case rows and conflicting requests."""
    return write_tables(tmp_path_factory.mktemp("crowd"), **generate_tables(seed=1))


@pytest.fixture
def catalog_of(spark, tmp_path_factory):
    """Return a factory that builds a catalog from lists of rows."""

    def build(**tables):
        return Catalog.open(
            spark, write_tables(tmp_path_factory.mktemp("tables"), **tables)
        )

    return build


@pytest.fixture
def configure(spark):
    """Override session config for the duration of one test."""
    with ExitStack() as stack:
        yield lambda settings: stack.enter_context(session_settings(spark, settings))


@pytest.fixture
def as_on_a_cluster(configure, monkeypatch):
    configure(CLUSTER_LIKE_CONF)
    monkeypatch.setattr(bloom, "MAX_BROADCAST_KEYS", 0)
