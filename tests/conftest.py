import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from dunlin.operators.sizing import SKEWED_GROUP_ROWS, MIN_BUCKETS
from dunlin.plans.loads import Loader
from dunlin.session import build_session
from dunlin.settings import DEFAULTS
from dunlin.sources.raw import RawInputs
from dunlin.sources.warehouse import Warehouse
from tests.feeds import generate_edge_case_feeds, write_feeds


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    config = {
        "spark.sql.shuffle.partitions": "8",
        MIN_BUCKETS: "2",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Use a non-UTC zone to verify that results don't depend on the session time zone.
        "spark.sql.session.timeZone": "America/Lima",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("local[*]", config)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the sample feeds at three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def messy_dir(spark, tmp_path_factory) -> str:
    return write_feeds(
        tmp_path_factory.mktemp("messy"), **generate_edge_case_feeds(seed=1)
    )


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def feeds(spark, tmp_path_factory) -> Callable[..., RawInputs]:
    """Return a factory that builds `RawInputs` from rows keyed by feed name. Omitted feeds are empty."""
    return lambda **rows_by_feed: RawInputs(
        spark, write_feeds(tmp_path_factory.mktemp("feeds"), **rows_by_feed)
    )


@pytest.fixture
def loader_of(feeds, warehouse) -> Callable[..., Loader]:
    """Return a factory that builds a `Loader` from rows keyed by feed name. Loaders in a test share one warehouse."""
    return lambda **rows_by_feed: Loader(
        feeds(**rows_by_feed), warehouse, DEFAULTS.today
    )


@pytest.fixture
def messy_loader(spark, messy_dir, warehouse) -> Loader:
    return Loader(RawInputs(spark, messy_dir), warehouse, DEFAULTS.today)


@pytest.fixture
def configure(spark) -> Iterator[Callable[[dict[str, object]], None]]:
    """Yield a function that overrides Spark session settings, and restore them on teardown."""
    original_settings = {}

    def apply_settings(settings: dict[str, object]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, str(value))

    yield apply_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def as_if_large(configure) -> None:
    """Force small inputs through the large-data code paths: shuffle joins and skewed-group splitting."""
    configure(
        {
            SKEWED_GROUP_ROWS: 2,
            "spark.sql.shuffle.partitions": 64,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )
