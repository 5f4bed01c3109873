"""Fixtures for a shared local Spark session and the test data directories under TEST_DATA_DIR."""

import contextlib
import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from filmlake.models.library import ModelLibrary
from filmlake.session import build_session
from tests.made_up import write_data_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
    }
    # Start outside the repository so Python workers cannot import the package, as on a cluster.
    with contextlib.chdir(tmp_path_factory.mktemp("session")):
        session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def many_partitions(spark):
    """Simulate large inputs by disabling partition coalescing and automatic broadcast joins."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def small_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def each_dir(request, data_root):
    """Parametrize over the small dataset and, if available, its variant with extra nulls and duplicates."""
    data_dir = data_root / request.param
    if request.param == "odd" and not data_dir.exists():
        pytest.skip("no odd copy of the tables")
    return str(data_dir)


@pytest.fixture(scope="session")
def made_up_dir(spark, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("made_up"))
    write_data_folder(spark, data_dir)
    return data_dir


@pytest.fixture(scope="session", autouse=True)
def training(request, tmp_path_factory):
    """Train the models the selected tests need in the background, since boosting takes minutes but uses few cores."""

    def train_models(spark, data_dir, store_dir):
        assert ModelLibrary.open(spark, data_dir, store_dir).train() == {}
        return store_dir

    def submit_training(store, dataset):
        spark = request.getfixturevalue("spark").newSession()
        return pool.submit(
            train_models,
            spark,
            request.getfixturevalue(dataset),
            str(tmp_path_factory.mktemp(store)),
        )

    required_fixtures = {
        name for test in request.session.items for name in test.fixturenames
    }
    store_datasets = {"model_dir": "small_dir", "made_up_model_dir": "made_up_dir"}
    with ThreadPoolExecutor() as pool:
        yield {
            store: submit_training(store, dataset)
            for store, dataset in store_datasets.items()
            if store in required_fixtures
        }


@pytest.fixture(scope="session")
def model_dir(training):
    """Return the path of a model store with every model trained on the small dataset with default settings."""
    return training["model_dir"].result()


@pytest.fixture(scope="session")
def made_up_model_dir(training):
    """Return the path of a model store with every model trained on the synthetic dataset with default settings."""
    return training["made_up_model_dir"].result()


@pytest.fixture(scope="session")
def library(spark, small_dir, model_dir):
    return ModelLibrary.open(spark, small_dir, model_dir)
