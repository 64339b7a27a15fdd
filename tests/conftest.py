from __future__ import annotations

import os
import shutil
from pathlib import Path

import pytest
from earshot.session import build_session
from earshot.sources.inputs import Inputs
from earshot.sources.store import Store
from tests import odd_tables
from tests.support import ExpectedResults


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
        # The recovery tests lose shuffle output far more often than a cluster would.
        "spark.stage.maxConsecutiveAttempts": "100",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    """Return the path to a sample of 10,000 reviews, large enough to train the models."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def sample(sample_dir) -> ExpectedResults:
    return ExpectedResults(sample_dir)


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return odd_tables.write(tmp_path_factory.mktemp("odd"), odd_tables.build())


@pytest.fixture(scope="session")
def odd(odd_dir) -> ExpectedResults:
    return ExpectedResults(odd_dir)


@pytest.fixture(scope="session")
def odd_inputs(spark, odd_dir) -> Inputs:
    return Inputs(spark, odd_dir)


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture(params=["sample", "odd"])
def tables(request) -> tuple[str, ExpectedResults]:
    """Return the input directory and expected results for each test dataset."""
    return request.getfixturevalue(f"{request.param}_dir"), request.getfixturevalue(
        request.param
    )
