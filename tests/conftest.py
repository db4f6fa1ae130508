import os
from dataclasses import replace
from pathlib import Path

import pytest

from buycast import presets
from buycast.operators.preparation import fit_feature_state
from buycast.session import build_session
from buycast.sources.tables import read_training
from tests import made_up_tables

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        cores=8,
        settings={
            "spark.master": "local[*]",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "4g",
            # Tests are too short to benefit from the optimising JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the sample tables")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def larger_sample_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return made_up_tables.write(
        tmp_path_factory.mktemp("awkward"), made_up_tables.generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    empty_tables = {name: [] for name in made_up_tables.TABLE_SCHEMAS}
    return made_up_tables.write(tmp_path_factory.mktemp("empty"), empty_tables)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture(scope="session")
def training(spark, awkward_dir):
    return read_training(spark, awkward_dir)


@pytest.fixture(scope="session")
def state(training):
    return fit_feature_state(training)


@pytest.fixture
def short_boosters(monkeypatch):
    """Return the five preset learners, with fewer boosting rounds and a higher learning rate."""
    for name in ("depthwise", "leafwise"):
        fast_learner = replace(presets.LEARNERS[name], rounds=4, rate=0.5)
        monkeypatch.setitem(presets.LEARNERS, name, fast_learner)
    return presets.LEARNERS
