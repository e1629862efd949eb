import os
from functools import partial

import pytest

from gangway.session import build_session, session_settings
from tests import awkward_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "3g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn500m",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        # Use a zone with daylight saving time to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            returncode=4,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(tables_root):
    return os.path.join(tables_root, "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(tables_root):
    return os.path.join(tables_root, "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return awkward_tables.write(
        tmp_path_factory.mktemp("awkward"), awkward_tables.build()
    )


@pytest.fixture(params=["small_dir", "awkward_dir"])
def data_dir(request):
    """Parametrize a test over the standard and edge-case datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Write a dataset in which every table except `saved_models` is empty."""
    tables = dict.fromkeys(awkward_tables.SCHEMAS, [])
    tables["saved_models"] = awkward_tables.build()["saved_models"]
    return awkward_tables.write(tmp_path_factory.mktemp("empty"), tables)


@pytest.fixture
def configured(spark):
    """Return a context manager factory that temporarily overrides session settings."""
    return partial(session_settings, spark)


@pytest.fixture
def many_partitions(configured):
    """Force large-input query plans on small inputs: many partitions and no broadcast joins."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "7",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
    }
    with configured(settings):
        yield
