import io
import os
import re
from contextlib import chdir, redirect_stdout
from itertools import count

import pytest

from salesmart.session import build_session, session_settings
from salesmart.storage import Warehouse
from tests.awkward import make_edge_case_tables
from tests.building import write_shop


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # Test jobs are too short to benefit from the higher JIT compilation tiers.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.ui.showConsoleProgress": "false",
    }
    # Start outside the repository so that, as on a cluster, Python workers can't import the package from their cwd.
    with chdir(tmp_path_factory.mktemp("executor")):
        session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


def data_folder(scale_factor):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def small_shop():
    return data_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_shop():
    return data_folder("sf0.01")


@pytest.fixture(scope="session")
def large_shop():
    return data_folder("sf0.1")


@pytest.fixture(scope="session")
def awkward_shop(tmp_path_factory):
    return write_shop(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture
def shop_of(tmp_path):
    """Return a factory that writes the given tables to a new data directory."""
    counter = count()
    return lambda **tables: write_shop(tmp_path / f"shop {next(counter)}", **tables)


@pytest.fixture
def warehouse(spark):
    return Warehouse.scratch(spark)


@pytest.fixture
def without_broadcasts(spark):
    """Disable automatic broadcast joins so that tests exercise the plans used for large tables."""
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def shuffled_columns(spark, monkeypatch):
    """Record the input columns of each shuffle in the plans of the DataFrames written during a test."""
    shuffles, df_class = [], type(spark.range(0))
    original_write = df_class.write.fget

    def record_shuffles_and_write(df):
        with redirect_stdout(io.StringIO()) as plan:
            df.explain("formatted")
        for columns in re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan.getvalue()):
            shuffles.append(set(re.findall(r"(\w+)#", columns)))
        return original_write(df)

    monkeypatch.setattr(df_class, "write", property(record_shuffles_and_write))
    return shuffles


@pytest.fixture
def without_coalescing(spark):
    """Disable AQE partition coalescing so that small inputs stay spread over the shuffle partitions, like large ones."""
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield
