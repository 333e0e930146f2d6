import os
from pathlib import Path

import pytest

from schemaledger import Fleet, build_session
from schemaledger.distributed import joins
from schemaledger.session import GROUP_LIMIT_SETTING
from tests.awkward import generate_edge_case_tables
from tests.builders import configured, write_fleet

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        # On tiny inputs, full JIT compilation and codegen take far longer than query execution.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.codegen.wholeStage": "false",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.sql.ui.explainMode": "simple",
        # Results must not depend on the time zone, so use one with a half-hour offset and DST.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the data directory of a realistic fleet of 80 databases."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Return the data directory of a small fleet with ties, duplicates, nulls and name collisions."""
    return write_fleet(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def make_dir(tmp_path_factory):
    """Return a factory that writes rows as fleet tables; omitted tables are empty or use defaults."""
    return lambda **tables: write_fleet(tmp_path_factory.mktemp("fleet"), **tables)


@pytest.fixture(scope="session")
def make_fleet(spark, make_dir):
    return lambda **tables: Fleet.open(spark, make_dir(**tables))


@pytest.fixture
def out(tmp_path) -> str:
    return str(tmp_path / "out")


@pytest.fixture
def spread_out(spark, monkeypatch):
    """Force large-input code paths: disable broadcast joins and treat nearly every key as skewed."""
    settings = {GROUP_LIMIT_SETTING: "3", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    with configured(spark, settings):
        yield
