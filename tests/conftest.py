import os
from concurrent.futures import ThreadPoolExecutor
from itertools import count

import pytest

from larder.session import build_session
from tests.awkward import generate_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            # Use a time zone with DST to verify that results do not depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.driver.memory": "6g",
            # On tables this small, the JVM's optimising JIT compiler (C2) costs more time than it saves.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def tables(spark, tmp_path):
    """Return a factory that writes tables passed as keyword arguments (others empty) and returns their directory."""
    counter = count()
    return lambda **rows_by_table: write_tables(
        tmp_path / f"tables-{next(counter)}", rows_by_table
    )


@pytest.fixture
def check_together(subtests):
    """Run named checks concurrently as subtests, since a single Spark job on tiny tables leaves cores idle."""

    def run_checks(checks: dict) -> None:
        with ThreadPoolExecutor(6) as pool:
            futures = {name: pool.submit(check) for name, check in checks.items()}
        for name, future in futures.items():
            with subtests.test(name):
                future.result()

    return run_checks
