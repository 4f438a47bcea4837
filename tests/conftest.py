import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tests.odd_rows import EDGE_CASE_ROWS
from tests.support import append_to_table, stored
from tradeloom.session import build_session

SHORT_RUN_JVM_OPTIONS = (
    "-XX:+UseParallelGC -Xms2g -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A session with a large UTC offset and DST, to catch results that depend on the time zone."""
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": SHORT_RUN_JVM_OPTIONS,
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def background():
    pool = ThreadPoolExecutor(max_workers=4)
    yield pool, {}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def side_by_side(request, spark, background):
    """Run ``check(session, name)`` concurrently for all of a test's cases; report the current one.

    Spark scheduling overhead dominates on small tables, so concurrency saves most of the run time.
    """
    pool, futures = background

    def run(check) -> None:
        for item in request.session.items:
            if item.function is request.function and item not in futures:
                case_name = item.callspec.params["name"]
                futures[item] = pool.submit(check, spark.newSession(), case_name)
        futures[request.node].result()

    return run


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tables(spark, data_dir, tmp_path_factory) -> str:
    """The smallest sample of every table, with edge-case rows appended."""
    tables_dir = tmp_path_factory.mktemp("tables")
    for name, rows in EDGE_CASE_ROWS.items():
        append_to_table(tables_dir, name, stored(data_dir / "sf0.001", name))
        append_to_table(tables_dir, name, rows)
    return str(tables_dir)


@pytest.fixture(scope="session")
def larger_tables(data_dir) -> str:
    """Tables large enough for samples and sketches to differ from exact results."""
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def empty_tables(spark, tmp_path_factory) -> str:
    tables_dir = tmp_path_factory.mktemp("empty")
    for name in EDGE_CASE_ROWS:
        append_to_table(tables_dir, name, [])
    return str(tables_dir)
