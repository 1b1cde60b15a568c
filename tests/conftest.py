import multiprocessing
import os
from collections import defaultdict
from pathlib import Path

import pyarrow as pa
import pytest

from nightledger.operators import joins
from nightledger.sinks.warehouse import Warehouse
from nightledger.storage.tables import TableStore
from tests.messy_sources import generate_messy_tables
from tests.scenarios import SCENARIOS, create_local_session, run_scenario
from tests.support import NO_BROADCAST_CONF, settings, write_sources


def pytest_addoption(parser):
    parser.addoption(
        "--sample",
        default="sf0.01",
        help="the folder under TEST_DATA_DIR that serves as sample data",
    )


def pytest_configure(config):
    config.addinivalue_line(
        "markers",
        "query(name): the ready-made query that the 'result' fixture gives the rows of",
    )


def pytest_collection_modifyitems(items):
    """Move tests that wait for the background process to the end of the run."""
    items.sort(key=lambda item: "result" in item.fixturenames)


def get_query_name(item) -> str:
    return item.get_closest_marker("query").args[0]


@pytest.fixture(scope="session")
def spark():
    return create_local_session()


@pytest.fixture(scope="session")
def sample(request) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR is not set")
    return str(Path(os.environ["TEST_DATA_DIR"]) / request.config.getoption("--sample"))


@pytest.fixture(scope="session")
def messy(tmp_path_factory) -> str:
    return write_sources(tmp_path_factory.mktemp("messy"), **generate_messy_tables())


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return write_sources(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=SCENARIOS)
def scenario(request) -> str:
    return request.param


@pytest.fixture
def folder(request, scenario) -> str:
    """Return the directory containing the scenario's source tables."""
    return request.getfixturevalue(SCENARIOS[scenario])


@pytest.fixture(scope="session", autouse=True)
def scenario_runs(request):
    """Run the queries needed by the selected tests in a background process, concurrently with the other tests."""
    queries_by_scenario = defaultdict(set)
    for item in request.session.items:
        if "result" in item.fixturenames:
            queries_by_scenario[item.callspec.params["scenario"]].add(
                get_query_name(item)
            )
    if "TEST_DATA_DIR" not in os.environ:
        queries_by_scenario.pop("sample", None)
    with multiprocessing.get_context("spawn").Pool(1) as pool:
        yield {
            name: pool.apply_async(
                run_scenario, (name, request.getfixturevalue(SCENARIOS[name]), queries)
            )
            for name, queries in queries_by_scenario.items()
        }


@pytest.fixture
def result(request, scenario, folder, scenario_runs) -> pa.Table:
    """Return the current scenario's result for the query named in the test's ``query`` marker."""
    result_or_error = scenario_runs[scenario].get(timeout=1800)[
        get_query_name(request.node)
    ]
    if isinstance(result_or_error, str):
        pytest.fail(result_or_error, pytrace=False)
    return result_or_error


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Force small inputs through the large-data code paths: no broadcasts, many partitions, and skewed keys."""
    monkeypatch.setattr(joins, "ROWS_PER_PIECE", 3)
    with settings(spark, NO_BROADCAST_CONF):
        yield


@pytest.fixture
def store(spark, tmp_path) -> TableStore:
    return TableStore(spark, str(tmp_path / "tables"))


@pytest.fixture
def warehouse(spark) -> Warehouse:
    return Warehouse.temporary(spark)
