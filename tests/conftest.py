import os
import re
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame

from funnelhouse.session import start_session
from tests.building import write_inputs
from tests.messy import generate_messy_tables


def pytest_addoption(parser):
    parser.addoption(
        "--messy-seed", type=int, default=1, help="picks the random messy tables"
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = start_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the folder containing the sample tables at three scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def messy_folder(tmp_path_factory, pytestconfig) -> Path:
    rows_by_table = generate_messy_tables(pytestconfig.getoption("messy_seed", 1))
    return write_inputs(tmp_path_factory.mktemp("messy"), **rows_by_table)


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory) -> Path:
    return write_inputs(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def only_scalable_plans(monkeypatch):
    """Fail a write or collect whose plan has a Cartesian or nested loop join, or a Python UDF."""

    def with_plan_check(action, get_df):
        def wrapper(target, *args, **kwargs):
            plan = get_df(target)._jdf.queryExecution().sparkPlan().toString()
            assert not re.search("Cartesian|NestedLoop|EvalPython|InPandas", plan), plan
            return action(target, *args, **kwargs)

        return wrapper

    monkeypatch.setattr(
        DataFrame, "toArrow", with_plan_check(DataFrame.toArrow, lambda df: df)
    )
    checked_write = with_plan_check(DataFrameWriter.parquet, lambda writer: writer._df)
    monkeypatch.setattr(DataFrameWriter, "parquet", checked_write)


@pytest.fixture(params=["sample", "messy", "empty"])
def folder(request) -> Path:
    """Return the sample, messy or empty input folder. Messy inputs use cluster-like query plans."""
    if request.param == "sample":
        return request.getfixturevalue("data_root") / "sf0.01"
    if request.param == "messy":
        request.getfixturevalue("like_a_cluster")
        request.getfixturevalue("only_scalable_plans")
    return request.getfixturevalue(f"{request.param}_folder")


@pytest.fixture
def set_conf(spark):
    """Override Spark session settings for the duration of one test."""
    original_conf = {}

    def override_conf(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def like_a_cluster(set_conf):
    """Disable automatic broadcast joins and partition coalescing to mimic plans for large data."""
    set_conf(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture(scope="session")
def finished_checks() -> dict:
    return {}


@pytest.fixture
def with_its_siblings(request, finished_checks):
    """Call `check(name)` for a test parametrized by `name` and optionally by `folder`.

    Query planning dominates small jobs, so the first test case for a folder runs the checks for
    all selected names concurrently. Each test case still reports only its own result.
    """

    def get_group_key(item):
        return item.path, item.originalname, item.callspec.params.get("folder")

    def run_check(check) -> None:
        group_key = get_group_key(request.node)
        if group_key not in finished_checks:
            parametrized_items = (
                item for item in request.session.items if hasattr(item, "callspec")
            )
            names = [
                item.callspec.params["name"]
                for item in parametrized_items
                if get_group_key(item) == group_key
            ]
            with ThreadPoolExecutor(max_workers=6) as pool:
                finished_checks[group_key] = {
                    name: pool.submit(check, name) for name in names
                }
        finished_checks[group_key][request.node.callspec.params["name"]].result()

    return run_check
