import re

import pytest

from pointshoal import staging
from pointshoal.session import build_session
from tests.support import open_duckdb, physical_plan, sample_data_dir
from tests.unruly_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        # The test data spans a daylight saving time transition in this zone, which must not affect any result.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir(tmp_path_factory):
    """Directory containing the smallest sample tables, with edge-case rows added."""
    tables_dir = tmp_path_factory.mktemp("tables")
    write_edge_case_tables(sample_data_dir("sf0.001"), tables_dir)
    return str(tables_dir)


@pytest.fixture(scope="session")
def duck(data_dir):
    return open_duckdb(data_dir)


@pytest.fixture
def staged_plans(monkeypatch):
    """Record the physical plan of every DataFrame staged during the test."""
    plans, original_write = [], staging._write

    def recording_write(df, *args):
        plans.append(physical_plan(df))
        return original_write(df, *args)

    monkeypatch.setattr(staging, "_write", recording_write)
    return plans


@pytest.fixture
def checked_plans(staged_plans):
    """Return a checker that rejects cross joins, nested loop joins and row-at-a-time UDFs in staged and final plans."""

    def check_plans(result_df, python=True):
        forbidden_pattern = "CartesianProduct|NestedLoopJoin|" + (
            "BatchEvalPython" if python else "Python|Pandas|Arrow"
        )
        for plan in [*staged_plans, physical_plan(result_df)]:
            assert not re.search(forbidden_pattern, plan), plan
        return result_df

    return check_plans
