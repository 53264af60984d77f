import os
import shutil

import pytest

from outyears.session import build_session
from outyears.sources import tables, xlsx
from tests.builders import make_edge_case_files, make_edge_case_lines, write_tables

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.ui.retainedExecutions": "10",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def small_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Write a small ledger dataset with nulls, duplicates, ties, dirty cells and corrupt files."""
    return write_tables(
        tmp_path_factory.mktemp("odd"), make_edge_case_lines(), **make_edge_case_files()
    )


@pytest.fixture
def inbox(odd_dir, tmp_path) -> str:
    """Create an input directory with the lookup tables but no ledger lines or ledger files."""
    return shutil.copytree(
        odd_dir, f"{tmp_path}/inbox", ignore=shutil.ignore_patterns("ledger_*")
    )


@pytest.fixture
def decodes(spark, monkeypatch):
    """Return an accumulator that counts the ledger workbooks decoded by Spark tasks."""
    decode_count = spark.sparkContext.accumulator(0)
    original_read = xlsx.read_first_sheet

    def read_and_count(content, width=None, header_within=None):
        decode_count.add(int(width is None))
        return original_read(content, width, header_within)

    monkeypatch.setattr(xlsx, "read_first_sheet", read_and_count)
    return decode_count


@pytest.fixture
def spread_inputs(monkeypatch):
    """Repartition even tiny tables across all cores, as happens for tables of a few megabytes."""
    monkeypatch.setattr(tables, "MIN_BYTES_TO_SPREAD", 0)


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing and automatic broadcast joins to simulate large inputs."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)
