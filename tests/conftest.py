import os
from functools import cache
from pathlib import Path

import pytest

from loanlake.session import create_local_session
from tests.brute_force.reading import Warehouse
from tests.support.awkward import build_edge_case_tables
from tests.support.tables import TablesBuilder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.shuffle.partitions": "4",
        "spark.log.level": "ERROR",
        # Recovery tests repeatedly drop a stage's input, forcing many consecutive retries.
        "spark.stage.maxConsecutiveAttempts": "50",
        # Test jobs are too short to benefit from the optimizing (C2) JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    return create_local_session(8, spark_conf)


@pytest.fixture(scope="session")
def folders(tmp_path_factory):
    """Map dataset names to input directories for the sample, edge-case and empty data."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    test_data_dir = Path(os.environ["TEST_DATA_DIR"])
    return {
        "sample": str(test_data_dir / "sf0.01"),
        "large": str(test_data_dir / "sf0.1"),
        "awkward": build_edge_case_tables().write(tmp_path_factory.mktemp("awkward")),
        "empty": TablesBuilder().write(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="session")
def warehouse(folders):
    """Return a cached loader that reads a named dataset's tables into memory."""
    return cache(lambda name: Warehouse(folders[name]))


@pytest.fixture
def tables():
    return TablesBuilder()


@pytest.fixture
def output(tmp_path):
    return tmp_path / "output"


@pytest.fixture
def run(spark, tables, output, tmp_path_factory):
    """Run a job on the current rows of ``tables``; runs within a test share an output directory."""

    def run_job(job, **options):
        data_dir = tables.write(tmp_path_factory.mktemp("input"))
        return job(spark, data_dir, output=str(output), **options)

    return run_job
