import json
import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from gaugeline.cli import JOBS
from tests.support import awkward


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a Spark session in an unusual time zone to expose time-zone-dependent results."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.driver.memory", "4g")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    """The folder that holds the datasets sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory, small_dir):
    """Return the path to a copy of the small dataset with boundary and edge-case rows added."""
    dataset_dir = tmp_path_factory.mktemp("awkward")
    awkward.write_dataset(dataset_dir, Path(small_dir))
    return str(dataset_dir)


@pytest.fixture
def run_job(spark, tmp_path):
    """Return a helper that runs a job by name, loading its settings from a JSON file."""

    def run(name, settings, *args):
        settings_path = tmp_path / "settings.json"
        settings_path.write_text(json.dumps(settings))
        job, settings_class = JOBS[name]
        return job(spark, settings_class.from_file(settings_path), *args)

    return run


@pytest.fixture
def dataset(tmp_path):
    """Return a helper that writes DataFrames as Parquet tables and returns the dataset directory."""

    def write_tables(**tables):
        for name, df in tables.items():
            df.write.parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)

    return write_tables
