import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from kerbline.session import build_session
from tests.odd_rows import EDGE_CASE_ROWS
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        # Use a time zone with DST to expose accidental conversions of wall-clock timestamps.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.log.level": "ERROR",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
    }
    return build_session("kerbline tests", settings)


@pytest.fixture(scope="session")
def tables_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.001", pytrace=False)
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(tables_root) -> str:
    """Return the directory of the smallest test dataset."""
    return str(tables_root / "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_dir, tmp_path_factory) -> str:
    """Write the smallest test dataset with edge-case rows appended and return its directory."""
    tables = {
        name: pq.read_table(f"{data_dir}/{name}.parquet").to_pylist() + edge_cases
        for name, edge_cases in EDGE_CASE_ROWS.items()
    }
    return write_tables(tmp_path_factory.mktemp("odd"), **tables)


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session config for the duration of the test."""
    original_conf = {}

    def override_conf(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def unmerged_partitions(configure):
    """Disable AQE partition coalescing so small shuffles span multiple partitions, as large ones do."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
