import os
from collections.abc import Callable
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tallybook.session import build_session
from tests.awkward_tables import build_edge_case_tables
from tests.support import SCHEMAS, remote, write_tables


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        # Query planning dominates small queries, so the faster C1 JIT compiler is the better choice.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # Force sorts to spill early, as they would on large data.
        "spark.shuffle.spill.numElementsForceSpillThreshold": "4000",
        # Use a time zone with daylight saving to expose time-zone-dependent behavior.
        "spark.sql.session.timeZone": "America/Los_Angeles",
        # Mount the local disk under a URI scheme that Spark supports and Arrow does not.
        "spark.hadoop.fs.viewfs.mounttable.remote.link./disk": "file:///",
    }
    # Four cores, with up to two attempts per task.
    session = build_session("local[4,2]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of the smallest sample dataset."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def larger_dir() -> str:
    """Return the directory of a sample dataset with enough distributors for model training."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), build_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("empty"), {name: [] for name in SCHEMAS}
    )


@pytest.fixture(params=[str, remote], ids=["mounted", "remote"])
def address(request) -> Callable[[Path | str], str]:
    """Return a function that formats a local path as either a plain path or a remote URI only Spark can open."""
    return request.param


@pytest.fixture
def many_small_partitions(spark):
    """Shuffle even tiny tables into many partitions to simulate large tables on a cluster."""
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
