import os
import tempfile
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import SparkSession

from keyflow.sources.topic import TOPIC_SCHEMA

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def data_dir() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1, from TEST_DATA_DIR."""
    value = os.environ.get("TEST_DATA_DIR")
    if not value:
        pytest.fail("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return value


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[*]")
        .appName("keyflow-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.warehouse.dir", tempfile.mkdtemp(prefix="keyflow-warehouse-"))
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getConf().get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="keyflow-tests-"))
    yield session
    session.stop()


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="keyflow-test-")


def topic_rows(spark, lines, partition=0):
    """Topic rows from ``seq|seconds|message`` lines: offset = seq, msg_ts = epoch + seconds."""
    rows = []
    for line in lines:
        seq, seconds, message = line.split("|", 2)
        rows.append((partition, int(seq), EPOCH + timedelta(seconds=int(seconds)), None, message))
    return spark.createDataFrame(rows, TOPIC_SCHEMA)


def at(seconds: int) -> datetime:
    return EPOCH + timedelta(seconds=seconds)
