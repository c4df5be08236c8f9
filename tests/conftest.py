import os

import pytest
from pyspark.sql import SparkSession

from swipewatch.operators.skew import HOT_KEY_ROWS_SETTING
from swipewatch.session import sql_settings
from tests.awkward_tables import write_tables

# The tests run thousands of tiny jobs, so compilation and checksum files dominate the runtime.
LOW_OVERHEAD_SETTINGS = {
    "spark.driver.extraJavaOptions": (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
    ),
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.ui.explainMode": "simple",
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config(map=LOW_OVERHEAD_SETTINGS)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def strained(spark):
    """Yield a session that forces hot key handling, shuffle joins and many partitions on tiny data.

    The test payment timestamps fall in a daylight saving time gap of the session time zone.
    """
    with sql_settings(
        spark,
        {
            HOT_KEY_ROWS_SETTING: "40",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.files.openCostInBytes": "1",
            "spark.sql.session.timeZone": "America/New_York",
        },
    ):
        yield spark


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path)


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory, data_dir):
    output_dir = str(tmp_path_factory.mktemp("awkward"))
    write_tables(output_dir, data_dir)
    return output_dir


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory, data_dir):
    output_dir = str(tmp_path_factory.mktemp("empty"))
    write_tables(output_dir, data_dir, empty=True)
    return output_dir


@pytest.fixture(params=["data_dir", "awkward_dir", "empty_dir"])
def any_dir(request):
    return request.getfixturevalue(request.param)
