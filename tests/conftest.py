import os
import uuid
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from halfstar.functions.literals import literal_table
from halfstar.runtime.session import build_session
from tests.datasets import make_edge_case_tables, write_tables

pytest.register_assert_rewrite("tests.quality", "tests.support")


def pytest_addoption(parser):
    parser.addoption(
        "--exhaustive", action="store_true", help="run every job on every data set"
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a large UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.driver.memory": "6g",
        # The suite runs thousands of tiny queries, which do not benefit from the C2 JIT compiler or large memory pages.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.buffer.pageSize": "1m",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def test_data() -> str:
    """Return the directory containing the ``sf0.001``, ``sf0.01`` and ``sf0.1`` datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the generated tables",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture
def table(spark) -> Callable[[str, list[tuple]], DataFrame]:
    """Return a factory that builds a DataFrame from a DDL schema and tuples."""

    def create_df(schema: str, records: list[tuple]) -> DataFrame:
        columns = StructType.fromDDL(schema).names
        return literal_table(
            spark,
            (dict(zip(columns, record, strict=True)) for record in records),
            schema,
        )

    return create_df


@pytest.fixture
def mounted(spark, tmp_path) -> str:
    """Return a ViewFS path that resolves only with the session's Hadoop configuration."""
    mount_table = f"store{uuid.uuid4().hex}"
    spark._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{mount_table}.link./data", tmp_path.as_uri()
    )
    return f"viewfs://{mount_table}/data"


@pytest.fixture
def no_broadcasts(spark, monkeypatch) -> Iterator[None]:
    """Disable automatic broadcast joins and treat any key with more than 20 rows as a potential hot key."""
    monkeypatch.setattr("halfstar.operators.lookup.MIN_HOT_ROWS", 20)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
