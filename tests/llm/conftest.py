import os
from collections.abc import Callable

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            "set TOKENIZER_DIR to the folder that holds the vocabulary files",
            pytrace=False,
        )
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def corpus(test_data) -> str:
    return f"{test_data}/sf0.01"


@pytest.fixture(scope="session")
def frame(spark) -> Callable[[str, list[tuple]], DataFrame]:
    """Return a factory that builds a DataFrame with up to three partitions from a DDL schema and tuples.

    Supports large records and arbitrary values.
    """

    def create_df(schema: str, records: list[tuple]) -> DataFrame:
        struct_type = StructType.fromDDL(schema)
        row_dicts = [
            dict(zip(struct_type.names, record, strict=True)) for record in records
        ]
        return spark.createDataFrame(
            pa.Table.from_pylist(row_dicts, to_arrow_schema(struct_type)), struct_type
        ).coalesce(3)

    return create_df
