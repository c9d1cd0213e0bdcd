"""Helpers for building small test inputs, simulating job failures, and comparing results."""

import math
import os
from collections.abc import Iterable
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.entities import ENTITIES
from tillhouse.storage.files import HadoopFileSystem

TABLES = [
    *(name for entity in ENTITIES for name in (entity.bronze, entity.feed)),
    "campaign_lines",
    "lookup_lines",
]
SPARK_TYPE_NAMES = {
    "INTEGER": "int",
    "VARCHAR": "string",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR[]": "array<string>",
    "BIGINT[]": "array<bigint>",
}


def sample_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the exports sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def create_df(
    spark: SparkSession, rows: list[tuple], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from row tuples and a StructType or DDL schema."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(table, schema)


def order(
    order_id: int | None,
    updated_at: datetime,
    loaded_at: datetime | None = None,
    **overrides,
) -> tuple:
    """Build an order feed row from valid defaults and any column ``overrides``."""
    amounts = {
        "order_amount": 10,
        "tax_amount": 0,
        "shipping_cost": 0,
        "discount_amount": 0,
    }
    row = {
        "customer_id": 1,
        "order_date": date(2025, 12, 1),
        **amounts,
        "item_count": 1,
        "status": "PENDING",
    } | overrides
    values = [
        Decimal(value) if name in amounts and value is not None else value
        for name, value in row.items()
    ]
    return order_id, *values, loaded_at or updated_at, updated_at


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


@contextmanager
def stopping_at_commit(table_name: str, committed: bool = False):
    """Inject a crash after a table's data files are written and assert that the enclosed job fails.

    The crash occurs just before the commit, or just after it if ``committed`` is true.
    """
    original_publish = HadoopFileSystem.publish_json

    def publish_with_crash(files, path, document):
        should_crash = path.endswith(f"/{table_name}/current.json")
        if committed or not should_crash:
            original_publish(files, path, document)
        if should_crash:
            raise SimulatedCrash(f"stopped at {table_name}")

    with patch.object(
        HadoopFileSystem, "publish_json", publish_with_crash
    ), pytest.raises(Exception, match="stopped at"):
        yield


@contextmanager
def corrupted(files: Iterable[Path]):
    """Temporarily corrupt the given files so that the enclosed job fails if it reads them."""
    original_contents = {file: file.read_bytes() for file in files}
    assert original_contents
    for file in original_contents:
        file.write_bytes(b"not Parquet")
    yield
    for file, content in original_contents.items():
        file.write_bytes(content)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in TABLES:
        path = Path(data_dir) / f"{name}.parquet"
        connection.sql(
            f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def sort_rows(rows) -> list[tuple]:
    """Return the rows of a list or DataFrame as tuples, sorted by their non-float values."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return sorted(
        map(tuple, rows),
        key=lambda row: repr([value for value in row if not isinstance(value, float)]),
    )


def assert_same_rows(actual, expected) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order. Either may be a DataFrame."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"got {got}, expected {wanted}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame's column names, types and rows match the result of running ``sql`` in DuckDB."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        expected_types = [
            SPARK_TYPE_NAMES.get(str(dtype), str(dtype).lower())
            for dtype in expected.types
        ]
        assert actual_df.dtypes == list(zip(expected.columns, expected_types))
        assert_same_rows(actual_df, expected.fetchall())


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
