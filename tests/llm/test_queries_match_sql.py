import duckdb
import pytest

from tests.support import SPARK_TYPE_NAMES, assert_same_rows, sample_dir
from tillhouse.llm import queries, sql


@pytest.mark.parametrize("name", ["jaccard_join", "benchmark_contamination"])
def test_query_matches_reference_sql(spark, name):
    sf_dir = sample_dir("sf0.001")
    result = getattr(queries, name)(spark, sf_dir)
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.read_parquet(f"{sf_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(getattr(sql, name.upper()))
        types = [
            SPARK_TYPE_NAMES.get(str(dtype), str(dtype).lower())
            for dtype in expected.types
        ]
        assert result.dtypes == list(zip(expected.columns, types))
        assert_same_rows(result, expected.fetchall())
