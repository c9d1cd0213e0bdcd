"""Helpers for creating and unioning DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame], pad: bool = False) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates. If ``pad`` is set, fill missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=pad), dfs)


def union_labelled(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames, prepending a label column that identifies each row's source."""
    return union_all(
        df.selectExpr(f"{label!r} AS {label_col}", "*") for label, df in dfs.items()
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as an empty relation."""
    columns = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    ]
    return spark.sql(f"SELECT {', '.join(columns)} WHERE false")


def create_inline_table(
    spark: SparkSession, rows: Sequence[Sequence[str | int]], columns: Sequence[str]
) -> DataFrame:
    """Create a small inline table from string and integer literals, without using Python workers."""
    values = ", ".join(f"({', '.join(map(repr, row))})" for row in rows)
    return spark.sql(f"VALUES {values}").toDF(*columns)


def record(**fields: Column | str | int | float) -> Column:
    """Build a struct of named fields, treating non-Column values as literals."""
    return struct(*(lit(value).alias(name) for name, value in fields.items()))


def explode_records(records: Iterable[Column]) -> Column:
    """Explode structs into one row each, with their fields as columns."""
    return inline(array(*records))
