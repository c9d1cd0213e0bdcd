"""Schema enforcement: reject writes whose columns differ from those of the target table."""

from pyspark.sql.types import StructType


class SchemaChangeError(ValueError):
    """The incoming schema has new, missing or retyped columns. A rename counts as one new and one missing column."""

    def __init__(
        self, table: str, new: list[str], missing: list[str], retyped: list[str]
    ):
        super().__init__(
            f"columns differ from those of {table}: new {new}, missing {missing}, retyped {retyped}"
        )
        self.new = new
        self.missing = missing
        self.retyped = retyped


def validate_schema(table: str, expected: StructType, actual: StructType) -> None:
    """Raise ``SchemaChangeError`` if column names or types differ. Column order and nullability are ignored."""
    expected_types = {field.name: field.dataType.simpleString() for field in expected}
    actual_types = {field.name: field.dataType.simpleString() for field in actual}
    if expected_types != actual_types:
        raise SchemaChangeError(
            table,
            new=sorted(actual_types.keys() - expected_types.keys()),
            missing=sorted(expected_types.keys() - actual_types.keys()),
            retyped=sorted(
                c
                for c in expected_types.keys() & actual_types.keys()
                if expected_types[c] != actual_types[c]
            ),
        )
