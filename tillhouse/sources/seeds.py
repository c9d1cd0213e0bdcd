"""Load manually maintained CSV files (seeds) as typed tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_except,
    array_position,
    col,
    expr,
    get,
    isnotnull,
    lit,
    size,
    transform,
    when,
)
from pyspark.sql.types import StructType

from tillhouse.entities import ID, MONEY, TIME, build_schema
from tillhouse.functions.text import first_matching_label
from tillhouse.operators.frames import union_all
from tillhouse.sources import csv_files as csv
from tillhouse.storage.table import Table
from tillhouse.storage.warehouse import Warehouse

SEED_SCHEMA = build_schema(id=ID, amount=MONEY, created_at=TIME)


def load_seed(
    warehouse: Warehouse,
    name: str,
    folder: str,
    schema: StructType = SEED_SCHEMA,
    line_sep: str | None = "\n",
) -> Table:
    """Overwrite the table ``seeds/<name>`` with the CSV files in a folder, and quarantine invalid lines.

    Fields are mapped by position. The header is skipped without validation because its quoting and spelling vary in
    hand-edited files. If any file is unreadable, the table is left unchanged.
    """
    batches = csv.open_all_file_batches(
        csv.list_files(warehouse.spark, folder), line_sep
    )
    if (
        unreadable := union_all(batch.described for batch in batches)
        .filter("NOT is_readable")
        .first()
    ):
        raise OSError(f"cannot read {unreadable.path}")
    records_df = union_all(
        batch.records(lambda lines_df: csv.typed_by_position(lines_df, schema))
        for batch in batches
    )
    rejects_df = records_df.filter("reason IS NOT NULL").select(
        "file_name", "line_text", "reason"
    )
    warehouse.table("quarantine", f"seed_{name}").replace(rejects_df)
    return warehouse.table("seeds", name).replace(
        records_df.filter("reason IS NULL").select(*schema.names)
    )


class Seeds:
    """A set of seed files, each with the columns defined by its own header.

    Columns listed in ``types`` are cast by name, regardless of position, and the rest remain strings. The seeds share
    the ``rows`` table, one partition per file, so one job can load any number of them; ``read`` returns a single seed.
    """

    def __init__(
        self, warehouse: Warehouse, name: str, types: StructType = SEED_SCHEMA
    ):
        self.types = types
        self.rows = warehouse.table(
            "seeds", name, partition_by=csv.BY_FILE, clustered=True
        )
        self.rejects = warehouse.table(
            "quarantine", f"seed_{name}", partition_by=csv.BY_FILE, clustered=True
        )
        self.files = warehouse.table("seeds", f"{name}_files", keys=csv.FILE_KEY)

    def load(self, folder: str, line_sep: str | None = "\n") -> "Seeds":
        """Load every file under a folder, replacing the rows previously loaded from that file.

        A file is rejected if its header has malformed quotes or an empty or duplicate column name. Its lines go to
        ``rejects``, as do lines with the wrong field count or an unparseable value. ``files`` records each file's
        columns, or null if the file was rejected.
        """
        for batch in csv.open_all_file_batches(
            csv.list_files(self.rows.spark, folder), line_sep
        ):
            records_df = batch.records(self._typed_by_name)
            readable_df = batch.described.filter("is_readable")
            partitions = self.rows.partitions_of(readable_df)
            rejects_df = records_df.filter("reason IS NOT NULL").select(
                *csv.FILE_KEY, "line_text", "reason"
            )
            self.rejects.replace_partitions(partitions, rejects_df)
            self.rows.replace_partitions(
                partitions,
                records_df.filter("reason IS NULL").drop("line_text", "reason"),
            )
            self.files.merge(
                batch.described.select(
                    *csv.FILE_KEY, "is_readable", _parse_header().alias("columns")
                )
            )
        return self

    def read(self, file_name: str, folder: str = "") -> DataFrame:
        """Return a single seed with its own columns, in header order."""
        file_filter = (col("folder") == folder) & (col("file_name") == file_name)
        entry_df = self.files.read().filter(file_filter & isnotnull("columns"))
        if not (entry := entry_df.first()):
            raise FileNotFoundError(f"no seed {file_name!r} in {self.rows.path}")
        untyped_names = [name for name in entry.columns if name not in self.types.names]
        untyped_columns = {
            name: col("other_values")[index].alias(name)
            for index, name in enumerate(untyped_names)
        }
        columns = (untyped_columns.get(name, name) for name in entry.columns)
        return self.rows.read_partitions(self.rows.partitions_of(entry_df)).select(
            *columns
        )

    def _typed_by_name(self, lines_df: DataFrame) -> DataFrame:
        line = col("line_text")
        names = col("_names")
        fields = col("_fields")
        positions = {
            name: array_position(names, name).cast("int") - 1
            for name in self.types.names
        }
        raw_values = {
            f"_{name}": csv.unquoted(get(fields, index))
            for name, index in positions.items()
        }
        values = {
            field.name: csv.parse_typed_value(col(f"_{field.name}"), field.dataType)
            for field in self.types
        }
        reject_conditions = {
            "header": names.isNull(),
            "field_count": (size(fields) != size(names))
            | csv.has_malformed_quotes(line, fields),
            **{
                name: expr(f"_{name} IS NOT NULL AND {name} IS NULL") for name in values
            },
        }
        untyped_fields = F.filter(
            fields, lambda _, index: ~get(names, index).isin(*values)
        )
        split_df = lines_df.withColumns(
            {"_names": _parse_header(), "_fields": csv.split_fields(line)}
        )
        return (
            split_df.withColumns(raw_values)
            .withColumns(values)
            .select(
                *lines_df.columns,
                *values,
                array_except(names, lit(list(values))).alias("other_names"),
                transform(untyped_fields, csv.unquoted).alias("other_values"),
                first_matching_label(reject_conditions).alias("reason"),
            )
        )


def _parse_header() -> Column:
    """Parse the ``header`` column into an array of column names, or null if the header is invalid."""
    fields = csv.split_fields(col("header"))
    names = transform(fields, csv.unquoted)
    names_are_unique = size(array_distinct(array_compact(names))) == size(fields)
    return when(
        names_are_unique & ~csv.has_malformed_quotes(col("header"), fields), names
    )
