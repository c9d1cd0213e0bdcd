"""Strict CSV parsing against a declared schema, one record per line.

Spark's CSV reader is permissive: it pads short lines, tolerates stray quotes and trims decimals, and it does not
report why a line is malformed. Loads that must account for every line need strict validation, so files are read
as splittable text and the fields are split, validated and cast with built-in expressions.
"""

from collections.abc import Callable, Iterator
from itertools import islice

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    expr,
    get,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    regexp_extract_all,
    replace,
    size,
    split,
    substr,
    substring,
    substring_index,
    url_decode,
    when,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
)

from tillhouse.entities import ID, TEXT, build_schema
from tillhouse.functions.dates import from_instant
from tillhouse.functions.text import first_matching_label
from tillhouse.operators.frames import create_empty_df
from tillhouse.operators.joins import lookup
from tillhouse.storage.files import UNLIMITED_FILE_AGE, HadoopFileSystem, literally
from tillhouse.storage.scratch import materialize

FILE_KEY = ["folder", "file_name"]
BY_FILE = {"file_id": "md5(folder || '/' || file_name)"}

# Matches a field and its trailing comma. The field is quoted with inner quotes doubled, or has no quotes or commas.
FIELD = r'\G("[^"]*+(?:""[^"]*+)*+"|[^",]*+),'
UNSPLITTABLE = (".gz", ".deflate", ".lz4", ".snappy", ".zst")
LINES_PER_RUN = 2000
FILES_AT_ONCE = 10_000


def list_files(spark: SparkSession, root: str, stream: bool = False) -> DataFrame:
    """Recursively list the files under ``root`` without opening them.

    Returns ``path``, ``folder``, ``file_name``, ``modified_at`` and ``size``. As usual in Spark, zero-byte files
    and names starting with a dot or an underscore are treated as incomplete uploads and skipped.
    """
    reader = (spark.readStream if stream else spark.read).format("binaryFile")
    reader = reader.schema(
        "path string, modificationTime timestamp, length long, content binary"
    )
    relative_path = substr(
        "path", lit(len(HadoopFileSystem(spark, root).qualified(root).rstrip("/")) + 2)
    )
    return reader.load(
        literally(root), recursiveFileLookup=True, maxFileAge=UNLIMITED_FILE_AGE
    ).select(
        "path",
        regexp_extract(relative_path, "(?s)^(.*)/", 1).alias("folder"),
        substring_index("path", "/", -1).alias("file_name"),
        from_instant("modificationTime").alias("modified_at"),
        col("length").alias("size"),
    )


class CsvFiles:
    """A batch of CSV files. ``line_end`` is the only line separator; if it is None, LF, CRLF and CR are all accepted.

    ``described`` extends the listing with each file's ``header``, ``data_lines`` count and ``is_readable`` flag.
    Blank lines (empty or spaces only) are ignored, so the header is the first non-blank line. Spark's text reader
    treats a byte-order mark as an encoding marker only at the start of a file; anywhere else it is data.
    """

    def __init__(self, listing: DataFrame, paths: list[str], line_end: str | None):
        self._spark = listing.sparkSession
        self._line_end = line_end
        self._paths = paths
        self.described = _read_or_none(lambda: self._describe(listing, paths))
        if self.described is None:
            self._paths = self._readable(paths)
            self.described = self._describe(listing, paths)

    def records(self, parse: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Parse and materialize the lines once, and return the records without each file's header row.

        ``parse`` receives each ``line_text`` with its file key and ``header``, and adds the parsed fields and a
        rejection ``reason``, if any. The raw text is retained only for rejected lines.
        """
        lines = self._lines(self._paths).drop("split")
        if any(path.endswith(UNSPLITTABLE) for path in self._paths):
            # An unsplittable file is read by one task. Repartition to parallelize parsing, which costs far more.
            lines = lines.repartition(expr(f"position DIV {LINES_PER_RUN}"))
        parsed = parse(
            lookup(
                lines,
                self.described.select("path", *FILE_KEY, "header"),
                "path",
                "inner",
            )
        )
        column_overrides = {
            "position": expr("IF(line_text = header, position, NULL)"),
            "line_text": expr("IF(reason IS NULL, NULL, line_text)"),
        }
        parsed = materialize(
            parsed.withColumns(column_overrides).drop("path", "header")
        )

        # A data line may equal the header. Drop one match per file; they are identical, so any of them will do.
        header_matches = parsed.filter("position IS NOT NULL")
        headers = (
            header_matches.groupBy(*FILE_KEY)
            .agg(F.min("position").alias("position"))
            .select("position")
        )
        return (
            parsed.filter("position IS NULL")
            .unionByName(header_matches.join(headers, "position", "anti"))
            .drop("position")
        )

    def _describe(self, listing: DataFrame, paths: list[str]) -> DataFrame:
        first_line = expr("min(struct(split, position, line_text)).line_text AS header")
        headers = (
            self._lines(self._paths)
            .groupBy("path")
            .agg(first_line, expr("count(*) - 1 AS data_lines"))
        )
        metadata_columns = {
            "data_lines": coalesce("data_lines", lit(0)),
            "is_readable": ~col("path").isin(sorted(set(paths) - set(self._paths))),
        }
        return materialize(
            listing.join(headers, "path", "left").withColumns(metadata_columns)
        )

    def _readable(self, paths: list[str]) -> list[str]:
        """Return the readable paths, recursively bisecting the list to isolate unreadable files."""
        if _read_or_none(self._lines(paths).count) is not None:
            return paths
        midpoint = len(paths) // 2
        return (
            self._readable(paths[:midpoint]) + self._readable(paths[midpoint:])
            if midpoint
            else []
        )

    def _lines(self, paths: list[str]) -> DataFrame:
        """Read non-blank lines. ``position`` increases within each ``split``, so the pair gives a file's line order."""
        if not paths:
            return create_empty_df(
                self._spark,
                build_schema(path=TEXT, split=ID, position=ID, line_text=TEXT),
            )
        reader = self._spark.read.options(
            ignoreCorruptFiles=False, ignoreMissingFiles=False
        )
        lines = reader.text(list(map(literally, paths)), lineSep=self._line_end).filter(
            "trim(value) != ''"
        )
        uri = col("_metadata.file_path")
        path = when(
            uri.contains("%"), url_decode(replace(uri, lit("+"), lit("%2B")))
        ).otherwise(uri)
        lines = lines.select(
            path, "_metadata.file_block_start", monotonically_increasing_id(), "value"
        )
        return lines.toDF("path", "split", "position", "line_text")


def iter_file_batches(
    listing: DataFrame, line_end: str | None = "\n"
) -> Iterator[CsvFiles]:
    """Yield the listed files in batches to keep path lists and query plans small."""
    listing = materialize(listing)
    path_iter = (
        row.path
        for row in listing.select("path")
        .coalesce(1)
        .sortWithinPartitions("path")
        .toLocalIterator()
    )
    while paths := list(islice(path_iter, FILES_AT_ONCE)):
        yield CsvFiles(
            listing.filter(col("path").between(paths[0], paths[-1])), paths, line_end
        )


def open_all_file_batches(
    listing: DataFrame, line_end: str | None = "\n"
) -> list[CsvFiles]:
    """Return all file batches. An empty listing produces one empty batch, so results keep their schema."""
    return list(iter_file_batches(listing, line_end)) or [
        CsvFiles(listing.limit(0), [], line_end)
    ]


def split_fields(line: Column) -> Column:
    """Split a line into raw fields, preserving quotes."""
    regex_fields = regexp_extract_all(concat(line, lit(",")), lit(FIELD))
    return when(line.contains('"'), regex_fields).otherwise(split(line, ","))


def has_malformed_quotes(line: Column, fields: Column) -> Column:
    return line.contains('"') & (array_join(fields, ",") != line)


def unquoted(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape its inner quotes. Empty fields become null."""
    unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unescaped)
        .otherwise(field)
    )


def parse_typed_value(text: Column, data_type: DataType) -> Column:
    """Cast ``text`` to ``data_type``, returning null unless it is a valid value in the type's only accepted format."""
    match data_type:
        case StringType():
            return text
        case LongType():
            pattern = r"\d{1,18}"
        case DecimalType(precision=precision, scale=scale):
            pattern = rf"-?\d{{1,{precision - scale}}}" + (
                rf"(\.\d{{1,{scale}}})?" if scale else ""
            )
        case DateType():
            pattern = r"(?!0000)\d{4}-\d\d-\d\d"
        case TimestampNTZType():
            pattern = r"(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d"
        case _:
            raise TypeError(f"no CSV format is defined for {data_type.simpleString()}")
    return when(text.rlike(rf"\A{pattern}\z"), text.try_cast(data_type))


def typed_by_position(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse fields by position into typed columns and add a rejection ``reason``.

    The reason is 'field_count' for a wrong field count or malformed quotes, otherwise the name of the first field
    that fails to parse, if any.
    """
    tokenized = lines.withColumn("_fields", split_fields(col("line_text")))
    raw_columns = {
        f"_{name}": unquoted(get("_fields", index))
        for index, name in enumerate(schema.names)
    }
    typed_columns = {
        field.name: parse_typed_value(col(f"_{field.name}"), field.dataType)
        for field in schema
    }
    rejection_rules = {
        "field_count": (size("_fields") != len(schema))
        | has_malformed_quotes(col("line_text"), col("_fields")),
        **{
            name: expr(f"_{name} IS NOT NULL AND {name} IS NULL")
            for name in schema.names
        },
    }
    parsed = tokenized.withColumns(raw_columns).withColumns(typed_columns)
    return parsed.select(
        *lines.columns,
        *typed_columns,
        first_matching_label(rejection_rules).alias("reason"),
    )


def _read_or_none(read: Callable):
    """Return the result of ``read``, or None if a file cannot be decoded. Other errors are re-raised."""
    try:
        return read()
    except (Py4JJavaError, PySparkException) as error:
        if "FAILED_READ_FILE.NO_HINT" not in str(error):
            raise
        return None
