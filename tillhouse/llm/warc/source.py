"""The ``warc`` data source for ``spark.read`` and ``DataFrame.write``.

Columns map to headers by name, with underscores replaced by dashes: ``warc_type`` is ``WARC-Type``. To read any other
header, add it to the schema. Four columns are not headers: ``payload``, the ``http_head`` that precedes it in an HTTP
block, and the record's source ``file`` and ``offset``.

Filters on header columns are pushed down and applied before a block is read. A schema without ``payload`` and
``http_head`` skips block decoding. Complete decoded payloads are verified against their SHA-1 ``WARC-Payload-Digest``.

Read options: ``partitionBytes``, ``verifyDigests``. Write options: ``compress``, ``maxFileBytes``.
"""

import heapq
import io
import math
import operator
from base64 import b32encode
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import lru_cache
from hashlib import sha1
from itertools import chain
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import datasource as api
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import IntegralType, StructType

from tillhouse.llm.runtime import ship_library
from tillhouse.llm.stores import resolve_filesystem
from tillhouse.llm.warc.records import (
    BLANK_LINE,
    CorruptArchiveError,
    Record,
    encode_record,
    scan_records,
)
from tillhouse.storage.files import HadoopFileSystem

DEFAULT_SCHEMA = (
    "warc_type string, warc_record_id string, warc_date string, warc_target_uri string, warc_refers_to string, "
    "warc_payload_digest string, content_type string, content_length long, http_head string, payload binary, "
    "file string, offset long"
)
BLOCK_COLUMNS = {"http_head", "payload"}
BATCH_BYTES = 4 << 20
# These headers mark a partial payload, whose digest may describe the full payload instead.
PARTIAL_HEADERS = {"warc-truncated", "warc-segment-number"}

_COMPARISONS = {
    api.EqualTo: operator.eq,
    api.GreaterThan: operator.gt,
    api.GreaterThanOrEqual: operator.ge,
    api.LessThan: operator.lt,
    api.LessThanOrEqual: operator.le,
    api.In: lambda value, candidates: value in candidates
    or (None if None in candidates else False),
    api.StringStartsWith: str.startswith,
    api.StringEndsWith: str.endswith,
    api.StringContains: operator.contains,
}


@lru_cache(maxsize=8)
def register(spark: SparkSession) -> None:
    """Register the data source with a session and enable filter pushdown, which its reader requires."""
    ship_library(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def read_warc(
    spark: SparkSession, path: str, schema: str = DEFAULT_SCHEMA, **options
) -> DataFrame:
    """Read records from a file, or recursively from all ``.warc`` and ``.warc.gz`` files in a directory.

    Missing headers are null. A corrupt file is never skipped: the read fails with its path. Spark 4.1 keeps one
    set of pushed filters per read, so a query that filters an archive in two ways must call this twice.
    """
    register(spark)
    requested_schema = StructType.fromDDL(schema)
    reader = spark.read.format("warc").schema(
        requested_schema
        if "offset" in requested_schema.names
        else f"{schema}, offset long"
    )
    reader = reader.option(
        "minPartitions", spark.sparkContext.defaultParallelism
    ).options(**options)
    # An always-true predicate forces each query to push down its own filters instead of reusing the previous query's.
    return (
        reader.load(HadoopFileSystem(spark, path).qualified(path))
        .where("offset >= 0")
        .select(*requested_schema.names)
    )


def payload_digest(payload: bytes) -> str:
    return f"sha1:{b32encode(sha1(payload).digest()).decode()}"


class WarcSource(api.DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return DEFAULT_SCHEMA

    def reader(self, schema: StructType) -> "WarcReader":
        return WarcReader(schema, self.options)

    def writer(self, schema: StructType, overwrite: bool) -> "WarcWriter":
        if overwrite:
            raise ValueError("archives are only ever appended to")
        return WarcWriter(self.options)


class WarcReader(api.DataSourceReader):
    def __init__(self, schema: StructType, options: dict[str, str]):
        self._schema = schema
        self._options = options
        self._filters = []
        self._header_columns = [
            (
                field.name,
                field.name.lower().replace("_", "-"),
                isinstance(field.dataType, IntegralType),
            )
            for field in schema
            if field.name not in BLOCK_COLUMNS
        ]

    def pushFilters(self, filters: list[api.Filter]) -> Iterable[api.Filter]:
        pushable_columns = {(name,) for name, _, _ in self._header_columns}
        for predicate in filters:
            if (
                predicate.child if isinstance(predicate, api.Not) else predicate
            ).attribute in pushable_columns:
                self._filters.append(predicate)
            else:
                yield predicate

    def partitions(self) -> list[api.InputPartition]:
        """Assign each file, largest first, to the smallest partition. Files cannot be split safely."""
        filesystem, path = resolve_filesystem(self._options["path"])
        files = [filesystem.get_file_info(path)]
        if not files[0].is_file:
            entries = filesystem.get_file_info(fs.FileSelector(path, recursive=True))
            files = [
                file
                for file in entries
                if file.is_file and file.path.endswith((".warc", ".warc.gz"))
            ]
        size_based_count = math.ceil(
            sum(file.size for file in files)
            / int(self._options.get("partitionBytes", 128 << 20))
        )
        num_partitions = max(
            min(
                max(size_based_count, int(self._options.get("minPartitions", 1))),
                len(files),
            ),
            1,
        )
        partitions = [(0, partition_id, []) for partition_id in range(num_partitions)]
        for file in sorted(files, key=lambda file: (-file.size, file.path)):
            partition_bytes, partition_id, paths = partitions[0]
            paths.append(file.path)
            heapq.heapreplace(
                partitions, (partition_bytes + file.size, partition_id, paths)
            )
        return [api.InputPartition(paths) for _, _, paths in partitions]

    def read(self, partition: api.InputPartition) -> Iterator[pa.RecordBatch]:
        filesystem, _ = resolve_filesystem(self._options["path"])
        schema = to_arrow_schema(self._schema)
        rows = []
        buffered_bytes = 0
        for row in chain.from_iterable(
            self._rows(filesystem, path) for path in partition.value
        ):
            rows.append(row)
            buffered_bytes += 1024 + len(row.get("payload", b""))
            if buffered_bytes >= BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, buffered_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    def _rows(self, filesystem: fs.FileSystem, path: str) -> Iterator[dict]:
        needs_block = not BLOCK_COLUMNS.isdisjoint(self._schema.names)
        with filesystem.open_input_file(path) as file:
            try:
                for record in scan_records(
                    io.BufferedReader(file, 1 << 18), file.size()
                ):
                    row = self._header_values(record.headers) | {
                        "file": path,
                        "offset": record.offset,
                    }
                    if all(
                        _evaluate_filter(predicate, row) for predicate in self._filters
                    ):
                        yield row | self._block_values(record) if needs_block else row
            except CorruptArchiveError as error:
                raise CorruptArchiveError(f"{path}: {error}") from error

    def _header_values(self, headers: dict[str, str]) -> dict:
        return {
            column: (
                _parse_int(headers.get(header, ""))
                if is_integer
                else headers.get(header)
            )
            for column, header, is_integer in self._header_columns
        }

    def _block_values(self, record: Record) -> dict:
        http_head, payload = None, record.read_block()
        if record.headers.get("content-type", "").startswith("application/http"):
            header_bytes, _, payload = payload.partition(BLANK_LINE)
            http_head = header_bytes.decode("latin-1")
        expected_digest = record.headers.get("warc-payload-digest", "")
        is_complete = record.headers.get(
            "warc-type"
        ) != "revisit" and PARTIAL_HEADERS.isdisjoint(record.headers)
        should_verify = (
            is_complete
            and expected_digest.startswith("sha1:")
            and self._options.get("verifyDigests", "true") == "true"
        )
        if should_verify and not _matches_digest(payload, expected_digest):
            raise CorruptArchiveError(
                f"the payload at byte {record.offset} does not have its stated digest"
            )
        return {"http_head": http_head, "payload": payload}


@dataclass
class WarcCommitMessage(api.WriterCommitMessage):
    paths: list[str]


class WarcWriter(api.DataSourceArrowWriter):
    """Writes temporary ``.open`` files, which readers ignore, and renames those of successful task attempts on commit.

    A missing digest header is computed from the row's payload. A revisit record's payload is hashed but not stored.
    """

    def __init__(self, options: dict[str, str]):
        self._location = options["path"]
        self._compress = options.get("compress", "true") == "true"
        self._max_file_bytes = int(options.get("maxFileBytes", 1 << 30))

    def write(self, batches: Iterator[pa.RecordBatch]) -> WarcCommitMessage:
        filesystem, output_dir = resolve_filesystem(self._location)
        chunks = (
            batch.slice(start, 256)
            for batch in batches
            for start in range(0, len(batch), 256)
        )
        records = map(
            self._encode, chain.from_iterable(chunk.to_pylist() for chunk in chunks)
        )
        paths = []
        for first_record in records:
            filesystem.create_dir(output_dir)
            paths.append(
                f"{output_dir}/{uuid4().hex}.warc{'.gz' if self._compress else ''}"
            )
            with filesystem.open_output_stream(
                f"{paths[-1]}.open", buffer_size=1 << 20
            ) as file:
                for record in chain([first_record], records):
                    file.write(record)
                    if file.tell() >= self._max_file_bytes:
                        break
        return WarcCommitMessage(paths)

    def commit(self, messages: list[WarcCommitMessage]) -> None:
        filesystem, output_dir = resolve_filesystem(self._location)
        filesystem.create_dir(output_dir)
        with ThreadPoolExecutor(32) as pool:
            list(
                pool.map(
                    lambda path: filesystem.move(f"{path}.open", path),
                    (p for message in messages for p in message.paths),
                )
            )

    def _encode(self, row: dict) -> bytes:
        http_head = row.pop("http_head", None)
        payload = row.pop("payload", None)
        if payload is not None and row.get("warc_payload_digest") is None:
            row["warc_payload_digest"] = payload_digest(payload)
        block = http_head.encode("latin-1") + BLANK_LINE if http_head else b""
        if row.get("warc_type") != "revisit":
            block += payload or b""
        headers = {
            _header_name(column): value
            for column, value in row.items()
            if value is not None and column not in ("content_length", "file", "offset")
        }
        return encode_record(headers, block, self._compress)


def _matches_digest(payload: bytes, expected_digest: str) -> bool:
    """Check the payload's SHA-1 digest. Crawlers encode it as base32 or hex, in upper or lower case."""
    digest = sha1(payload).digest()
    return expected_digest.removeprefix("sha1:").upper() in (
        b32encode(digest).decode(),
        digest.hex().upper(),
    )


def _header_name(column: str) -> str:
    return "-".join(
        part.upper() if part in ("warc", "id", "ip", "uri") else part.title()
        for part in column.split("_")
    )


def _parse_int(text: str) -> int | None:
    return int(text) if text.removeprefix("-").isdecimal() else None


def _evaluate_filter(predicate: api.Filter, row: dict) -> bool | None:
    """Evaluate a predicate against a row using SQL three-valued logic, returning None for unknown."""
    if isinstance(predicate, api.Not):
        child_result = _evaluate_filter(predicate.child, row)
        return None if child_result is None else not child_result
    value = row[predicate.attribute[0]]
    if isinstance(predicate, api.IsNull | api.IsNotNull):
        return (value is None) == isinstance(predicate, api.IsNull)
    if isinstance(predicate, api.EqualNullSafe):
        return value == predicate.value
    return (
        None
        if value is None or predicate.value is None
        else _COMPARISONS[type(predicate)](value, predicate.value)
    )
