"""All pages and URLs in this module are synthetic test data. Corrupt files are intentional."""

import gzip
import io
from base64 import b32encode
from hashlib import sha1

import pytest
from pyspark.sql import datasource as api
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tests.llm.support import EDGE_CASE_TEXTS, generate_text, read_sample_rows
from tests.support import assert_same_rows, create_df, sample_dir
from tillhouse.llm import queries
from tillhouse.llm.warc.pages import archive_pages, read_archived_pages
from tillhouse.llm.warc.records import CorruptArchiveError, encode_record, scan_records
from tillhouse.llm.warc.source import WarcReader, read_warc

PAGES_SCHEMA = "page_id long, url string, html string"
ENCODINGS = {
    "plain": lambda headers, block: encode_record(headers, block, compress=False),
    "own gzip": lambda headers, block: encode_record(headers, block, compress=True),
    "foreign gzip": lambda headers, block: gzip.compress(
        encode_record(headers, block, compress=False)
    ),
}


def expected_listing(pages: list[tuple], min_bytes: int = 0) -> list[tuple]:
    listing = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        original_id = min(
            (
                key
                for key, _, body in pages
                if key is not None and (body or "") == (html or "")
            ),
            default=None,
        )
        is_revisit = page_id not in (None, original_id) and len(payload) >= min_bytes
        type_and_reference = (
            ("revisit", original_id) if is_revisit else ("response", None)
        )
        listing.append(
            (
                page_id,
                len(payload),
                b32encode(sha1(payload).digest()).decode(),
                *type_and_reference,
            )
        )
    return listing


def scan_record_blocks(data: bytes, every: int = 1) -> list:
    records = enumerate(scan_records(io.BytesIO(data), len(data)))
    return [
        (record.headers["n"], record.read_block())
        for i, record in records
        if i % every == 0
    ]


@pytest.mark.parametrize("encode", ENCODINGS.values(), ids=ENCODINGS)
def test_records_round_trip_and_corruption_is_detected(encode):
    blocks = [
        b"",
        b"\r\n\r\n",
        encode({"N": "inner"}, b"x"),
        generate_text(1, 100_000).encode(),
        bytes(range(256)),
    ]
    data = b"".join(
        encode({"N": f"{i}\r\né", "Long": "x" * 5000}, block)
        for i, block in enumerate(blocks)
    )
    expected = [(f"{i}%0D%0Aé", block) for i, block in enumerate(blocks)]
    assert (
        scan_record_blocks(data) == expected
        and scan_record_blocks(data, every=2) == expected[::2]
    )
    for corrupt_data in (data[:-3], data[:-300], data + b"junk", b"junk" + data):
        with pytest.raises(CorruptArchiveError):
            scan_record_blocks(corrupt_data, every=3)


def test_edge_case_pages_round_trip_as_standard_gzip(spark, tmp_path):
    pages = [
        (20 - i, f"http://example.com/{i}\r\nWARC-Type: x", html)
        for i, html in enumerate(2 * EDGE_CASE_TEXTS)
    ]
    pages += [(None, None, "nul\0byte"), (-1, None, "nul\0byte")]
    pages += [(page_id, "u", "\r\n\r\nWARC/1.1") for page_id in (30, 30, 31, 31)]
    path = str(tmp_path / "my archive")
    archive_pages(
        create_df(spark, pages, PAGES_SCHEMA).withColumn("payload", lit(1)),
        path,
        min_revisit_bytes=4,
    )
    assert_same_rows(
        read_archived_pages(spark, path), expected_listing(pages, min_bytes=4)
    )
    content = b"".join(
        gzip.decompress(file.read_bytes())
        for file in (tmp_path / "my archive").iterdir()
    )
    assert (
        content.count(b"WARC/1.1\r\nWARC-Type: ") == len(pages)
        and content.count(b"x" * 300_000) == 1
    )


def test_empty_input(spark, tmp_path):
    archive_pages(create_df(spark, [], PAGES_SCHEMA), str(tmp_path / "none"))
    assert read_archived_pages(spark, str(tmp_path / "none")).collect() == []


def test_filtered_or_pruned_payloads_are_not_decoded(spark, tmp_path):
    valid_record = encode_record({"WARC-Type": "response"}, b"wanted", compress=True)
    corrupt_record = bytearray(
        encode_record(
            {"WARC-Type": "request"}, generate_text(1, 50_000).encode(), compress=True
        )
    )
    corrupt_record[-50_000:-100] = bytes([255]) * 49_900
    (tmp_path / "a.warc.gz").write_bytes(valid_record + corrupt_record + valid_record)
    records_df = read_warc(spark, str(tmp_path))
    assert [
        row.payload for row in records_df.filter("warc_type = 'response'").collect()
    ] == 2 * [b"wanted"]
    assert read_warc(spark, str(tmp_path), "warc_type string").count() == 3
    with pytest.raises(Exception, match="a.warc.gz"):
        records_df.collect()


@pytest.mark.parametrize(
    "condition, expected",
    [
        (api.EqualTo(("n",), 1), [1]),
        (api.GreaterThan(("n",), 2), [10]),
        (api.Not(api.LessThanOrEqual(("n",), 1)), [2, 10]),
        (api.In(("n",), (2, None)), [2]),
        (api.Not(api.In(("n",), (2, None))), []),
        (api.IsNull(("n",)), [None]),
        (api.Not(api.EqualNullSafe(("n",), 2)), [1, 10, None]),
        (api.StringStartsWith(("warc_type",), "rev"), [2]),
        (api.Not(api.StringContains(("warc_type",), "s")), [None]),
    ],
)
def test_filter_pushdown_follows_sql_semantics(tmp_path, condition, expected):
    headers = [
        {"WARC-Type": "response", "N": 1},
        {"WARC-Type": "revisit", "N": 2},
        {"N": 10},
        {"WARC-Type": "other"},
    ]
    (tmp_path / "a.warc").write_bytes(
        b"".join(encode_record(header, b"", compress=False) for header in headers)
    )
    schema = (
        StructType()
        .add("warc_type", "string")
        .add("n", "long")
        .add("payload", "binary")
    )
    reader = WarcReader(schema, {"path": str(tmp_path)})
    payload_filter = api.IsNotNull(("payload",))
    assert list(reader.pushFilters([condition, payload_filter])) == [payload_filter]
    (partition,) = reader.partitions()
    assert [
        n for batch in reader.read(partition) for n in batch["n"].to_pylist()
    ] == expected


def test_digest_validation_accepts_common_encodings_and_rejects_mismatch(tmp_path):
    def round_trip_payloads(*headers: dict) -> list[bytes]:
        (tmp_path / "a.warc").write_bytes(
            b"".join(
                encode_record(header, b"page", compress=False) for header in headers
            )
        )
        reader = WarcReader(
            StructType().add("payload", "binary"), {"path": str(tmp_path)}
        )
        return [
            payload
            for batch in reader.read(*reader.partitions())
            for payload in batch["payload"].to_pylist()
        ]

    digest = sha1(b"page").digest()
    encoded_digests = [
        digest.hex(),
        digest.hex().upper(),
        b32encode(digest).decode(),
        b32encode(digest).decode().lower(),
    ]
    assert round_trip_payloads(
        *({"WARC-Payload-Digest": f"sha1:{encoded}"} for encoded in encoded_digests)
    ) == 4 * [b"page"]
    mismatched_header = {
        "WARC-Payload-Digest": f"sha1:{sha1(b'page and more').hexdigest()}"
    }
    assert round_trip_payloads(
        mismatched_header | {"WARC-Segment-Number": 1},
        mismatched_header | {"WARC-Truncated": "length"},
    ) == 2 * [b"page"]
    with pytest.raises(CorruptArchiveError, match="stated digest"):
        round_trip_payloads(mismatched_header)


def test_partitions_are_balanced_by_size_and_skip_in_progress_files(tmp_path):
    for name, size in {
        "a.warc": 90,
        "b.warc": 50,
        "c.warc.gz": 40,
        "d.warc.gz.open": 70,
    }.items():
        (tmp_path / name).write_bytes(bytes(size))
    partitions = WarcReader(
        StructType(), {"path": str(tmp_path), "partitionBytes": "100"}
    ).partitions()
    names = [
        [path.rpartition("/")[2] for path in partition.value]
        for partition in partitions
    ]
    assert sorted(names) == [["a.warc"], ["b.warc", "c.warc.gz"]]


def test_warc_round_trip_query(spark):
    pages = [tuple(row.values()) for row in read_sample_rows("pages")]
    assert_same_rows(
        queries.warc_round_trip(spark, sample_dir("sf0.01")), expected_listing(pages)
    )
