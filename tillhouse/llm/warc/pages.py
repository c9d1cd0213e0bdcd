"""Archive fetched pages with payload deduplication, and list the contents of an archive."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    length,
    lit,
    regexp_replace,
    sha1,
    sha2,
    when,
)

from tillhouse.llm.runtime import stored
from tillhouse.llm.warc.source import read_warc, register
from tillhouse.operators.joins import lookup
from tillhouse.storage.files import HadoopFileSystem

# The WARC 1.1 profile for a revisit record with an unchanged payload.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
HTTP_HEADER_PREFIX = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)


def archive_pages(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    fetched_at: datetime | None = None,
) -> None:
    """Append a record for each row of ``page_id``, ``url`` and ``html`` to the archive in the folder ``path``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the lowest page id is written as a response
    and the rest as revisits that refer to it. Null html becomes an empty payload, and a null url becomes
    ``about:blank``. Rows with a null id are always responses, and duplicate rows are written once per occurrence.
    Other columns are ignored.
    """
    spark = pages.sparkSession
    register(spark)
    pages = pages.selectExpr(
        "bigint(page_id) AS page_id", "url", "binary(coalesce(html, '')) AS payload"
    )
    pages = pages.withColumn("content", sha2("payload", 256))
    payload_hashes = stored(
        pages.filter(length("payload") >= min_revisit_bytes).select(
            "page_id", "content"
        )
    )
    id_bounds = payload_hashes.groupBy("content").agg(
        F.min("page_id").alias("first_id"), F.max("page_id").alias("last_id")
    )
    revisits = lookup(
        payload_hashes, id_bounds.filter("first_id < last_id"), "content", "inner"
    ).filter("page_id > first_id")
    revisits = stored(revisits.select("page_id", "content", "first_id").distinct())

    is_revisit = col("first_id").isNotNull()
    fetched_at_utc = (fetched_at or datetime.now()).astimezone(timezone.utc)
    records = pages.join(revisits, ["page_id", "content"], "left").select(
        when(is_revisit, "revisit").otherwise("response").alias("warc_type"),
        _record_id("page_id").alias("warc_record_id"),
        lit(f"{fetched_at_utc:%Y-%m-%dT%H:%M:%SZ}").alias("warc_date"),
        coalesce("url", lit("about:blank")).alias("warc_target_uri"),
        when(is_revisit, _record_id("first_id")).alias("warc_refers_to"),
        when(is_revisit, IDENTICAL_PAYLOAD_PROFILE).alias("warc_profile"),
        "page_id",
        lit("application/http; msgtype=response").alias("content_type"),
        concat(lit(HTTP_HEADER_PREFIX), length("payload")).alias("http_head"),
        "payload",
    )
    records.write.format("warc").mode("append").save(
        HadoopFileSystem(spark, path).qualified(path)
    )


def read_archived_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read each record's ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to`` page id.

    Responses are decoded and validated. For revisits, only headers are read; the size comes from the original response.
    """
    common_schema = "warc_type string, page_id long, warc_payload_digest string"
    responses = read_warc(
        spark, path, f"{common_schema}, warc_record_id string, payload binary"
    )
    responses = responses.filter("warc_type = 'response'").withColumn(
        "payload_bytes", length("payload").cast("long")
    )
    responses = stored(responses.drop("payload"))
    targets = responses.selectExpr(
        "warc_record_id warc_refers_to", "page_id refers_to", "payload_bytes"
    ).distinct()
    revisits = read_warc(spark, path, f"{common_schema}, warc_refers_to string").filter(
        "warc_type = 'revisit'"
    )
    return responses.unionByName(
        lookup(revisits, targets, "warc_refers_to"), allowMissingColumns=True
    ).selectExpr(
        "page_id",
        "payload_bytes",
        "substring_index(warc_payload_digest, ':', -1) AS payload_digest",
        "warc_type AS record_type",
        "refers_to",
    )


def _record_id(id_col: str):
    """Build a deterministic, name-based UUID so revisits can derive their response's id and retries reuse ids."""
    digest = sha1(concat_ws(":", id_col, "content"))
    return regexp_replace(
        digest, "^(.{8})(.{4}).(.{3}).(.{3})(.{12}).*", "<urn:uuid:$1-$2-5$3-8$4-$5>"
    )
