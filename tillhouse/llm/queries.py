"""Queries that run each corpus operator with production settings on a folder of ``<table>.parquet`` tables."""

import os
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, sha2, size

from tillhouse.llm import quality, spans
from tillhouse.llm.decontamination import with_contamination
from tillhouse.llm.embeddings import find_embedding_components
from tillhouse.llm.jaccard import find_jaccard_components
from tillhouse.llm.mixing import compute_balanced_weights, mix_sources
from tillhouse.llm.pii.detector import fit_detector, with_pii_spans
from tillhouse.llm.pii.examples import generate_synthetic_examples
from tillhouse.llm.runtime import stored
from tillhouse.llm.secrets.scan import (
    LEARNED_KIND,
    RULES,
    fit_formats,
    label_by_rules,
    with_secrets,
)
from tillhouse.llm.sharding import assign_hilbert_shards
from tillhouse.llm.tokens.files import read_token_documents, write_token_files
from tillhouse.llm.warc.pages import archive_pages, read_archived_pages
from tillhouse.storage.scratch import new_scratch_path

N_SHARDS = 40
SHARD_DIMENSIONS = ("source", "lang", "n_chars")
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
# Hold out a quarter of the labels from training to evaluate the classifier.
IS_HELD_OUT = "crc32(binary(string(doc_id))) % 4 <=> 2"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def train_quality_ranker(spark: SparkSession, folder: str) -> quality.QualityRanker:
    """Train the quality ranker on the labels that are not held out."""
    labels = read_table(spark, folder, "labels").filter(f"NOT {IS_HELD_OUT}")
    return quality.fit_to_labels(read_table(spark, folder, "documents"), labels)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score and predicted label."""
    ranker = train_quality_ranker(spark, folder)
    ranked = stored(
        quality.with_strength(read_table(spark, folder, "documents"), ranker).select(
            "doc_id", "strength"
        )
    )
    scored = quality.with_quality_score(
        ranked, quality.compute_quantile_threshold(ranked, ranker)
    )
    return scored.selectExpr(
        "doc_id", f"{IS_HELD_OUT} AS held_out", "score", "int(kept) AS predicted"
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to slots in 40 shards of equal row count. Identical texts with equal metadata are adjacent."""
    text_bytes_sql = "binary(coalesce(text, ''))"
    documents = read_table(spark, folder, "documents").selectExpr(
        "doc_id",
        f"length({text_bytes_sql}) + 16L AS size",
        f"crc32({text_bytes_sql}) AS text_crc32",
        *SHARD_DIMENSIONS,
    )
    return assign_hilbert_shards(
        stored(documents), SHARD_DIMENSIONS, N_SHARDS, ties=("text_crc32", "doc_id")
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "curve_index",
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's position in the most balanced source mix that can be sustained for 80% of the corpus."""
    documents = read_table(spark, folder, "documents").select("doc_id", "source")
    return mix_sources(documents, compute_balanced_weights(documents))


def warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to a WARC archive, deduplicating payloads, and list its contents."""
    path = new_scratch_path(spark)
    archive_pages(read_table(spark, folder, "pages"), path)
    return read_archived_pages(spark, path)


def token_round_trip(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token ids to compressed files, then read back each document's offset, token count and checksum."""
    path = new_scratch_path(spark)
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    write_token_files(
        read_table(spark, folder, "documents"), path, tokenizer_path, END_OF_DOCUMENT
    )
    return read_token_documents(spark, path).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Report the credentials in each document, detected by fixed rules or learned formats."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    scanned = with_secrets(documents, fit_formats(label_by_rules(documents)))
    rule_spans = F.filter("secrets", lambda span: span["kind"] != LEARNED_KIND)
    return _build_span_report(scanned, col("secrets"), rule_spans, RULES)


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each embedding's near-duplicate cluster and whether it is the representative to keep."""
    return find_embedding_components(read_table(spark, folder, "embeddings"))


def jaccard_join(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its degree in the similarity graph."""
    return find_jaccard_components(read_table(spark, folder, "documents"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's overlap with the benchmark and the benchmark items it matches."""
    annotated = with_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    return annotated.selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(hit_words)) AS n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Report the PII in each document, detected by format validation or the boosted-tree classifier."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    annotated = with_pii_spans(
        documents, fit_detector(generate_synthetic_examples(spark))
    )
    certain_spans = F.filter("personal_data", lambda span: span["certain"])
    return _build_span_report(
        annotated, col("personal_data"), certain_spans, ("email", "ip", "card", "phone")
    )


def _build_span_report(
    documents: DataFrame, all_spans: Column, base_spans: Column, kinds: Iterable[str]
) -> DataFrame:
    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("base", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return documents.withColumn("base", base_spans).select(
        "doc_id",
        *map(count_spans, kinds),
        sha2(spans.listed(col("base")), 256).alias("base_sha256"),
        spans.listed(all_spans).alias("spans"),
    )
