"""Build sharded training data: quality filtering, near-deduplication, decontamination, source mixing and sharding.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the ``documents``, ``labels``
and ``benchmark`` tables. Every stage except the last only filters ``docs``, preserving all input columns regardless
of their names. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import count, desc, expr, row_number, struct, to_json

from tillhouse.llm import quality
from tillhouse.llm.decontamination import with_contamination
from tillhouse.llm.jaccard import find_jaccard_components
from tillhouse.llm.mixing import compute_balanced_weights, mix_sources
from tillhouse.llm.queries import (
    N_SHARDS,
    SHARD_DIMENSIONS,
    train_quality_ranker,
    read_table,
)
from tillhouse.llm.runtime import stored
from tillhouse.llm.sharding import assign_hilbert_shards
from tillhouse.storage.scratch import releasing_scratch


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents the quality classifier rejects, including null and blank texts. Equal texts get equal results."""
    ranker = train_quality_ranker(spark, sf_dir)
    ranked = quality.with_strength(_nest_document(docs, "text"), ranker)
    return (
        quality.with_quality_score(
            ranked, quality.compute_quantile_threshold(ranked, ranker)
        )
        .filter("kept")
        .select("document.*")
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ``doc_id`` in each near-duplicate cluster. Each null or blank text is its own cluster.

    Rows with a null id cannot represent a cluster and are dropped. For duplicate ids, the text that sorts last is kept.
    """
    grouped_by_id = (
        find_jaccard_components(docs).filter("doc_id IS NOT NULL").groupBy("doc_id")
    )
    keep_flags = stored(
        grouped_by_id.agg(
            expr("bool_and(doc_id = component_id) AS kept"), count("*").alias("n_rows")
        )
    )
    docs_with_id = _nest_document(docs, "doc_id").filter("doc_id IS NOT NULL")
    deduplicated = docs_with_id.join(
        keep_flags.filter("NOT kept OR n_rows > 1").hint("shuffle_hash"),
        "doc_id",
        "anti",
    )
    duplicate_ids = keep_flags.filter("kept AND n_rows > 1")
    if not duplicate_ids.isEmpty():
        rank = row_number().over(
            Window.partitionBy("doc_id").orderBy(
                desc("document.text"), to_json("document")
            )
        )
        duplicates = docs_with_id.join(duplicate_ids, "doc_id", "semi")
        deduplicated = deduplicated.unionByName(
            duplicates.withColumn("rank", rank).filter("rank = 1").drop("rank")
        )
    return deduplicated.select("document.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% of their words in benchmark passages. Null and blank texts are kept."""
    flagged = with_contamination(
        _nest_document(docs, "text"), read_table(spark, sf_dir, "benchmark")
    )
    return flagged.filter("NOT contaminated").select("document.*")


def mix_evenly(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample to the most balanced source mix that keeps about 80% of rows or more. Null is its own source."""
    mixed = mix_sources(
        _nest_document(docs, "doc_id", "source"), compute_balanced_weights(docs)
    )
    return mixed.filter("in_mix").select("document.*")


def cut_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or replace the ``curve_index``, ``shard`` and ``slot`` columns. Null metadata sorts first."""
    return assign_hilbert_shards(docs, SHARD_DIMENSIONS, N_SHARDS)


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_contaminated),
    ("source_mix", mix_evenly),
    ("sharding", cut_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each result is written to Parquet and read back for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    with releasing_scratch(spark, keep_last=True):
        for _, stage in STAGES:
            docs = stored(stage(spark, docs, sf_dir))
    return docs


def _nest_document(docs: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` plus the full row as a ``document`` struct, so operators cannot overwrite input columns."""
    return docs.select(*columns, struct("*").alias("document"))
