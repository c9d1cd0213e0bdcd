"""Write a corpus as Re-Pair compressed token ids, and read it back in full or by token range.

The output folder contains ``data/*.rpg`` and a Parquet ``index``. Each data file is a sequence of shards, each with its
own grammar and these sections: document ids, their null mask, document lengths, then the grammar's alphabet, left
symbols, right symbols, expansion lengths and sequence. The index records each shard's location and starting token
offset in the corpus. It is written last and references only files from successful task attempts.
"""

from collections.abc import Iterator
from functools import partial
from itertools import chain
from pathlib import Path
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, least, lit

from tillhouse.llm.arrays import sizes_to_offsets, iter_batch_slices
from tillhouse.llm.ordering import with_exclusive_prefix_sum
from tillhouse.llm.runtime import ship_library, stored
from tillhouse.llm.stores import resolve_filesystem
from tillhouse.llm.tokens.encoder import Encoder, load_encoder
from tillhouse.llm.tokens.grammar import Grammar, compress, pack, unpack
from tillhouse.storage.files import HadoopFileSystem

SHARDS_PER_READER = 64
_SHARD_INDEX_SCHEMA = "part long, file string, offset long, n_bytes long, n_documents long, n_tokens long, n_rules long"


def write_token_files(
    documents: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    shard_tokens: int = 1 << 19,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Tokenize each document in full, append ``end_id``, and write the tokens to a new folder in document id order.

    Each shard holds whole documents totalling about ``shard_tokens`` tokens. Null or empty text produces only the end
    id. Rows with a null id sort first, and rows with the same id are ordered by text. Other columns are ignored, and
    empty input produces an empty index.
    """
    spark = documents.sparkSession
    filesystem = HadoopFileSystem(spark, path)
    if filesystem.exists(f"{path}/index"):
        raise FileExistsError(f"{path} already holds token files")
    ship_library(spark)
    filesystem.make_folder(f"{path}/data")
    definition = spark.sparkContext.broadcast(Path(tokenizer_file).read_text("utf-8"))
    write_partition = partial(
        _write_part,
        filesystem.qualified(f"{path}/data"),
        definition,
        end_id,
        shard_tokens,
    )
    texts = documents.select(
        col(id_col).cast("long").alias("id"), col(text_col).cast("string").alias("text")
    )
    shards = stored(
        texts.repartitionByRange("id")
        .sortWithinPartitions("id", "text")
        .mapInArrow(write_partition, _SHARD_INDEX_SCHEMA)
    )
    with_exclusive_prefix_sum(
        shards, "start", ["part", "offset"], col("n_tokens")
    ).write.parquet(f"{path}/index")


def read_token_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` offset, ``n_tokens`` and ``ids`` (little-endian 32-bit integers)."""
    ship_library(spark)
    index = spark.read.parquet(f"{path}/index")
    n_tasks = max(
        index.count() // SHARDS_PER_READER, spark.sparkContext.defaultParallelism
    )
    read_partition = partial(
        _read_documents, HadoopFileSystem(spark, path).qualified(f"{path}/data")
    )
    return index.repartition(n_tasks).mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def read_token_range(
    spark: SparkSession, path: str, start: int, stop: int
) -> DataFrame:
    """Read the corpus tokens in ``[start, stop)`` as one row of ``start`` and ``ids`` per overlapping shard.

    Only those shards are read, and only the rules that cover the range are expanded.
    """
    ship_library(spark)
    folder = HadoopFileSystem(spark, path).qualified(f"{path}/data")

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_start, _, _, grammar in _load_shards(folder, batches):
            ids = grammar.expand(max(start - shard_start, 0), stop - shard_start)
            yield pa.record_batch(
                {"start": [max(start, shard_start)], "ids": [ids.astype(np.int32)]}
            )

    overlaps_range = greatest("start", lit(start)) < least(
        col("start") + col("n_tokens"), lit(stop)
    )
    return (
        spark.read.parquet(f"{path}/index")
        .filter(overlaps_range)
        .mapInArrow(read_partition, "start long, ids array<int>")
    )


def _write_part(
    folder: str,
    definition: Broadcast,
    end_id: int,
    shard_tokens: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if (first_batch := next(batches, None)) is None:
        return
    partition_id = TaskContext.get().partitionId()
    filename = f"tokens-{partition_id:06d}-{uuid4().hex}.rpg"
    filesystem, path = resolve_filesystem(f"{folder}/{filename}")
    with filesystem.open_output_stream(path, compression=None) as file:
        for shard in _encode_shards(
            chain([first_batch], batches), load_encoder(definition.value), shard_tokens
        ):
            lengths = shard["ids"].value_lengths().to_numpy()
            tokens = np.insert(
                shard["ids"].flatten().to_numpy(), np.cumsum(lengths), end_id
            )
            grammar, offset = compress(tokens), file.tell()
            doc_ids = shard["id"].fill_null(0).to_numpy().view(np.uint64)
            is_null = np.asarray(shard["id"].is_null(), np.uint8)
            n_bytes = file.write(
                pack([doc_ids, is_null, lengths + 1, *vars(grammar).values()])
            )
            location = {
                "part": partition_id,
                "file": filename,
                "offset": offset,
                "n_bytes": n_bytes,
            }
            counts = {
                "n_documents": len(shard),
                "n_tokens": len(tokens),
                "n_rules": len(grammar.lefts),
            }
            yield pa.RecordBatch.from_pylist([location | counts])


def _encode_shards(
    batches: Iterator[pa.RecordBatch], encode: Encoder, shard_tokens: int
) -> Iterator[pa.RecordBatch]:
    """Encode documents and group them into shards, flushing each once it reaches ``shard_tokens`` tokens."""
    buffer, n_tokens = [], 0
    for chunk in (
        batch[batch_slice]
        for batch in batches
        for batch_slice in iter_batch_slices(batch["text"], shard_tokens)
    ):
        ids = encode(chunk["text"])
        buffer.append(pa.record_batch({"id": chunk["id"], "ids": ids}))
        n_tokens += len(ids.values) + len(ids)
        if n_tokens >= shard_tokens:
            yield pa.concat_batches(buffer)
            buffer, n_tokens = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _load_shards(
    folder: str, index: Iterator[pa.RecordBatch]
) -> Iterator[tuple[int, pa.Array, np.ndarray, Grammar]]:
    """Yield the start offset, document ids, document lengths and grammar of each shard in ``index``."""
    filesystem, path = resolve_filesystem(folder)
    for shard in chain.from_iterable(batch.to_pylist() for batch in index):
        with filesystem.open_input_file(f"{path}/{shard['file']}") as file:
            raw_doc_ids, is_null, lengths, *grammar_arrays = unpack(
                file.read_at(shard["n_bytes"], shard["offset"])
            )
        doc_ids = pa.array(raw_doc_ids.astype(np.int64), mask=is_null.astype(bool))
        yield shard["start"], doc_ids, lengths.astype(np.int64), Grammar(
            *grammar_arrays
        )


def _read_documents(
    folder: str, index: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for start, doc_ids, lengths, grammar in _load_shards(folder, index):
        offsets = sizes_to_offsets(lengths)
        buffers = [
            None,
            pa.py_buffer(4 * offsets),
            pa.py_buffer(grammar.expand(0, offsets[-1])),
        ]
        ids = pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers).cast(
            pa.binary()
        )
        yield pa.record_batch(
            {
                "doc_id": doc_ids,
                "start": start + offsets[:-1],
                "n_tokens": lengths,
                "ids": ids,
            }
        )
