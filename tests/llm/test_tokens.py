import os
import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    generate_text,
    read_sample_rows,
)
from tests.support import create_df, sample_dir
from tillhouse.llm import queries
from tillhouse.llm.tokens.encoder import WordCache, load_encoder
from tillhouse.llm.tokens.files import (
    read_token_documents,
    read_token_range,
    write_token_files,
)
from tillhouse.llm.tokens.grammar import Grammar, compress, pack, unpack


def get_tokenizer_path(name: str = queries.TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def get_reference_encodings(
    texts: list, name: str = queries.TOKENIZER_FILE
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@settings(database=None, deadline=None, max_examples=200)
@given(
    st.lists(
        st.tuples(
            st.lists(st.sampled_from([0, 1, 2, 70_000]), max_size=6), st.integers(1, 40)
        )
    ),
    st.data(),
)
def test_grammar_round_trips_arbitrary_token_ranges(runs, data):
    tokens = np.array(
        [token for phrase, repeats in runs for token in phrase * repeats], np.int64
    )
    grammar = Grammar(*unpack(pack(list(vars(compress(tokens)).values()))))
    start, stop = (data.draw(st.integers(0, len(tokens) + 2)) for _ in range(2))
    assert grammar.expand(0, len(tokens)).tolist() == tokens.tolist()
    assert grammar.expand(start, stop).tolist() == tokens[start:stop].tolist()


def test_compresses_repeated_sequences_with_large_vocabulary():
    tokens = np.tile(np.random.default_rng(0).permutation(80_000), 12)
    grammar = compress(tokens)
    assert (
        len(grammar.sequence) < len(tokens) / 100
        and (grammar.expand(0, len(tokens)) == tokens).all()
    )


def test_unpack_rejects_corrupt_shard():
    packed = pack([np.arange(10)])
    # Deliberately corrupted for the test.
    for corrupt_data in (packed[:-1], packed[:-1] + b"\xff", b""):
        with pytest.raises(ValueError, match="damaged"):
            unpack(corrupt_data)


@pytest.mark.parametrize(
    "name, by_words", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_encoder_matches_reference_tokenizer(name, by_words):
    rng = random.Random(0)
    fragments = [
        *"aAbJÉéßÿÞ×İΣ日😀's.,!?<|>#\"(9 \t\n\v\f\r\0\x1c\x85\xa0",
        "'ll",
        "</w>",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]
    fragments += [
        "\N{COMBINING ACUTE ACCENT}",
        "\N{COMBINING CARON}",
        "\N{LINE SEPARATOR}",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randint(1, 12))) for _ in range(20_000)),
    ]
    encode = load_encoder(Path(get_tokenizer_path(name)).read_text("utf-8"))
    assert isinstance(encode, WordCache) == by_words
    assert encode(pa.array(texts)).to_pylist() == get_reference_encodings(texts, name)


def test_word_cache_stays_correct_after_eviction():
    def encode_as_bytes(words: pa.Array) -> pa.Array:
        return pa.array([list(word.encode()) for word in words.to_pylist()])

    cache = WordCache(encode_as_bytes, slot_bits=4, capacity=200)
    for seed in range(30):
        text = generate_text(seed % 7, 3 * seed)
        assert cache(pa.array([text, None])).to_pylist() == [
            list(text.replace(" ", "").encode()),
            [],
        ]


def test_token_files_round_trip_and_support_random_access(spark, tmp_path):
    rows = [
        (None, "no id"),
        (-5, "b"),
        (0, "a"),
        (0, "a"),
        (0, "c"),
        *enumerate(EDGE_CASE_TEXTS, start=1),
    ]
    rows += [(2**40 + seed, generate_text(seed % 9, 300)) for seed in range(60)]
    shuffled = random.Random(0).sample(rows, len(rows))
    docs = create_df(spark, shuffled, "doc_id long, text string").withColumn(
        "id", lit("x")
    )
    path = str(tmp_path / "token files")
    write_token_files(docs, path, get_tokenizer_path(), end_id=1, shard_tokens=5000)
    expected = [
        [*ids, 1] for ids in get_reference_encodings([text for _, text in rows])
    ]
    actual = read_token_documents(spark, path).orderBy("start").collect()
    assert [(row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in actual] == [
        (doc_id, ids) for (doc_id, _), ids in zip(rows, expected)
    ]
    stream = [token for ids in expected for token in ids]
    for start, stop in [
        (0, 1),
        (9, 9),
        (len(stream) - 20_000, len(stream) - 7),
        (len(stream) - 3, len(stream) + 9),
    ]:
        chunks = sorted(read_token_range(spark, path, start, stop).collect())
        assert [token for chunk in chunks for token in chunk.ids] == stream[start:stop]
    with pytest.raises(FileExistsError):
        write_token_files(docs, path, get_tokenizer_path(), end_id=1)


def test_empty_input(spark, tmp_path):
    write_token_files(
        documents(spark, []), str(tmp_path), get_tokenizer_path(), end_id=1
    )
    assert read_token_documents(spark, str(tmp_path)).collect() == []


def test_token_round_trip_query_matches_reference_tokenizer(spark):
    rows = sorted(read_sample_rows("documents"), key=lambda row: row["doc_id"])
    expected = {}
    start = 0
    for row, ids in zip(rows, get_reference_encodings([row["text"] for row in rows])):
        expected[row["doc_id"]] = (
            start,
            len(ids) + 1,
            zlib.crc32(np.array([*ids, 1], "<u4")),
        )
        start += len(ids) + 1
    assert (
        index_by_id(queries.token_round_trip(spark, sample_dir("sf0.01"))) == expected
    )
