"""Encode texts with a ``tokenizers`` file, caching results so that each distinct word is tokenized only once.

Caching is exact for tokenizers that lowercase, drop whitespace, split letters from punctuation and mark word ends.
``load_encoder`` checks the tokenizer against sample edge cases first and otherwise falls back to encoding whole texts.
"""

import string
from collections.abc import Callable
from functools import lru_cache, partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tillhouse.llm.arrays import to_list_array, sizes_to_offsets, concat_ranges
from tillhouse.llm.words import Words

# Maps an array of strings to one list of token ids per string.
Encoder = Callable[[pa.Array], pa.ListArray]

# Latin letters, which normalisation only lowercases, and punctuation that cannot start a contraction or special token.
LOWER_LETTERS = "a-zß-öø-ÿ"
UPPER_LETTERS = "A-ZÀ-ÖØ-Þ"
TRAILING_PUNCTUATION = '.,;:!?")#$%&*'
WORDS_PER_CALL = 200

_SAMPLE_TEXTS = [
    "  Hello, hello!\tDon't\nSTOP... Élan über ñandú 12.5%\r\n(x) a\vb\fc ΟΔΟΣ 日本語 <|endoftext|> ",
    "e\N{COMBINING ACUTE ACCENT} \N{COMBINING ACUTE ACCENT}",
    " ".join(
        f"A{chr(code)}b{punctuation}"
        for code in range(0xC0, 0x100)
        for punctuation in string.punctuation
    ),
]


class WordCache:
    """A word-by-word encoder with a fixed-size cache of recent words, keyed by 64-bit hash."""

    def __init__(
        self, encode_words: Encoder, slot_bits: int = 22, capacity: int = 1 << 23
    ):
        self._encode_words = encode_words
        self._shift = 64 - slot_bits
        self._capacity = capacity
        self._slots = np.zeros(
            1 << slot_bits,
            [("hash", np.uint64), ("start", np.int32), ("size", np.int32)],
        )
        self._ids = np.empty(capacity, np.int32)
        self._used = 0

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        if self._used > 0.9 * self._capacity:
            self._slots["hash"], self._used = 0, 0
        words = Words(texts, lower=False)
        hashes = words.hashes()
        entries = self._slots.take((hashes >> self._shift).view(np.int64))
        misses = np.flatnonzero(entries["hash"] != hashes)
        if len(misses):
            new_hashes, first_indices, inverse = np.unique(
                hashes[misses], return_index=True, return_inverse=True
            )
            encoded = self._encode_words(
                words.spellings(misses[first_indices]).cast(pa.string())
            )
            entries[misses] = self._remember(new_hashes, encoded)[inverse]
        sizes = entries["size"].astype(np.int64)
        return to_list_array(
            np.diff(sizes_to_offsets(sizes)[words.offsets]),
            self._ids.take(concat_ranges(entries["start"], sizes)),
        )

    def _remember(self, hashes: np.ndarray, encoded: pa.ListArray) -> np.ndarray:
        offsets = self._used + sizes_to_offsets(
            pc.list_value_length(encoded).to_numpy()
        )
        if offsets[-1] > len(self._ids):
            self._ids = np.resize(self._ids, offsets[-1])
        self._ids[self._used : offsets[-1]], self._used = encoded.flatten(), offsets[-1]
        entries = np.empty(len(hashes), self._slots.dtype)
        entries["hash"], entries["start"], entries["size"] = (
            hashes,
            offsets[:-1],
            np.diff(offsets),
        )
        self._slots[hashes >> self._shift] = entries
        return entries


@lru_cache(maxsize=1)
def load_encoder(definition: str) -> Encoder:
    """Build an encoder from a tokenizer's JSON definition. It adds no special tokens and treats null as empty text."""
    tokenizer = _load_tokenizer(definition)
    full_text_encoder = partial(_encode_each, tokenizer)
    if not getattr(tokenizer.model, "end_of_word_suffix", None) or any(
        not token.special for token in tokenizer.get_added_tokens_decoder().values()
    ):
        return full_text_encoder
    piece_encoder = WordCache(_PieceEncoder(definition))
    sample = pa.array(_SAMPLE_TEXTS)
    word_encoder = WordCache(lambda words: piece_encoder(_normalize_words(words)))
    return (
        word_encoder
        if word_encoder(sample).equals(full_text_encoder(sample))
        else full_text_encoder
    )


class _PieceEncoder:
    """An encoder that batches plain lowercase words, skipping normalisation, and encodes other pieces individually."""

    def __init__(self, definition: str):
        self._tokenizer = _load_tokenizer(definition)
        self._for_stems = _load_tokenizer(definition)
        self._for_stems.normalizer = None
        suffix = self._tokenizer.model.end_of_word_suffix
        vocabulary = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.endswith(suffix)
            ]
        ] = True

    def __call__(self, pieces: pa.Array) -> pa.ListArray:
        is_stem = np.asarray(pc.match_substring_regex(pieces, f"^[{LOWER_LETTERS}]+$"))
        stems = pieces.filter(is_stem).to_numpy(zero_copy_only=False)
        batches = [
            " ".join(stems[start : start + WORDS_PER_CALL])
            for start in range(0, len(stems), WORDS_PER_CALL)
        ]
        stem_ids = (
            _encode_each(self._for_stems, pa.array(batches, pa.string()))
            .flatten()
            .to_numpy()
        )
        sizes = np.diff(np.flatnonzero(self._ends_word[stem_ids]), prepend=-1)
        if len(sizes) != len(stems):
            return _encode_each(self._tokenizer, pieces)
        non_stem_ids = _encode_each(self._tokenizer, pieces.filter(~is_stem))
        combined_ids = pa.concat_arrays([non_stem_ids, to_list_array(sizes, stem_ids)])
        return combined_ids.take(np.argsort(np.argsort(is_stem, kind="stable")))


def _load_tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _encode_each(tokenizer: Tokenizer, texts: pa.Array) -> pa.ListArray:
    # Encode one text per call so that the library uses only the single core Spark allocated to this task.
    ids = [
        tokenizer.encode_batch_fast([text or ""], add_special_tokens=False)[0].ids
        for text in texts.to_pylist()
    ]
    return to_list_array(
        list(map(len, ids)), np.fromiter(chain.from_iterable(ids), np.int32)
    )


def _normalize_words(words: pa.Array) -> pa.Array:
    """Rewrite ``Word,`` as ``word ,`` so that all forms of a word share one encoding. Other words are unchanged."""
    is_plain = pc.match_substring_regex(
        words, f"^[{LOWER_LETTERS}{UPPER_LETTERS}]+[{TRAILING_PUNCTUATION}]*$"
    )
    lowered = pc.utf8_lower(words)
    letters = string.ascii_lowercase + "".join(map(chr, range(0xDF, 0x100)))
    stems = pc.ascii_rtrim(lowered, TRAILING_PUNCTUATION)
    punctuation = pc.utf8_ltrim(lowered, letters)
    return pc.if_else(
        is_plain, pc.binary_join_element_wise(stems, punctuation, " "), words
    )
