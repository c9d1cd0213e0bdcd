"""Vectorized word tokenization and hashing for batches of texts, without allocating a Python object per word."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.arrays import (
    sizes_to_offsets,
    concat_ranges,
    splitmix64,
    sorted_distinct,
)

SPACE = ord(" ")
WHITESPACE = b" \t\n\v\f\r"

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Words:
    """A tokenized batch of texts, with words indexed consecutively across the batch. Null texts have no words.

    Texts are split on the ASCII ``separators``; ``lower`` lowercases A-Z only. The word indices of text ``t`` run
    from ``offsets[t]`` (inclusive) to ``offsets[t + 1]`` (exclusive).
    """

    def __init__(
        self, texts: pa.Array, separators: bytes = WHITESPACE, lower: bool = True
    ):
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        translation_table = bytes.maketrans(separators, b" " * len(separators))
        translation_table = translation_table.lower() if lower else translation_table
        # Pad the buffer so that an 8-byte read from any position in a word stays in bounds.
        self._data = b" ".join(
            [b"", *texts.to_numpy(zero_copy_only=False), b" " * 8]
        ).translate(translation_table)
        in_word = np.frombuffer(self._data, np.uint8) != SPACE
        self._edges = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self._starts = self._edges[::2]
        self.sizes = self._edges[1::2] - self._starts
        self.offsets = (
            np.searchsorted(
                self._edges,
                sizes_to_offsets(pc.binary_length(texts).to_numpy() + 1) + 1,
            )
            // 2
        )
        self.counts = np.diff(self.offsets)

    def __len__(self) -> int:
        return len(self.sizes)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each selected word."""
        return np.searchsorted(self.offsets, word_indices, side="right") - 1

    def initials(self) -> np.ndarray:
        """Return the first byte of every word."""
        return np.frombuffer(self._data, np.uint8)[self._starts]

    def spellings(self, word_indices: np.ndarray) -> pa.Array:
        """Return the bytes of each selected word."""
        buffers = [None, pa.py_buffer(self._edges), pa.py_buffer(self._data)]
        words_and_separators = pa.Array.from_buffers(
            pa.large_binary(), max(len(self._edges) - 1, 0), buffers
        )
        return words_and_separators.take(2 * word_indices)

    def hashes(self, word_indices: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Return a 64-bit hash of each selected word, computed over all its bytes in 8-byte chunks."""
        starts = self._starts[word_indices]
        sizes = self.sizes[word_indices]
        uint64_view = np.ndarray(len(self._data) - 7, "<u8", self._data, strides=(1,))
        hashes = splitmix64(
            uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]
        ) + sizes.astype(np.uint64)
        long_indices = np.flatnonzero(sizes > 8)
        if len(long_indices):
            num_extra_chunks = (sizes[long_indices] - 1) // 8
            chunk_to_word = np.repeat(long_indices, num_extra_chunks)
            chunk_offsets = 8 * concat_ranges(
                np.ones_like(num_extra_chunks), num_extra_chunks
            )
            chunks = (
                uint64_view[starts[chunk_to_word] + chunk_offsets]
                & _LOW_BYTE_MASKS[np.minimum(sizes[chunk_to_word] - chunk_offsets, 8)]
            )
            chunk_hashes = splitmix64(
                splitmix64(chunks) + chunk_offsets.astype(np.uint64)
            )
            hashes[long_indices] += np.add.reduceat(
                chunk_hashes, sizes_to_offsets(num_extra_chunks)[:-1]
            )
        return hashes

    def phrase_hashes(self, start_indices: np.ndarray, ngram_size: int) -> np.ndarray:
        """Return a 64-bit hash of the n-gram at each start index, reading only the words in those n-grams."""
        hash_columns = self.hashes(
            (np.arange(ngram_size)[:, None] + start_indices).ravel()
        ).reshape(ngram_size, len(start_indices))
        return _combine_hashes(hash_columns, len(start_indices))


def shingle_sets(
    word_hashes: np.ndarray, offsets: np.ndarray, ngram_size: int
) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of each text's shingles of ``ngram_size`` words.

    A text with fewer words produces a single shingle of all its words. A text with no words produces none.
    """
    num_shingles = max(len(word_hashes) - ngram_size + 1, 0)
    shingle_hashes = _combine_hashes(
        (word_hashes[shift : shift + num_shingles] for shift in range(ngram_size)),
        num_shingles,
    )
    return [
        (
            sorted_distinct(shingle_hashes[start : end - ngram_size + 1])
            if end - start >= ngram_size
            else _combine_hashes(word_hashes[start:end, None], min(end - start, 1))
        )
        for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist())
    ]


def _combine_hashes(hash_columns, num_sequences: int) -> np.ndarray:
    """Compute an order-sensitive hash of each word sequence, given one column of word hashes per position."""
    combined = np.zeros(num_sequences, np.uint64)
    for column in hash_columns:
        combined *= _HASH_MULTIPLIER
        combined += column
    return splitmix64(combined)
