"""Re-Pair grammar compression of one shard of token ids.

Re-Pair (Larsson and Moffat, "Off-Line Dictionary-Based Compression", 1999) repeatedly replaces the most frequent pair
of adjacent symbols with a new nonterminal. This implementation replaces many pairs per pass; where occurrences overlap,
the more frequent pair takes priority, as in the sequential algorithm. Stored expansion lengths allow random access to
any token range.
"""

import struct
import zlib
from dataclasses import dataclass

import numpy as np

from tillhouse.llm.arrays import sizes_to_offsets

# A rule costs about three symbols to store, so it only saves space when used at least four times.
MIN_PAIR_COUNT = 4
# Compression stops after the first pass that shortens the sequence by less than this fraction.
MIN_GAIN = 0.03
EXPANSION_BATCH_SIZE = 1 << 14

MAGIC = b"RPG1"
_FILE_HEADER = struct.Struct("<4sI")  # Magic bytes and a CRC-32 of the body.
_SECTION_HEADER = struct.Struct(
    "<BQ"
)  # Byte width and count of the little-endian integers that follow.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Grammar:
    """A Re-Pair grammar. Symbol ``s`` is token ``alphabet[s]`` if in range, otherwise rule ``s - len(alphabet)``.

    Rule ``r`` produces ``lefts[r]`` followed by ``rights[r]``, which expand to ``lengths[r]`` tokens in total.
    """

    alphabet: np.ndarray
    lefts: np.ndarray
    rights: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray

    def expand(self, start: int, stop: int) -> np.ndarray:
        """Decode the tokens in ``[start, stop)``, clipped to the end. Symbols outside that range are not expanded."""
        n_terminals = len(self.alphabet)
        lengths, lefts, rights = (
            np.concatenate([np.ones(n_terminals, np.int64), values.astype(np.int64)])
            for values in (self.lengths, self.lefts, self.rights)
        )
        offsets = sizes_to_offsets(lengths.take(self.sequence)) - start
        tokens = np.empty(max(min(stop - start, offsets[-1]), 0), "<u4")
        symbol_start = np.searchsorted(offsets, 0, side="right") - 1
        symbol_stop = np.searchsorted(offsets[:-1], len(tokens))
        for batch_start in range(symbol_start, symbol_stop, EXPANSION_BATCH_SIZE):
            batch_stop = min(batch_start + EXPANSION_BATCH_SIZE, symbol_stop)
            symbols = self.sequence[batch_start:batch_stop].astype(np.int64)
            positions = offsets[batch_start:batch_stop]
            needs_clipping = offsets[batch_start] < 0 or offsets[batch_stop] > len(
                tokens
            )
            while len(symbols):
                if needs_clipping:
                    in_range = (positions < len(tokens)) & (
                        positions + lengths[symbols] > 0
                    )
                    symbols = symbols[in_range]
                    positions = positions[in_range]
                terminals = np.flatnonzero(symbols < n_terminals)
                rules = np.flatnonzero(symbols >= n_terminals)
                tokens[positions[terminals]] = self.alphabet[symbols[terminals]]
                left = lefts[symbols[rules]]
                right = rights[symbols[rules]]
                positions = positions[rules]
                symbols = np.concatenate([left, right])
                positions = np.concatenate([positions, positions + lengths[left]])
        return tokens


def compress(tokens: np.ndarray) -> Grammar:
    """Losslessly compress ``tokens`` into a grammar."""
    is_used = np.bincount(tokens) > 0
    alphabet = np.flatnonzero(is_used)
    sequence = (np.cumsum(is_used) - 1).astype(np.uint32).take(tokens)
    lengths = np.ones(len(alphabet), np.int64)
    lefts = sequence[:0]
    rights = sequence[:0]
    while len(sequence) > MIN_PAIR_COUNT:
        previous_length = len(sequence)
        sequence, left, right = _replace_frequent_pairs(sequence, len(lengths))
        lefts = np.append(lefts, left)
        rights = np.append(rights, right)
        lengths = np.append(lengths, lengths[left] + lengths[right])
        if len(sequence) > (1 - MIN_GAIN) * previous_length:
            break
    return Grammar(alphabet, lefts, rights, lengths[len(alphabet) :], sequence)


def pack(sections: list[np.ndarray]) -> bytes:
    """Serialize unsigned integer arrays to bytes, using the narrowest dtype that fits each array."""
    downcast_sections = [
        section.astype(np.min_scalar_type(section.max(initial=0)).newbyteorder("<"))
        for section in sections
    ]
    body = b"".join(
        _SECTION_HEADER.pack(section.itemsize, len(section)) + section.tobytes()
        for section in downcast_sections
    )
    return _FILE_HEADER.pack(MAGIC, zlib.crc32(body)) + body


def unpack(data: bytes) -> list[np.ndarray]:
    """Validate the magic bytes and checksum, then deserialize the arrays written by ``pack``."""
    if len(data) < _FILE_HEADER.size or _FILE_HEADER.unpack_from(data) != (
        MAGIC,
        zlib.crc32(memoryview(data)[_FILE_HEADER.size :]),
    ):
        raise ValueError("not a token shard, or a damaged one")
    sections, offset = [], _FILE_HEADER.size
    while offset < len(data):
        width, count = _SECTION_HEADER.unpack_from(data, offset)
        sections.append(
            np.frombuffer(data, f"<u{width}", count, offset + _SECTION_HEADER.size)
        )
        offset += _SECTION_HEADER.size + width * count
    return sections


def _replace_frequent_pairs(
    sequence: np.ndarray, n_symbols: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run one replacement pass and return the shortened sequence and the left and right symbols of the new rules."""
    pairs = (
        sequence[:-1].astype(np.uint32 if n_symbols < 1 << 16 else np.uint64)
        * n_symbols
        + sequence[1:]
    )
    frequent_pairs = _find_frequent_pairs(pairs)
    ranks = _ranks(pairs, frequent_pairs)
    positions = _select_non_overlapping_pairs(ranks)
    pair_indices = ranks[positions] - 1
    meets_min_count = (
        np.bincount(pair_indices, minlength=len(frequent_pairs)) >= MIN_PAIR_COUNT
    )
    selected = np.flatnonzero(meets_min_count.take(pair_indices))
    positions = positions[selected]
    nonterminals = (n_symbols + np.cumsum(meets_min_count) - 1).take(
        pair_indices[selected]
    )

    sequence[positions] = nonterminals
    keep_mask = np.ones(len(sequence), bool)
    keep_mask[positions + 1] = False
    return sequence.compress(keep_mask), *np.divmod(
        frequent_pairs[meets_min_count], n_symbols
    )


def _find_frequent_pairs(pairs: np.ndarray) -> np.ndarray:
    """Return the pairs that occur at least ``MIN_PAIR_COUNT`` times, least frequent first."""
    sorted_pairs = np.sort(pairs)
    run_starts = np.flatnonzero(np.append(True, sorted_pairs[1:] != sorted_pairs[:-1]))
    counts = np.diff(run_starts, append=len(pairs))
    frequent_runs = np.flatnonzero(counts >= MIN_PAIR_COUNT)
    return sorted_pairs[
        run_starts[frequent_runs[np.argsort(counts[frequent_runs], kind="stable")]]
    ]


def _ranks(pairs: np.ndarray, frequent_pairs: np.ndarray) -> np.ndarray:
    """Return 1-based ranks in ``frequent_pairs``, or 0 if absent. Hash collisions defer rarer pairs to a later pass."""
    bits = min(len(frequent_pairs).bit_length() + 2, 8 * pairs.itemsize)
    multiplier = _HASH_MULTIPLIER.astype(pairs.dtype)
    shift = 8 * pairs.itemsize - bits
    hash_table = np.zeros(1 << bits, np.int32)
    hash_table[frequent_pairs * multiplier >> shift] = np.arange(
        1, len(frequent_pairs) + 1
    )
    ranks = hash_table.take(pairs * multiplier >> shift)
    return ranks * (np.insert(frequent_pairs, 0, 0).take(ranks) == pairs)


def _select_non_overlapping_pairs(ranks: np.ndarray) -> np.ndarray:
    """Return positions of pairs that overlap no more frequent pair, taking alternate pairs in a run of one symbol."""
    padded = np.pad(ranks, 1)
    is_selected = (ranks > 0) & (ranks >= padded[:-2]) & (ranks >= padded[2:])
    conflicts = np.flatnonzero(is_selected[:-1] & is_selected[1:])
    is_selected[conflicts | 1] = False
    return np.flatnonzero(is_selected)
