"""NumPy and Arrow helpers for vectorised batch processing."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash of unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive slices of the given sizes, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, start + 1, ..., start + size - 1`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Equivalent to ``np.unique``, but several times faster for hashes."""
    values = np.sort(values)
    is_first = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_first[1:])
    return values[is_first]


def to_list_array(
    sizes: Sequence[int] | np.ndarray, values: np.ndarray | pa.Array
) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given sizes."""
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )


def to_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert lists of ``width`` numbers to a float64 matrix with one row per list."""
    return np.asarray(pc.list_flatten(lists), np.float64).reshape(len(lists), width)


def iter_batch_slices(texts: pa.Array, max_bytes: int = 1 << 19) -> Iterator[slice]:
    """Split a batch at text boundaries into slices of about ``max_bytes``, to bound memory use for any batch size."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    boundaries = [
        0,
        *(
            np.flatnonzero(np.diff(sizes_to_offsets(sizes)[:-1] // max_bytes)) + 1
        ).tolist(),
        len(texts),
    ]
    return map(slice, boundaries, boundaries[1:])
