"""NumPy helpers shared by the operators' executor-side code."""

import numpy as np
import pyarrow as pa


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def local_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the concatenation of ``0, 1, ..., size - 1`` for each size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def merge_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open ranges and return them in ascending order."""
    if len(starts) == 0:
        return starts, stops
    starts, stops = np.sort(starts), np.sort(stops)
    has_gap = starts[1:] > stops[:-1]
    return starts[np.append(True, has_gap)], stops[np.append(has_gap, True)]


def expand_ranges(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Expand half-open ranges into a flat array of the positions they contain."""
    return np.repeat(starts, stops - starts) + local_indices(stops - starts)


def first_occurrence_indices(items: np.ndarray) -> np.ndarray:
    """Map each scalar, record or matrix row to the index of the first byte-identical item."""
    if len(items) == 0:
        return np.zeros(0, np.int64)
    binary_type = pa.binary(items.nbytes // len(items))
    values = pa.Array.from_buffers(
        binary_type, len(items), [None, pa.py_buffer(items.tobytes())]
    )
    codes = values.dictionary_encode().indices.to_numpy()
    first_indices = np.full(codes.max() + 1, len(items))
    np.minimum.at(first_indices, codes, np.arange(len(items)))
    return first_indices[codes]


def is_first_occurrence(items: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first occurrence of each distinct item."""
    return first_occurrence_indices(items) == np.arange(len(items))


def count_occurrences(
    items: np.ndarray, weights: np.ndarray | None = None
) -> np.ndarray:
    """Return each item's number of occurrences, or their total weight if ``weights`` is given."""
    first_indices = first_occurrence_indices(items)
    return np.bincount(first_indices, weights)[first_indices]


def make_records(dtype: np.dtype, *fields: np.ndarray) -> np.ndarray:
    """Build a structured array of the given dtype from one array per field."""
    result = np.empty(len(fields[0]), dtype)
    for name, values in zip(dtype.names, fields, strict=True):
        result[name] = values
    return result
