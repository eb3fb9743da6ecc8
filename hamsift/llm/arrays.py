"""Utilities for ragged arrays within a task, stored as flat values plus row start offsets.

Offsets start at 0 and have one more entry than the number of rows.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MEGABYTE = 2**20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def count_per_row(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def slice_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split rows into consecutive slices, exceeding ``target_size`` by less than their last row."""
    bins = lengths_to_offsets(sizes)[:-1] // target_size
    starts = np.flatnonzero(np.diff(bins, prepend=-1)).tolist()
    return (slice(*bounds) for bounds in pairwise([*starts, len(sizes)]))


def unpack(
    array: pa.Array, dtype: np.typing.DTypeLike = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a string or binary array, which must not contain nulls."""
    array = array.cast(pa.large_binary())
    _, offsets, data = array.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        array.offset : array.offset + len(array) + 1
    ]
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Pack each row into a binary value, which Spark transfers much faster than a numeric array."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values).view(np.uint8))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, data]
    )


def as_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def decode_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode UTF-8 texts into code points and row offsets."""
    data, offsets = unpack(texts)
    code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
    continuation_counts = count_per_row(data & 0xC0 == 0x80, offsets)
    return code_points, offsets - lengths_to_offsets(continuation_counts)


class EncodedWords(NamedTuple):
    """Dictionary-encoded texts, with each word stored as an index into ``distinct``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array) -> EncodedWords:
    """Split texts on runs of ASCII whitespace (space, tab, LF, VT, FF and CR)."""
    word_lists = pc.ascii_split_whitespace(texts)
    encoded = word_lists.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    offsets = word_lists.offsets.to_numpy()
    is_empty = codes == encoded.dictionary.index("").as_py()
    offsets = offsets - lengths_to_offsets(count_per_row(is_empty, offsets))
    return EncodedWords(encoded.dictionary, codes[~is_empty], offsets)


def split_at_word_starts(
    data: np.ndarray, offsets: np.ndarray, is_word_start: np.ndarray
) -> EncodedWords:
    """Split texts before each byte flagged in ``is_word_start``, without dropping any bytes."""
    is_boundary = np.append(is_word_start, True)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    encoded = pack(data, boundaries).view(pa.string()).dictionary_encode()
    return EncodedWords(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.searchsorted(boundaries, offsets),
    )


class WordCache:
    """Memoizes a vectorised function for up to ``capacity`` words, without eviction."""

    def __init__(
        self, function: Callable[[pa.Array], pa.Array], capacity: int = 1_000_000
    ):
        self._function = function
        self._capacity = capacity
        self._words = pa.array([], pa.string())
        self._results = function(self._words)

    def __call__(self, distinct_words: pa.Array) -> pa.Array:
        """Return the result for each of ``distinct_words``, computing only the cache misses."""
        distinct_words = distinct_words.cast(pa.string())
        indices = (
            pc.index_in(distinct_words, self._words).fill_null(-1).to_numpy().copy()
        )
        is_new = indices < 0
        new_words = distinct_words.filter(is_new)
        indices[is_new] = len(self._words) + np.arange(len(new_words))
        results = pa.concat_arrays([self._results, self._function(new_words)])
        if len(results) <= self._capacity:
            self._words, self._results = (
                pa.concat_arrays([self._words, new_words]),
                results,
            )
        return results.take(indices)

    def joined(
        self, words: EncodedWords, dtype: np.typing.DTypeLike
    ) -> tuple[np.ndarray, np.ndarray]:
        """Concatenate the packed results for each text's words and return values and offsets."""
        values, word_offsets = unpack(self(words.distinct).take(words.codes), dtype)
        return values, word_offsets[words.offsets]
