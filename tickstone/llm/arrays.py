"""Flat NumPy views of Arrow text batches, for vectorized processing without per-word loops."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Working arrays use tens of bytes per byte of text; this slice size keeps them close to CPU cache size.
SLICE_BYTES = 1 << 20

_IS_ASCII_ALPHANUMERIC = np.array([bytes([byte]).isalnum() for byte in range(256)])


def flatten(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the ``len(texts) + 1`` offsets that delimit them."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def cut(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy binary array of the bytes between consecutive ``offsets``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit consecutive segments of the given lengths."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of ``counts[i]`` consecutive integers starting at each ``starts[i]``."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers or booleans in each segment. Empty segments sum to 0."""
    return np.diff(counts_to_offsets(values)[offsets])


def build_list_array(offsets: np.ndarray, **fields: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow array with one list of structs per segment."""
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(list(fields.values()), list(fields))
    )


def slice_by_bytes(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Return consecutive slices of similar byte size, each at most ``target_bytes`` plus the length of one text."""
    return slice_by_weight(pc.binary_length(texts).to_numpy() + 1, target_bytes)


def slice_by_weight(weights: np.ndarray, target_weight: int) -> Iterator[slice]:
    """Split positive ``weights`` into consecutive slices of similar total, each at most ``target_weight`` plus one weight."""
    offsets = counts_to_offsets(weights)
    split_points = np.linspace(0, offsets[-1], -(-offsets[-1] // target_weight) + 1)
    return (
        slice(start, end)
        for start, end in pairwise(
            np.unique(np.searchsorted(offsets, split_points)).tolist()
        )
    )


def split_batches(
    batches: Iterator[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split Spark's record batches, which are sized by row count, by the byte size of their ``text`` column."""
    for batch in batches:
        release_memory()
        yield from (
            batch[row_slice]
            for row_slice in slice_by_bytes(batch["text"], target_bytes)
        )
    release_memory()


def release_memory() -> None:
    """Return freed memory to the OS. Workers are reused across tasks, and their allocators would retain peak memory."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts. Text ``i`` has the words at indices ``bounds[i]:bounds[i + 1]``.

    ``starts`` and ``ends`` are offsets into the concatenated bytes returned by :func:`flatten`.
    """

    strings: pa.Array
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def between_blanks(cls, texts: pa.Array) -> Words:
        """Tokenize on ASCII whitespace: space, tab, line feed, vertical tab, form feed and carriage return."""
        data, text_offsets = flatten(texts)
        return cls.where(~is_ascii_whitespace(data), data, text_offsets)

    @classmethod
    def where(
        cls, word_mask: np.ndarray, data: np.ndarray, text_offsets: np.ndarray
    ) -> Words:
        """Tokenize each text into contiguous runs of bytes where ``word_mask`` is true."""
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = word_mask[1:] != word_mask[:-1]
        is_boundary[text_offsets] = True
        offsets = np.flatnonzero(is_boundary)
        word_indices = np.flatnonzero(word_mask[offsets[:-1]])
        starts = offsets[word_indices]
        return cls(
            cut(data, offsets).take(word_indices),
            starts,
            offsets[word_indices + 1],
            np.searchsorted(starts, text_offsets),
        )

    def numbered(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, returning their indices and the dictionary of distinct words."""
        encoded = self.strings.dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary


def is_ascii_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are ASCII whitespace."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def is_ascii_alphanumeric(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are ASCII letters or digits."""
    return _IS_ASCII_ALPHANUMERIC[data]


def is_code_point_start(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 bytes that start a code point."""
    return (data & 0xC0) != 0x80


def code_points(data: np.ndarray) -> np.ndarray:
    """Decode UTF-8 bytes into an array of code points."""
    return np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
