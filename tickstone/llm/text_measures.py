"""Text metrics used by quality rules. Each takes a batch of texts and returns one integer per text."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickstone.llm import arrays
from tickstone.llm.arrays import Words

# Characters that are common in markup, tables and spam, and rare in prose.
SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8


def n_words(texts: pa.Array) -> np.ndarray:
    """Count words delimited by ASCII whitespace."""
    return np.diff(Words.between_blanks(texts).bounds)


def n_distinct_words(texts: pa.Array) -> np.ndarray:
    """Count distinct words using exact, case-sensitive comparison."""
    words = Words.between_blanks(texts)
    sorted_keys = np.sort(
        arrays.offsets_to_segment_ids(words.bounds) << 32 | words.numbered()[0]
    )
    return _count_flags_per_text(np.diff(sorted_keys, prepend=-1) > 0, words.bounds)


def n_capitals(texts: pa.Array) -> np.ndarray:
    """Count uppercase ASCII letters."""
    data, bounds = arrays.flatten(texts)
    return _count_flags_per_text((data >= ord("A")) & (data <= ord("Z")), bounds)


def n_code_points(texts: pa.Array) -> np.ndarray:
    """Count code points, including whitespace."""
    data, bounds = arrays.flatten(texts)
    return np.diff(bounds) - _count_flags_per_text(
        ~arrays.is_code_point_start(data), bounds
    )


def word_chars(texts: pa.Array) -> np.ndarray:
    """Count code points, excluding ASCII whitespace."""
    data, bounds = arrays.flatten(texts)
    return np.diff(bounds) - _count_flags_per_text(
        arrays.is_ascii_whitespace(data) | ~arrays.is_code_point_start(data), bounds
    )


def n_symbols(texts: pa.Array, symbols: bytes = SYMBOLS) -> np.ndarray:
    """Count occurrences of the ASCII characters in ``symbols``."""
    data, bounds = arrays.flatten(texts)
    return _count_flags_per_text(np.isin(np.arange(256), list(symbols))[data], bounds)


def n_lines(texts: pa.Array) -> np.ndarray:
    """Count non-blank lines. Only a line feed ends a line."""
    return np.bincount(_split_nonblank_lines(texts)[1], minlength=len(texts))


def n_dup_lines(texts: pa.Array) -> np.ndarray:
    """Count non-blank lines that exactly duplicate an earlier line in the same text."""
    lines, text_ids = _split_nonblank_lines(texts)
    _, first_indices = np.unique(
        text_ids << 32 | lines.dictionary_encode().indices.to_numpy(), return_index=True
    )
    return np.bincount(np.delete(text_ids, first_indices), minlength=len(texts))


def n_shouted_words(texts: pa.Array) -> np.ndarray:
    """Count all-caps words: those with at least one uppercase letter and no lowercase letters."""
    words = Words.between_blanks(texts)
    return _count_flags_per_text(
        pc.utf8_is_upper(words.strings.view(pa.large_string())).to_numpy(False),
        words.bounds,
    )


def n_stuttered_words(texts: pa.Array) -> np.ndarray:
    """Count words that repeat the immediately preceding word."""
    words = Words.between_blanks(texts)
    text_ids = arrays.offsets_to_segment_ids(words.bounds)
    is_repeated = pc.equal(words.strings[1:], words.strings[:-1]).to_numpy(False) & (
        text_ids[1:] == text_ids[:-1]
    )
    return np.bincount(text_ids[1:][is_repeated], minlength=len(texts))


def n_repeat_words(texts: pa.Array) -> np.ndarray:
    """Count words covered by n-grams of :data:`REPEAT_WINDOW` words that occur more than once in the same text.

    N-grams are compared exactly using prefix doubling: an n-gram can repeat only if both of its halves do,
    and it is identified by the pair of their ids.
    """
    words = Words.between_blanks(texts)
    text_ids = arrays.offsets_to_segment_ids(words.bounds)
    starts, ngram_ids = _find_repeated_keys(
        np.arange(len(text_ids)), text_ids << 32 | words.numbered()[0]
    )
    width = 1
    while width < REPEAT_WINDOW:
        step = min(width, REPEAT_WINDOW - width)
        id_by_start = np.full(len(text_ids) + step, -1)
        id_by_start[starts] = ngram_ids
        valid = (id_by_start[starts + step] >= 0) & (
            starts + step < words.bounds[text_ids[starts] + 1]
        )
        starts, ngram_ids = _find_repeated_keys(
            starts[valid], ngram_ids[valid] << 32 | id_by_start[starts[valid] + step]
        )
        width += step
    covered = np.zeros(len(text_ids), bool)
    for offset in range(REPEAT_WINDOW):
        covered[starts + offset] = True
    return _count_flags_per_text(covered, words.bounds)


def _find_repeated_keys(
    starts: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start positions whose key occurs more than once, and a compact integer id for each key."""
    _, key_ids, counts = np.unique(keys, return_inverse=True, return_counts=True)
    is_repeated = counts[key_ids] > 1
    return starts[is_repeated], key_ids[is_repeated]


def _count_flags_per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(np.flatnonzero(flags), bounds))


def _split_nonblank_lines(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the non-blank lines and the index of the text each line belongs to."""
    line_lists = pc.split_pattern(texts, "\n")
    lines = line_lists.flatten()
    is_nonblank = pc.binary_length(pc.ascii_trim_whitespace(lines)).to_numpy() > 0
    return (
        lines.filter(is_nonblank),
        arrays.offsets_to_segment_ids(line_lists.offsets.to_numpy())[is_nonblank],
    )
