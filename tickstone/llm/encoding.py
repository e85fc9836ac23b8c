"""Tokenise Arrow batches with a pretrained vocabulary, in segments of bounded size.

Texts are split before the last whitespace character preceding each word, and between a word and its trailing
punctuation, which also splits minified code, Base64, Chinese and Japanese. Common pre-tokenisers already end a
token at these positions, so concatenating the segments' token ids gives the ids of the whole text. This allows
batches of equal byte size regardless of text length, and each distinct segment only needs encoding once.

Segments that are still long, such as hex dumps, are also split after a letter or digit wherever probing shows that
the pre-tokeniser ends a word. Only a single pre-token, such as a genome sequence, has to be encoded whole.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from itertools import pairwise, product
from pathlib import Path
from string import ascii_letters, digits, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tickstone.llm import arrays

BATCH_BYTES = 2 << 20

# Limits for the per-worker token id cache: maximum number of segments and maximum bytes per segment.
_REMEMBERED_PIECES = 1_000_000
_REMEMBERED_BYTES = 32
_BYTES_PER_CALL = 4096
_BYTES_PER_FINE_CUT = 512

# UTF-8 lead bytes of non-ASCII whitespace: U+0085 and U+00A0, U+1680, U+2000 to U+205F, U+3000.
_WIDE_BLANK_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]
# UTF-8 lead bytes of U+5000 to U+8FFF, which are ideographs in every version of Unicode.
_IDEOGRAPH_BYTES = [0xE5, 0xE6, 0xE7, 0xE8]
# Texts may be split before these punctuation marks if the tokeniser treats them as word delimiters.
_ASCII_MARKS = ',.:;!?"()+/'
_IDEOGRAPHIC_MARKS = "、。，"
_PROBE = "It's  one of the\n\nlines, \t in 12 345 ÉTÉ e\u0301 !\r\n    if x:\n\t/y.\nΣ ΑΣ 文 \u00a0 end "
_IDS = pa.large_list(pa.uint32())


def resolve_vocabulary_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(directory or os.environ["TOKENIZER_DIR"]) / name


def broadcast_encoder(
    spark: SparkSession, vocabulary: str | Path
) -> Callable[[], Encoder]:
    """Broadcast a vocabulary and return a getter for the current worker's :class:`Encoder`.

    Executors do not need a local copy of the file.
    """
    path = Path(vocabulary)
    broadcast_state = spark.sparkContext.broadcast(
        {"content": path.read_bytes(), "suffix": path.suffix}
    )

    def get_encoder() -> Encoder:
        # Workers reuse broadcast values across tasks, so the encoder's cache is reused too.
        state = broadcast_state.value
        if "encoder" not in state:
            state["encoder"] = Encoder(state["content"], state["suffix"])
        return state["encoder"]

    return get_encoder


class Encoder:
    """Encoder for a ``tokenizers`` (.json) or ``sentencepiece`` (.model) vocabulary. Adds no special tokens.

    Splitting is disabled if it changes the tokens of a probe text, as happens when the tokeniser
    adds a prefix space to every input.
    """

    def __init__(self, content: bytes, suffix: str) -> None:
        self._begins_word = np.arange(256) > 0x20
        self._begins_word[_WIDE_BLANK_BYTES] = False
        self._marks: set[str] = set()
        self._parts = np.zeros((256, 256), bool)
        if suffix == ".model":
            self._library = SentencePieceProcessor(model_proto=content)
        else:
            self._library = tokenizer = Tokenizer.from_buffer(content)
            tokenizer.no_truncation()
            tokenizer.no_padding()
            # The post-processor would only trim the offsets used to map tokens back to segments.
            tokenizer.post_processor = None
            self._marks = {
                mark
                for mark in _ASCII_MARKS + _IDEOGRAPHIC_MARKS
                if _is_word_delimiter(tokenizer, mark)
            }
            self._parts = _build_word_boundary_table(tokenizer)
            for added_token in tokenizer.get_added_tokens_decoder().values():
                for byte_pair in pairwise(added_token.content.encode()):
                    self._parts[byte_pair] = False
                self._parts &= not added_token.single_word
                self._marks -= set(added_token.content)
                # An added token ends the preceding text, so that text's trailing whitespace must not be split.
                self._begins_word[added_token.content.encode()[0]] = False
                if added_token.rstrip or added_token.content.split() != [
                    added_token.content
                ]:
                    self._begins_word[:] = False
        # Use chunked arrays so that appending to the cache never copies existing entries.
        self._known = pa.chunked_array([], pa.large_binary())
        self._known_ids = pa.chunked_array([], _IDS)
        probe = pa.array([_PROBE])
        if self.ids(probe)[0].tolist() != self._call(probe)[0].as_py():
            self._begins_word[:] = False
            self._marks.clear()
            self._parts[:] = False

    def lengths(self, texts: pa.Array, batch_bytes: int = BATCH_BYTES) -> np.ndarray:
        """Return the token count of each text without materialising its full id sequence."""
        token_counts = np.zeros(len(texts), np.int64)
        for segments, offsets in self._batches(texts, batch_bytes):
            indices, ids = self._encode(segments)
            token_counts += arrays.sum_segments(
                pc.list_value_length(ids).to_numpy()[indices], offsets
            )
        return token_counts

    def ids(
        self, texts: pa.Array, batch_bytes: int = BATCH_BYTES
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        id_chunks = [np.zeros(0, np.uint32)]
        token_counts = np.zeros(len(texts), np.int64)
        for segments, offsets in self._batches(texts, batch_bytes):
            indices, ids = self._encode(segments)
            segment_tokens = ids.take(indices)
            id_chunks.append(segment_tokens.flatten().to_numpy())
            token_counts += np.diff(segment_tokens.offsets.to_numpy()[offsets])
        return np.concatenate(id_chunks), token_counts

    def _batches(
        self, texts: pa.Array, batch_bytes: int
    ) -> Iterator[tuple[pa.Array, np.ndarray]]:
        """Yield batches of segments of roughly equal byte size, with each text's offsets into the batch."""
        data, text_offsets = arrays.flatten(texts)
        consumed = 0
        for start, end in pairwise(
            np.linspace(0, len(data), -(-len(data) // batch_bytes) + 1).astype(np.int64)
        ):
            can_split = self._blanks_before_words(data[start : end + 1])
            text_ends = (
                text_offsets[(text_offsets > start) & (text_offsets <= end)] - start
            )
            # Do not split at a text's final whitespace character: the following word belongs to the next text.
            can_split[text_ends - 1] = False
            can_split[text_ends] = True
            can_split[self._marks_after_words(data, start + 1, end + 1) - start] = True
            segment_ends = start + np.flatnonzero(can_split)
            if (
                np.diff(segment_ends, prepend=consumed, append=end).max()
                > _BYTES_PER_CALL
            ):
                segment_ends = np.union1d(
                    segment_ends, start + self._fine_cuts(data[start : end + 1])
                )
            splits = np.concatenate([[consumed], segment_ends[segment_ends > consumed]])
            if len(splits) > 1:
                consumed = splits[-1]
                yield arrays.cut(data, splits), np.searchsorted(
                    splits[:-1], text_offsets
                )
                arrays.release_memory()

    def _blanks_before_words(self, data: np.ndarray) -> np.ndarray:
        """Return a mask over offsets 0 to ``len(data)`` marking whitespace that directly precedes a word."""
        return np.append(
            arrays.is_ascii_whitespace(data[:-1]) & self._begins_word[data[1:]],
            [False, False],
        )

    def _fine_cuts(self, data: np.ndarray) -> np.ndarray:
        """Return the first offset that no token can span in each window of ``_BYTES_PER_FINE_CUT`` bytes."""
        can_split = self._parts[data[:-1], data[1:]]
        windows = np.pad(can_split, (0, -len(can_split) % _BYTES_PER_FINE_CUT)).reshape(
            -1, _BYTES_PER_FINE_CUT
        )
        first_splits = np.arange(len(windows)) * _BYTES_PER_FINE_CUT + windows.argmax(
            axis=1
        )
        return first_splits[windows.any(axis=1)] + 1

    def _marks_after_words(self, data: np.ndarray, start: int, end: int) -> np.ndarray:
        """Locate ASCII punctuation after an ASCII letter or digit, and ideographic punctuation after an ideograph."""
        is_mark_start = np.isin(
            np.arange(256), [mark.encode()[0] for mark in self._marks]
        )
        offsets = start + np.flatnonzero(is_mark_start[data[start:end]])
        ascii_pos = offsets[data[offsets] < 0x80]
        cjk_pos = offsets[(data[offsets] >= 0x80) & (offsets >= 3)]
        characters = data[cjk_pos[:, None] + np.arange(3)].view("S3").ravel()
        cjk_pos = cjk_pos[np.isin(characters, [mark.encode() for mark in self._marks])]
        after_ideograph = np.isin(data[cjk_pos - 3], _IDEOGRAPH_BYTES)
        return np.concatenate(
            [
                ascii_pos[arrays.is_ascii_alphanumeric(data[ascii_pos - 1])],
                cjk_pos[after_ideograph],
            ]
        )

    def _encode(self, segments: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Encode distinct segments using the cache. Return each segment's list index and the token id lists."""
        encoded = segments.dictionary_encode()
        distinct = encoded.dictionary
        cache_matches = pc.index_in(self._known, distinct)
        is_miss = np.ones(len(distinct), bool)
        hit_indices = cache_matches.drop_null().to_numpy()
        is_miss[hit_indices] = False
        misses = distinct.filter(is_miss)
        id_chunks = [
            self._call(misses[chunk])
            for chunk in arrays.slice_by_bytes(misses, _BYTES_PER_CALL)
        ]
        new_ids = pa.concat_arrays([pa.array([], _IDS), *id_chunks])
        ids = pa.concat_arrays(
            [*self._known_ids.filter(cache_matches.is_valid()).chunks, new_ids]
        )
        self._remember(misses, new_ids)
        list_indices = np.empty(len(distinct), np.int32)
        list_indices[np.concatenate([hit_indices, np.flatnonzero(is_miss)])] = (
            np.arange(len(distinct))
        )
        return list_indices[encoded.indices.to_numpy()], ids

    def _call(self, segments: pa.Array) -> pa.Array:
        """Run the tokeniser and return each segment's token ids.

        The overhead per input matches the cost of encoding a word, so segments are merged at safe split points.
        """
        if isinstance(self._library, SentencePieceProcessor):
            return pa.array(
                self._library.encode(_to_strings(segments), num_threads=1), _IDS
            )
        data, offsets = arrays.flatten(segments)
        can_merge = self._blanks_before_words(data)[offsets[1:-1]] & (
            np.diff(offsets)[1:] > 1
        )
        is_boundary = np.concatenate([[True], ~can_merge, [True]])
        inputs = _to_strings(arrays.cut(data, offsets[is_boundary]))
        encoding = self._library.encode(
            inputs, is_pretokenized=True, add_special_tokens=False
        )
        char_offsets = arrays.counts_to_offsets(arrays.is_code_point_start(data))[
            offsets
        ]
        token_starts = char_offsets[is_boundary][encoding.word_ids] + [
            start for start, _ in encoding.offsets
        ]
        counts = np.bincount(
            np.searchsorted(char_offsets[1:-1], token_starts, "right"),
            minlength=len(segments),
        )
        return pa.LargeListArray.from_arrays(
            arrays.counts_to_offsets(counts), np.array(encoding.ids, np.uint32)
        )

    def _remember(self, segments: pa.Array, ids: pa.Array) -> None:
        free_slots = _REMEMBERED_PIECES - len(self._known)
        if free_slots > 0 and len(segments):
            is_cacheable = pc.less_equal(pc.binary_length(segments), _REMEMBERED_BYTES)
            self._known = pa.chunked_array(
                [*self._known.chunks, segments.filter(is_cacheable)[:free_slots]]
            )
            self._known_ids = pa.chunked_array(
                [*self._known_ids.chunks, ids.filter(is_cacheable)[:free_slots]]
            )


def _is_word_delimiter(tokenizer: Tokenizer, mark: str) -> bool:
    """Return whether the pre-tokeniser splits ``mark`` from a preceding letter or digit regardless of what follows."""
    if tokenizer.pre_tokenizer is None:
        return False
    probes = (before + mark + after for before in "aZ1文" for after in "s1 ")
    return all(
        tokenizer.pre_tokenizer.pre_tokenize_str(probe)[0][1] == (0, 1)
        for probe in probes
    )


def _build_word_boundary_table(tokenizer: Tokenizer) -> np.ndarray:
    """Build a byte-pair lookup table marking where the pre-tokeniser ends a word after a letter or digit.

    Runs of several lengths are probed because some pre-tokenisers group digits in threes.
    """
    table = np.zeros((256, 256), bool)
    normalise = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str

    def split(text: str) -> list[str]:
        return [
            word
            for word, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalise(text))
        ]

    for left_chars, right_chars in product(
        [ascii_letters, digits], [ascii_letters, digits, *punctuation]
    ):
        heads = [
            before + left_chars[i] * run
            for before in ("", "'", " -")
            for i in (0, -1)
            for run in (1, 2, 3)
        ]
        tails = [
            right_chars[i] + after for i in (0, -1) for after in ("", "s", "11", " ")
        ]
        if tokenizer.pre_tokenizer and all(
            split(a + b) == split(a) + split(b) for a, b in product(heads, tails)
        ):
            table[np.ix_(list(left_chars.encode()), list(right_chars.encode()))] = True
    return table


def _to_strings(segments: pa.Array) -> list[str]:
    return segments.cast(pa.large_string()).to_pylist()
