"""Array-backed SentencePiece BPE model for encoding and decoding Arrow batches."""

from __future__ import annotations

import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from tickstone.llm import arrays
from tickstone.llm.merge_rounds import MergeRules

# SentencePiece's whitespace marker, which represents a space inside a piece.
SPACE_MARK = "▁"

_SYMBOLS_AT_ONCE = 1 << 21
_CODE_POINTS = 0x110000


class PieceModel:
    """A BPE tokenizer loaded from the bytes of a ``.model`` file, with its own merge and decode implementation.

    The ``sentencepiece`` normalizer preprocesses the text if the model has normalization rules, removes extra
    whitespace or has user-defined pieces. Without byte fallback, consecutive unknown characters collapse to one
    unknown id. Models with options that would produce different ids from the library are rejected.
    """

    def __init__(self, content: bytes) -> None:
        model = sentencepiece_model_pb2.ModelProto.FromString(content)
        ids = _get_piece_ids_by_type(model, "NORMAL")
        _validate_model(model, ids)
        self.size = len(model.pieces)
        self.begin_id = model.trainer_spec.bos_id
        self.end_id = model.trainer_spec.eos_id
        normalizer_spec = model.normalizer_spec
        self._space = ids[SPACE_MARK]
        self._fixed_ids = {
            piece.encode(): piece_id
            for piece, piece_id in _get_piece_ids_by_type(model, "USER_DEFINED").items()
        }
        needs_normalizer = (
            self._fixed_ids
            or normalizer_spec.precompiled_charsmap
            or normalizer_spec.remove_extra_whitespaces
        )
        self._normaliser = (
            SentencePieceProcessor(model_proto=content) if needs_normalizer else None
        )
        self._adds_space = normalizer_spec.add_dummy_prefix and not needs_normalizer
        self._strips_space = (
            normalizer_spec.add_dummy_prefix or normalizer_spec.remove_extra_whitespaces
        )
        scores = np.array([entry.score for entry in model.pieces])
        self._rules = MergeRules(ids, scores)
        self._space_period = self._find_space_period(ids, scores)

        byte_pieces = _get_piece_ids_by_type(model, "BYTE")
        self._unknown = (
            None
            if byte_pieces
            else min(_get_piece_ids_by_type(model, "UNKNOWN").values())
        )
        byte_ids = np.array(
            [byte_pieces.get(f"<0x{byte:02X}>", self._unknown) for byte in range(256)],
            np.int32,
        )
        code_point_ids = {
            ord(piece): piece_id for piece, piece_id in ids.items() if len(piece) == 1
        } | {ord(" "): self._space}
        self._character_ids = np.full(_CODE_POINTS, -1, np.int32)
        self._character_ids[list(code_point_ids)] = list(code_point_ids.values())
        is_known_ascii = (np.arange(256) < 0x80) & (self._character_ids[:256] >= 0)
        self._first_guess = np.where(
            is_known_ascii, self._character_ids[:256], byte_ids
        )

        # No token can span two characters that are never adjacent in a piece, so such a pair is a word boundary.
        bigrams = np.array(
            [(ids[a], ids[b]) for piece in ids for a, b in pairwise(piece)], int
        ).reshape(-1, 2)
        mergeable_ids = np.unique(bigrams)
        self._letter = np.zeros(self.size, np.int32)
        self._letter[mergeable_ids] = 1 + np.arange(len(mergeable_ids))
        self._ends_word = np.ones((len(mergeable_ids) + 1,) * 2, bool)
        self._ends_word[*self._letter[bigrams].T] = False

        surfaces = [
            _decode_piece(entry, model.trainer_spec.unk_surface)
            for entry in model.pieces
        ]
        # Each id has a second surface form for the start of a text, with the dummy prefix space stripped.
        leading_surfaces = [
            text[model.pieces[i].piece.startswith(SPACE_MARK) :]
            for i, text in enumerate(surfaces)
        ]
        self._surfaces = pa.array(
            [*surfaces, *leading_surfaces, "�".encode()], pa.large_binary()
        )
        self._is_shown = np.array(
            list(
                map(
                    bool,
                    (
                        leading_surfaces
                        if normalizer_spec.remove_extra_whitespaces
                        else surfaces
                    ),
                )
            )
        )
        self._high_byte = np.zeros(self.size, np.uint8)
        if byte_pieces:
            self._high_byte[byte_ids[0x80:]] = np.arange(0x80, 0x100)

    def encode(
        self, texts: pa.Array, add_begin: bool = False, add_end: bool = False
    ) -> pa.Array:
        """Encode each text as a list of token ids. Texts must be non-null, valid UTF-8."""
        if self._normaliser is not None:
            texts = pa.array(
                [self._normaliser.normalize(text) for text in texts.to_pylist()],
                pa.large_string(),
            )
        symbols, bounds = self._symbols(texts)
        if self._adds_space:
            has_text = np.diff(bounds) > 0
            symbols = np.insert(symbols, bounds[:-1][has_text], self._space)
            bounds = bounds + arrays.counts_to_offsets(has_text)
        ids, bounds = self._merged(symbols, bounds)
        if add_begin:
            ids = np.insert(ids, bounds[:-1], self.begin_id)
            bounds = bounds + np.arange(len(bounds))
        if add_end:
            ids = np.insert(ids, bounds[1:], self.end_id)
            bounds = bounds + np.arange(len(bounds))
        return pa.ListArray.from_arrays(bounds, ids)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of ids to text. Control ids produce no output, and invalid UTF-8 bytes become U+FFFD."""
        flat_ids = id_lists.flatten()
        ids = flat_ids.fill_null(-1).to_numpy()
        offsets = id_lists.offsets.to_numpy()
        if ((ids < 0) | (ids >= self.size)).any():
            raise ValueError(f"an id is null or not from 0 to {self.size - 1}")
        bounds = offsets - offsets[0]
        surface_ids = ids.copy()
        if self._strips_space:
            visible_positions = np.append(np.flatnonzero(self._is_shown[ids]), len(ids))
            first_visible = visible_positions[
                np.searchsorted(visible_positions, bounds[:-1])
            ]
            surface_ids[
                arrays.ranges(
                    bounds[:-1], np.minimum(first_visible + 1, bounds[1:]) - bounds[:-1]
                )
            ] += self.size
        surface_ids[self._stray_bytes(ids, bounds)] = 2 * self.size
        data, starts = arrays.flatten(self._surfaces.take(surface_ids))
        return arrays.cut(data, starts[bounds]).cast(pa.string())

    def _symbols(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return initial symbol ids (one per character, or per byte if out of vocabulary) and per-text offsets."""
        data, bounds = arrays.flatten(texts)
        symbols = self._first_guess[data]
        non_ascii = np.flatnonzero(data >= 0x80)
        is_lead_byte = arrays.is_code_point_start(data[non_ascii])
        char_ids = self._character_ids[arrays.code_points(data[non_ascii])][
            np.cumsum(is_lead_byte) - 1
        ]
        symbols[non_ascii[char_ids >= 0]] = char_ids[char_ids >= 0]
        to_delete = non_ascii[(char_ids >= 0) & ~is_lead_byte]
        if self._fixed_ids:
            starts, ends, user_defined_ids = self._find_fixed(data.tobytes(), bounds)
            symbols[starts], to_delete = user_defined_ids, np.union1d(
                to_delete, arrays.ranges(starts + 1, ends - starts - 1)
            )
        symbols, bounds = _delete_symbols(to_delete, symbols, bounds)
        if self._unknown is not None:
            is_unknown = symbols == self._unknown
            return _delete_symbols(
                np.setdiff1d(
                    1 + np.flatnonzero(is_unknown[1:] & is_unknown[:-1]), bounds
                ),
                symbols,
                bounds,
            )
        return symbols, bounds

    def _find_fixed(self, data: bytes, bounds: np.ndarray) -> np.ndarray:
        """Return starts, ends and ids of user-defined pieces (leftmost-longest match). These are never merged."""
        pattern = re.compile(
            b"|".join(map(re.escape, sorted(self._fixed_ids, key=len, reverse=True)))
        )
        matches = (
            match
            for start, end in pairwise(bounds.tolist())
            for match in pattern.finditer(data, start, end)
        )
        return (
            np.array(
                [(*match.span(), self._fixed_ids[match[0]]) for match in matches],
                np.int64,
            )
            .reshape(-1, 3)
            .T
        )

    def _merged(
        self, symbols: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply BPE merges in bounded chunks of words, merging each distinct word once per chunk."""
        is_boundary = self._word_edges(symbols, bounds)
        chunk_offsets = {
            pos + int(is_boundary[pos:].argmax())
            for pos in range(0, len(symbols), _SYMBOLS_AT_ONCE)
        }
        chunks = [symbols[:0]]
        counts = np.zeros(len(bounds) - 1, np.int64)
        for start, end in pairwise(sorted(chunk_offsets | {len(symbols)})):
            word_bounds = start + np.flatnonzero(is_boundary[start : end + 1])
            words = arrays.cut(
                symbols.view(np.uint8), word_bounds * symbols.itemsize
            ).dictionary_encode()
            data, byte_bounds = arrays.flatten(words.dictionary)
            ids, id_bounds = self._rules.merge(
                data.view(symbols.dtype), byte_bounds // symbols.itemsize
            )
            ids_per_word = pa.LargeListArray.from_arrays(id_bounds, ids).take(
                words.indices
            )
            chunks.append(ids_per_word.flatten().to_numpy())
            counts += np.diff(
                ids_per_word.offsets.to_numpy()[
                    np.searchsorted(word_bounds[:-1], bounds)
                ]
            )
        return np.concatenate(chunks), arrays.counts_to_offsets(counts)

    def _word_edges(self, symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        char_indices = self._letter[symbols]
        is_boundary = np.zeros(len(symbols) + 1, bool)
        is_boundary[1:-1] = self._ends_word.ravel()[
            char_indices[:-1] * len(self._ends_word) + char_indices[1:]
        ]
        is_boundary[bounds] = True
        if period := self._space_period:
            is_space = symbols == self._space
            is_space_pair = np.concatenate(
                [[False], is_space[:-1] & is_space[1:] & ~is_boundary[1:-1], [False]]
            )
            run_starts, run_ends = (
                np.flatnonzero(is_space_pair[1:] != is_space_pair[:-1]).reshape(-1, 2).T
            )
            n_splits = np.maximum((run_ends - run_starts) // period - 1, 0)
            is_boundary[
                np.repeat(run_starts, n_splits)
                + period * arrays.ranges(np.ones_like(n_splits), n_splits)
            ] = True
        return is_boundary

    def _find_space_period(self, ids: dict[str, int], scores: np.ndarray) -> int:
        """Return the interval at which a long run of spaces can safely be split, or 0 if there is none.

        When the space-only pieces share the lowest score, a run merges last and strictly left to right, taking
        one round per space. The result repeats the longest such piece, so splitting at its length preserves the ids.
        """
        run_ids = {
            len(piece): piece_id
            for piece, piece_id in ids.items()
            if len(piece) > 1 and not piece.strip(SPACE_MARK)
        }
        has_inner_space = any(
            SPACE_MARK in piece[1:] for piece in ids if piece.strip(SPACE_MARK)
        )
        lowest_score_ids = set(np.flatnonzero(scores == scores.min())) - {self._space}
        if not run_ids or has_inner_space or lowest_score_ids != set(run_ids.values()):
            return 0
        max_length = max(run_ids)
        merged_ids, _ = self._rules.merge(
            np.full(2 * max_length, self._space), np.array([0, 2 * max_length])
        )
        return max_length if merged_ids.tolist() == [run_ids[max_length]] * 2 else 0

    def _stray_bytes(self, ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the positions of byte pieces that do not form valid UTF-8 with adjacent byte pieces."""
        positions = np.flatnonzero(self._high_byte[ids])
        run_starts = np.flatnonzero(
            (np.diff(positions, prepend=-2) > 1) | np.isin(positions, bounds)
        )
        delimited = np.insert(self._high_byte[ids[positions]], run_starts, 0)
        # Each invalid byte decodes to a lone surrogate and re-encodes as one question mark, preserving offsets.
        reencoded = (
            delimited.tobytes()
            .decode(errors="surrogateescape")
            .encode(errors="replace")
        )
        return positions[np.frombuffer(reencoded, np.uint8)[delimited > 0] == ord("?")]


def _get_piece_ids_by_type(
    model: sentencepiece_model_pb2.ModelProto, kind: str
) -> dict[str, int]:
    return {
        entry.piece: piece_id
        for piece_id, entry in enumerate(model.pieces)
        if entry.type == getattr(entry, kind)
    }


def _delete_symbols(
    positions: np.ndarray, symbols: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.delete(symbols, positions), bounds - np.searchsorted(positions, bounds)


def _validate_model(
    model: sentencepiece_model_pb2.ModelProto, ids: dict[str, int]
) -> None:
    trainer_spec = model.trainer_spec
    normalizer_spec = model.normalizer_spec
    checks = {
        "is not a BPE model": trainer_spec.model_type != trainer_spec.BPE,
        "rewrites decoded texts": model.denormalizer_spec.precompiled_charsmap,
        "does not mark spaces before words": trainer_spec.treat_whitespace_as_suffix
        or not normalizer_spec.escape_whitespaces,
        "has unused pieces": _get_piece_ids_by_type(model, "UNUSED"),
        "lacks characters of its own pieces": not ids.keys()
        >= set(SPACE_MARK.join(["", *ids])),
    }
    if errors := [message for message, failed in checks.items() if failed]:
        raise ValueError(
            f"this SentencePiece model is not supported: it {' and '.join(errors)}"
        )


def _decode_piece(
    entry: sentencepiece_model_pb2.ModelProto.SentencePiece, unk_surface: str
) -> bytes:
    if entry.type == entry.BYTE:
        return bytes.fromhex(entry.piece[3:5])
    special_surfaces = {entry.CONTROL: "", entry.UNKNOWN: unk_surface}
    return special_surfaces.get(
        entry.type, entry.piece.replace(SPACE_MARK, " ")
    ).encode()
