"""Encode and decode individual texts with a SentencePiece byte-pair encoding (BPE) model.

The encoder never applies merges to the input text. It relies on this property: a sequence of pieces is the encoding of
its text if and only if every adjacent pair, encoded in isolation, yields the same two pieces. Each prefix of a text
therefore has exactly one valid last piece: the one compatible with the last piece of the preceding prefix.
"""

import math
import re
from collections.abc import Callable, Hashable
from functools import cached_property
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
from sentencepiece import sentencepiece_model_pb2 as model_format

SPACE = "▁"
MAX_CACHED_PAIRS = 500_000

_PIECE_TYPE = model_format.ModelProto.SentencePiece
_CROSS_WORD_PATTERN = re.compile(f"[^{SPACE}]{SPACE}|.\n|\n.", re.DOTALL)
_REPLACE_ESCAPED_BYTES = dict.fromkeys(range(0xDC80, 0xDD00), 0xFFFD)
_NO_PIECE = -1


class PieceModel:
    """A tokenizer loaded from a model file. Lookup tables are built lazily to keep the serialized object small."""

    def __init__(self, model_file: str):
        model = model_format.ModelProto.FromString(Path(model_file).read_bytes())
        _validate_model(model)
        self.pieces = [piece.piece for piece in model.pieces]
        self._kinds = np.array([piece.type for piece in model.pieces], np.int8)
        self._scores = {
            piece.piece: piece.score
            for piece in model.pieces
            if piece.type == _PIECE_TYPE.NORMAL
        }
        self._byte_ids = [self.pieces.index(f"<0x{byte:02X}>") for byte in range(256)]
        self._prefix = b" " if model.normalizer_spec.add_dummy_prefix else b""
        self._unknown_surface = model.trainer_spec.unk_surface

    def encode(self, text: bytes) -> np.ndarray:
        """Encode UTF-8 text as token IDs, without BOS or EOS tokens."""
        return np.array(self.encode_normalized(self.normalize(text)), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """Decode token IDs to text, skipping control tokens and replacing each invalid UTF-8 byte with U+FFFD."""
        is_control = self._kinds[ids] == _PIECE_TYPE.CONTROL
        runs = map(self._surfaces.take, np.split(ids, np.flatnonzero(is_control)))
        text = "".join(
            _decode_utf8(run.buffers()[2][: run.total_values_length].to_pybytes())
            for run in runs
        )
        starts_with_space = text and self.pieces[ids[is_control.argmin()]].startswith(
            SPACE
        )
        return text[len(self._prefix) :] if starts_with_space else text

    def normalize(self, text: bytes) -> bytes:
        """Prepend the model's dummy prefix to non-empty text and replace whitespace markers (U+2581) with spaces."""
        return self._prefix + text.replace(SPACE.encode(), b" ") if text else b""

    def encode_normalized(self, normalized: bytes) -> list[int]:
        """Compute the last piece of each prefix from left to right, then backtrack to recover the token IDs."""
        text = _decode_utf8(normalized).replace(" ", SPACE)
        last_piece = [_NO_PIECE] * (len(text) + 1)
        compatible = self._compatible
        n_pieces = len(self.pieces)
        for last_index, (piece, length) in self._automaton.iter(text):
            end = last_index + 1
            if last_piece[end] == _NO_PIECE:
                prev_piece = last_piece[end - length]
                if prev_piece == _NO_PIECE or compatible[prev_piece * n_pieces + piece]:
                    last_piece[end] = piece
        ids, end = [], len(text)
        while end:
            if last_piece[end] == _NO_PIECE:
                end -= 1
                ids.extend(
                    self._byte_ids[byte] for byte in reversed(text[end].encode())
                )
            else:
                ids.append(last_piece[end])
                end -= len(self.pieces[last_piece[end]])
        return ids[::-1]

    def _stays_apart(self, pair: int) -> bool:
        """Replay the merges of two adjacent pieces and return True if no merge across their boundary takes priority."""
        left, right = (
            iter(self._histories[self.pieces[piece]])
            for piece in divmod(pair, len(self.pieces))
        )
        (_, left_symbol, left_score), (right_symbol, _, right_score) = next(left), next(
            right
        )
        while True:
            boundary_score = self._scores.get(left_symbol + right_symbol, -math.inf)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score == right_score == -math.inf:
                return True
            if left_score >= right_score:
                _, left_symbol, left_score = next(left)
            else:
                right_symbol, _, right_score = next(right)

    def _merge_history(self, piece: str) -> list[tuple[str, str, float]]:
        """Return (first symbol, last symbol, next merge score) for each step of merging a piece's characters.

        The highest-scoring merge is applied first, with ties broken by leftmost position.
        """
        symbols, history = list(piece), []
        while True:
            scores = [
                self._scores.get(left + right, -math.inf)
                for left, right in zip(symbols, symbols[1:])
            ]
            best_score = max(scores, default=-math.inf)
            history.append((symbols[0], symbols[-1], best_score))
            if best_score == -math.inf:
                return history
            index = scores.index(best_score)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        """Automaton that matches all pieces ending at each position, excluding pieces unreachable through merges."""
        automaton = ahocorasick.Automaton()
        for piece_id, piece in enumerate(self.pieces):
            if piece in self._scores and self._merge_history(piece)[-1][0] == piece:
                automaton.add_word(piece, (piece_id, len(piece)))
        automaton.make_automaton()
        return automaton

    @cached_property
    def _surfaces(self) -> pa.Array:
        special_surfaces = {
            _PIECE_TYPE.CONTROL: "",
            _PIECE_TYPE.UNKNOWN: self._unknown_surface,
        }

        def decode_piece(piece: str, piece_type: int) -> bytes:
            if piece_type == _PIECE_TYPE.BYTE:
                return bytes.fromhex(piece[3:5])
            return special_surfaces.get(piece_type, piece.replace(SPACE, " ")).encode()

        return pa.array(
            map(decode_piece, self.pieces, self._kinds.tolist()), pa.large_binary()
        )

    @cached_property
    def _compatible(self) -> "_Memo":
        return _Memo(self._stays_apart, MAX_CACHED_PAIRS)

    @cached_property
    def _histories(self) -> "_Memo":
        return _Memo(self._merge_history, len(self.pieces))


class _Memo(dict):
    """A memoization cache that evicts all entries when full. A cache hit costs only a dictionary lookup."""

    def __init__(self, function: Callable, capacity: int):
        self._function = function
        self._capacity = capacity

    def __missing__(self, key: Hashable):
        if len(self) >= self._capacity:
            self.clear()
        value = self[key] = self._function(key)
        return value


def _decode_utf8(text: bytes) -> str:
    try:
        return text.decode()
    except UnicodeDecodeError:
        return text.decode(errors="surrogateescape").translate(_REPLACE_ESCAPED_BYTES)


def _validate_model(model: model_format.ModelProto) -> None:
    trainer = model.trainer_spec
    normalizer = model.normalizer_spec
    pieces = {piece.piece for piece in model.pieces if piece.type == _PIECE_TYPE.NORMAL}
    requirements = {
        "the BPE type": trainer.model_type == model_format.TrainerSpec.BPE,
        "byte fallback": trainer.byte_fallback,
        "identity normalization": not normalizer.precompiled_charsmap
        + model.denormalizer_spec.precompiled_charsmap,
        "white space kept": normalizer.escape_whitespaces
        and not normalizer.remove_extra_whitespaces,
        "pieces within words": not trainer.treat_whitespace_as_suffix
        and not any(map(_CROSS_WORD_PATTERN.search, pieces)),
        "a piece for each character in a piece": pieces.issuperset("".join(pieces)),
        "no user-defined or unused pieces": all(
            p.type not in (_PIECE_TYPE.USER_DEFINED, _PIECE_TYPE.UNUSED)
            for p in model.pieces
        ),
    }
    if unmet := [
        requirement for requirement, is_met in requirements.items() if not is_met
    ]:
        raise ValueError(
            f"Unsupported SentencePiece model; it must have {', '.join(unmet)}"
        )
