"""SentencePiece model loading, and Viterbi segmentation of sorted words into pieces."""

import io
import os
import struct
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from enum import IntEnum
from pathlib import Path

SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"

DEFAULT_MODEL = "piece_bpe_32k.model"

# In a unigram model, an unknown character gets the lowest piece score minus this penalty.
_UNKNOWN_PENALTY = 10.0

_NEG_INF = float("-inf")
_PAIR_CACHE_SIZE = 1 << 19


class PieceType(IntEnum):
    """Piece types, as numbered in the model file."""

    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


@dataclass(frozen=True)
class PieceModel:
    pieces: list[str]
    scores: list[float]
    kinds: list[int]
    merges: bool
    leading_space: bool
    squeezes_spaces: bool

    @classmethod
    def load(cls, path: str | None = None) -> "PieceModel":
        """Load a ``.model`` file, by default ``DEFAULT_MODEL`` in ``$TOKENIZER_DIR``.

        It must be a unigram or BPE model without normalization rules, user-defined or unused
        pieces, or pieces that span words. Any other model raises ``ValueError``, since its token
        ids would be wrong.
        """
        path = path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        # Field numbers come from SentencePiece's protobuf schema.
        fields = list(_parse_protobuf_fields(Path(path).read_bytes()))
        entries = [
            dict(_parse_protobuf_fields(value))
            for number, value in fields
            if number == 1
        ]
        trainer, normalizer = (
            dict(_parse_protobuf_fields(dict(fields).get(number, b"")))
            for number in (2, 3)
        )
        model = cls(
            pieces=[entry[1].decode() for entry in entries],
            scores=[entry.get(2, 0.0) for entry in entries],
            kinds=[entry.get(3, PieceType.NORMAL.value) for entry in entries],
            merges=trainer.get(3, 1) == 2,
            leading_space=bool(normalizer.get(3, 1)),
            squeezes_spaces=bool(normalizer.get(4, 1)),
        )
        checks = {
            "is neither unigram nor BPE": trainer.get(3, 1) > 2,
            "has normalization rules": normalizer.get(2) or not normalizer.get(5, 1),
            "has user-defined or unused pieces": {
                PieceType.USER_DEFINED,
                PieceType.UNUSED,
            }
            & {*model.kinds},
            "has pieces that span words": any(
                SPACE_MARKER in piece.lstrip(SPACE_MARKER) for piece in model.pieces
            ),
        }
        if errors := [message for message, failed in checks.items() if failed]:
            raise ValueError(f"{path} is not supported: it {' and '.join(errors)}.")
        return model

    def surfaces(self) -> list[bytes]:
        """Return the decoded bytes of each token id."""

        def decode_piece(piece: str, piece_type: int) -> bytes:
            if piece_type == PieceType.BYTE:
                return bytes.fromhex(piece[3:5])
            special_text = {
                PieceType.UNKNOWN: " \N{DOUBLE QUESTION MARK} ",
                PieceType.CONTROL: "",
            }
            return special_text.get(
                piece_type, piece.replace(SPACE_MARKER, " ")
            ).encode()

        return list(map(decode_piece, self.pieces, self.kinds))


class Segmenter:
    """Viterbi segmentation over a trie of words, with spaces in place of ``SPACE_MARKER``.

    Sorted input traverses the trie depth first, with the current path's forward table kept as a
    stack. So only the characters after the prefix shared with the previous word are processed.

    In a unigram model, a path's score is the sum of its piece scores. BPE scores are merge
    priorities, so summing them would give the wrong ids. Instead, a transition between two pieces
    scores 0 if BPE encodes their concatenation as exactly those two, and negative infinity
    otherwise. This leaves exactly one valid path, the BPE encoding (Berglund and van der Merwe,
    "Formalizing BPE Tokenization", 2023).
    """

    def __init__(self, model: PieceModel):
        self._merges = model.merges
        entries = list(enumerate(zip(model.pieces, model.kinds)))
        self._ids = {
            p.replace(SPACE_MARKER, " "): i
            for i, (p, piece_type) in entries
            if piece_type == PieceType.NORMAL
        }
        self._byte_ids = {
            int(p[3:5], 16): i
            for i, (p, piece_type) in entries
            if piece_type == PieceType.BYTE
        }
        self._unknown_id = model.kinds.index(PieceType.UNKNOWN)
        self._scores = {piece: model.scores[i] for piece, i in self._ids.items()}
        self._unknown_score = min(self._scores.values()) - _UNKNOWN_PENALTY
        self._beginnings = {
            p[:stop] for p in self._ids for stop in range(1, len(p) + 1)
        }
        self._histories: dict[str, list | None] = {}
        self._pairs: dict[tuple[str, str], bool] = {}

    def segment(self, sorted_words: Iterable[str]) -> Iterator[list[int]]:
        """Yield the token ids of each word."""
        viterbi_step = self._merged_step if self._merges else self._summed_step
        piece_prefixes, prev_word = self._beginnings, ""
        # For each word prefix: its forward score, last piece, and suffixes that can start a piece.
        path = [(0.0, "", [])]
        for word in sorted_words:
            common_prefix_len = 0
            for curr_char, prev_char in zip(word, prev_word):
                if curr_char != prev_char:
                    break
                common_prefix_len += 1
            del path[common_prefix_len + 1 :]
            for char in word[common_prefix_len:]:
                suffixes = [
                    extended
                    for suffix in path[-1][2]
                    if (extended := suffix + char) in piece_prefixes
                ]
                suffixes.append(char)
                path.append(viterbi_step(path, suffixes))
            prev_word = word
            yield self._backtrack(path)

    def _summed_step(self, path: list, suffixes: list[str]) -> tuple:
        best_score, best_piece = _NEG_INF, ""
        for piece in suffixes:
            piece_score = self._scores.get(
                piece, self._unknown_score if len(piece) == 1 else _NEG_INF
            )
            if (score := path[-len(piece)][0] + piece_score) > best_score:
                best_score, best_piece = score, piece
        return best_score, best_piece, suffixes

    def _merged_step(self, path: list, suffixes: list[str]) -> tuple:
        # Exactly one suffix can follow its prefix. If no longer one does, use the last character.
        for piece in suffixes:
            if len(piece) == 1:
                break
            if piece in self._ids:
                pair = path[-len(piece)][1], piece
                if (is_valid := self._pairs.get(pair)) is None:
                    if len(self._pairs) >= _PAIR_CACHE_SIZE:
                        self._pairs.clear()
                    is_valid = self._pairs[pair] = self._stay_apart(*pair)
                if is_valid:
                    break
        return 0.0, piece, suffixes

    def _stay_apart(self, left: str, right: str) -> bool:
        """Return whether BPE builds both pieces without merging across their boundary."""
        left_history = left and self._history(left)
        right_history = self._history(right)
        if not (left_history and right_history):
            return bool(right_history)
        i = j = 0
        while True:
            (left_priority, _, left_last), (right_priority, right_first, _) = (
                left_history[i],
                right_history[j],
            )
            boundary_priority = self._scores.get(left_last + right_first, _NEG_INF)
            if (
                boundary_priority > left_priority
                and boundary_priority >= right_priority
            ):
                return False
            if right_priority > left_priority:
                j += 1
            elif left_priority > _NEG_INF:
                i += 1
            else:
                return True

    def _history(self, piece: str) -> list | None:
        """Return (next merge priority, first symbol, last symbol) for each BPE step of ``piece``.

        Return ``None`` if the merges do not produce the piece.
        """
        if piece not in self._histories:
            symbols, steps = list(piece), []
            while True:
                priorities = [
                    self._scores.get(a + b, _NEG_INF)
                    for a, b in zip(symbols, symbols[1:])
                ]
                steps.append(
                    (
                        best_priority := max(priorities, default=_NEG_INF),
                        symbols[0],
                        symbols[-1],
                    )
                )
                if best_priority == _NEG_INF:
                    break
                pos = priorities.index(best_priority)
                symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
            self._histories[piece] = steps if len(symbols) == 1 else None
        return self._histories[piece]

    def _backtrack(self, path: list) -> list[int]:
        ids, stop = [], len(path) - 1
        while stop:
            piece = path[stop][1]
            stop -= len(piece)
            if piece in self._ids:
                ids.append(self._ids[piece])
            elif self._byte_ids:
                ids += [
                    self._byte_ids[byte]
                    for byte in piece.replace(" ", SPACE_MARKER).encode()[::-1]
                ]
            elif ids[-1:] != [self._unknown_id]:
                ids.append(self._unknown_id)
        return ids[::-1]


def _parse_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | float | bytes]]:
    """Yield ``(field number, value)`` for each field of a protobuf message."""
    stream = io.BytesIO(message)

    def read_varint() -> int:
        byte = stream.read(1)[0]
        return byte if byte < 0x80 else byte & 0x7F | read_varint() << 7

    readers = {
        0: read_varint,
        1: lambda: stream.read(8),
        2: lambda: stream.read(read_varint()),
        5: lambda: struct.unpack("<f", stream.read(4))[0],
    }
    while stream.tell() < len(message):
        number, wire_type = divmod(read_varint(), 8)
        yield number, readers[wire_type]()
