"""SentencePiece model loading and batched Viterbi word segmentation."""

from __future__ import annotations

import math
import struct
import sys
from array import array
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from pathlib import Path

# The word boundary marker used in model files. Internally it is represented as a space.
WORD_BOUNDARY_MARKER = "▁"
# Enum values from the SentencePiece protobuf schema: piece types and model types.
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
UNIGRAM, BPE = 1, 2
UNKNOWN_PENALTY = 10.0
UNKNOWN_SURFACE = " ⁇ "
MAX_CACHE_ENTRIES = 500_000


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary: the ``ids`` and ``scores`` of normal pieces, and the surface form of every id."""

    ids: dict[str, int]
    scores: dict[str, float]
    surfaces: list[bytes]
    byte_ids: dict[int, int]
    by_merges: bool
    adds_first_mark: bool
    squeezes_spaces: bool

    @classmethod
    def load(cls, path: str | Path) -> PieceModel:
        """Load a unigram or BPE model with byte fallback. Models with normalisation rules are rejected."""
        fields = list(_iter_protobuf_fields(Path(path).read_bytes()))
        trainer, normalizer = (
            dict(
                _iter_protobuf_fields(
                    b"".join(v for n, v in fields if n == field_number)
                )
            )
            for field_number in (2, 3)
        )
        if (
            trainer.get(3, UNIGRAM) not in (UNIGRAM, BPE)
            or trainer.get(24)
            or normalizer.get(2)
        ):
            raise ValueError(
                "Only unigram and BPE models that mark word starts and don't normalise are supported."
            )
        ids, scores, surfaces, byte_ids = {}, {}, [], {}
        for piece_id, entry in enumerate(
            dict(_iter_protobuf_fields(value))
            for field_number, value in fields
            if field_number == 1
        ):
            piece = entry[1].decode().replace(WORD_BOUNDARY_MARKER, " ")
            piece_type = entry.get(3, NORMAL)
            if piece_type == NORMAL:
                ids[piece], scores[piece] = (
                    piece_id,
                    struct.unpack("<f", entry.get(2, bytes(4)))[0],
                )
                surfaces.append(piece.encode())
            elif piece_type == BYTE:
                surfaces.append(bytes.fromhex(piece[3:5]))
                byte_ids[surfaces[-1][0]] = piece_id
            elif piece_type in (UNKNOWN, CONTROL):
                surfaces.append(
                    UNKNOWN_SURFACE.encode() if piece_type == UNKNOWN else b""
                )
            else:
                raise ValueError(f"The piece {piece!r} is user-defined or unused.")
        if len(byte_ids) != 256:
            raise ValueError(
                "The model has no byte fallback, so it can't encode every text."
            )
        flags = (
            trainer.get(3) == BPE,
            bool(normalizer.get(3, True)),
            bool(normalizer.get(4, True)),
        )
        return cls(ids, scores, surfaces, byte_ids, *flags)


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield ``(field_number, value)`` pairs from a serialised protobuf message."""
    offset = 0

    def read_varint() -> int:
        nonlocal offset
        start = offset
        while message[offset] & 0x80:
            offset += 1
        offset += 1
        return sum(
            (byte & 0x7F) << 7 * index
            for index, byte in enumerate(message[start:offset])
        )

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            offset += size
            yield field_number, message[offset - size : offset]


class _BoundedCache(dict):
    """A memoisation cache for ``compute`` that is cleared once it reaches ``MAX_CACHE_ENTRIES``."""

    def __init__(self, compute: Callable[[str], object]) -> None:
        self.compute = compute

    def __missing__(self, text: str) -> object:
        if len(self) >= MAX_CACHE_ENTRIES:
            self.clear()
        self[text] = result = self.compute(text)
        return result


class Segmenter:
    """Viterbi search over the trie of a set of words.

    For unigram models, a path's score is the sum of its piece scores. BPE scores are merge ranks and can't be
    summed meaningfully, but the BPE segmentation is the unique path where re-encoding any two adjacent pieces
    yields the same pair. Disallowing all other transitions lets the same search reproduce BPE exactly.
    """

    def __init__(self, model: PieceModel) -> None:
        self.model = model
        self.beginnings = {
            piece[:end] for piece in model.ids for end in range(1, len(piece) + 1)
        }
        self.unknown_score = min(model.scores.values()) - UNKNOWN_PENALTY
        self.steps, self.last_merged = _BoundedCache(self._steps), _BoundedCache(
            self._last_merged
        )
        self.nodes_scored = 0

    def segment(self, words: Iterable[str]) -> Iterator[tuple[str, bytes]]:
        """Yield each word in sorted order with its token ids, packed as native-endian 32-bit integers.

        Iterating over sorted words traverses the trie depth-first. ``path`` holds one node per prefix of the
        current word: its forward score, the last piece on its best path, that piece's ids, and its longest suffix
        that is a prefix of some piece. Each word reuses the nodes of the common prefix and scores only the rest.
        """
        path, previous_word = [(0.0, "", b"", "")], ""
        transition_cache = self.steps
        last_merged = self.last_merged
        is_bpe = self.model.by_merges
        for word in sorted(words):
            common_prefix_len = 0
            for current_char, previous_char in zip(word, previous_word):
                if current_char != previous_char:
                    break
                common_prefix_len += 1
            del path[common_prefix_len + 1 :]
            partial_piece = path[-1][3]
            for character in word[common_prefix_len:]:
                (partial_piece, transitions), best = (
                    transition_cache[partial_piece + character],
                    None,
                )
                for offset, piece, piece_score, piece_ids in transitions:
                    score, previous_piece, _, _ = path[offset]
                    if not is_bpe:
                        if best is None or score + piece_score > best[0]:
                            best = score + piece_score, piece, piece_ids, partial_piece
                    elif offset == -1 or last_merged[previous_piece + piece] == piece:
                        best = score + piece_score, piece, piece_ids, partial_piece
                        break
                path.append(best)
            self.nodes_scored += len(word) - common_prefix_len
            previous_word = word
            yield word, _backtrack_ids(path)

    def _steps(
        self, text: str
    ) -> tuple[str, tuple[tuple[int, str, float, bytes], ...]]:
        """Return the longest suffix of ``text`` that is a piece prefix, and the transitions to the end of ``text``.

        Transitions are (negative offset, piece, score, ids) tuples, longest first. The last covers one character.
        """
        model = self.model
        suffixes = [text[start:] for start in range(len(text))]
        transitions = [
            (-len(suffix), suffix, model.scores[suffix], _pack_ids([model.ids[suffix]]))
            for suffix in suffixes
            if suffix in model.ids
        ]
        if text[-1] not in model.ids:
            transitions.append(
                (
                    -1,
                    text[-1],
                    self.unknown_score,
                    _pack_ids(map(model.byte_ids.get, text[-1].encode())),
                )
            )
        return next(
            (suffix for suffix in suffixes if suffix in self.beginnings), ""
        ), tuple(transitions)

    def _last_merged(self, text: str) -> str:
        """Apply BPE merges to ``text``, best rank first and leftmost on ties, and return the last piece."""
        pieces = list(text)
        get_rank = self.model.scores.get
        no_merge = -math.inf
        ranks = [
            get_rank(left + right, no_merge) for left, right in zip(text, text[1:])
        ]
        while ranks and (best_rank := max(ranks)) > no_merge:
            index = ranks.index(best_rank)
            pieces[index] += pieces.pop(index + 1)
            del ranks[index]
            if index:
                ranks[index - 1] = get_rank(pieces[index - 1] + pieces[index], no_merge)
            if index < len(ranks):
                ranks[index] = get_rank(pieces[index] + pieces[index + 1], no_merge)
        return sys.intern(pieces[-1])


def _pack_ids(ids: Iterable[int]) -> bytes:
    return array("i", ids).tobytes()


def _backtrack_ids(path: list[tuple[float, str, bytes, str]]) -> bytes:
    """Backtrack from the last node and return the packed token ids of the best path."""
    id_chunks, index = [], len(path) - 1
    while index:
        _, piece, ids, _ = path[index]
        id_chunks.append(ids)
        index -= len(piece)
    return b"".join(id_chunks[::-1])
