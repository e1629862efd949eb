"""A SentencePiece model represented as a piece table for Viterbi search.

For a unigram model, the search maximises the sum of the scores. A BPE model's scores are merge
priorities, so maximising their sum does not reproduce its segmentation. However, whether BPE forms
the piece `left + right` at a position depends only on the last piece of the text before `right`:
it must be `left`, or a leftward extension of `left` built by merges that come later than this one.
With pieces numbered depth-first in the tree of their right parts, these form a contiguous range.
Each lattice edge therefore stores its range of valid predecessor states, and the search selects
the longest valid edge.
"""

import os
from collections import defaultdict
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from gangway.llm.arrays import to_list_array
from gangway.llm.text import decode_utf8, encode_utf8

# SentencePiece's space marker. The piece table stores a literal space instead, which is shorter.
SPACE_SYMBOL = "▁"

# The state at the start of a word and after an out-of-vocabulary character.
NO_STATE = -1
ANY_STATE = (NO_STATE, 2**31 - 1)

_PIECE_TYPE = ModelProto.SentencePiece
_UNKNOWN_PENALTY = 10.0


class Piece(NamedTuple):
    """A vocabulary piece and its state constraint.

    It may end only where the state `tail` characters earlier is in [`first_state`, `last_state`].
    """

    text: str
    id: int
    score: float
    state: int
    tail: int
    first_state: int
    last_state: int


PIECE_SCHEMA = "text string, id int, score double, state int, tail int, first_state int, last_state int"


@dataclass(frozen=True)
class PieceModel:
    pieces: pa.Table
    surfaces: pa.BinaryArray
    unknown_id: int
    unknown_score: float
    first_byte_id: int | None
    adds_space: bool
    normaliser: SentencePieceProcessor | None
    may_cut: np.ndarray

    def words(self, texts: pa.Array) -> pa.ListArray:
        """Normalise the texts and split them between bytes that are never adjacent in a piece.

        No piece spans a split point, so each word can be encoded independently.
        """
        if self.normaliser:
            texts = pa.array(self.normaliser.normalize(texts.to_pylist()), pa.string())
        elif self.adds_space:
            prefixes = pc.if_else(pc.equal(texts, ""), "", " ")
            texts = pc.binary_join_element_wise(prefixes, texts.cast(pa.string()), "")
        data, text_offsets = encode_utf8(texts)
        if SPACE_SYMBOL.encode() in data.tobytes():
            data, text_offsets = encode_utf8(
                pc.replace_substring(texts, SPACE_SYMBOL, " ")
            )
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self.may_cut[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        return to_list_array(
            decode_utf8(data, word_offsets), np.searchsorted(word_offsets, text_offsets)
        )

    def encode_long_word(self, word: str) -> list[int]:
        """Encode a word too long for a single-row lattice, using Viterbi with backpointers."""
        scores = [0.0]
        states = [NO_STATE]
        backpointers = [None]
        for stop in range(1, len(word) + 1):
            edges = [
                (scores[start] + piece.score, -start, piece.state, [piece.id])
                for start in range(max(0, stop - self.longest_piece), stop)
                if (piece := self._by_text.get(word[start:stop]))
                and piece.first_state <= states[stop - piece.tail] <= piece.last_state
            ]
            if word[stop - 1] not in self._by_text:
                fallback = self._fallback_ids(word[stop - 1])
                edges.append(
                    (scores[-1] + self.unknown_score, 1 - stop, NO_STATE, fallback)
                )
            score, negated_start, state, ids = max(edges)
            scores.append(score)
            states.append(state)
            backpointers.append((-negated_start, ids))
        reversed_ids, stop = [], len(word)
        while stop:
            stop, ids = backpointers[stop]
            reversed_ids += reversed(ids)
        return reversed_ids[::-1]

    @cached_property
    def longest_piece(self) -> int:
        return pc.max(pc.utf8_length(self.pieces["text"])).as_py()

    @cached_property
    def _by_text(self) -> dict[str, Piece]:
        return {row["text"]: Piece(**row) for row in self.pieces.to_pylist()}

    def _fallback_ids(self, character: str) -> list[int]:
        if self.first_byte_id is None:
            return [self.unknown_id]
        return [self.first_byte_id + byte for byte in character.encode()]


def load_piece_model(path: str | None = None) -> PieceModel:
    """Load a local model file, defaulting to the one in `TOKENIZER_DIR`."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return parse_piece_model(Path(path).read_bytes())


def parse_piece_model(model_bytes: bytes) -> PieceModel:
    """BPE and unigram models are accepted, unless they have user-defined or unused pieces."""
    proto = ModelProto.FromString(model_bytes)
    trainer_spec = proto.trainer_spec
    normalizer_spec = proto.normalizer_spec
    piece_types = [piece.type for piece in proto.pieces]
    if trainer_spec.model_type not in (TrainerSpec.BPE, TrainerSpec.UNIGRAM):
        raise ValueError("only BPE and unigram models are supported")
    if {_PIECE_TYPE.USER_DEFINED, _PIECE_TYPE.UNUSED} & set(
        piece_types
    ) or trainer_spec.treat_whitespace_as_suffix:
        raise ValueError(
            "user-defined, unused and space-ended pieces are not supported"
        )

    pieces = [
        Piece(
            piece.piece.replace(SPACE_SYMBOL, " "),
            piece_id,
            piece.score,
            0,
            1,
            *ANY_STATE,
        )
        for piece_id, piece in enumerate(proto.pieces)
        if piece.type == _PIECE_TYPE.NORMAL
    ]
    unknown_score = min(piece.score for piece in pieces) - _UNKNOWN_PENALTY
    if trainer_spec.model_type == TrainerSpec.BPE:
        pieces, unknown_score = _apply_merge_constraints(pieces), 0.0
    needs_normaliser = (
        normalizer_spec.precompiled_charsmap or normalizer_spec.remove_extra_whitespaces
    )
    return PieceModel(
        pieces=pa.table(dict(zip(Piece._fields, zip(*pieces)))),
        surfaces=pa.array(
            [_decode_piece(piece, trainer_spec.unk_surface) for piece in proto.pieces]
        ),
        unknown_id=piece_types.index(_PIECE_TYPE.UNKNOWN),
        unknown_score=unknown_score,
        first_byte_id=(
            piece_types.index(_PIECE_TYPE.BYTE) if trainer_spec.byte_fallback else None
        ),
        adds_space=normalizer_spec.add_dummy_prefix,
        normaliser=(
            SentencePieceProcessor(model_proto=model_bytes)
            if needs_normaliser
            else None
        ),
        may_cut=_find_splittable_pairs(pieces),
    )


def _apply_merge_constraints(pieces: list[Piece]) -> list[Piece]:
    """Return the pieces reachable by BPE merges, with scores zeroed and state constraints set."""
    priorities = {piece.text: piece.score for piece in pieces}
    merges = {
        text: pair
        for text in priorities
        if (pair := _find_last_merge(text, priorities))
    }
    children = defaultdict(list)
    for text in sorted(merges, key=priorities.get):
        children[merges[text][1]].append(text)

    states, subtree_end = {}, {}

    def assign_states(text: str) -> None:
        states[text] = len(states)
        for child in children[text]:
            assign_states(child)
        subtree_end[text] = len(states)

    for character in (text for text in priorities if len(text) == 1):
        assign_states(character)

    def constrain_piece(piece: Piece) -> Piece:
        with_state = piece._replace(score=0.0, state=states[piece.text])
        if piece.text not in merges:
            return with_state
        left, right = merges[piece.text]
        earlier_merge_states = (
            states[child]
            for child in children[left]
            if priorities[child] >= piece.score
        )
        end = next(earlier_merge_states, subtree_end[left])
        return with_state._replace(
            tail=len(right), first_state=states[left], last_state=end - 1
        )

    return [constrain_piece(piece) for piece in pieces if piece.text in states]


def _find_last_merge(text: str, priorities: dict[str, float]) -> tuple[str, str] | None:
    """Return the pair whose merge produces `text`, or None if no merge produces it."""
    if not all(character in priorities for character in text):
        raise ValueError(f"the piece {text!r} has a character that is no piece")
    symbols = list(text)
    last_merge = None
    previous_priority = np.inf
    while len(symbols) > 1:
        pair_priorities = [
            priorities.get(left + right, -np.inf)
            for left, right in zip(symbols, symbols[1:])
        ]
        best_priority = max(pair_priorities)
        if best_priority == -np.inf:
            return None
        if best_priority > previous_priority:
            raise ValueError(f"the piece {text!r} outranks one of its own parts")
        index = pair_priorities.index(best_priority)
        previous_priority = best_priority
        last_merge = symbols[index], symbols.pop(index + 1)
        symbols[index] = "".join(last_merge)
    return last_merge


def _decode_piece(piece: ModelProto.SentencePiece, unknown_surface: str) -> bytes:
    if piece.type == _PIECE_TYPE.BYTE:
        return bytes.fromhex(piece.piece[3:5])
    surface = {_PIECE_TYPE.UNKNOWN: unknown_surface, _PIECE_TYPE.CONTROL: ""}.get(
        piece.type, piece.piece
    )
    return surface.replace(SPACE_SYMBOL, " ").encode()


def _find_splittable_pairs(pieces: list[Piece]) -> np.ndarray:
    is_splittable = np.ones((256, 256), bool)
    is_splittable[:, 0x80:0xC0] = False
    encoded = [piece.text.encode() for piece in pieces]
    for left_byte, right_byte in {
        pair for piece in encoded for pair in zip(piece, piece[1:])
    }:
        is_splittable[left_byte, right_byte] = False
    return is_splittable.ravel()
