"""The pieces of a SentencePiece vocabulary, and the units a text falls into."""

from __future__ import annotations

import hashlib
import re
from dataclasses import dataclass

import sentencepiece

SPACE = "▁"
# Scores are summed as whole numbers, so that sums do not depend on their order.
SCORE_UNIT = 1 << 20
# What a byte costs beyond the least likely piece, where no piece has the character.
BYTE_PENALTY = 10.0


@dataclass(frozen=True)
class Vocabulary:
    """Pieces with their ids and scores, and the ids of the 256 bytes. ``key`` tells vocabularies apart."""

    key: str
    ids: dict[str, int]
    scores: dict[str, int]
    byte_ids: list[int]
    byte_score: int
    longest: int
    size: int


def load_vocabulary(model_file: str) -> Vocabulary:
    """Read a model file with byte pieces. Only this machine needs the file."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    ids, raw, byte_ids = {}, {}, [0] * 256
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            byte_ids[int(piece[3:5], 16)] = i
        elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
            # A literal separator sign in a text is written in bytes, so only spaces map to it.
            text = piece.replace(SPACE, " ")
            if re.search(r"[^ ] |\n", text):
                raise ValueError(f"piece {piece!r} reaches over the end of a word")
            ids[text], raw[text] = i, model.get_score(i)
    return Vocabulary(
        hashlib.sha256(model.serialized_model_proto()).hexdigest(),
        ids,
        {p: round(s * SCORE_UNIT) for p, s in raw.items()},
        byte_ids,
        round((min(raw.values()) - BYTE_PENALTY) * SCORE_UNIT),
        max(map(len, ids)),
        model.get_piece_size(),
    )


# Spaces with the word that follows them. No piece reaches from one unit into the next.
UNIT = re.compile(r" *[^ \n]+| +|\n")
