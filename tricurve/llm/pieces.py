"""Loading of SentencePiece model files into a vocabulary table."""

import math
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
# Subtracted from the lowest piece score to get the score of an out-of-vocabulary character.
_UNKNOWN_PENALTY = 10.0

_PIECE_TABLE_SCHEMA = pa.schema(
    {
        "piece": pa.string(),
        "id": pa.int32(),
        "score": pa.float32(),
        "left": pa.int32(),
        "tails": pa.list_(pa.float32()),
    }
)


def _merge_history(piece: str, scores: dict[str, float]) -> dict | None:
    """Return the BPE merge history that builds a piece from its characters, or None if the piece is unreachable.

    ``left`` is the length of the final merge's left symbol. ``tails[n - 1]`` is the score of the merge that consumes
    the suffix symbol of length ``n``: ``inf`` if that symbol is never formed, and ``-inf`` for the whole piece.
    """
    symbols = list(piece)
    left_length = None
    previous_score = math.inf
    suffix_scores = [math.inf] * (len(piece) - 1) + [-math.inf]
    while len(symbols) > 1:
        pair_scores = [
            scores.get(first + second, -math.inf) for first, second in pairwise(symbols)
        ]
        best_score = max(pair_scores)
        if best_score == -math.inf:
            return None
        if best_score > previous_score:
            raise ValueError(
                f"the piece {piece!r} has a part that ranks above what it is merged from"
            )
        merge_index = pair_scores.index(best_score)
        previous_score = best_score
        if merge_index == len(pair_scores) - 1:
            suffix_scores[len(symbols[-1]) - 1] = best_score
        left_length = len(symbols[merge_index])
        symbols[merge_index : merge_index + 2] = [
            symbols[merge_index] + symbols[merge_index + 1]
        ]
    return {"left": left_length, "tails": suffix_scores}


@dataclass(frozen=True)
class Vocabulary:
    """Model data for encoding and decoding. Pieces contain literal spaces; ``merges`` is True for BPE models."""

    pieces: pa.Table
    merges: bool
    surfaces: pa.Array
    unknown_id: int
    unknown_score: float
    first_byte_id: int
    prefix: str


def load_vocabulary(path: str | Path) -> Vocabulary:
    """Load a unigram or BPE model from a file on the submitting machine.

    The model must be lossless, as current LLM tokenizers are: it uses byte fallback, does not normalise characters or
    whitespace, and has no user-defined symbols. Raises ``ValueError`` otherwise.
    """
    model = ModelProto.FromString(Path(path).read_bytes())
    trainer = model.trainer_spec
    normaliser = model.normalizer_spec
    piece_proto = ModelProto.SentencePiece
    if (
        trainer.model_type not in (TrainerSpec.UNIGRAM, TrainerSpec.BPE)
        or not trainer.byte_fallback
        or trainer.treat_whitespace_as_suffix
        or normaliser.precompiled_charsmap
        or normaliser.remove_extra_whitespaces
        or any(
            entry.type in (piece_proto.USER_DEFINED, piece_proto.UNUSED)
            for entry in model.pieces
        )
    ):
        raise ValueError(f"{path} is not a lossless unigram or BPE model")

    pieces = [entry.piece.replace(_SPACE_MARK, " ") for entry in model.pieces]
    piece_types = [entry.type for entry in model.pieces]
    scores = {
        piece: entry.score
        for piece, entry in zip(pieces, model.pieces)
        if entry.type == piece_proto.NORMAL
    }
    first_byte_id = pieces.index("<0x00>")
    is_bpe = trainer.model_type == TrainerSpec.BPE

    rows, surfaces = [], []
    for piece_id, (piece, piece_type) in enumerate(zip(pieces, piece_types)):
        if piece_type == piece_proto.NORMAL:
            if (history := _merge_history(piece, scores) if is_bpe else {}) is not None:
                rows.append(
                    {"piece": piece, "id": piece_id, "score": scores[piece]} | history
                )
            surfaces.append(piece.encode())
        elif piece_type == piece_proto.BYTE:
            surfaces.append(bytes([piece_id - first_byte_id]))
        else:
            surfaces.append(
                trainer.unk_surface.encode()
                if piece_type == piece_proto.UNKNOWN
                else b""
            )

    return Vocabulary(
        pieces=pa.Table.from_pylist(rows, _PIECE_TABLE_SCHEMA),
        merges=is_bpe,
        surfaces=pa.array(surfaces, pa.large_binary()),
        unknown_id=piece_types.index(piece_proto.UNKNOWN),
        unknown_score=min(scores.values()) - _UNKNOWN_PENALTY,
        first_byte_id=first_byte_id,
        prefix=" " if normaliser.add_dummy_prefix else "",
    )
