"""Load public tokenizer files. They are read on the driver and broadcast, so executors need no local copy."""

import os
from collections.abc import Iterable

import ahocorasick
from sentencepiece import SentencePieceProcessor

BYTE_BPE = "byte_bpe_50k.json"
SENTENCE_PIECES = "piece_bpe_32k.model"
# The character SentencePiece uses to represent a space.
SPACE_MARK = "▁"


def resolve_tokenizer_path(name: str) -> str:
    """Return ``name`` unchanged if it includes a directory; otherwise resolve it against ``$TOKENIZER_DIR``."""
    return (
        name
        if os.path.dirname(name)
        else os.path.join(os.environ["TOKENIZER_DIR"], name)
    )


def load_sentence_pieces(name: str) -> SentencePieceProcessor:
    """Load a SentencePiece model by file name or path."""
    return SentencePieceProcessor(model_file=resolve_tokenizer_path(name))


def get_piece_scores(model: SentencePieceProcessor) -> dict[str, float]:
    """Map each piece that can match text to its score, in id order, with ``SPACE_MARK`` replaced by a space."""
    reserved_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    ids = [
        piece_id
        for piece_id in range(len(model))
        if not any(check(piece_id) for check in reserved_checks)
    ]
    return {
        model.id_to_piece(piece_id).replace(SPACE_MARK, " "): model.get_score(piece_id)
        for piece_id in ids
    }


def build_piece_matcher(entries: Iterable[tuple[str, object]]) -> ahocorasick.Automaton:
    """Build an Aho-Corasick automaton from ``(piece, value)`` entries that yields ``(last index, value)`` per match.

    Matches are ordered by end position, with the longest first on ties.
    """
    automaton = ahocorasick.Automaton()
    for piece, value in entries:
        automaton.add_word(piece, value)
    automaton.make_automaton()
    return automaton
