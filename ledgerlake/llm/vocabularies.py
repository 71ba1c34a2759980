"""Readers for public tokenizer vocabularies. The files are only needed on the driver."""

import base64
import os
from dataclasses import dataclass
from pathlib import Path

import sentencepiece

WORD_START_PREFIX = "▁"
CONTINUATION_PREFIX = "##"


@dataclass(frozen=True)
class WordPieces:
    """A subword vocabulary, split into word-initial and continuation pieces."""

    initial: frozenset[str]
    continuing: frozenset[str]


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> Path:
    """Return the path of ``filename`` in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(directory or os.environ["TOKENIZER_DIR"], filename)


def read_word_pieces(path: Path | str) -> WordPieces:
    """Read a SentencePiece ``.model`` or a WordPiece vocabulary with one piece per line.

    Single characters in a SentencePiece model also count as word-initial pieces, as in WordPiece.
    """
    if Path(path).suffix != ".model":
        vocab = set(Path(path).read_text(encoding="utf-8").split())
        prefixed = {piece for piece in vocab if piece.startswith(CONTINUATION_PREFIX)}
        return WordPieces(
            frozenset(vocab - prefixed), _strip_prefix(prefixed, CONTINUATION_PREFIX)
        )
    model = sentencepiece.SentencePieceProcessor(model_file=str(path))
    vocab = {
        model.id_to_piece(piece_id)
        for piece_id in range(len(model))
        if not (
            model.is_control(piece_id)
            or model.is_unknown(piece_id)
            or model.is_byte(piece_id)
        )
    }
    prefixed = {piece for piece in vocab if piece.startswith(WORD_START_PREFIX)}
    alphabet = {piece for piece in vocab if len(piece) == 1}
    return WordPieces(
        _strip_prefix(prefixed | alphabet, WORD_START_PREFIX),
        frozenset(vocab - prefixed),
    )


def read_byte_pieces(path: Path | str) -> list[bytes]:
    """Read the byte-level tokens from a tiktoken rank file."""
    return [
        base64.b64decode(line.split()[0])
        for line in Path(path).read_bytes().splitlines()
    ]


def _strip_prefix(pieces: set[str], prefix: str) -> frozenset[str]:
    return frozenset(piece.removeprefix(prefix) for piece in pieces) - {""}
