"""A piece table: text represented as a list of spans over immutable buffers.

Splitting, inserting and reordering only change the spans. Bytes are copied only when the text is
materialised; computing a digest requires no copy.
"""

import hashlib
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple


class Piece(NamedTuple):
    """The byte range ``[start, end)`` in one of a table's buffers."""

    buffer: int
    start: int
    end: int


class PieceTable(NamedTuple):
    """A text represented as the concatenation of ``pieces``."""

    buffers: tuple[bytes, ...]
    pieces: tuple[Piece, ...]

    @classmethod
    def of(cls, text: bytes) -> "PieceTable":
        """Create a table with a single piece covering ``text``."""
        return cls((text,), (Piece(0, 0, len(text)),))

    def cut(self, index: int, offsets: Sequence[int]) -> "PieceTable":
        """Split a piece at ascending ``offsets`` from its start; duplicates give empty pieces."""
        buffer, start, end = self.pieces[index]
        bounds = [start, *(start + offset for offset in offsets), end]
        parts = (Piece(buffer, *span) for span in pairwise(bounds))
        return PieceTable(
            self.buffers, (*self.pieces[:index], *parts, *self.pieces[index + 1 :])
        )

    def followed_by(self, other: "PieceTable") -> "PieceTable":
        """Concatenate this table with ``other``, reusing the buffers of both."""
        shift = len(self.buffers)
        appended = (
            Piece(buffer + shift, start, end) for buffer, start, end in other.pieces
        )
        return PieceTable(self.buffers + other.buffers, (*self.pieces, *appended))

    def arranged(self, indices: Sequence[int]) -> "PieceTable":
        """Return a table of the pieces at ``indices``, in that order."""
        return PieceTable(self.buffers, tuple(self.pieces[index] for index in indices))

    def code_points(self, index: int) -> int:
        """Count the code points in a piece, which must contain only complete UTF-8 characters."""
        return len(str(self._view(self.pieces[index]), "utf-8"))

    def text(self) -> bytes:
        """Return the concatenated bytes of all pieces."""
        return b"".join(self._views())

    def sha256(self) -> str:
        """Return the SHA-256 hex digest of the text, streamed from the buffers."""
        digest = hashlib.sha256()
        for view in self._views():
            digest.update(view)
        return digest.hexdigest()

    def _views(self) -> Iterator[memoryview]:
        return map(self._view, self.pieces)

    def _view(self, piece: Piece) -> memoryview:
        return memoryview(self.buffers[piece.buffer])[piece.start : piece.end]


def invert_permutation(permutation: Sequence[int]) -> list[int]:
    """Return the inverse of ``permutation``."""
    return sorted(range(len(permutation)), key=permutation.__getitem__)
