"""Encode pieces of texts with a bounded memory of those seen before."""

from __future__ import annotations

from array import array
from collections.abc import Callable


class WordMemory:
    """Byte-level BPE ids of pieces that are encoded separately, with the ids of each remembered.

    Memory is bounded: at ``limit`` pieces the memory starts anew. Ids must be below 65536.
    """

    def __init__(self, encode: Callable[[str], list[int]], limit: int = 600_000):
        self.encode, self.limit = encode, limit
        self.known: dict[str, bytes] = {}

    def _fill(self, known: dict[str, bytes], words: list[str]) -> None:
        if len(known) + len(words) > self.limit:
            known.clear()
        for w in words:
            if w not in known:
                known[w] = array("H", self.encode(w)).tobytes()

    def ids_of(self, pieces: list[str]) -> array:
        """Ids of the pieces, one after the other, as 16-bit numbers."""
        found = list(map(self.known.get, pieces))
        if None in found:
            own = self.known if len(pieces) < self.limit else {}
            self._fill(own, [w for w, x in zip(pieces, found) if x is None])
            found = [own[w] if w in own else x if x is not None else array("H", self.encode(w)).tobytes() for w, x in zip(pieces, found)]
        out = array("H")
        out.frombytes(b"".join(found))
        return out
