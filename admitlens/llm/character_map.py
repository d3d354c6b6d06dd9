"""The character map of a SentencePiece model as a transducer that rewrites text.

A map is stored as a double-array trie over UTF-8 bytes, followed by the
replacements.  At every place the longest run of characters that the trie knows
is replaced; a character that it does not know stays.
"""

from __future__ import annotations

import numpy as np

KNOWN_PARTS = 250_000


class CharacterMap:
    """Rewrites texts by a precompiled character map.

    No rule reaches across a space, since rules compose characters with the marks
    after them, so the parts between spaces are rewritten once and remembered.
    """

    def __init__(self, content: bytes):
        size = int.from_bytes(content[:4], "little")
        self.units = np.frombuffer(content[4 : 4 + size], dtype="<u4").tolist()
        self.written = content[4 + size :]
        self.known: dict[str, str] = {}

    def longest(self, text: bytes, at: int) -> tuple[int, bytes] | None:
        """Where the longest known run from ``at`` on ends, and its replacement."""
        units, found = self.units, None
        node = self._children(units[0])
        for end in range(at, len(text)):
            node ^= text[end]
            unit = units[node]
            if unit & 0x800000FF != text[end]:
                break
            node ^= self._children(unit)
            if unit >> 8 & 1:
                found = end + 1, units[node] & 0x7FFFFFFF
        if found is None:
            return None
        return found[0], self.written[found[1] : self.written.index(b"\0", found[1])]

    @staticmethod
    def _children(unit: int) -> int:
        """Distance from a node to its children."""
        return unit >> 10 << ((unit & 0x200) >> 6)

    def _rewrite(self, part: str) -> str:
        text, at, out = part.encode(), 0, []
        while at < len(text):
            end, replacement = self.longest(text, at) or (0, b"")
            if not end:
                first = text[at]
                end = at + (1 if first < 0x80 else 2 if first < 0xE0 else 3 if first < 0xF0 else 4)
                replacement = text[at:end]
            out.append(replacement)
            at = end
        return b"".join(out).decode()

    def rewrite(self, text: str) -> str:
        """``text`` with all replacements made."""
        if len(self.known) > KNOWN_PARTS:
            self.known.clear()
        parts = text.split(" ")
        for part in parts:
            if part not in self.known:
                self.known[part] = self._rewrite(part)
        return " ".join([self.known[part] for part in parts])


__all__ = ["CharacterMap"]
