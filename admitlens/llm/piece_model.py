"""A SentencePiece vocabulary as plain tables, with the rule that makes a segmentation its own."""

from __future__ import annotations

import re
from math import inf

from sentencepiece import sentencepiece_model_pb2

from admitlens.llm.character_map import CharacterMap

SPACE = "▁"
KNOWN_PAIRS = 300_000
#: Runs of space marks stay with the word after them; pieces never continue past a word's end.
WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
_NORMAL, _USER_DEFINED, _BYTE, _UNKNOWN = 1, 4, 6, 2
_UNIGRAM, _BPE = 1, 2


class PieceModel:
    """Pieces, scores and text normalisation of a ``.model`` file's bytes.

    Unigram and BPE models are supported, with or without a character map.  A BPE
    segmentation is the one in which no merge would cross a boundary between two
    neighbours, so it can be checked pair by pair.
    """

    def __init__(self, content: bytes):
        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(content)
        if proto.trainer_spec.model_type not in (_UNIGRAM, _BPE):
            raise ValueError("only unigram and BPE models are supported")
        self.merges = proto.trainer_spec.model_type == _BPE
        self.spec = proto.normalizer_spec
        self.characters = CharacterMap(self.spec.precompiled_charsmap) if self.spec.precompiled_charsmap else None
        self.names = [p.piece for p in proto.pieces]
        self.ids = {p.piece: i for i, p in enumerate(proto.pieces) if p.type in (_NORMAL, _USER_DEFINED)}
        self.scores = [p.score for p in proto.pieces]
        self.bytes = {int(p.piece[1:-1], 16): i for i, p in enumerate(proto.pieces) if p.type == _BYTE}
        self.unknown = next((i for i, p in enumerate(proto.pieces) if p.type == _UNKNOWN), 0)
        if any(SPACE in name.lstrip(SPACE) for name in self.ids):
            raise ValueError("pieces that span words are not supported")
        self.lowest = min((self.scores[i] for i in self.ids.values()), default=0.0) - 10
        self._splits: dict[str, tuple[str, str, float] | None] = {}
        self._fits: dict[tuple[str, str], bool] = {}

    def normalise(self, text: str) -> str:
        if self.characters:
            text = self.characters.rewrite(text)
        if self.spec.remove_extra_whitespaces:
            text = " ".join(part for part in text.split(" ") if part)
        if not text:
            return ""
        return (SPACE if self.spec.add_dummy_prefix else "") + text.replace(" ", SPACE)

    def words(self, text: str) -> list[str]:
        return WORD.findall(self.normalise(text))

    def endings(self) -> dict:
        """Trie of the pieces read backwards; a piece's end state holds the piece and its score under ``""``."""
        trie: dict = {}
        for piece, number in self.ids.items():
            state = trie
            for character in reversed(piece):
                state = state.setdefault(character, {})
            state[""] = (piece, self.scores[number])
        return trie

    def written(self) -> list[bytes]:
        """What every id stands for in a text."""
        found = [name.replace(SPACE, " ").encode() if name in self.ids else b"" for name in self.names]
        for value, number in self.bytes.items():
            found[number] = bytes([value])
        return found

    def denormalise(self, written: bytes) -> str:
        """The text behind its written pieces."""
        text = written.decode(errors="replace")
        return text[1:] if self.spec.add_dummy_prefix and text[:1] == " " else text

    def split(self, piece: str) -> tuple[str, str, float] | None:
        """The last merge that makes ``piece`` from its characters and that merge's turn; None if merging never makes it."""
        known = self._splits.get(piece, False)
        if known is not False:
            return known
        parts, last = list(piece), (piece, piece, -1.0)
        while len(parts) > 1:
            pairs = [(self.scores[self.ids[a + b]], -i) for i, (a, b) in enumerate(zip(parts[:-1], parts[1:], strict=True)) if a + b in self.ids]
            if not pairs:
                break
            score, at = max(pairs)
            last = (parts[-at], parts[1 - at], -score)
            parts[-at : 2 - at] = [parts[-at] + parts[1 - at]]
        self._splits[piece] = found = last if len(parts) == 1 else None
        return found

    def fits(self, before: str, piece: str) -> bool:
        """Whether ``piece`` may follow ``before`` (empty at a word's start), remembered for many pairs."""
        if not self.merges:
            return True
        known = self._fits.get((before, piece))
        if known is None:
            if len(self._fits) > KNOWN_PAIRS:
                self._fits.clear()
            known = self._fits[before, piece] = self.follows(before, piece)
        return known

    def follows(self, before: str, piece: str) -> bool:
        """Whether merging can leave ``piece`` after ``before`` (empty at a word's start).

        Merges next to the boundary are undone, latest first.  While two parts
        face each other, a merge across the boundary must not have its turn before
        the merge that took one of them away; of equal merges the left one is first.
        """
        right = self.split(piece)
        if right is None:
            return False
        if not before:
            return True
        left, a, b, until = self.split(before), before, piece, inf
        while True:
            joined = self.ids.get(a + b)
            if joined is not None and -self.scores[joined] < until:
                return False
            if left[2] > right[2]:
                until, a = left[2], left[1]
                left = self.split(a)
            elif right[2] >= 0:
                until, b = right[2] + 0.5, right[0]
                right = self.split(b)
            else:
                return True

    def fallback(self, character: str) -> list[int]:
        """Ids of a character that is no piece: its bytes, or the unknown piece."""
        return [self.bytes[b] for b in character.encode()] if self.bytes else [self.unknown]


__all__ = ["PieceModel", "SPACE", "WORD"]
