"""SentencePiece encoding and decoding as a weighted finite-state transducer.

The normaliser is a transducer that reads the longest run of characters it knows
and writes the replacement; a second machine reads what it writes.  The pieces and
the byte fallback are compiled into that machine: a trie whose arcs read characters
and whose final states write a piece and return to the start.  Composing both with
a text gives a lattice of segmentations; its shortest path in the tropical semiring (sums along a path, minimum over
paths) is the encoding.  A piece costs its negative score.  For a BPE vocabulary
a piece that a merge would join with the one before it costs infinity, which
leaves exactly one path: the tokenizer's own.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from admitlens.llm.piece_model import SPACE, PieceModel

KNOWN_WORDS = 200_000
KNOWN_PAIRS = 300_000
DECODED_ROWS = 500
CHUNK_CHARS = 500_000


class Remembered(dict):
    """Results of ``find``, each worked out when it is first looked up."""

    __slots__ = ("find",)

    def __init__(self, find: Callable):
        self.find = find

    def __missing__(self, key):
        found = self[key] = self.find(key)
        return found


def separate_parts(pieces: Iterable[str]) -> re.Pattern:
    """Pattern of the parts of a text that no piece reaches across, such as letters and punctuation.

    Characters that share a piece are in one group.  Up to eight large groups are told
    apart; all other characters count as one more.  Space marks stay with what follows.
    """
    groups: dict[str, set[str]] = {}
    for piece in pieces:
        text = piece.lstrip(SPACE)
        if groups.get(text[-1:], set()).issuperset(text):
            continue
        joined = max((groups.get(character, set()) for character in text), key=len)
        for character in text:
            other = groups.get(character, {character})
            if other is not joined:
                joined |= other
                groups.update(dict.fromkeys(other, joined))
    largest = sorted({id(group): group for group in groups.values()}.values(), key=len, reverse=True)[:8]
    classes = ["".join(map(re.escape, sorted(group))) for group in largest]
    runs = "|".join([*(f"[{group}]+" for group in classes), f"[^{SPACE}{''.join(classes)}]+"])
    return re.compile(f"{SPACE}*(?:{runs})|{SPACE}+")


class Transducer:
    """The compiled machine, with the encodings (int32 ids as bytes) of words met so far.

    States are numbered, 0 being the start.  A state stands for the longest ending of
    what was read that begins a piece; ``shorter`` is the state of the next shorter one.
    So one state serves all places where a piece may have begun.  ``pieces`` holds the
    length, piece, cost and ids of every piece that ends in a state, the longest first.
    """

    def __init__(self, content: bytes):
        self.model = model = PieceModel(content)
        self.parts = separate_parts(model.ids)
        self.known: dict[str, bytes] = {}
        self.used: set[str] = set()
        #: Per piece (empty: a word's start) and piece after it, whether the two may stand side by side.
        self.followers = Remembered(lambda before: Remembered(partial(model.follows, before)))
        self.arcs, self.shorter, self.pieces = [{}], [0], [()]
        for piece, number in model.ids.items():
            state = 0
            for character in piece:
                state = self.arcs[state].setdefault(character, len(self.arcs))
                if state == len(self.arcs):
                    self.arcs.append({})
                    self.shorter.append(0)
                    self.pieces.append(())
            self.pieces[state] = ((len(piece), piece, 0.0 if model.merges else -model.scores[number], _ids([number])),)
        waiting = list(self.arcs[0].values())
        for state in waiting:  # grows on the way, so that states nearer to the start come first
            for character, following in list(self.arcs[state].items()):
                self.shorter[following] = self.onward(self.shorter[state], character)
                self.pieces[following] += self.pieces[self.shorter[following]]
                waiting.append(following)

    def onward(self, state: int, character: str) -> int:
        """The state after ``character``; an arc found by way of shorter endings is added to the state."""
        at = state
        while at and character not in self.arcs[at]:
            at = self.shorter[at]
        found = self.arcs[at].get(character, 0)
        if found:
            self.arcs[state][character] = found
        return found

    def shortest_paths(self, words: list[str]) -> list[bytes]:
        """The cheapest path of each of the sorted ``words``.

        The words are composed as one trie: the state reached by a prefix, and its
        shortest path, serve all words that begin with it.
        """
        model, merges, followers, arcs, pieces = self.model, self.model.merges, self.followers, self.arcs, self.pieces
        # Per length of prefix: state, cheapest path's cost, what may follow its last piece, where that begins, its ids.
        paths, found, before = [(0, 0.0, followers[""], 0, b"")], [], ""
        for word in words:
            shared, limit = 0, min(len(word), len(before))
            while shared < limit and word[shared] == before[shared]:
                shared += 1
            del paths[shared + 1 :]
            state = paths[shared][0]
            for end, character in enumerate(word[shared:], shared + 1):
                state, best = arcs[state].get(character) or self.onward(state, character), None
                for length, piece, gain, own in pieces[state]:
                    begin = end - length
                    _, cost, fits, _, _ = paths[begin]
                    if merges:
                        if fits[piece]:  # then no other piece can end here
                            best = (state, cost, followers[piece], begin, own)
                            break
                    elif best is None or cost + gain < best[1]:
                        best = (state, cost + gain, None, begin, own)
                if best is None or not merges and character not in model.ids:
                    cost = paths[end - 1][1] - model.lowest
                    if best is None or cost < best[1]:
                        best = (state, cost, followers[character] if merges else None, end - 1, _ids(model.fallback(character)))
                paths.append(best)
            numbers, end = [], len(word)
            while end:
                _, _, _, end, own = paths[end]
                numbers.append(own)
            numbers.reverse()
            found.append(b"".join(numbers))
            before = word
        return found

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of every text, as int32 bytes; words, cut where no piece continues, are composed together when new."""
        split = [self.parts.findall(self.model.normalise(text)) for text in texts]
        met = set().union(*split)
        fresh = sorted(met.difference(self.known))
        self.used.update(met.difference(fresh))
        self.known.update(zip(fresh, self.shortest_paths(fresh), strict=True))
        found = [b"".join(map(self.known.__getitem__, words)) for words in split]
        if len(self.known) > KNOWN_WORDS:  # words met again since the last time stay, which spares the frequent ones
            self.known, self.used = {word: self.known[word] for word in self.used}, set()
        if sum(map(len, self.followers.values())) > KNOWN_PAIRS:
            self.followers.clear()
        return found


def _ids(numbers: list[int]) -> bytes:
    return np.array(numbers, dtype=np.int32).tobytes()


def encode_texts(documents: DataFrame, model_file: bytes) -> DataFrame:
    """Piece ids of every document (``id``, ``text``): ``id``, ``token_ids`` and ``n_tokens``.

    Whole texts are encoded, without start or end marks.  A null or empty text
    has no tokens.
    """
    kind = documents.schema["id"].dataType.simpleString()

    def encode(batches):
        machine = Transducer(model_file)
        for batch in batches:
            texts, at = batch.column(1), 0
            while at < len(texts):  # a chunk's ids leave before the next is read, so a batch of long texts takes no more memory
                begin, chunk, size = at, [], 0
                while at < len(texts) and size < CHUNK_CHARS:
                    chunk.append(texts[at].as_py() or "")
                    size, at = size + len(chunk[-1]), at + 1
                found = machine.encode(chunk)
                bounds = np.append(0, np.cumsum([len(x) // 4 for x in found])).astype(np.int32)
                values = pa.array(np.frombuffer(b"".join(found), dtype=np.int32))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(begin, at - begin), pa.ListArray.from_arrays(pa.array(bounds), values), pa.array(np.diff(bounds).astype(np.int64))], names=["id", "token_ids", "n_tokens"])

    return documents.select("id", "text").mapInArrow(encode, f"id {kind}, token_ids array<int>, n_tokens long")


def decode_texts(encoded: DataFrame, model_file: bytes) -> DataFrame:
    """Add ``decoded``, the text of ``token_ids``, in place of a column so named before.

    The result equals the encoded text after normalisation, but that a space mark
    (U+2581) comes back as a space.  Bytes that form no character become U+FFFD.
    """
    encoded = encoded.drop("decoded")
    kinds = {f.name: f.dataType.simpleString() for f in encoded.schema}

    def decode(batches):
        model = PieceModel(model_file)
        written = pa.array(model.written(), pa.binary())
        for batch in batches:
            column, texts = batch.column("token_ids"), []
            for at in range(0, len(column), DECODED_ROWS):
                numbers = pc.fill_null(column.slice(at, DECODED_ROWS), [])
                bounds = np.append(0, np.cumsum(pc.list_value_length(numbers).to_numpy(zero_copy_only=False)))
                pieces = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), written.take(numbers.flatten()))
                texts += [model.denormalise(text.as_py()) for text in pc.binary_join(pieces, b"")]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=[*batch.schema.names, "decoded"])

    return encoded.mapInArrow(decode, ", ".join(f"`{k}` {v}" for k, v in kinds.items()) + ", decoded string")


__all__ = ["Transducer", "encode_texts", "decode_texts"]
