"""Token counts per document from a trie of distinct words.

The distinct words of a batch form a trie.  Its nodes are visited depth first,
which is the words' sorted order, and each node gets its forward score once: the
best sum of piece scores over all segmentations of the prefix it stands for,
with the number of pieces.  Words that share a prefix share that work; the count
at a word's last node is the word's token count.
"""

from __future__ import annotations

import gc

import pyarrow as pa
from pyspark.sql import DataFrame

from admitlens.llm.piece_model import PieceModel

CHUNK_CHARS = 2_000_000
KNOWN_WORDS = 250_000


def trie_counts(model: PieceModel, endings: dict, words: list[str]) -> list[int]:
    """Token count of each of the sorted, distinct ``words``; ``endings`` is the model's trie of reversed pieces."""
    fits = model.fits
    # One state per trie node on the way to the current word: score, tokens, last piece.
    path: list[tuple[float, int, str]] = [(0.0, 0, "")]
    counts, before = [], ""
    for word in words:
        shared, limit = 0, min(len(word), len(before))
        while shared < limit and word[shared] == before[shared]:
            shared += 1
        del path[shared + 1 :]
        for end in range(shared + 1, len(word) + 1):
            best, state, start, ending = None, endings, end, []
            while start:
                start -= 1
                state = state.get(word[start])
                if state is None:
                    break
                if "" in state:
                    ending.append((start, state[""]))
            for start, (piece, gain) in reversed(ending):
                score, tokens, last = path[start]
                if (best is None or score + gain > best[0]) and fits(last, piece):
                    best = (score + gain, tokens + 1, piece)
                    if model.merges:
                        break
            if best is None:
                score, tokens, _ = path[end - 1]
                best = (score + model.lowest, tokens + len(model.fallback(word[end - 1])), word[end - 1])
            path.append(best)
        counts.append(path[-1][1])
        before = word
    return counts


def token_counts(documents: DataFrame, model_file: bytes) -> DataFrame:
    """``n_pretokens`` and ``n_tokens`` of every document (``id``, ``text``) under a SentencePiece vocabulary.

    ``model_file`` is the content of the ``.model`` file.  Whole texts are
    counted, without start or end marks.  A null or empty text has no tokens.
    """
    kind = documents.schema["id"].dataType.simpleString()

    def count(batches):
        gc.disable()  # words and states form no cycles, and the collector's scans would grow with the known words
        model, known = PieceModel(model_file), {}
        endings = model.endings()
        for batch in batches:
            texts, n_pretokens, n_tokens, at = batch.column(1), [], [], 0
            while at < len(texts):
                chunk, size = [], 0
                while at < len(texts) and size < CHUNK_CHARS:
                    chunk.append(model.words(texts[at].as_py() or ""))
                    size, at = size + sum(map(len, chunk[-1])), at + 1
                met = set().union(*chunk)
                if len(known) > KNOWN_WORDS:  # words in use stay, which spares the frequent ones
                    known = {word: known[word] for word in met.intersection(known)}
                fresh = sorted(met.difference(known))
                known.update(zip(fresh, trie_counts(model, endings, fresh), strict=True))
                n_pretokens += map(len, chunk)
                n_tokens += (sum(map(known.__getitem__, words)) for words in chunk)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n_pretokens, pa.int64()), pa.array(n_tokens, pa.int64())], names=["id", "n_pretokens", "n_tokens"])

    return documents.select("id", "text").mapInArrow(count, f"id {kind}, n_pretokens long, n_tokens long")


__all__ = ["token_counts", "trie_counts"]
