"""Texts of an Arrow batch as flat byte arrays: word spans, word hashes and shingle hashes.

A batch's texts lie back to back in one ``uint8`` array with document offsets,
so splitting and hashing run over whole chunks at once.  Work is done on chunks
of a few megabytes, which bounds memory however long a batch is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2_000_000
_ODD_BASE = np.uint64(0x9E3779B97F4A7C15)
_ODD_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_MIX_1, _MIX_2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def _byte_codes(fold_case: bool) -> np.ndarray:
    """A fixed 64-bit code per byte value; with ``fold_case`` A-Z share the codes of a-z."""
    codes = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)
    if fold_case:
        codes[65:91] = codes[97:123]
    return codes


BYTE_CODES = _byte_codes(False)
FOLDED_CODES = _byte_codes(True)
_powers: dict[str, np.ndarray] = {}


def powers(kind: str, n: int) -> np.ndarray:
    """The first ``n`` powers (mod 2**64) of the hash base (``base``) or of its inverse (``inverse``)."""
    known = _powers.get(kind)
    if known is None or len(known) < n:
        factors = np.full(max(n, CHUNK_BYTES), _ODD_BASE if kind == "base" else _ODD_INVERSE, dtype=np.uint64)
        factors[0] = 1
        known = np.cumprod(factors, dtype=np.uint64)
        if n <= 4 * CHUNK_BYTES:
            _powers[kind] = known
    return known[:n]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_1
    values = (values ^ (values >> np.uint64(27))) * _MIX_2
    return values ^ (values >> np.uint64(31))


def text_chunks(column: pa.Array | pa.ChunkedArray, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Whole texts in chunks of about ``chunk_bytes``: (first row, bytes, offsets of the rows).

    A null text counts as empty.  A text longer than a chunk is a chunk of its own.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)
    filled = pc.fill_null(column.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(filled.buffers()[1], dtype=np.int64)[filled.offset : filled.offset + len(filled) + 1]
    data = np.frombuffer(filled.buffers()[2] or b"", dtype=np.uint8)
    row = 0
    while row < len(filled):
        end = int(np.searchsorted(offsets, offsets[row] + chunk_bytes, side="right")) - 1
        end = min(max(end, row + 1), len(filled))
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words are runs of bytes other than space and tab to carriage return.

    Returns word starts, word ends and, per text, the index of its first word
    (one more entry than texts).  No word crosses from one text into the next.
    """
    solid = np.ones(len(data) + 2, dtype=bool)
    solid[0] = solid[-1] = False
    solid[1:-1] = (data != 32) & ((data < 9) | (data > 13))
    edges = np.flatnonzero(solid[1:] != solid[:-1])
    starts, ends = edges[::2], edges[1::2]
    inner = offsets[1:-1]
    inner = inner[(inner > 0) & (inner < len(data))]
    inner = np.unique(inner[solid[inner] & solid[inner + 1]]) if len(inner) else inner
    if len(inner):
        starts, ends = np.sort(np.concatenate([starts, inner])), np.sort(np.concatenate([ends, inner]))
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, codes: np.ndarray = BYTE_CODES) -> np.ndarray:
    """A 64-bit hash per word that depends only on the word's bytes (and length)."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(codes[data] * powers("base", len(data)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * powers("inverse", len(data) + 1)[starts] + (ends - starts).astype(np.uint64))


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words of one text; a shorter text is one run; no words, no run."""
    if not len(words):
        return words
    width = min(size, len(words))
    total = np.full(len(words) - width + 1, width, dtype=np.uint64)
    for k in range(width):
        total = mix(total + words[k : len(words) - width + 1 + k])
    return total


__all__ = [
    "CHUNK_BYTES", "BYTE_CODES", "FOLDED_CODES", "mix", "powers", "text_chunks", "word_spans", "word_hashes", "shingle_hashes",
]
