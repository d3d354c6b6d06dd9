"""Quality rules on word counts, symbols and repetition inside a document.

Repetition is found with suffix arrays over words: neighbouring suffixes share
their longest common prefix, so a position's longest repeat is the larger of its
two common prefixes.  The union of these repeats is the covered part of the text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from admitlens.llm import text_arrays as ta

WINDOW_WORDS = 5
COVER_WORDS = 3
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
_SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", dtype=np.uint8))


def counts_per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many flags are set between consecutive offsets."""
    return np.diff(np.append(0, np.cumsum(flags, dtype=np.int64))[offsets])


def repeated_keys(keys: np.ndarray) -> np.ndarray:
    """Whether each key occurs more than once."""
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    result = np.zeros(len(keys), dtype=bool)
    result[order[1:][same]] = result[order[:-1][same]] = True
    return result


def window_keys(words: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Word positions that begin a run of ``size`` words of one text, and a key of text and run."""
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    begins = np.flatnonzero(np.arange(len(words)) + size <= first[1:][text])
    keys = text[begins].astype(np.uint64)
    for k in range(size):
        keys = ta.mix(keys + words[begins + k])
    return begins, keys


def covered(begins: np.ndarray, lengths: np.ndarray, size: int) -> np.ndarray:
    """Whether each of ``size`` positions lies in one of the spans."""
    change = np.bincount(begins, minlength=size + 1)[: size + 1] - np.bincount(begins + lengths, minlength=size + 1)[: size + 1]
    return np.cumsum(change[:size]) > 0


def longest_repeats(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Per word the length of the longest run starting there that the same text holds elsewhere.

    Suffixes are ordered by doubling the compared length; the ranks of every
    round give the common prefix of neighbours in binary steps.
    """
    count, texts = len(words), len(first) - 1
    longest = np.zeros(count, dtype=np.int64)
    if count < 2:
        return longest
    text = np.repeat(np.arange(texts), np.diff(first))
    left = first[1:][text] - np.arange(count)
    codes = np.unique(ta.mix(words + ta.mix(text.astype(np.uint64))), return_inverse=True)[1]
    rounds, span = [codes + 1], 1
    while True:
        rank = rounds[-1]
        follow = np.zeros(count, dtype=np.int64)
        inside = np.flatnonzero(left > span)
        follow[inside] = rank[inside + span]
        keys = (rank.astype(np.uint64) << np.uint64(32)) | follow.astype(np.uint64)
        order = np.argsort(keys)
        new = np.append(True, keys[order][1:] != keys[order][:-1])
        rank = np.empty(count, dtype=np.int64)
        rank[order] = np.cumsum(new)
        span *= 2
        if new.all():
            break
        rounds.append(rank)
    low, high = order[:-1], order[1:]
    common = np.zeros(count - 1, dtype=np.int64)
    for level in range(len(rounds) - 1, -1, -1):
        a, b = low + common, high + common
        open_ = np.minimum(left[low], left[high]) >= common + (1 << level)
        at = np.flatnonzero(open_)
        common[at[rounds[level][a[at]] == rounds[level][b[at]]]] += 1 << level
    longest[low] = common
    longest[high] = np.maximum(longest[high], common)
    return longest


def repetition_rules(documents: DataFrame, max_covered_percent: int = 25, max_repeat_words: int = 50) -> DataFrame:
    """Counts and a verdict per document (``id``, ``text``), over whole texts.

    Words are runs of characters other than space and tab to carriage return.
    Returns ``n_words``; ``word_chars``, code points in words; ``n_symbols``, of
    ``#*$%&|<>``; ``n_dup_lines``, lines with a word that equal an earlier line;
    ``n_repeat_words``, words in 5-word windows found twice or more;
    ``base_failed`` (under 10 words, or over 20 % repeated words);
    ``repeat_coverage``, percent of words in repeats of at least 3 words, and
    ``longest_repeat`` in words, both from the suffix array; and ``kept``, false
    if the base failed or either exceeds its limit.  A null text has no words.
    """
    kind = documents.schema["id"].dataType.simpleString()
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "repeat_coverage", "longest_repeat"]

    def judge(batches):
        for batch in batches:
            parts = [text_counts(data, offsets) for _, data, offsets in ta.text_chunks(batch.column(1))]
            columns = [pa.array(np.concatenate([p[k] for p in parts]) if parts else np.zeros(0, np.int64)) for k in range(len(names))]
            columns[5] = columns[5].cast(pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["id", *names])

    schema = f"id {kind}, " + ", ".join(f"{n} {'double' if n == 'repeat_coverage' else 'long'}" for n in names)
    judged = documents.select("id", "text").mapInArrow(judge, schema)
    base = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    verdict = f"NOT ({base}) AND repeat_coverage <= {max_covered_percent} AND longest_repeat <= {max_repeat_words}"
    return judged.selectExpr("*", f"{base} AS base_failed", f"{verdict} AS kept")


def text_counts(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """Per text the counts of ``repetition_rules``, in its order."""
    starts, ends, first = ta.word_spans(data, offsets)
    words = ta.word_hashes(data, starts, ends)
    n_words = np.diff(first)
    heads = np.append(0, np.cumsum((data & 0xC0) != 0x80, dtype=np.int64))
    chars = np.append(0, np.cumsum(heads[ends] - heads[starts]))
    # Lines: cut after every line feed and between texts.
    cuts = np.unique(np.concatenate([np.flatnonzero(data == 10) + 1, offsets]))
    low, high = cuts[:-1], cuts[1:] - (data[cuts[1:] - 1] == 10 if len(cuts) > 1 else 0)
    worded = np.searchsorted(starts, high) > np.searchsorted(starts, low)
    low, high = low[worded], high[worded]
    text = np.searchsorted(offsets, low, side="right") - 1
    lines = ta.mix(ta.word_hashes(data, low, high) + text.astype(np.uint64))
    firsts = np.unique(lines, return_index=True)[1]
    again = np.bincount(text, minlength=len(offsets) - 1) - np.bincount(text[firsts], minlength=len(offsets) - 1)
    begins, keys = window_keys(words, first, WINDOW_WORDS)
    twice = begins[repeated_keys(keys)]
    repeat = counts_per_text(covered(twice, np.full(len(twice), WINDOW_WORDS), len(words)), first)
    # The suffix array is needed only where some window repeats at all.
    coverage, longest = np.zeros(len(n_words)), np.zeros(len(n_words), dtype=np.int64)
    begins, keys = window_keys(words, first, COVER_WORDS)
    some = np.unique(np.searchsorted(first, begins[repeated_keys(keys)], side="right") - 1)
    if len(some):
        chosen = np.concatenate([words[first[t] : first[t + 1]] for t in some])
        bounds = np.append(0, np.cumsum(n_words[some]))
        repeats = longest_repeats(chosen, bounds)
        long_ = np.flatnonzero(repeats >= COVER_WORDS)
        coverage[some] = 100 * counts_per_text(covered(long_, repeats[long_], len(chosen)), bounds) / n_words[some]
        longest[some] = np.maximum.reduceat(repeats, bounds[:-1])
    return [n_words, np.diff(chars[first]), counts_per_text(_SYMBOLS[data], offsets), again, repeat, coverage, longest]


__all__ = ["repetition_rules", "text_counts", "longest_repeats"]
