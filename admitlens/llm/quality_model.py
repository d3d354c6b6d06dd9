"""A quality classifier on document statistics.

Random Fourier features approximate a Gaussian kernel over about twenty
statistics of each whole text.  Ridge regression is fitted from normal
equations, summed per partition and then per matrix row; isotonic regression on
held-back rows turns its values into probabilities.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from admitlens.llm import text_arrays as ta
from admitlens.llm.repetition import counts_per_text, text_counts
from admitlens.llm.tables import stored

FEATURES = 192
RIDGE = 1e-3
BINS = 2000
_CLASSES = [np.isin(np.arange(256), np.frombuffer(x, dtype=np.uint8)) for x in (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", b".", b",", b"!?", b"|", b"#*$%&<>", b"'\"()[]{}:;=_-/@\\+^~`", b" \t", b"\n",
)]
_CLASS_OF = np.full(256, len(_CLASSES), dtype=np.uint8)
for _k, _members in enumerate(_CLASSES):
    _CLASS_OF[_members] = _k


def text_statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of statistics per text: byte classes, word shape, vocabulary and repetition."""
    size = np.maximum(np.diff(offsets), 1)
    kinds = _CLASS_OF[data]
    columns = [counts_per_text(kinds == k, offsets) / size for k in range(len(_CLASSES) + 1)]
    starts, ends, first = ta.word_spans(data, offsets)
    n_words, chars, _, again, repeat, coverage, longest = text_counts(data, offsets)
    words = np.maximum(n_words, 1)
    text = np.repeat(np.arange(len(n_words)), n_words)
    lengths = (ends - starts).astype(float)
    keys = ta.mix(ta.word_hashes(data, starts, ends, ta.FOLDED_CODES) + text.astype(np.uint64))
    distinct = np.bincount(text[np.unique(keys, return_index=True)[1]], minlength=len(n_words))
    closed = counts_per_text(_CLASSES[3][data[ends - 1]], first) if len(ends) else np.zeros(len(n_words))
    mean = chars / words
    spread = np.sqrt(np.maximum(np.bincount(text, lengths**2, len(n_words)) / words - (np.bincount(text, lengths, len(n_words)) / words) ** 2, 0))
    return np.column_stack([
        *columns, np.log1p(n_words), mean, spread, distinct / words, np.log(np.maximum(distinct, 1)) / np.log(words + 1), closed / words,
        np.log1p(again), repeat / words, coverage / 100, np.log1p(longest),
    ])


class FourierFeatures:
    """Random cosines whose products approximate a Gaussian kernel on standardised statistics."""

    def __init__(self, mean: np.ndarray, spread: np.ndarray, width: float = 1.0):
        rng = np.random.default_rng(11)
        self.mean, self.spread = mean, np.where(spread > 1e-9, spread, 1.0)
        self.directions = rng.normal(0, 1 / (width * np.sqrt(len(mean))), (len(mean), FEATURES))
        self.phases = rng.uniform(0, 2 * np.pi, FEATURES)

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        scaled = np.clip((statistics - self.mean) / self.spread, -8, 8)
        return np.column_stack([np.sqrt(2 / FEATURES) * np.cos(scaled @ self.directions + self.phases), scaled, np.ones(len(scaled))])


def isotonic(counts: np.ndarray, positives: np.ndarray) -> np.ndarray:
    """Non-decreasing positive rates per bin that fit the counts best (pool adjacent violators)."""
    pools: list[list[float]] = []
    for count, positive in zip(counts, positives, strict=True):
        pools.append([positive, count, 1])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last, strict=True)]
    return np.repeat([p / c for p, c, _ in pools], [int(n) for *_, n in pools])


def _statistics_table(documents: DataFrame) -> DataFrame:
    kind = documents.schema["id"].dataType.simpleString()

    def measure(batches):
        for batch in batches:
            rows = [text_statistics(data, offsets) for _, data, offsets in ta.text_chunks(batch.column(1))]
            values = np.concatenate(rows) if rows else np.zeros((0, 1))
            bounds = pa.array(np.arange(len(values) + 1, dtype=np.int32) * values.shape[1])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(bounds, pa.array(values.ravel()))], names=["id", "statistics"])

    return stored(documents.select("id", "text").mapInArrow(measure, f"id {kind}, statistics array<double>"), "statistics")


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _position(values: np.ndarray) -> np.ndarray:
    """Bin of a raw ridge value; labels are 0 and 1, so values lie around that range."""
    return np.clip((values + 0.5) * BINS / 2, 0, BINS - 1).astype(np.int64)


def quality_scores(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Probability of label 1 for every document, learnt from the labelled ones.

    ``documents`` has ``id`` and ``text``, ``labels`` has ``id`` and ``label`` (0
    or 1; null labels are ignored).  All given labels are used, three quarters
    for the regression and one quarter for the calibration.  Returns ``id`` and
    ``score`` for every row, empty texts too.  Without usable labels every score
    is 0.5.
    """
    kind = documents.schema["id"].dataType.simpleString()
    table = _statistics_table(documents)
    known = stored(table.join(labels.where("label IN (0, 1)").select("id", F.col("label").cast("double").alias("label")), "id"), "labelled")
    part = F.pmod(F.xxhash64("id"), F.lit(4))
    fitted, held = known.where(part != 0), known.where(part == 0)
    moments = (
        fitted.select(F.posexplode("statistics").alias("at", "value")).groupBy("at")
        .agg(F.avg("value").alias("mean"), F.stddev_pop("value").alias("spread")).orderBy("at").collect()
    )
    if not moments:
        return table.select("id", F.lit(0.5).alias("score"))
    features = FourierFeatures(np.array([r["mean"] for r in moments]), np.array([r["spread"] for r in moments]))

    def products(batches):
        total = 0
        for batch in batches:
            rows = features(_matrix(batch.column(0)))
            total = total + rows.T @ np.column_stack([rows, batch.column(1).to_numpy()])
        if not np.isscalar(total):
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(list(total))], names=["at", "sums"])

    def add(rows: pa.Table) -> pa.Table:
        return pa.table({"at": rows["at"].slice(0, 1), "sums": [np.sum(rows["sums"].to_pylist(), axis=0)]})

    partial = fitted.select("statistics", "label").mapInArrow(products, "at int, sums array<double>")
    sums = np.array([r["sums"] for r in partial.groupBy("at").applyInArrow(add, "at int, sums array<double>").orderBy("at").collect()])
    penalty = RIDGE * sums[-1, -2] * np.eye(len(sums)) / FEATURES
    penalty[-1, -1] = 0
    weights = np.linalg.solve(sums[:, :-1] + penalty, sums[:, -1])

    def bins(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(_position(features(_matrix(batch.column(0))) @ weights)), batch.column(1)], names=["bin", "label"])

    found = held.select("statistics", "label").mapInArrow(bins, "bin long, label double").groupBy("bin").agg(F.count("*").alias("n"), F.sum("label").alias("ones")).orderBy("bin").collect()
    if found:
        places, rates = np.array([r["bin"] for r in found]), isotonic(np.array([r["n"] for r in found]), np.array([r["ones"] for r in found]))
        curve = np.interp(np.arange(BINS), places, rates)
    else:
        curve = np.clip(np.arange(BINS) * 2 / BINS - 0.5, 0, 1)

    def score(batches):
        for batch in batches:
            raw = features(_matrix(batch.column(1))) @ weights if batch.num_rows else np.zeros(0)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(curve[_position(raw)])], names=["id", "score"])

    return table.mapInArrow(score, f"id {kind}, score double")


__all__ = ["quality_scores", "text_statistics", "isotonic", "FourierFeatures"]
