"""Exact quantiles from brackets agree with interpolated sorting, for small and large groups."""

from __future__ import annotations

import random

import pytest

from admitlens.operators.quantiles import exact_quantiles


def _sorted_quantile(values, p):
    xs = sorted(values)
    pos = p * (len(xs) - 1)
    lo, hi = int(pos // 1), int(-(-pos // 1))
    if lo == hi:
        return xs[lo]
    return (hi - pos) * xs[lo] + (pos - lo) * xs[hi]


@pytest.mark.parametrize("accuracy", [10, 10000])
def test_exact_quantiles_match_sorting(spark, accuracy):
    rng = random.Random(7)
    groups = {
        "one": [3.5],
        "two": [1.0, 9.0],
        "ties": [2.0] * 50 + [3.0] * 7,
        "wide": [rng.uniform(-1e6, 1e6) for _ in range(5000)],
        "steps": [float(i % 13) for i in range(3001)],
    }
    rows = [(g, v) for g, vs in groups.items() for v in vs]
    df = spark.createDataFrame(rows, "g string, value double").repartition(4)
    probs = [0.0, 0.25, 0.5, 0.75, 1.0]
    names = ["q0", "q25", "q50", "q75", "q100"]
    got = {r.g: r for r in exact_quantiles(df, ["g"], probs, names, accuracy=accuracy).collect()}
    for g, vs in groups.items():
        assert got[g].n == len(vs) and got[g].minimum == min(vs) and got[g].maximum == max(vs)
        for p, name in zip(probs, names):
            assert got[g][name] == pytest.approx(_sorted_quantile(vs, p), rel=1e-12, abs=1e-9), (g, p)


def test_too_narrow_brackets_fall_back_to_the_whole_group(spark, monkeypatch):
    import admitlens.operators.quantiles as q

    monkeypatch.setattr(q, "BRACKET_ERRORS", 0.0)
    rng = random.Random(3)
    values = [rng.uniform(0, 100) for _ in range(2000)]
    df = spark.createDataFrame([("g", v) for v in values], "g string, value double").repartition(3)
    got = q.exact_quantiles(df, ["g"], [0.1, 0.5, 0.9], ["a", "b", "c"], accuracy=20).first()
    for p, name in ((0.1, "a"), (0.5, "b"), (0.9, "c")):
        assert got[name] == pytest.approx(_sorted_quantile(values, p), rel=1e-12)
