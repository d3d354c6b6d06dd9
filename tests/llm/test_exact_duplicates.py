"""Exact duplicates against a plain grouping, on made-up texts."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from admitlens.llm.exact_duplicates import exact_duplicates


def expected(rows, keep, normalise=lambda t: t):
    groups = {}
    for i, text in rows:
        groups.setdefault(normalise(text or ""), []).append(i)
    found = []
    for text, ids in groups.items():
        known = [i for i in ids if i is not None]
        best = (min if keep == "smallest" else max)(known) if known else None
        found += [(i, best, len(ids), hashlib.sha256(text.encode()).hexdigest()) for i in ids]
    return sorted(found, key=repr)


@pytest.mark.parametrize("keep", ["smallest", "largest"])
def test_groups_equal_a_plain_grouping(spark, keep):
    rng = random.Random(3)
    texts = ["", None, " ", "a", "A", "a ", "é", "long " * 40_000, "long " * 40_000 + "x"] + [f"text {k}" for k in range(40)]
    rows = [(i, rng.choice(texts)) for i in range(400)] + [(i, "copied everywhere") for i in range(400, 900)]
    rows += [(None, "a"), (None, "no id"), (None, "no id"), (5, "twice"), (5, "twice")]
    docs = spark.createDataFrame(rows, "id long, text string").withColumn("checksum", F.lit("x")).repartition(7)
    got = exact_duplicates(docs, keep=keep).collect()
    assert sorted(((r.id, r.keep_id, r.group_size, r.text_sha256) for r in got), key=repr) == expected(rows, keep)
    kept = [r for r in got if r.kept]
    assert len(kept) == len({r.text_sha256 for r in got}) == len({r.text_sha256 for r in kept})
    assert all(r.id == r.keep_id for r in kept)


def test_a_text_that_fills_whole_ranges_stays_one_group(spark):
    rows = [(i, "same") for i in range(3000)] + [(3000, "zz"), (3001, "aa")]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = exact_duplicates(spark.createDataFrame(rows, "id long, text string").repartition(5)).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sorted(r.id for r in got if r.kept) == [0, 3000, 3001]
    assert {(r.keep_id, r.group_size) for r in got if r.id < 3000} == {(0, 3000)}


def test_normalised_texts_and_empty_tables(spark):
    docs = spark.createDataFrame([("b", "One  two"), ("a", "one TWO"), ("c", "one")], "id string, text string")
    plain = exact_duplicates(docs, normalise=lambda t: F.lower(F.regexp_replace(t, r"\s+", " ")))
    assert {(r.id, r.keep_id, r.kept) for r in plain.collect()} == {("b", "a", False), ("a", "a", True), ("c", "c", True)}
    assert exact_duplicates(docs.limit(0)).count() == 0
    with pytest.raises(ValueError):
        exact_duplicates(docs, keep="newest")
