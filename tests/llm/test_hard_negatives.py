"""Hard negatives against scoring every pair, on made-up vectors."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from admitlens.llm import hard_negatives as module
from admitlens.llm.hard_negatives import hard_negatives

SCHEMA = "id long, label int, vector array<double>"


def brute_force(rows, anchors, positives=5, per_positive=5, least=80):
    rows = [r for r in rows if None not in r and r[2] and all(x is not None and math.isfinite(x) for x in r[2])]
    found = []
    for i, label, vector in (r for r in rows if r[0] in anchors):
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), j, other) for j, other, v in rows if len(v) == len(vector))
        for p, j, _ in [s for s in scored if s[2] == label and s[1] != i][:positives]:
            fits = [s for s in scored if s[2] != label and least * -p <= 100 * -s[0] <= 100 * -p]
            found += [(i, j, rank, n, -p, -s) for rank, (s, n, _) in enumerate(fits[:per_positive], 1)]
    return sorted(found)


def made_up_rows():
    rng = random.Random(11)
    rows = [(i, rng.randrange(3), [float(rng.randint(-3, 9)) for _ in range(4)]) for i in range(240)]
    rows += [(i, rng.randrange(3), [5.0, 5.0, 5.0, 5.0]) for i in range(240, 330)]  # many ties
    rows += [(330, 7, [1.0, 1.0, 1.0, 1.0]), (340, 1, [2.0, 1.0]), (341, 1, [2.0, 2.0]), (342, 2, [2.0, 1.5]), (343, 0, [0.0] * 4)]
    rows += [(400, None, [1.0] * 4), (401, 1, None), (402, 1, []), (403, 1, [1.0, None, 1.0, 1.0]), (404, 1, [math.nan] * 4), (405, 1, [math.inf] * 4), (None, 1, [1.0] * 4)]
    return rows


def search(spark, rows, anchors, **options):
    table = spark.createDataFrame(rows, SCHEMA).withColumn("slot", F.lit("x")).repartition(3)
    return sorted(tuple(r) for r in hard_negatives(table, table.where(F.col("id").isin(anchors)), **options).collect())


def test_equals_scoring_every_pair(spark, monkeypatch):
    rows, anchors = made_up_rows(), [*range(0, 345, 10), 341, 343, 400, 401, 404]
    assert search(spark, rows, anchors) == brute_force(rows, anchors)
    monkeypatch.setattr(module, "BLOCK_BYTES", 500)
    monkeypatch.setattr(module, "PRODUCT_CELLS", 20)
    options = {"positives": 3, "per_positive": 2, "least_percent": 95}
    assert search(spark, rows, anchors, **options) == brute_force(rows, anchors, 3, 2, 95)


def test_copies_of_the_anchors_do_not_pass_through_the_driver(spark):
    table = spark.createDataFrame([(i, i % 3, [float(i % 7), 1.0]) for i in range(60)], SCHEMA).withColumn("label", F.col("label").cast("long"))
    packed, blocks = module._blocks(table, "", 4)
    pairs = module._search(packed, blocks, table, "", lambda scores, *_: [(0, *module.best_per_row(scores, 1))], "anchor_id long, slot int, id long, score double")
    assert {r["anchor_id"] for r in pairs.collect()} == set(range(60))
    assert "Broadcast" not in pairs._jdf.queryExecution().executedPlan().toString()


def test_empty_tables(spark):
    assert search(spark, [], [1]) == []
    assert search(spark, [(1, 1, [1.0]), (2, 2, [1.0])], [1]) == []
    assert search(spark, [(1, 1, [1.0]), (2, 1, [1.0])], [7]) == []
