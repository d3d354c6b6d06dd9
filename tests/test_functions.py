"""Column functions: key packing, labels, keyed uniforms, retention edges."""

from __future__ import annotations

import datetime as dt
import hashlib

import pytest
from pyspark.sql import functions as F

from admitlens.functions.hashing import key_uniform
from admitlens.functions.keys import pack_key, unpack_key
from admitlens.functions.labels import aid_label, is_decided, risk_score
from admitlens.operators.samples import retain_latest


@pytest.mark.parametrize("region", [None, ""])
def test_pack_key_empty_or_null_part(spark, region):
    df = spark.createDataFrame([(region, "Urban", "Low", "Yes")], "r string, a string, e string, g string")
    assert df.select(pack_key(F.col("r"), F.col("a"), F.col("e"), F.col("g"))).first()[0] == "_Urban_Low_Yes"


def test_unpack_key_extra_and_missing_parts(spark):
    df = spark.createDataFrame([("N_Semi_Urban_High_Yes",), ("N_Urban",), ("a_b_c_",)], "k string")
    got = [tuple(r) for r in df.select(*unpack_key(F.col("k"))).collect()]
    assert got == [("N", "Semi", "Urban", "High"), ("N", "Urban", None, None), ("a", "b", "c", "")]


def test_risk_scores_and_labels(spark):
    df = spark.createDataFrame([(x,) for x in ["Low", "Moderate", "High", "Critical", None, "low"]], "v string")
    assert [r[0] for r in df.select(risk_score(F.col("v"))).collect()] == [1, 2, 3, 4, 4, 4]
    yes = spark.createDataFrame([(x,) for x in ["Yes", "No", "Pending", "yes", None, "Yes "]], "v string")
    assert [r[0] for r in yes.select(aid_label(F.col("v"))).collect()] == [1, 0, 0, 0, 0, 0]
    assert [r.v for r in yes.where(is_decided(F.col("v"))).collect()] == ["Yes", "No"]


def test_key_uniform_is_the_md5_prefix(spark):
    keys = ["North_Urban_Low_Yes", "", "Nörth_Rural_High_No"]
    got = [r[0] for r in spark.createDataFrame([(k,) for k in keys], "k string").select(key_uniform(F.col("k"), 42)).collect()]
    expected = [int(hashlib.md5(f"42:{k}".encode("utf-8")).hexdigest()[:8], 16) / 2**32 for k in keys]
    assert got == pytest.approx(expected, rel=0, abs=0)


def test_retention_drops_only_the_oldest_of_1001(spark):
    t0 = dt.datetime(2026, 3, 2)
    rows = [("h", q, t0 + dt.timedelta(seconds=q)) for q in range(1001)]
    kept = retain_latest(spark.createDataFrame(rows, "series_id string, seq bigint, ts timestamp"))
    seqs = sorted(r.seq for r in kept.collect())
    assert seqs == list(range(1, 1001))
