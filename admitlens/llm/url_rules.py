"""Allow and block rules for URLs by a sort-merge range join.

A host written label by label from the top (``org.example.www.``) turns "this
host and all subdomains" into an interval of keys.  URLs and rules are sorted by
key together and swept once, with a stack of the rule hosts that enclose the
current key.  The key space is cut into ranges of about equal numbers of URLs;
a rule goes to every range that its interval touches.
"""

from __future__ import annotations

from bisect import bisect_right

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLES_PER_RANGE = 20
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """From after the first ``://`` to the next ``/``, ``?``, ``#`` or end, A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_key(host: Column) -> Column:
    """Labels from the top, each followed by a dot: a domain's subdomains share its key as prefix."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def sweep(batches):
    """Judge rows sorted by range, key and kind (rules first) with a stack of enclosing rule hosts."""
    stack, part = [], None
    for batch in batches:
        rows = batch.to_pydict()
        ids, hosts, paths, rules, verdicts = [], [], [], [], []
        for at, key in enumerate(rows["key"]):
            if rows["part"][at] != part:
                stack, part = [], rows["part"][at]
            while stack and not key.startswith(stack[-1][0]):
                stack.pop()
            path = rows["path"][at]
            if rows["rule"][at] is not None:
                if not stack or stack[-1][0] != key:
                    stack.append((key, {}))
                stack[-1][1].setdefault(len(path), {})[path] = (rows["rule"][at], rows["verdict"][at])
                continue
            best = ("", None)
            for _, by_length in stack:
                for length, known in by_length.items():
                    found = known.get(path[:length])
                    if found and len(found[0]) >= len(best[0]):
                        best = found
            ids.append(rows["id"][at])
            hosts.append(rows["host"][at])
            paths.append(path)
            rules.append(best[0] or None)
            verdicts.append(best[1])
        kind = batch.schema.field("id").type
        yield pa.RecordBatch.from_arrays([pa.array(ids, kind), *(pa.array(x, pa.string()) for x in (hosts, paths, rules, verdicts))], names=["id", "host", "path", "rule", "verdict"])


def judge_urls(urls: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """The verdict of the longest fitting rule for every URL.

    ``urls`` has ``id`` and ``url``; ``rules`` has ``host`` (lower case), ``path``
    (starts with ``/``) and ``verdict``.  A rule fits its host and all subdomains
    if the URL's path starts with the rule's; the longest host and path together
    win, of equally long ones the more specific host.  Of rules repeated with
    different verdicts the alphabetically last counts.  Returns ``id``, ``host``,
    ``path``, ``rule`` (host and path, null if none fits) and ``verdict``
    (``default`` if none fits).  A null URL, or one without ``://``, has empty
    host and path.  Every input row returns one row.
    """
    spark = urls.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    split = urls.select("id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    keyed = split.select("id", "host", "path", host_key(F.col("host")).alias("key"), F.hex(F.xxhash64("id", "host", "path")).alias("tie"))
    # The rows with the smallest hashes are an even sample; its size depends on the number of ranges only.
    sample = keyed.select("key", "path", "tie").orderBy("tie").limit(SAMPLES_PER_RANGE * parts).collect()
    places = sorted((r["key"].encode(), r["path"].encode(), r["tie"].encode()) for r in sample)
    cuts = [places[len(places) * k // parts] for k in range(1, parts)] if places else []

    def place(batches):
        for batch in batches:
            key, path, tie = (batch.column(k).to_pylist() for k in (3, 2, 4))
            part = [bisect_right(cuts, (a.encode(), b.encode(), c.encode())) for a, b, c in zip(key, path, tie, strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array(part, pa.int32())], names=["id", "host", "path", "key", "part"])

    def spread(batches):
        for batch in batches:
            part = [list(range(bisect_right(cuts, (k.encode(),)), bisect_right(cuts, (k[:-1].encode() + b"/",)) + 1)) for k in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(part, pa.list_(pa.int32()))], names=["key", "path", "rule", "verdict", "part"])

    kind = urls.schema["id"].dataType.simpleString()
    placed = keyed.mapInArrow(place, f"id {kind}, host string, path string, key string, part int")
    named = rules.groupBy("host", "path").agg(F.max("verdict").alias("verdict")).where("host IS NOT NULL AND path IS NOT NULL")
    spans = (
        named.select(host_key(F.col("host")).alias("key"), "path", F.concat("host", "path").alias("rule"), "verdict")
        .mapInArrow(spread, "key string, path string, rule string, verdict string, part array<int>")
        .withColumn("part", F.explode("part"))
    )
    merged = placed.unionByName(spans, allowMissingColumns=True).repartitionById(parts, F.col("part"))
    ordered = merged.sortWithinPartitions("part", "key", F.col("rule").isNull(), "path")
    judged = ordered.mapInArrow(sweep, f"id {kind}, host string, path string, rule string, verdict string")
    return judged.withColumn("verdict", F.coalesce("verdict", F.lit(default)))


__all__ = ["judge_urls", "url_host", "url_path", "host_key"]
