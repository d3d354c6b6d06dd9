"""Find records of one person although names are misspelt: candidate pairs, match model, groups.

The three steps of record linkage, each reduced before rows meet:

* :func:`spelling_variants` pairs names that become equal when one letter at most is
  dropped from either.  Names that share such a shortened form are few, whatever the
  number of rows: each is that form with one letter put in.
* :func:`fit_matches` learns from the counts of all comparison patterns how likely a pair
  with a pattern is one person (expectation-maximisation over two classes).
* :func:`centred_groups` groups records around centres, so that a long row of slightly
  different records never becomes one person.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from admitlens.operators.lookup import materialize

#: Names above this length are matched only when equal; their shortened forms would take the square of it.
LONGEST_SPELLING = 200
AGREES, DIFFERS, UNKNOWN = 1, 0, -1
ROUNDS = 500


def shortened_forms(name: Column) -> Column:
    """``name`` and all strings that dropping one letter leaves of it."""
    cut = F.transform(F.sequence(F.lit(0), F.length(name)), lambda i: F.concat(F.substr(name, F.lit(1), i), F.substr(name, i + 2)))
    return F.when(F.length(name) <= LONGEST_SPELLING, F.array_distinct(cut))


def spelling_variants(names: DataFrame) -> DataFrame:
    """Pairs ``name`` < ``variant`` of the distinct ``name`` values that share a shortened form."""
    forms = names.select("name", F.explode(shortened_forms(F.col("name"))).alias("form"))
    return forms.join(forms.withColumnRenamed("name", "variant"), "form").where("name < variant").select("name", "variant").distinct()


def agreement(left: Column, right: Column) -> Column:
    """Whether two cells agree, or UNKNOWN where one is NULL."""
    return F.coalesce((left == right).cast("int"), F.lit(UNKNOWN))


def chance_agreement(rows: DataFrame, column: str, weight: str) -> float:
    """Probability that two rows drawn at random have the same known value; 0.5 without any."""
    share = rows.where(F.col(column).isNotNull()).groupBy(column).agg(F.sum(weight).cast("double").alias("n")).agg(F.sum(F.col("n") * F.col("n")) / F.pow(F.sum("n"), 2))
    return share.first()[0] or 0.5


def fit_matches(patterns: pd.DataFrame, kind: str, chances: dict[str, float]) -> np.ndarray:
    """Probability of being one person for every row of ``patterns``.

    ``patterns`` holds the number of ``pairs`` per comparison pattern.  The fields in
    ``chances`` are AGREES, DIFFERS or UNKNOWN, the last being no evidence; ``chances``
    gives how often two different people agree there.  ``kind`` is a category (here how
    common the name is) whose share among matches and among others is learnt.  Matching
    pairs are taken to agree more often than others in every field.
    """
    if patterns.empty:
        return np.zeros(0)
    pairs = patterns["pairs"].to_numpy(float)
    kinds, size = pd.factorize(patterns[kind])[0], patterns[kind].nunique()
    fields = {f: patterns[f].to_numpy() for f in chances}
    chance = {f: float(np.clip(c, 1e-6, 1 - 1e-6)) for f, c in chances.items()}
    agree = {f: (1 + chance[f]) / 2 for f in chances}
    of_match, of_other, matched = np.full(size, 1 / size), np.full(size, 1 / size), 0.5

    def evidence(values: np.ndarray, p: float) -> np.ndarray:
        return np.select([values == AGREES, values == DIFFERS], [np.log(p), np.log1p(-p)], 0.0)

    probability = np.zeros(len(patterns))
    for _ in range(ROUNDS):
        ratio = np.log(matched / (1 - matched)) + np.log(of_match[kinds] / of_other[kinds])
        ratio += sum(evidence(v, agree[f]) - evidence(v, chance[f]) for f, v in fields.items())
        updated = 1 / (1 + np.exp(-np.clip(ratio, -500, 500)))
        settled = np.abs(updated - probability).max() < 1e-9
        probability = updated
        if settled:
            break
        same, other = pairs * probability, pairs * (1 - probability)
        matched = float(np.clip(same.sum() / pairs.sum(), 1e-12, 1 - 1e-12))
        # Half a pair is added everywhere, so that a kind never seen in one class stays possible there.
        of_match, of_other = ((np.bincount(kinds, w, size) + 0.5) / (w.sum() + size / 2) for w in (same, other))
        for f, v in fields.items():
            seen = same[v != UNKNOWN].sum()
            agree[f] = float(np.clip((same[v == AGREES].sum() + 0.5) / (seen + 0.5), chance[f], 1 - 1e-6))
    return probability


def centred_groups(links: DataFrame) -> DataFrame:
    """The centre of every record that is not one itself: ``id``, ``centre``, ``probability``.

    ``links`` join ``id`` and ``other`` once per pair.  Records are taken by their number of
    links, the most first, since misspelt names meet through the right spelling; ties go
    by id.  A record linked with no centre before it becomes a centre; every other one
    joins its likeliest centre.  Each round settles all records that have no open record
    before them, so an order without long runs needs few rounds.
    """
    links = materialize(links.select("id", "other", "probability"), "links")
    degrees = links.select("id").union(links.select("other")).groupBy("id").agg(F.struct(-F.count("*"), F.col("id")).alias("place"))
    placed = links.join(degrees, "id").join(degrees.select(F.col("id").alias("other"), F.col("place").alias("other_place")), "other")
    first = F.col("place") < F.col("other_place")
    ends = {"earlier": F.when(first, F.col("id")).otherwise(F.col("other")), "later": F.when(first, F.col("other")).otherwise(F.col("id"))}
    links = materialize(placed.select(*[end.alias(name) for name, end in ends.items()], "probability"), "ordered_links")
    still_open, joined = links.select("earlier", "later"), []
    while not still_open.isEmpty():
        centres = still_open.select(F.col("earlier").alias("id")).distinct().join(still_open.select(F.col("later").alias("id")), "id", "left_anti")
        members = still_open.join(centres.withColumnRenamed("id", "earlier"), "earlier", "left_semi").select(F.col("later").alias("id")).distinct()
        joined.append(materialize(members, "members"))
        for end in ("earlier", "later"):
            still_open = still_open.join(joined[-1].withColumnRenamed("id", end), end, "left_anti")
        still_open = materialize(still_open, "open_links")
    if not joined:
        return links.selectExpr("later AS id", "earlier AS centre", "probability")
    members = reduce(DataFrame.union, joined)
    to_centres = links.join(members.withColumnRenamed("id", "later"), "later", "left_semi").join(members.withColumnRenamed("id", "earlier"), "earlier", "left_anti")
    best = F.min(F.struct((-F.col("probability")).alias("cost"), F.col("earlier").alias("centre"))).alias("best")
    return to_centres.groupBy(F.col("later").alias("id")).agg(best).select("id", "best.centre", (-F.col("best.cost")).alias("probability"))
