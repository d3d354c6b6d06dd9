"""Patient numbers on made-up people whose names are misspelt on purpose, and each step against all pairs."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from admitlens.operators.record_links import AGREES, DIFFERS, UNKNOWN, centred_groups, fit_matches, spelling_variants
from admitlens.plans.patient_register import candidate_pairs, linked_patients_per_cohort, patient_register

SCHEMA = (
    "person int, name string, age string, gender string, blood_type string, date_of_admission string, "
    "region string, area_type string, emergency_risk string, eligible_for_financial_aid string"
)
COHORT = ("North", "Urban", "Low", "Yes")


def misspelt(name: str, rng: random.Random) -> str:
    """``name`` with one letter missing, doubled, replaced or swapped with its neighbour."""
    at = rng.randrange(1, len(name) - 1)
    kept, letter = name[:at], name[at]
    return rng.choice([kept + name[at + 1 :], kept + letter + name[at:], kept + "x" + name[at + 1 :], kept + name[at + 1] + letter + name[at + 2 :]])


def made_up_admissions(people: int, seed: int = 7) -> list[tuple]:
    """Three admissions a person in 2020 to 2022, one in three with a misspelt name."""
    rng = random.Random(seed)
    rows = []
    for person in range(people):
        first, last = ("".join(rng.choices("abcdefghiklmnoprstuv", k=6)) for _ in range(2))
        born, sex, blood = rng.randrange(1930, 2010), rng.choice(["Female", "Male"]), rng.choice(["A+", "B+", "O+", "O-"])
        for year in (2020, 2021, 2022):
            name = misspelt(f"{first} {last}", rng) if rng.random() < 1 / 3 else f"{first} {last}"
            rows.append((person, name, str(year - born), sex, blood, f"{year}-06-01", *COHORT))
    return rows


def test_people_are_found_under_misspelt_names(spark):
    found = patient_register(spark.createDataFrame(made_up_admissions(300), SCHEMA)).toPandas()
    assert len(found) == 900
    together = {(a, b) for _, group in found.groupby("patient_id") for a, b in combinations(sorted(group["person"]), 2)}
    assert all(a == b for a, b in together)
    # Misspellings can differ by two letters; without the right spelling among a person's rows they never meet.
    assert found.groupby("person")["patient_id"].nunique().eq(1).mean() > 0.9


def test_common_names_are_not_one_patient(spark):
    rng = random.Random(3)
    rows = [
        (i, rng.choice(["ana lee", "anna lee"]), str(rng.randrange(20, 80)), rng.choice(["Female", "Male"]), rng.choice(["A+", "B+", "O+", "O-"]), "2021-03-01", *COHORT)
        for i in range(600)
    ]
    found = patient_register(spark.createDataFrame(rows + made_up_admissions(100), SCHEMA)).toPandas()
    common = found[found["name"].isin(["ana lee", "anna lee"])]
    assert (common["match_probability"] == 1.0).all()


def test_missing_cells_and_no_rows(spark):
    rows = [(1, None, "30", "Male", "A+", "2021-01-01", *COHORT), (2, " , ", "30", None, None, "2021-01-01", *COHORT), (3, "Bo Ek", "x", "Male", "A+", "2021-01-01", *COHORT),
            (4, "Bo Ek", "30", None, None, "2021-01-01", *COHORT), (4, "ek, BO", "30", None, None, "2021-02-01", *COHORT), (5, "é" * 5000, "30", "Male", "A+", "2021-01-01", None, None, None, None)]
    found = patient_register(spark.createDataFrame(rows, SCHEMA))
    counted = {r["Region"]: (r["admissions"], r["patients"], r["unidentified"]) for r in linked_patients_per_cohort(found).collect()}
    assert counted == {"North": (5, 1, 3), None: (1, 1, 0)}
    assert patient_register(spark.createDataFrame([], SCHEMA)).count() == 0


def test_variants_equal_all_pairs(spark):
    rng = random.Random(1)
    names = sorted({"".join(rng.choices("abc", k=rng.randrange(1, 7))) for _ in range(150)})

    def forms(name: str) -> set[str]:
        return {name} | {name[:i] + name[i + 1 :] for i in range(len(name))}

    expected = {(a, b) for a, b in combinations(names, 2) if forms(a) & forms(b)}
    found = spelling_variants(spark.createDataFrame([(n,) for n in names], "name string"))
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_candidates_equal_all_pairs_and_are_not_moved(spark):
    rng = random.Random(9)
    people = {(rng.choice(["ana", "anna", "bo"]), rng.choice(["f", "m", None]), rng.choice(["a+", None]), rng.randrange(1940, 1975)) for _ in range(150)}

    def order(p):
        return p[3], p[1] or "", p[2] or ""

    expected = {
        (*sorted((a, b), key=lambda p: (p[0], order(p))),) for a, b in combinations(people, 2) if abs(a[3] - b[3]) <= 1 and (a[0] == b[0] or {a[0], b[0]} == {"ana", "anna"})
    }
    pairs = candidate_pairs(spark.createDataFrame([(*p, 2) for p in people], "name string, sex string, blood string, born long, admissions long"))
    found = pairs.collect()
    assert {(tuple(r["left"]), tuple(r["right"])) for r in found} == expected and len(found) == len(expected)
    assert all(r["pairs"] == 4 and r["kind"] % 2 == (r["left"]["name"] != r["right"]["name"]) for r in found)
    # Records move as lists per name and span of years; nothing is shuffled once they are pairs.
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan[: plan.index("Generate explode(other_people")]


@pytest.mark.parametrize("seed", [1, 2])
def test_groups_equal_one_pass_over_the_records(spark, seed):
    rng = random.Random(seed)
    links = {tuple(sorted(rng.sample(range(80), 2))): rng.choice([0.9, 0.95, 0.99]) for _ in range(120)}
    linked = {n: {b if a == n else a: p for (a, b), p in links.items() if n in (a, b)} for n in range(80)}
    centres, expected = set(), {}
    for node in sorted(linked, key=lambda n: (-len(linked[n]), n)):
        near = [(-p, other) for other, p in linked[node].items() if other in centres]
        if near:
            expected[node] = min(near)[1]
        else:
            centres.add(node)
    found = centred_groups(spark.createDataFrame([(a, b, p) for (a, b), p in links.items()], "id int, other int, probability double"))
    assert {r["id"]: r["centre"] for r in found.collect()} == expected


def test_model_tells_matches_from_chance():
    """Patterns drawn from known probabilities: one pair in ten is a match and agrees in 95 % of the cells."""
    rng = np.random.default_rng(5)
    match = rng.random(50_000) < 0.1
    chances = {"sex": 0.5, "blood": 0.3, "year": 0.33}
    drawn = pd.DataFrame({f: np.where(rng.random(len(match)) < np.where(match, 0.95, c), AGREES, DIFFERS) for f, c in chances.items()})
    drawn.loc[rng.random(len(match)) < 0.02, "sex"] = UNKNOWN
    drawn["kind"] = np.where(match, rng.integers(0, 2, len(match)), rng.integers(1, 6, len(match)))
    drawn["match"] = match
    patterns = drawn.groupby(["kind", *chances], as_index=False).agg(pairs=("match", "size"), matches=("match", "sum"))
    patterns["probability"] = fit_matches(patterns, "kind", chances)
    assert (patterns["probability"] * patterns["pairs"]).sum() == pytest.approx(match.sum(), rel=0.1)
    sure = patterns[patterns["probability"] >= 0.9]
    assert sure["matches"].sum() / sure["pairs"].sum() > 0.9
