"""Mergeable patient counts against exact counts; export files are read once."""

from __future__ import annotations

import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from admitlens.plans import patient_counts as pc
from admitlens.sources.export_lines import named_records
from admitlens.sources.tables import read_table
from tests.conftest import sf_dir

CELLS = ("region", "area_type", "emergency_risk", "eligible_for_financial_aid")


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_estimates_are_close_to_exact_counts(spark, sf):
    people, admissions = defaultdict(set), defaultdict(int)
    for r in named_records(read_table(spark, sf_dir(sf), "admission_lines")).collect():
        cohort = tuple(r[c] or None for c in CELLS)
        admissions[cohort] += 1
        words = tuple(sorted(w for w in re.split(r"[ \t\r\n,]+", (r["name"] or "").lower()) if w))
        people[cohort] |= {(words, r["gender"] or None, r["blood_type"] or None)} if words else set()
    found = {tuple(r)[:4]: (r.admissions, r.patients) for r in pc.patient_count_files_job(spark, sf_dir(sf)).collect()}
    assert {c: n for c, (n, _) in found.items()} == admissions
    assert all(abs(patients - len(people[c])) <= 0.05 * len(people[c]) + 1 for c, (_, patients) in found.items())


def test_a_person_in_many_files_counts_once_in_any_grouping(spark, scratch):
    """Made-up exports: 3,000 people, each in two of three files."""
    row = "{name},40,F,A+,Flu,2024-01-01,Dr,H,I,1,1,Urgent,2024-01-02,M,Normal,North,Urban,Low,Public,Yes,Low"
    lines = [(f"f{(k + copy) % 3}", copy * 3000 + k, row.format(name=f"Person N{k}" if copy else f"n{k}  PERSON")) for k in range(3000) for copy in (0, 1)]
    pc.write_patient_counts(spark.createDataFrame(lines, "file_name string, line_no long, line string"), f"{scratch}/counts")
    counts = pc.read_patient_counts(spark, f"{scratch}/counts")
    assert "name" not in counts.columns and counts.count() == 3
    whole = pc.patient_numbers(pc.merge_patient_counts(counts)).first()
    two = pc.merge_patient_counts(counts.where(F.col("file_name") != "f1"))
    stepwise = pc.patient_numbers(pc.merge_patient_counts(two.unionByName(counts.where("file_name = 'f1'").drop("file_name")))).first()
    assert whole == stepwise and whole.admissions == 6000 and abs(whole.patients - 3000) <= 150
    with pytest.raises(FileNotFoundError):
        pc.read_patient_counts(spark, f"{scratch}/none")


def test_export_lines_are_read_once(spark, scratch):
    read_table(spark, sf_dir("sf0.001"), "admission_lines").write.parquet(f"{scratch}/lines")
    reads = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            reads.add(batch.num_rows)
            yield batch

    lines = spark.read.parquet(f"{scratch}/lines")
    named_records(lines.mapInArrow(count, lines.schema)).count()
    assert reads.value == lines.count()
