"""Readers of CSV exports, raw export files and count files."""

from __future__ import annotations

import os

import pytest
from admitlens.sources.admissions import ADMISSION_CELLS, read_admissions_csv
from admitlens.sources.export_lines import export_records, read_export_files, record_fields
from admitlens.sources.tables import read_table

HEADER = "Name,Age,Gender,Blood Type,Medical Condition,Date of Admission,Doctor,Hospital,Insurance Provider,Billing Amount,Room Number,Admission Type,Discharge Date,Medication,Test Results,Region,Area_Type,Emergency_Risk,Insurance_Type,Eligible_For_Financial_Aid,Income_Bracket"
# Made-up patient rows for the test.
ROWS = [
    'Ann Lee,abc,Female,A+,Asthma,2023-04-05,Dr. X,"Hope, General",Acme,12400.50,101,Urgent,2023-04-09,"Drug ""A""",Normal,North,Urban,Low,Public,Yes,Low',
    'Bo Ek,42,Male,O-,Cancer,2023/04/05,Dr. Y,City,Acme,"$1,200.00",102,Elective,2023-04-10,B,Abnormal,,Rural,High,Private,No,High',
]


def _write(folder, name, lines, newline="\n"):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
        fh.write(newline.join(lines) + newline)


def test_csv_export_reads_typed_cells(spark, scratch):
    _write(scratch, "export.csv", [HEADER, *ROWS])
    rows = read_admissions_csv(spark, scratch).orderBy("name").collect()
    assert len(rows) == 2
    ann, bo = rows
    assert ann.age is None and ann.hospital == "Hope, General" and ann.medication == 'Drug "A"'
    assert ann.billing_amount == 12400.5 and str(ann.admission_date) == "2023-04-05"
    assert bo.age == 42 and bo.admission_date is None and bo.region is None and bo.billing_amount is None


def test_csv_export_missing_path_fails(spark, scratch):
    with pytest.raises(FileNotFoundError):
        read_admissions_csv(spark, os.path.join(scratch, "absent"))


def test_export_files_keep_carriage_returns_and_read_every_file(spark, scratch):
    _write(scratch, "a.csv", [HEADER, ROWS[0]], newline="\r\n")
    _write(scratch, "b.csv", [ROWS[1]])
    lines = read_export_files(spark, scratch)
    assert lines.count() == 3
    fields = record_fields(lines, keep=("file_name",))
    got = sorted((os.path.basename(r.file_name), r.Region, r.Aid_Eligible) for r in fields.collect())
    assert got == [("a.csv", "North", "Yes"), ("b.csv", "", "No")]


def test_export_records_bind_from_the_end_or_the_start(spark):
    cells = [f"c{i}" for i in range(21)]
    lines = spark.createDataFrame(
        [("f", 1, ",".join(cells)), ("f", 2, ",".join(["id7", *cells])), ("f", 3, ",".join(cells[:20]))],
        "file_name string, line_no bigint, line string",
    )
    got = {r.line_no: r for r in export_records(lines).collect()}
    assert [got[1][c] for c in ADMISSION_CELLS] == cells
    assert [got[2][c] for c in ADMISSION_CELLS] == cells
    assert [got[3][c] for c in ADMISSION_CELLS] == [*cells[:20], None]


def test_export_records_skip_the_id_and_the_line_end(spark):
    # Made-up records: an id in front with the last field missing, and a line that ends in a carriage return.
    cells = [f"c{i}" for i in range(21)]
    rows = [("f", 1, ",".join(["R00000007000018", *cells[:20]])), ("f", 2, ",".join(cells) + "\r"), ("f", 3, ",".join(["R1", *cells]) + "\r")]
    got = {r.line_no: r for r in export_records(spark.createDataFrame(rows, "file_name string, line_no bigint, line string")).collect()}
    assert (got[1]["name"], got[1]["eligible_for_financial_aid"], got[1]["income_bracket"]) == ("c0", "c19", None)
    assert (got[2]["name"], got[2]["income_bracket"]) == ("c0", "c20")
    assert (got[3]["name"], got[3]["income_bracket"]) == ("c0", "c20")
