"""Raw admission export lines: CSV records of any width, read from the end.

Export files differ: some have a header line, some repeat it inside the file,
some put an extra leading ``record_id`` on every line, and some records are
short.  The cohort fields are therefore taken by position from the end of the
record (region -6, area type -5, emergency risk -4, eligibility -2), which
holds whatever the width.  Empty fields stay empty text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from admitlens.operators.lookup import materialize
from admitlens.workspace import require_exists

# One CSV field after a comma: either a quoted field ("" is an escaped quote,
# commas allowed inside) or a run of non-comma characters.  Possessive
# quantifiers keep the Java regex linear on very long fields.
CSV_FIELD = r',("[^"]*+(?:""[^"]*+)*+"|[^,]*+)'

# Header cells at positions -6 and -2: a record that has both is a header line.
HEADER_REGION = "Region"
HEADER_ELIGIBILITY = "Eligible_For_Financial_Aid"

MIN_FIELDS = 6

RECORD_ID = r"^R[0-9]+\z"


def _unquote(field: Column) -> Column:
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.substring(field, F.lit(2), F.length(field) - 2)
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def split_csv_fields(line: Column) -> Column:
    """Split one CSV line into an array of field values.

    A field that starts with a quote runs to its closing quote and loses its
    enclosing quotes; a quote inside an unquoted field is an ordinary
    character.  A trailing carriage return stays in the last field.
    """
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(CSV_FIELD), 1)
    return F.transform(raw, _unquote)


def _with_fields(lines: DataFrame, line: Column, keep: tuple[str, ...]) -> DataFrame:
    """The ``keep`` columns and each line's fields as ``_fields``.

    The one-row generator is a barrier: without it, filters and columns that use
    the fields would each split the line again.
    """
    return lines.select(*keep, F.explode(F.array(split_csv_fields(line))).alias("_fields"))


def _is_header(fields: Column) -> Column:
    width = F.size(fields)
    header = (F.get(fields, width - 6) == HEADER_REGION) & (F.get(fields, width - 2) == HEADER_ELIGIBILITY)
    return F.coalesce(header, F.lit(False))


def record_fields(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ("file_name", "line_no")) -> DataFrame:
    """The four cohort fields of every data record of ``lines``.

    Keeps lines with at least six fields that are not header lines; empty
    lines and short records are dropped.  Output columns: ``keep`` columns,
    then ``Region``, ``Area_Type``, ``Emergency_Risk``, ``Aid_Eligible``.
    """
    f = F.col("_fields")
    kept = _with_fields(lines, F.col(line_col), keep).where((F.size(f) >= MIN_FIELDS) & ~_is_header(f))
    return kept.select(
        *keep,
        F.element_at(f, -6).alias("Region"),
        F.element_at(f, -5).alias("Area_Type"),
        F.element_at(f, -4).alias("Emergency_Risk"),
        F.element_at(f, -2).alias("Aid_Eligible"),
    )


def _without_return(line: Column) -> Column:
    return F.regexp_replace(line, r"\r\z", "")


def export_records(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ("file_name", "line_no")) -> DataFrame:
    """Every data record of ``lines`` as the export's 21 text cells.

    Records are kept by the rules of :func:`record_fields`.  A leading record id
    (``R`` and digits) is skipped, as are other extra fields at the start of a
    record of more than 21 fields; a record missing its last fields leaves them
    NULL.  The carriage return that ends a line is not part of its last cell.
    Cells are not parsed here.
    """
    from admitlens.sources.admissions import ADMISSION_CELLS

    width = len(ADMISSION_CELLS)
    f = F.col("_fields")
    kept = _with_fields(lines, _without_return(F.col(line_col)), keep).where((F.size(f) >= MIN_FIELDS) & ~_is_header(f))
    offset = F.when(F.get(f, 0).rlike(RECORD_ID), 1).otherwise(F.greatest(F.size(f) - width, F.lit(0)))
    return kept.select(*keep, *[F.get(f, offset + i).alias(name) for i, name in enumerate(ADMISSION_CELLS)])


def named_records(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every record of whole export files as the export's 21 text cells, however short it is, after the ``keep`` columns.

    A file's first header line (by ``line_no``) says where each cell stands; in a
    file without one the cells stand in their usual order.  Missing cells are
    NULL, further ones are ignored.  Empty lines and header lines are no records.
    The lines are read and split once; the headers are taken from the split lines.
    """
    from admitlens.sources.admissions import ADMISSION_CELLS

    f, line = F.col("_fields"), _without_return(F.col("line"))
    split = _with_fields(lines.where(line != ""), line, ("file_name", "line_no")).withColumn("_header", _is_header(f))
    split = materialize(split, "export_fields")
    names = F.transform(f, lambda name: F.lower(F.replace(name, F.lit(" "), F.lit("_"))))
    places = F.array(*[F.array_position(names, F.lit(c)) for c in ADMISSION_CELLS])
    headers = split.where("_header").groupBy("file_name").agg(F.min_by(places, "line_no").alias("_places"))
    usual = F.array(*[F.lit(i).cast("bigint") for i in range(1, len(ADMISSION_CELLS) + 1)])
    placed = split.where("NOT _header").join(materialize(headers, "file_headers"), "file_name", "left").withColumn("_places", F.coalesce("_places", usual))
    return placed.select(*keep, *[F.get(f, (F.get("_places", i) - 1).cast("int")).alias(c) for i, c in enumerate(ADMISSION_CELLS)])


def read_export_files(spark: SparkSession, path: str) -> DataFrame:
    """Read raw CSV export files (a file, folder or glob) as ``(file_name, line_no, line)``.

    ``line_no`` orders the lines of a file but does not count them: it holds where
    the line's part of the file begins and a number that rises within the part.
    Lines are split at ``\\n`` only, so a carriage return before it stays part
    of the line, as in the files.
    """
    require_exists(spark, path)
    text = spark.read.option("lineSep", "\n").text(path)
    order = F.struct(F.col("_metadata.file_block_start").alias("part"), F.monotonically_increasing_id().alias("number"))
    return text.select(F.col("_metadata.file_path").alias("file_name"), order.alias("line_no"), F.col("value").alias("line"))
