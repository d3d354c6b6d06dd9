"""Cohort count files and raw export lines: the file-based cohort flow.

Count runs leave ``KEY<TAB>COUNT`` lines in many files (one per reducer, many
runs).  These jobs merge them strictly, decode them leniently for the
dashboard, and count cohorts straight from raw export lines.  Every job reads
all files; nothing assumes sorted input or a single output file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from admitlens.functions.keys import pack_key, unpack_key
from admitlens.functions.labels import flip_decision, is_decided
from admitlens.functions.hashing import key_uniform
from admitlens.functions.parsing import INTEGER_TEXT
from admitlens.operators.ranking import rank_with_share
from admitlens.plans.cohorts import COHORT_FIELDS, TOP_COHORTS
from admitlens.sources.count_files import parse_written_counts, read_count_lines, write_count_files
from admitlens.sources.export_lines import record_fields
from admitlens.sources.tables import read_table
from admitlens.workspace import fresh_dir

# White space around a count line or a count: space, tab, CR, LF, form feed, vertical tab.
SPACE_CLASS = r"[ \t\r\n\f\x0B]"

NOISE_RATE = 0.1
NOISE_SEED = 42
SPLIT_SEED = 42
TRAIN_SHARE = 0.8


# --- strict merge -----------------------------------------------------------------------


def merge_counts(lines: DataFrame) -> DataFrame:
    """Sum counts per key over every line; any malformed line fails the whole job.

    A line, trimmed of white space at both ends, must split at tabs into
    exactly a key and an integer.  Summation is a partial aggregate, so the
    result does not depend on line order, files or sortedness, and merging
    merged results gives the same totals.
    """
    trimmed = F.regexp_replace(F.col("line"), rf"^{SPACE_CLASS}+|{SPACE_CLASS}+$", "")
    parts = F.split(trimmed, "\t", -1)
    count_text = F.get(parts, 1)
    count = count_text.try_cast("bigint")
    well_formed = (F.size(parts) == 2) & count_text.rlike(INTEGER_TEXT) & count.isNotNull()
    where: Column = F.col("file_name")
    if "line_no" in lines.columns:
        where = F.concat(where, F.lit(":"), F.col("line_no").cast("string"))
    failure = F.raise_error(F.concat(F.lit("malformed count line at "), where, F.lit(": "), F.col("line")))
    # The key carries the check: it is read even when a caller uses no total.
    key = F.when(well_formed, F.get(parts, 0)).otherwise(failure)
    return (
        lines.select(key.alias("CompositeKey"), count.alias("_count"))
        .groupBy("CompositeKey")
        .agg(F.sum("_count").alias("Total_Patients"))
    )


# --- lenient decoding for the dashboard ---------------------------------------------------


def decode_counts(lines: DataFrame) -> DataFrame:
    """Unpack each usable count line into the four cohort fields and its count.

    The key is the text before the first tab; the count is the text after it,
    up to any further tab, trimmed.  Lines without a tab, with a count that is
    not an integer, or with a key of fewer than four ``_`` parts are dropped.
    """
    tab = F.instr(F.col("line"), "\t")
    key = F.substring(F.col("line"), F.lit(1), tab - 1)
    rest = F.substr(F.col("line"), tab + 1)
    count_text = F.regexp_replace(F.substring_index(rest, "\t", 1), rf"^{SPACE_CLASS}+|{SPACE_CLASS}+$", "")
    count = F.when(count_text.rlike(INTEGER_TEXT), count_text.try_cast("bigint"))
    keep = [c for c in ("file_name", "line_no") if c in lines.columns]
    with_key = lines.where(tab > 0).select(*keep, key.alias("CompositeKey"), count.alias("Total_Patients"))
    fields = unpack_key(F.col("CompositeKey"))
    decoded = with_key.select(
        *keep, "CompositeKey", *[f.alias(name) for f, name in zip(fields, COHORT_FIELDS)], "Total_Patients"
    )
    complete = F.col("Total_Patients").isNotNull()
    for name in COHORT_FIELDS:
        complete = complete & F.col(name).isNotNull()
    return decoded.where(complete)


def decided_cohort_totals(decoded: DataFrame) -> DataFrame:
    """Decided cohorts (exactly Yes or No) with counts summed over all files."""
    return (
        decoded.where(is_decided(F.col("Aid_Eligible")))
        .groupBy(*COHORT_FIELDS)
        .agg(F.sum("Total_Patients").alias("Total_Patients"))
    )


def cohort_ranking(decoded: DataFrame, n: int = TOP_COHORTS) -> DataFrame:
    """The ``n`` largest decided cohorts with rank and cumulative share."""
    return rank_with_share(decided_cohort_totals(decoded), "Total_Patients", COHORT_FIELDS, n)


def region_totals(ranking: DataFrame) -> DataFrame:
    """Patients per region within a ranking: the stacked-bar totals."""
    return ranking.groupBy("Region").agg(F.sum("Total_Patients").alias("Total_Patients"))


def with_cohort_key(cohorts: DataFrame) -> DataFrame:
    """Add ``CompositeKey``, the four fields joined by ``_``."""
    return cohorts.withColumn("CompositeKey", pack_key(*[F.col(c) for c in COHORT_FIELDS]))


def inject_label_noise(
    df: DataFrame, label_col: str, key_col: str, out_col: str, rate: float = NOISE_RATE, seed: int = NOISE_SEED
) -> DataFrame:
    """Add ``out_col``: the Yes/No label of ``label_col``, flipped for about ``rate`` of the keys.

    Whether a row flips depends only on its key text and the seed, so the
    same key always gets the same noisy label, on any cluster.
    """
    flipped = key_uniform(F.col(key_col), seed) < rate
    return df.withColumn(out_col, F.when(flipped, flip_decision(F.col(label_col))).otherwise(F.col(label_col)))


def noisy_predictions(cohorts: DataFrame, rate: float = NOISE_RATE, seed: int = NOISE_SEED) -> DataFrame:
    """A stand-in ``Predicted_Aid`` per cohort: its label flipped for about ``rate`` of the keys."""
    keyed = cohorts if "CompositeKey" in cohorts.columns else with_cohort_key(cohorts)
    return inject_label_noise(keyed, "Aid_Eligible", "CompositeKey", "Predicted_Aid", rate, seed)


def keyed_split(cohorts: DataFrame, share: float = TRAIN_SHARE, seed: int = SPLIT_SEED) -> DataFrame:
    """Add ``is_train``: true when the key's uniform number is below ``share``."""
    keyed = cohorts if "CompositeKey" in cohorts.columns else with_cohort_key(cohorts)
    return keyed.withColumn("is_train", key_uniform(F.col("CompositeKey"), seed) < share)


def prediction_table(decoded: DataFrame, n: int = TOP_COHORTS) -> DataFrame:
    """The ranking with each cohort's stand-in prediction."""
    ranked = noisy_predictions(cohort_ranking(decoded, n))
    return ranked.select("Rank", *COHORT_FIELDS, "Predicted_Aid", "Total_Patients", "Cumulative_Pct")


# --- raw export lines ----------------------------------------------------------------------


def raw_cohort_counts(lines: DataFrame) -> DataFrame:
    """Kept export records per packed key; every file counts, headers are skipped."""
    fields = record_fields(lines, keep=())
    return (
        fields.select(pack_key(*[F.col(c) for c in COHORT_FIELDS]).alias("CompositeKey"))
        .groupBy("CompositeKey")
        .agg(F.count(F.lit(1)).alias("Total_Patients"))
    )


def count_job(lines: DataFrame, path: str) -> DataFrame:
    """Count raw export records per key, write ``KEY<TAB>COUNT`` files to ``path``, read them back."""
    write_count_files(raw_cohort_counts(lines), path)
    return parse_written_counts(read_count_lines(lines.sparkSession, path))


def ranking_from_packed(packed: DataFrame, n: int = TOP_COHORTS) -> DataFrame:
    """Rank decided cohorts from ``(CompositeKey, Total_Patients)`` rows."""
    fields = unpack_key(F.col("CompositeKey"))
    unpacked = packed.select(*[f.alias(name) for f, name in zip(fields, COHORT_FIELDS)], "Total_Patients")
    complete = F.lit(True)
    for name in COHORT_FIELDS:
        complete = complete & F.col(name).isNotNull()
    return cohort_ranking(unpacked.where(complete), n)


# --- jobs ------------------------------------------------------------------------------------


def _count_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cohort_count_lines")


def _export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "admission_lines")


def merge_cohort_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total per key over every count file; a malformed line fails the job."""
    return merge_counts(_count_lines(spark, data_dir))


def decoded_cohort_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable count line unpacked into the four cohort fields and its count."""
    return decode_counts(_count_lines(spark, data_dir)).select(
        "file_name", "line_no", "CompositeKey", *COHORT_FIELDS, "Total_Patients"
    )


def count_file_cohort_ranking_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten largest decided cohorts summed over every count file, with cumulative share."""
    return cohort_ranking(decode_counts(_count_lines(spark, data_dir)))


def top_region_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients per region within the top ten cohorts of the count files."""
    return region_totals(cohort_ranking(decode_counts(_count_lines(spark, data_dir))))


def noisy_aid_labels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decided cohorts with a stand-in prediction that flips about one label in ten, by key."""
    cohorts = decided_cohort_totals(decode_counts(_count_lines(spark, data_dir)))
    return noisy_predictions(cohorts).select("CompositeKey", *COHORT_FIELDS, "Total_Patients", "Predicted_Aid")


def keyed_train_test_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decided cohorts of the count files with a repeatable, key-based train flag (about 80/20)."""
    cohorts = decided_cohort_totals(decode_counts(_count_lines(spark, data_dir)))
    return keyed_split(cohorts).select("CompositeKey", *COHORT_FIELDS, "Total_Patients", "is_train")


def cohort_prediction_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top ten cohorts with rank, cumulative share and their stand-in prediction."""
    return prediction_table(decode_counts(_count_lines(spark, data_dir)))


def raw_record_fields_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four cohort fields of every data record of the raw export lines."""
    return record_fields(_export_lines(spark, data_dir))


def raw_cohort_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw export records per packed cohort key, write count files, return them read back."""
    return count_job(_export_lines(spark, data_dir), fresh_dir(spark, "raw_cohort_counts"))


def raw_export_cohort_ranking_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw export records per key into count files, read every file back and rank."""
    path = fresh_dir(spark, "raw_cohort_counts")
    write_count_files(raw_cohort_counts(_export_lines(spark, data_dir)), path)
    packed = parse_written_counts(read_count_lines(spark, path))
    return ranking_from_packed(packed)


# --- expected results as DuckDB SQL ------------------------------------------------------------

_TRIM_CHARS = "' ' || chr(9) || chr(13) || chr(10) || chr(12) || chr(11)"

MERGE_COHORT_COUNTS_SQL = f"""
WITH t AS (SELECT string_split(trim(line, {_TRIM_CHARS}), chr(9)) AS p FROM cohort_count_lines)
SELECT p[1] AS "CompositeKey", CAST(sum(CAST(p[2] AS BIGINT)) AS BIGINT) AS "Total_Patients" FROM t GROUP BY 1
"""

DECODED_CTE = f"""
t AS (SELECT file_name, line_no, line, strpos(line, chr(9)) AS tab FROM cohort_count_lines),
k AS (SELECT file_name, line_no, substr(line, 1, tab - 1) AS key,
             trim(split_part(substr(line, tab + 1), chr(9), 1), {_TRIM_CHARS}) AS cnt
      FROM t WHERE tab > 0),
decoded AS (
  SELECT file_name, line_no, key AS "CompositeKey",
         string_split(key, '_')[1] AS "Region", string_split(key, '_')[2] AS "Area_Type",
         string_split(key, '_')[3] AS "Emergency_Risk", string_split(key, '_')[4] AS "Aid_Eligible",
         CASE WHEN regexp_full_match(cnt, '-?[0-9]+') THEN TRY_CAST(cnt AS BIGINT) END AS "Total_Patients"
  FROM k),
usable AS (SELECT * FROM decoded WHERE "Total_Patients" IS NOT NULL AND "Region" IS NOT NULL
           AND "Area_Type" IS NOT NULL AND "Emergency_Risk" IS NOT NULL AND "Aid_Eligible" IS NOT NULL),
cohorts AS (SELECT "Region", "Area_Type", "Emergency_Risk", "Aid_Eligible",
                   CAST(sum("Total_Patients") AS BIGINT) AS "Total_Patients"
            FROM usable WHERE "Aid_Eligible" IN ('Yes', 'No') GROUP BY ALL)
"""

DECODED_COHORT_COUNTS_SQL = "WITH " + DECODED_CTE + "SELECT * FROM usable"

_RANK_SQL = """
top AS (SELECT * FROM cohorts ORDER BY "Total_Patients" DESC, "Region" ASC NULLS LAST, "Area_Type" ASC NULLS LAST,
        "Emergency_Risk" ASC NULLS LAST, "Aid_Eligible" ASC NULLS LAST LIMIT 10),
ranked AS (SELECT *, row_number() OVER w AS rk,
           sum("Total_Patients") OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running,
           sum("Total_Patients") OVER () AS total
           FROM top WINDOW w AS (ORDER BY "Total_Patients" DESC, "Region" ASC NULLS LAST, "Area_Type" ASC NULLS LAST,
                                 "Emergency_Risk" ASC NULLS LAST, "Aid_Eligible" ASC NULLS LAST)),
ranking AS (SELECT CAST(rk AS INTEGER) AS "Rank", "Region", "Area_Type", "Emergency_Risk", "Aid_Eligible",
                   "Total_Patients", CAST(running AS DOUBLE) / CAST(total AS DOUBLE) * 100 AS "Cumulative_Pct"
            FROM ranked)
"""

_UNIFORM = "(('0x' || substr(md5('42:' || \"CompositeKey\"), 1, 8))::UBIGINT / 4294967296.0)"

COUNT_FILE_COHORT_RANKING_SQL = "WITH " + DECODED_CTE + "," + _RANK_SQL + "SELECT * FROM ranking"

TOP_REGION_TOTALS_SQL = (
    "WITH " + DECODED_CTE + "," + _RANK_SQL
    + 'SELECT "Region", CAST(sum("Total_Patients") AS BIGINT) AS "Total_Patients" FROM ranking GROUP BY 1'
)

NOISY_AID_LABELS_SQL = (
    "WITH " + DECODED_CTE + """,
keyed AS (SELECT "Region" || '_' || "Area_Type" || '_' || "Emergency_Risk" || '_' || "Aid_Eligible" AS "CompositeKey", *
          FROM cohorts)
SELECT "CompositeKey", "Region", "Area_Type", "Emergency_Risk", "Aid_Eligible", "Total_Patients",
       CASE WHEN """ + _UNIFORM + """ < 0.1 THEN CASE WHEN "Aid_Eligible" = 'Yes' THEN 'No' ELSE 'Yes' END
            ELSE "Aid_Eligible" END AS "Predicted_Aid"
FROM keyed"""
)

KEYED_TRAIN_TEST_SPLIT_SQL = (
    "WITH " + DECODED_CTE + """,
keyed AS (SELECT "Region" || '_' || "Area_Type" || '_' || "Emergency_Risk" || '_' || "Aid_Eligible" AS "CompositeKey", *
          FROM cohorts)
SELECT "CompositeKey", "Region", "Area_Type", "Emergency_Risk", "Aid_Eligible", "Total_Patients",
       """ + _UNIFORM + """ < 0.8 AS is_train
FROM keyed"""
)

COHORT_PREDICTION_TABLE_SQL = (
    "WITH " + DECODED_CTE + "," + _RANK_SQL + """
SELECT "Rank", "Region", "Area_Type", "Emergency_Risk", "Aid_Eligible",
       CASE WHEN (('0x' || substr(md5('42:' || "Region" || '_' || "Area_Type" || '_' || "Emergency_Risk" || '_' || "Aid_Eligible"), 1, 8))::UBIGINT / 4294967296.0) < 0.1
            THEN CASE WHEN "Aid_Eligible" = 'Yes' THEN 'No' ELSE 'Yes' END ELSE "Aid_Eligible" END AS "Predicted_Aid",
       "Total_Patients", "Cumulative_Pct"
FROM ranking"""
)

# Raw export lines: CSV fields by a regex, unquoted, counted from the end.
RAW_FIELDS_CTE = r"""
f0 AS (SELECT file_name, line_no,
              regexp_extract_all(',' || line, ',("[^"]*(?:""[^"]*)*"|[^,]*)', 1) AS raw FROM admission_lines),
f AS (SELECT file_name, line_no,
             list_transform(raw, lambda x: CASE WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"')
                                           THEN replace(substr(x, 2, length(x) - 2), '""', '"') ELSE x END) AS fields
      FROM f0),
records AS (SELECT file_name, line_no, fields[-6] AS "Region", fields[-5] AS "Area_Type",
                   fields[-4] AS "Emergency_Risk", fields[-2] AS "Aid_Eligible"
            FROM f WHERE len(fields) >= 6
              AND NOT (fields[-6] = 'Region' AND fields[-2] = 'Eligible_For_Financial_Aid'))
"""

RAW_RECORD_FIELDS_SQL = "WITH " + RAW_FIELDS_CTE + "SELECT * FROM records"

RAW_COHORT_COUNT_JOB_SQL = (
    "WITH " + RAW_FIELDS_CTE
    + """SELECT "Region" || '_' || "Area_Type" || '_' || "Emergency_Risk" || '_' || "Aid_Eligible" AS "CompositeKey",
       count(*) AS "Total_Patients" FROM records GROUP BY 1"""
)

RAW_EXPORT_COHORT_RANKING_SQL = (
    "WITH " + RAW_FIELDS_CTE + """,
packed AS (SELECT "Region" || '_' || "Area_Type" || '_' || "Emergency_Risk" || '_' || "Aid_Eligible" AS key,
                  count(*) AS n FROM records GROUP BY 1),
parts AS (SELECT string_split(key, '_') AS p, n FROM packed),
cohorts AS (SELECT p[1] AS "Region", p[2] AS "Area_Type", p[3] AS "Emergency_Risk", p[4] AS "Aid_Eligible",
                   CAST(sum(n) AS BIGINT) AS "Total_Patients"
            FROM parts WHERE len(p) >= 4 AND p[4] IN ('Yes', 'No') GROUP BY ALL),""" + _RANK_SQL + "SELECT * FROM ranking"
)
