"""The corpus operators applied to whole tables of a data folder, each a function of (spark, data_dir)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from admitlens.llm import exact_duplicates, near_duplicates, nearest_vectors, piece_transducer, quality_model, repeated_spans, repetition, source_mix, token_counts, url_rules, web_archive
from admitlens.sources.tables import read_table
from admitlens.workspace import fresh_dir

PIECE_MODEL = "piece_bpe_32k.model"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
#: (host, path, verdict)
URL_RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("com", "/fr/", "allow"), ("com", "/de/", "block")]


def piece_model_file(folder: str | None = None) -> bytes:
    """Content of the 32,000-piece vocabulary in ``folder`` (default: ``TOKENIZER_DIR``)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], PIECE_MODEL), "rb") as file:
        return file.read()


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select(F.col("doc_id").alias("id"), "source", "text")


def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "pages").select(F.col("page_id").alias("id"), "url", "html")


def word_count(text: Column) -> Column:
    """Words of a text, null as empty."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def _remainder(number: Column) -> Column:
    return F.crc32(number.cast("string").cast("binary")) % 3


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality labels to learn from; a third of the ids, chosen by checksum, is held out."""
    labels = read_table(spark, data_dir, "labels").select(F.col("doc_id").alias("id"), F.col("quality").alias("label"))
    return labels.where(_remainder(F.col("id")) != 1)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pre-tokens and tokens of every document."""
    return token_counts.token_counts(_documents(spark, data_dir), piece_model_file()).withColumnRenamed("id", "doc_id")


def repeated_span_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document loses when passages of 50 bytes known from earlier documents go."""
    cut = repeated_spans.remove_repeated_spans(_documents(spark, data_dir).select("id", "text"))
    return cut.select(F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans", F.sha2("remaining", 256).alias("kept_sha256"))


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose 3-word shingle sets are at least 85 % alike; the smallest id of each stays."""
    groups = near_duplicates.near_duplicates(_documents(spark, data_dir), shingle_words=3, percent=85)
    return groups.select(F.col("id").alias("doc_id"), "n_shingles", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by the host and path rules."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(_pages(spark, data_dir), rules).withColumnRenamed("id", "page_id")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; labels of one id in three are never learnt from."""
    scored = quality_model.quality_scores(_documents(spark, data_dir), training_labels(spark, data_dir))
    held_out = _remainder(F.col("id")) == 1
    return scored.select(F.col("id").alias("doc_id"), held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the source mix takes of every document."""
    sized = _documents(spark, data_dir).select("id", "source", word_count(F.col("text")).alias("size"))
    mixed = source_mix.mix_sources(sized)
    return mixed.select(F.col("id").alias("doc_id"), "source", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as piece ids, with the text decoded from them."""
    model = piece_model_file()
    return piece_transducer.decode_texts(piece_transducer.encode_texts(_documents(spark, data_dir), model), model).withColumnRenamed("id", "doc_id")


def document_repetition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document and the verdict on them."""
    return repetition.repetition_rules(_documents(spark, data_dir)).withColumnRenamed("id", "doc_id")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to web archives, then look up and read back every one."""
    pages, folder = _pages(spark, data_dir), fresh_dir(spark, "archives")
    captures = web_archive.read_captures(pages, web_archive.write_archives(pages, folder), folder)
    return captures.select(F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best matches, by inner product of the scaled integer vectors, of every 20th embedding."""
    table = read_table(spark, data_dir, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = table.where(finite).withColumn("vector", F.transform("vector", lambda x: F.floor(64 * x).cast("double")))
    found = nearest_vectors.top_k(whole, whole.where(F.col("id") % 20 == 0), k=20)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), F.col("score").cast("long").alias("score"))


def exact_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with equal texts; the largest id of each stays."""
    return exact_duplicates.exact_duplicates(_documents(spark, data_dir), keep="largest").withColumnRenamed("id", "doc_id")
