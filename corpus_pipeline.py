"""From raw documents to encoded training data in five stages.

Each stage is a function of ``(spark, docs, data_dir)``.  Its result is written
as Parquet and read again as the next stage's ``docs``.  All stages but the last
return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from admitlens.llm.near_duplicates import near_duplicates
from admitlens.llm.piece_transducer import encode_texts
from admitlens.llm.quality_model import quality_scores
from admitlens.llm.queries import piece_model_file, training_labels, word_count
from admitlens.llm.repeated_spans import remove_repeated_spans
from admitlens.llm.source_mix import mix_sources
from admitlens.llm.tables import stored


def _texts(docs: DataFrame) -> DataFrame:
    """What the operators read; further columns of ``docs``, whatever their names, stay out of their way."""
    return docs.select(F.col("doc_id").alias("id"), "text")


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the classifier finds more likely bad than good.

    A row without an id stays; rows that share an id go together if one of them is bad.
    """
    scores = quality_scores(_texts(docs), training_labels(spark, data_dir))
    return docs.join(scores.where("score < 0.5").select(F.col("id").alias("doc_id")), "doc_id", "left_anti").select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near duplicates.

    Rows with equal ids are one document and stay or go together; a row without an id stays.
    """
    groups = near_duplicates(_texts(docs), shingle_words=5, percent=80)
    later = groups.where("id != component_id").select(F.col("id").alias("doc_id"))
    return docs.join(later, "doc_id", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of 50 bytes or more that an earlier document holds; every document stays, if only with what is left."""
    others = F.struct(*[c for c in docs.columns if c != "text"]).alias("others")
    cut = remove_repeated_spans(docs.select(F.col("doc_id").alias("id"), "text", others), length=50, whole_characters=True)
    text = F.col("remaining").cast("string")
    changed = {"text": text, "n_chars": F.length(text).cast("long")}
    return cut.select(*[changed.get(c, F.col("others")[c]).alias(c) for c in docs.columns])


def mix_to_source_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take every document as often as the source mix asks for: not at all, once, or repeated.

    Rows alike in id, source and size are dealt the copies of such rows one by one,
    so a row without an id, or with another row's, is taken by its own number.
    """
    size = word_count(F.col("text"))
    mixed = mix_sources(docs.select(F.col("doc_id").alias("id"), "source", size.alias("size")))
    copies = mixed.groupBy(F.xxhash64("id", "source", "size").alias("key")).agg(F.sort_array(F.collect_list("copies")).alias("copies"))
    rows = docs.select(F.xxhash64("doc_id", "source", size).alias("key"), F.struct(*docs.columns).alias("row"))
    place = F.row_number().over(Window.partitionBy("key").orderBy(F.xxhash64("row.text")))
    dealt = rows.join(copies, "key").withColumn("place", place)
    times = F.element_at("copies", F.col("place")).cast("int")
    taken = dealt.select("row", F.explode(F.array_repeat(F.lit(1), times)))
    return taken.select(*[F.col("row")[c].alias(c) for c in docs.columns])


def encode_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The piece ids of every document taken."""
    return encode_texts(_texts(docs), piece_model_file()).withColumnRenamed("id", "doc_id")


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("source_mix", mix_to_source_weights),
    ("piece_encoding", encode_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
