"""From raw documents to packed training sequences.

``STAGES`` names the steps in order. Each takes ``(spark, docs, data_dir)`` and returns what it keeps, in
the columns of the documents table, but for the last, which returns token sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorlab.llm import jobs
from factorlab.llm.line_dedup import drop_repeated_lines
from factorlab.llm.mixing import mix
from factorlab.llm.packing import pack
from factorlab.llm.simhash import keep_one_of_each
from factorlab.llm.storage import stored
from factorlab.llm.toxicity import score_toxicity
from factorlab.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are more likely clean than toxic."""
    labels = read_table(spark, data_dir, "labels").where(~jobs.held_out(F.col("doc_id")))
    rejected = score_toxicity(docs, labels).where("score >= 0.5").select("row_key").distinct()
    return docs.join(rejected, F.xxhash64("doc_id", "text") == F.col("row_key"), "left_anti")


def drop_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the lines that an earlier one has; ``n_chars`` follows the text."""
    return drop_repeated_lines(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return keep_one_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """As many copies of each document as the mix of sources takes."""
    return mix(docs).withColumn("copy", F.explode(F.array_repeat(F.lit(1), F.col("copies").cast("int")))).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token sequences of power-of-two length."""
    return pack(docs, jobs.word_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_lines),
    ("near-duplicate documents", drop_near_copies),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``, each to the written result of the one before."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return STAGES[-1][1](spark, docs, data_dir)
