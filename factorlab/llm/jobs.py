"""The corpus operators applied to the tables of an input folder, with production settings."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from factorlab.llm import exact_dedup, licenses, line_dedup, mixing, packing, periodic_runs, sharding, simhash, text_likelihood, toxicity, url_filter, vector_codes, vector_search
from factorlab.llm.storage import stored
from factorlab.sources.tables import read_table

URL_RULES = [
    url_filter.Rule("com", "/", "allow"),
    url_filter.Rule("example.com", "/en/", "block"),
    url_filter.Rule("www.example.com", "/en/", "allow"),
    url_filter.Rule("net", "/es/", "block"),
    url_filter.Rule("net", "/fr/", "block"),
]


def held_out(doc_id: Column) -> Column:
    """One document in five, chosen by its id, whose label is never learnt from."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(5)) == 0, F.lit(False))


def unrepeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without lines that an earlier document has, equal or nearly so."""
    return line_dedup.drop_repeated_lines(read_table(spark, data_dir, "documents"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's group of equal texts and the one that stays."""
    return exact_dedup.exact_duplicates(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for each document, learnt from labels outside the held-out fifth."""
    labels = read_table(spark, data_dir, "labels").where(~held_out(F.col("doc_id")))
    scored = toxicity.score_toxicity(read_table(spark, data_dir, "documents"), labels)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence")


def word_tokenizer() -> str:
    """The vocabulary file that documents are packed with, in the folder ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's pieces in sequences of up to 2,048 tokens, with a checksum of their ids."""
    pieces = packing.pack(read_table(spark, data_dir, "documents"), word_tokenizer())
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known licence texts and notices in documents."""
    return licenses.scan_licenses(read_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document a mix of sources takes."""
    return mixing.mix(read_table(spark, data_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of each document."""
    return sharding.shard(read_table(spark, data_dir, "documents")).select("doc_id", "shard", "bytes")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    vectors = read_table(spark, data_dir, "embeddings")
    return vector_search.nearest(vectors, vectors.where(F.pmod("vec_id", F.lit(100)) == 0))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's url is allowed, and by which rule."""
    return url_filter.judge_urls(read_table(spark, data_dir, "pages"), URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and its group of near copies."""
    found = simhash.near_duplicates(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def word_runs(docs: DataFrame) -> DataFrame:
    """Each document's number of periodic runs of words, its longest run, and checksums of all runs and of the text without repeats."""
    line = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    return periodic_runs.periodic_runs(docs).withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.start")).alias("start"),
        F.col("longest.length").alias("length"),
        (-F.col("longest.period")).alias("period"),
        F.floor(1000 * F.col("longest.length") / -F.col("longest.period")).alias("exponent_milli"),
        F.sha2(F.array_join(line, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )


def vector_code_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vector's short code, what it loses, and what the vectors of its label lose together."""
    codes, books = vector_codes.compress_vectors(read_table(spark, data_dir, "embeddings"), keep=("vec_id", "label"))
    codes = stored(codes, "vector_codes")
    labels = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return codes.join(labels, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(hashlib.sha256(books.text().encode()).hexdigest()).alias("codebooks_sha256")
    )


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is, learnt from four documents in five."""
    part = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5)) == 1, F.lit(False))
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    scored = text_likelihood.score_texts(read_table(spark, data_dir, "documents"), ~part, vocabulary)
    return scored.select("doc_id", part.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
